"""64-bit word and n-gram hashes that are deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of symbol hashes using recursive doubling."""
    if len(hashes) < n:
        return hashes[:0]
    if n == 1:
        return hashes
    if n % 2:
        return (
            ngram_hashes(hashes[:-1], n - 1) * np.uint64(MULTIPLIER) + hashes[n - 1 :]
        )
    half = n // 2
    half_hashes = ngram_hashes(hashes, half)
    return (
        half_hashes[:-half] * np.uint64(pow(MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``words`` words.

    A text with fewer words yields a single shingle. Only ASCII letters are lowercased, and words
    are split on ASCII whitespace.
    """
    hashes = word_hashes(text.lower().split())
    shingles = np.sort(
        ngram_hashes(hashes, max(1, min(words, len(hashes)))).view(np.int64)
    )
    return shingles[is_run_start(shingles)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
