"""Build suffix arrays with the DC3 difference cover algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from churnlab.llm.hashing import is_run_start

# Three ranks must fit in one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    if max(size, symbols.max()) > MAX_SYMBOLS:
        raise ValueError(f"At most {MAX_SYMBOLS} symbols can be sorted at once.")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sort and rank the triples at the sample positions (1 and 2 mod 3). The first half ends with a
    # padded triple, which stops comparisons from crossing into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_triple(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(is_run_start(triples[order]))

    # Recurse to break ties: suffixes of the rank string sort in the same order as sample suffixes.
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    def build_pair_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(0, text[starts], rank[starts + 1])

    def build_triple_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(text[starts], text[starts + 1], rank[starts + 2])

    # Merge in the non-sample suffixes. Any two suffixes both reach a sample position after one or
    # two symbols, where they can be compared by rank.
    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(build_pair_keys(non_sample))]
    is_mod1 = sorted_sample % 3 == 1
    insert_idx = np.searchsorted(
        build_pair_keys(sorted_sample[is_mod1]), build_pair_keys(non_sample)
    )
    insert_idx += np.searchsorted(
        build_triple_keys(sorted_sample[~is_mod1]), build_triple_keys(non_sample)
    )
    return np.insert(sorted_sample, insert_idx, non_sample)


def equal_to_next(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether each pair of adjacent offsets in ``starts`` shares a ``length``-byte prefix."""
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"u{word_size}", data, strides=(1,))
    pairs = np.arange(len(starts) - 1)
    # Compare backwards, since adjacent suffixes in sorted order tend to share long prefixes.
    for offset in [*range(length - word_size, 0, -word_size), 0]:
        pairs = pairs[
            words[starts[pairs] + offset] == words[starts[pairs + 1] + offset]
        ]
    is_equal = np.zeros(len(starts) - 1, bool)
    is_equal[pairs] = True
    return is_equal


def _pack_triple(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return (first << 42) | (second << 21) | third
