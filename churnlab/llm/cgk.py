"""Fuzzy matching of benchmark items by word edit distance, using CGK embedding and bit sampling.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current symbol and advances if a random bit for that step and symbol is set. Two walks
misaligned by an edit advance independently until they realign, then stay in sync, so a small edit
distance maps to a small Hamming distance. Each window is hashed on a few sampled steps, as in
EmbedJoin (Zhang and Zhang, 2017), and every collision with an item is verified exactly.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from churnlab.llm.hashing import MULTIPLIER, ngram_hashes, word_hashes

# Number of hash tables per walk, and of sampled steps per table.
TABLES_PER_WALK = 4
SAMPLED_STEPS = 3

# Maximum length ratio within a bucket. Items in the same bucket share a window size.
SIZE_RATIO = 1.3

# Walks diverge over many edits, so longer items are indexed in segments. By the pigeonhole
# principle, at least one segment has no more than its proportional share of the edits.
MAX_WINDOW_WORDS = 64

# Number of simulated pairs used to tune the walk count, and the upper limit on that count.
RECALL_TRIALS = 2000
MAX_WALKS = 512

# Number of symbols emitted per block, across all windows and walks.
BLOCK_STEPS = 2**20

# Kana and Chinese characters are written without spaces, so each counts as a word.
_IDEOGRAPHS = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_IDEOGRAPHS}]+|[{_IDEOGRAPHS}]")

# Fast path: for text with only ASCII and Latin letters, byte translation yields the same words.
_NON_LATIN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ɏ]")
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def hash_normalized_words(text: str) -> np.ndarray:
    """Hash each word, ignoring case and surrounding punctuation."""
    text = text.casefold()
    if not text.isascii() and _NON_LATIN.search(text):
        text = " ".join(_WORD.findall(text))
    return word_hashes(text.encode().translate(_PUNCTUATION_TO_SPACES).split())


class WalkHash:
    """Locality-sensitive hash of ``size``-word windows from ``n_walks`` independent embeddings."""

    def __init__(self, size: int, n_walks: int):
        # A walk advances every other step on average, so this many steps rarely overrun the window.
        n_steps = max(SAMPLED_STEPS, 3 * size // 2)
        rngs = [np.random.default_rng([size, walk]) for walk in range(n_walks)]
        multipliers = [
            rng.integers(2**64, size=n_steps, dtype=np.uint64) for rng in rngs
        ]
        # Stratify the sampled steps, since adjacent steps often emit the same word.
        bounds = np.arange(SAMPLED_STEPS + 1) * n_steps // SAMPLED_STEPS
        shape = (TABLES_PER_WALK, SAMPLED_STEPS)
        self.size = size
        self._coins = np.array(multipliers).T | np.uint64(1)
        self._samples = np.array(
            [rng.integers(bounds[:-1], bounds[1:], shape) for rng in rngs]
        )

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one hash key per table for the window at each start offset."""
        n_walks = len(self._samples)
        embeddings = np.empty((len(self._coins), n_walks, len(starts)), np.uint64)
        positions = np.tile(starts, (n_walks, 1))
        last_positions = starts + self.size - 1
        for step, multipliers in enumerate(self._coins):
            symbols.take(
                np.minimum(positions, last_positions), out=embeddings[step], mode="clip"
            )
            positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0

        keys = np.arange(n_walks * TABLES_PER_WALK, dtype=np.uint64).reshape(
            n_walks, -1, 1
        )
        for sampled_steps in np.moveaxis(self._samples, 2, 0):
            keys = (
                keys + embeddings[sampled_steps, np.arange(n_walks)[:, None]]
            ) * np.uint64(MULTIPLIER)
        return keys.reshape(-1, len(starts)).T

    def blocks(self, starts: np.ndarray) -> list[np.ndarray]:
        """Split the start offsets into blocks whose embeddings fit in memory."""
        block_size = max(1, BLOCK_STEPS // self._coins.size)
        return [starts[i : i + block_size] for i in range(0, len(starts), block_size)]

    @classmethod
    def for_recall(cls, size: int, n_edits: int, recall: float) -> "WalkHash":
        """Build a hasher with enough walks to reach ``recall`` under ``n_edits`` random edits.

        Each trial tests one window. A match in real text has several, so actual recall is higher.
        """
        rng = np.random.default_rng([size, n_edits])
        symbols = np.concatenate(
            [_random_edited_pair(rng, size, n_edits) for _ in range(RECALL_TRIALS)]
        )
        n_walks = 2
        while n_walks <= MAX_WALKS:
            hasher = cls(size, n_walks)
            n_collisions = sum(
                (hasher.keys(symbols, starts) == hasher.keys(symbols, starts + size))
                .any(1)
                .sum()
                for starts in hasher.blocks(np.arange(RECALL_TRIALS) * 2 * size)
            )
            if n_collisions >= recall * RECALL_TRIALS:
                return hasher
            n_walks = math.ceil(1.5 * n_walks)
        raise ValueError(
            f"No recall of {recall} at {n_edits} edits in {size} words; allow fewer."
        )


class _ItemSegment(NamedTuple):
    """A segment of an item starting at word ``offset``, with its share of the edit budget."""

    item: int
    offset: int
    symbols: np.ndarray
    edits: int


class _LengthBucket:
    """Hash tables for segments of similar length, stored as sorted keys with segment indices."""

    def __init__(self, segments: Sequence[_ItemSegment], recall: float):
        self.size = min(len(segment.symbols) for segment in segments)
        self.edits = max(segment.edits for segment in segments)
        self._hashing = WalkHash.for_recall(self.size, self.edits, recall)
        windows = np.concatenate([segment.symbols[: self.size] for segment in segments])
        blocks = self._hashing.blocks(np.arange(len(segments)) * self.size)
        keys = np.concatenate([self._hashing.keys(windows, block) for block in blocks])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)
        self._origins = [(segment.item, segment.offset) for segment in segments]

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the item index and its implied start offset for each collision with a window."""
        for block in self._hashing.blocks(starts):
            keys = self._hashing.keys(symbols, block)
            lower_bounds = np.searchsorted(self._keys, keys)
            hits = np.nonzero(self._keys.take(lower_bounds, mode="clip") == keys)
            upper_bounds = np.searchsorted(self._keys, keys[hits], side="right")
            for start, low, high in zip(
                block[hits[0]].tolist(), lower_bounds[hits], upper_bounds
            ):
                for segment_idx in self._owners[low:high].tolist():
                    item_idx, offset = self._origins[segment_idx]
                    yield item_idx, start - offset


class ItemIndex:
    """Index for finding items in a text with at most ``edit_percent`` of their words edited."""

    def __init__(self, items: Sequence[np.ndarray], edit_percent: int, recall: float):
        self._items = [item.tolist() for item in items]
        self._edits = [len(item) * edit_percent // 100 for item in items]

        bigrams = np.concatenate([ngram_hashes(item, 2) for item in items])
        self._shift = np.uint64(64 - (64 * len(bigrams) + 1).bit_length())
        self._known_pairs = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._known_pairs[bigrams >> self._shift] = True

        segments_by_bucket = defaultdict(list)
        for item_idx, item in enumerate(items):
            n_segments = math.ceil(len(item) / MAX_WINDOW_WORDS)
            bounds = [len(item) * i // n_segments for i in range(n_segments + 1)]
            for start, end in pairwise(bounds):
                segment = _ItemSegment(
                    item_idx,
                    start,
                    item[start:end],
                    self._edits[item_idx] // n_segments,
                )
                segments_by_bucket[int(math.log(end - start, SIZE_RATIO))].append(
                    segment
                )
        self._classes = [
            _LengthBucket(segments, recall) for segments in segments_by_bucket.values()
        ]

    def search(self, symbols: np.ndarray) -> list[tuple[int, int]]:
        """Return the index and minimum edit distance of each matched item."""
        # Bigram count filter: an edit breaks at most two bigrams. Windows with fewer indexed bigrams
        # than this bound allows would fail verification, so skip embedding them.
        prefix_sums = np.zeros(len(symbols) + 1, np.int32)
        bigram_hits = self._known_pairs[ngram_hashes(symbols, 2) >> self._shift]
        np.cumsum(np.append(bigram_hits, False)[: len(symbols)], out=prefix_sums[1:])

        candidates = defaultdict(set)
        for bucket in self._classes:
            n_bigrams = bucket.size - 1
            end_sums = np.full(len(symbols), prefix_sums[-1])
            end_sums[: max(0, len(symbols) - n_bigrams)] = prefix_sums[n_bigrams:-1]
            starts = np.flatnonzero(
                end_sums - prefix_sums[:-1] >= n_bigrams - 2 * bucket.edits
            )
            for item_idx, start in bucket.collisions(symbols, starts):
                candidates[item_idx].add(start)

        distances = [
            (i, self._verify(i, symbols, offsets)) for i, offsets in candidates.items()
        ]
        return sorted(
            (i, distance) for i, distance in distances if distance <= self._edits[i]
        )

    def _verify(self, item_idx: int, symbols: np.ndarray, starts: set[int]) -> int:
        """Return the item's minimum edit distance to any substring near the candidate offsets."""
        pattern = self._items[item_idx]
        max_edits = self._edits[item_idx]
        intervals: list[list[int]] = []
        for start in sorted(starts):
            low, high = (
                max(0, start - len(pattern)),
                start + len(pattern) + 2 * max_edits,
            )
            if intervals and low <= intervals[-1][1]:
                intervals[-1][1] = high
            else:
                intervals.append([low, high])
        return min(
            infix_distance(pattern, symbols[low:high].tolist())
            for low, high in intervals
        )


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from the pattern to any substring of the text (Myers, 1999).

    Each column of the DP table is stored as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _random_edited_pair(
    rng: np.random.Generator, size: int, n_edits: int
) -> np.ndarray:
    """Return a random window concatenated with the first ``size`` symbols of an edited copy."""
    original, new_symbols = np.split(
        rng.integers(2**63, size=size + 2 * n_edits), [size + n_edits]
    )
    edited = original.tolist()
    positions = rng.integers(size, size=n_edits)
    edit_types = rng.integers(3, size=n_edits)
    for pos, edit_type, symbol in zip(
        positions.tolist(), edit_types.tolist(), new_symbols.tolist()
    ):
        edited[pos : pos + 1] = ([], [symbol], [symbol, edited[pos]])[edit_type]
    return np.concatenate([original[:size], edited[:size]]).astype(np.uint64)
