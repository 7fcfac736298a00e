"""Document quality filtering with rule-based statistics and isolation forest outlier detection."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.batches import make_elementwise_udf, slice_batches, encode_utf8
from churnlab.llm.hashing import ngram_hashes, word_hashes
from churnlab.llm.isolation_forest import IsolationForest
from churnlab.llm.spans import expand_struct_once
from churnlab.llm.tables import bounded_sample, clean_labels
from churnlab.sources.scratch import stored

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Decimal places for anomaly scores. Rounding limits the number of candidate thresholds.
SCORE_DIGITS = 3

# Bad documents resemble each other, and dense clusters are hard to isolate. Downsample them to at
# most one per this many good documents in the training set.
GOOD_PER_BAD = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_open_lines",
    "n_capitals",
    "n_letterless_words",
    "n_marked_words",
)

# Lets the same rules operate on both Spark columns and NumPy arrays.
Values = TypeVar("Values", Column, np.ndarray)

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"')…”»。！？")

# Deleting these bytes leaves only the words that contain a letter (including any non-ASCII
# character) or a symbol, respectively.
_NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b not in _SPACES)
_NON_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS + _SPACES)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and text statistics per document. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.

    - ``n_words``: word count. ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of ``#*$%&|<>``. ``n_marked_words``: words containing any of them.
    - ``n_lines``: line count. ``n_dup_lines``: duplicates of an earlier line.
    - ``n_open_lines``: lines without terminal punctuation.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    - ``n_capitals``: letters A-Z. ``n_letterless_words``: words of only ASCII digits and symbols.
    """
    return docs.select("doc_id", _text_stats_column())


@dataclass(frozen=True)
class QualityModel:
    """Rejects documents that fail a base rule, or whose anomaly score exceeds ``threshold``.

    The base rules require at least 20 words, of which at most 30% are repeated. Without a forest,
    only the base rules apply.
    """

    forest: IsolationForest | None = None
    threshold: float = 1.0

    @classmethod
    def fit(
        cls, statistics: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
    ) -> "QualityModel":
        """Fit to :func:`rule_statistics` and ``labels`` (``doc_id``, ``quality``: 1 is good).

        Only labelled documents that pass the base rules are used. The forest is fitted on at most
        ``max_training_rows`` of them, and the threshold minimizes classification errors over all
        of them. No forest is fitted unless the sample contains both classes.
        """
        labelled = stored(
            statistics.filter(~_fails_base_rules(F.col))
            .join(clean_labels(labels, "quality"), "doc_id")
            .select(
                "doc_id", "label", F.array(*_compute_features(F.col)).alias("features")
            ),
            "labelled-statistics",
        )
        sample = sorted(bounded_sample(labelled, max_training_rows, "doc_id").collect())
        good_features, bad_features = (
            [row.features for row in sample if row.label == label] for label in (1, 0)
        )
        if not good_features or not bad_features:
            return cls()
        stride = math.ceil(GOOD_PER_BAD * len(bad_features) / len(good_features))
        forest = IsolationForest.fit(np.array(good_features + bad_features[::stride]))
        histogram = labelled.groupBy(_anomaly_score(forest, F.col("features"))).agg(
            F.sum(1 - 2 * F.col("label"))
        )
        _, threshold = _find_best_threshold(*map(np.array, zip(*histogram.collect())))
        return cls(forest, threshold)

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, the ``anomaly`` score (0 without a forest) and ``kept``."""
        features = F.array(*_compute_features(F.col))
        anomaly = _anomaly_score(self.forest, features) if self.forest else F.lit(0.0)
        base_failed = _fails_base_rules(F.col)
        is_accepted = ~base_failed & (anomaly <= self.threshold)
        return statistics.withColumns(
            {"base_failed": base_failed, "anomaly": anomaly, "kept": is_accepted}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows :meth:`judge` accepts, computing statistics and scores in one pass."""
        forest, threshold = self.forest, self.threshold

        def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches):
                counts = pa.array(
                    [_compute_text_stats(text) for text in texts.to_pylist()]
                )
                get_count = {
                    name: counts.field(name).to_numpy() for name in COUNT_COLUMNS
                }.get
                is_accepted = ~_fails_base_rules(get_count)
                if forest:
                    scores = forest.scores(
                        np.column_stack(_compute_features(get_count))
                    )
                    is_accepted &= scores.round(SCORE_DIGITS) <= threshold
                yield pa.array(is_accepted)

        return docs.filter(F.arrow_udf(classify_batches, "boolean")(encode_utf8()))


def _fails_base_rules(get_count: Callable[[str], Values]) -> Values:
    n_words = get_count("n_words")
    return (n_words < MIN_WORDS) | (
        100 * get_count("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_features(get_count: Callable[[str], Values]) -> list[Values]:
    """Convert counts to smoothed rates. Length is excluded: long documents are rare, not bad."""

    def rate(numerator: str, denominator: str, smoothing: int) -> Values:
        return get_count(numerator) / (get_count(denominator) + smoothing)

    return [
        rate("word_chars", "n_words", 1),
        rate("n_symbols", "n_words", 1),
        rate("n_marked_words", "n_words", 1),
        rate("n_letterless_words", "n_words", MIN_WORDS),
        rate("n_repeat_words", "n_words", MIN_WORDS),
        rate("n_capitals", "word_chars", 5 * MIN_WORDS),
        rate("n_dup_lines", "n_lines", 5),
        rate("n_open_lines", "n_lines", 5),
    ]


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score(vectors: pa.Array) -> pa.Array:
        batches = [
            batch.flatten().to_numpy().reshape(len(batch), -1)
            for batch in slice_batches([vectors])
        ]
        return pa.array(
            np.concatenate([forest.scores(batch) for batch in batches]).round(
                SCORE_DIGITS
            )
        )

    return F.arrow_udf(score, "double")(features)


def _find_best_threshold(
    scores: np.ndarray, bad_minus_good: np.ndarray
) -> tuple[float, float]:
    """Return the maximum error reduction from rejecting high scores, and its threshold.

    The threshold is the midpoint between two adjacent scores. Ties go to the highest threshold,
    and it defaults to 1 if no threshold reduces errors.
    """
    negated_scores, inverse_indices = np.unique(-scores, return_inverse=True)
    gains = np.cumsum(np.bincount(inverse_indices, bad_minus_good))
    best_index = np.argmax(gains)
    if gains[best_index] <= 0:
        return 0.0, 1.0
    scores_desc = np.append(-negated_scores, -negated_scores[-1] - 10**-SCORE_DIGITS)
    return float(gains[best_index]), float(
        scores_desc[best_index : best_index + 2].mean()
    )


def _text_stats_column() -> Column:
    return expand_struct_once(
        make_elementwise_udf(
            _compute_text_stats, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        )(encode_utf8())
    )


def _compute_text_stats(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    remove_bytes = partial(text.translate, None)
    return {
        "n_words": len(words),
        "word_chars": len(remove_bytes(_SPACES + _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(remove_bytes(_SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_open_lines": sum(
            not line.rstrip().endswith(_SENTENCE_ENDS) for line in lines
        ),
        "n_capitals": len(text) - len(remove_bytes(_CAPITALS)),
        "n_letterless_words": len(words) - len(remove_bytes(_NON_LETTERS).split()),
        "n_marked_words": len(remove_bytes(_NON_SYMBOLS).split()),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = ngram_hashes(word_hashes(words), REPEAT_WINDOW_WORDS)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
