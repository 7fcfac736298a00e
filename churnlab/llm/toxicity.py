"""Score toxicity with a weighted lexicon that can be extended and refitted on labelled data."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.batches import make_elementwise_udf, slice_batches, encode_utf8
from churnlab.llm.hashing import shingle_set
from churnlab.llm.lexicon import TermMatcher, normalize_words, normalize_term
from churnlab.llm.spans import expand_struct_once, let
from churnlab.llm.tables import bounded_sample, clean_labels
from churnlab.sources.scratch import stored

# Common English insults, and harsh words that also have benign uses.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dumbass*",
        "idiot*",
        "imbecile*",
        "loser*",
    ),
    *(
        "moron*",
        "scum",
        "scumbag*",
        "drop dead",
        "fuck you",
        "go to hell",
        "kill yourself",
    ),
)
HARSH_WORDS = (
    *(
        "clown",
        "disgusting",
        "dumb",
        "filthy",
        "garbage",
        "jerk",
        "pathetic",
        "stupid",
        "trash",
    ),
    *("ugly", "worthless", "hate you", "shut up"),
)
SEED_WEIGHTS = dict.fromkeys(INSULTS, 4.0) | dict.fromkeys(HARSH_WORDS, 2.0)

# Allowlist of phrases in which a lexicon term is benign.
EXCEPTIONS = (
    *("bastard file", "circus clown", "clown fish", "dumb terminal", "dumb waiter"),
    *(
        "garbage can",
        "garbage collect*",
        "garbage truck",
        "idiot proof",
        "jerk chicken",
    ),
    *(
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "out the trash",
        "trash bag*",
    ),
    *("trash bin*", "trash can", "trash cans", "ugly duckling"),
)

# Length normalization scales hits by 1 at zero words and by ``2 ** -length_power`` at this length.
UNIT_WORDS = 200
LENGTH_POWERS = (0.125, 0.25, 0.5, 1.0)

# Prefix lengths of candidate stems.
STEM_LENGTHS = range(3, 11)

# Term selection thresholds: the minimum fraction of a term's documents that are toxic, and the
# maximum number of terms expected to reach such counts by chance.
MIN_PRECISION = 0.8
MAX_FALSE_DISCOVERIES = 0.3

# L2 regularization strength towards the initial weights, and the number of gradient descent steps.
PRIOR_STRENGTH = 0.01
FIT_STEPS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier.

    ``score = logistic(bias + sum of hit weights / (1 + words / 200) ** length_power)``

    A term is a word or phrase, or a stem if it ends in ``*``. Terms are matched after normalizing
    case, homoglyphs and digit substitutions. Matches inside an exception phrase are ignored.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.0
    length_power: float = 0.25

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and ``n_hits``.

        Scores depend only on the text. Null or empty text scores the same as text with no hits.
        """
        score = self._score(F.col("weight"), F.col("words"))
        return docs.select("doc_id", expand_struct_once(self._found())).select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "n_hits",
        )

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows with a :meth:`score` below ``threshold``, keeping all columns."""
        score = let(self._found(), lambda stats: self._score(stats.weight, stats.words))
        return docs.filter(score < threshold)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 30_000,
        max_new_terms: int = 5_000,
    ) -> "ToxicityModel":
        """Return a model extended and refitted on ``labels`` (``doc_id``, ``toxic``: 0 or 1).

        Uses at most ``max_training_rows`` labelled documents. Their words and stems are counted in
        Spark, and up to ``max_new_terms`` that predict toxicity are added to the lexicon. All
        weights are then fitted jointly by non-negative logistic regression. The model is returned
        unchanged unless both classes are present.
        """
        examples = _sample_training_examples(docs, labels, max_training_rows)
        toxic_rate = examples.agg(F.avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return self
        existing_terms = set(map(normalize_term, self.weights))
        new_terms = _select_toxic_terms(examples, toxic_rate, max_new_terms)
        new_weights = {
            term: 0.0
            for term in new_terms
            if normalize_term(term) not in existing_terms
        }
        return replace(self, weights={**self.weights, **new_weights})._reweighed(
            examples
        )

    def _reweighed(self, examples: DataFrame) -> "ToxicityModel":
        match_udf = make_elementwise_udf(
            partial(_match_terms, matcher=self._matcher()),
            "words long, terms array<int>, counts array<int>",
        )
        table = examples.select(
            "doc_id", "label", expand_struct_once(match_udf("text"))
        ).toArrow()
        table = table.sort_by("doc_id").combine_chunks()
        terms = table["terms"].chunk(0)
        counts = table["counts"].chunk(0).flatten().to_numpy()
        rows = terms.value_parent_indices().to_numpy()
        prior = np.array([*self.weights.values(), self.bias])

        fits = []
        for power in LENGTH_POWERS:
            values = (
                counts / (1 + table["words"].to_numpy()[rows] / UNIT_WORDS) ** power
            )
            coo_entries = rows, terms.flatten().to_numpy(), values
            fits.append(
                (
                    *_fit_logistic_regression(
                        coo_entries, table["label"].to_numpy(), prior
                    ),
                    power,
                )
            )
        _, (*weights, bias), power = min(fits)
        fitted_weights = dict(zip(self.weights, weights))
        return replace(self, weights=fitted_weights, bias=bias, length_power=power)

    def _found(self) -> Column:
        weights = np.array(list(self.weights.values()))
        score_text = partial(_score_text, matcher=self._matcher(), weights=weights)
        return make_elementwise_udf(
            score_text, "words long, n_hits long, weight double"
        )(encode_utf8())

    def _score(self, weight: Column, words: Column) -> Column:
        normalized_weight = weight / F.pow(1 + words / UNIT_WORDS, self.length_power)
        return 1 / (1 + F.exp(-self.bias - normalized_weight))

    def _matcher(self) -> TermMatcher:
        return TermMatcher(list(self.weights), self.exceptions)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document belongs to the 20% held-out test split."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by minimum shingle hash and label.

    Near-duplicates of one toxic document would otherwise make all of its rare words look toxic.
    """
    sampled_labels = bounded_sample(clean_labels(labels, "toxic"), max_rows, "doc_id")
    texts = docs.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    min_hash = make_elementwise_udf(
        lambda text: shingle_set(text, 5)[:1], "array<long>"
    )("text")
    first_example = F.min(F.struct("doc_id", "label", "text")).alias("example")
    return stored(
        texts.groupBy(min_hash, "label").agg(first_example).select("example.*"),
        "toxic-examples",
    )


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Select words and stems that are significantly overrepresented in toxic documents."""
    term_counts = stored(
        examples.select("label", "text")
        .mapInArrow(_count_terms, "term string, documents long, toxic long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        .filter(F.col("documents") > 1),
        "term-counts",
    )
    n_terms_by_freq = dict(term_counts.groupBy("documents").count().collect())
    candidates = term_counts.filter(
        F.col("toxic") >= MIN_PRECISION * F.col("documents")
    )
    significant_terms = {
        term: doc_freq
        for term, doc_freq, n_toxic in candidates.orderBy(F.desc("toxic"), "term").take(
            max_terms
        )
        if n_terms_by_freq[doc_freq] * _chernoff_bound(n_toxic, doc_freq, toxic_rate)
        <= MAX_FALSE_DISCOVERIES
    }
    return _drop_redundant_stems(significant_terms)


def _drop_redundant_stems(doc_freqs: Mapping[str, int]) -> list[str]:
    """Return the terms, dropping stems that occur in exactly the same documents as a longer term.

    For example, "pathetic" predicting toxicity is not evidence that "path" does.
    """
    redundant_stems = {
        stem
        for term, doc_freq in doc_freqs.items()
        for stem in _stems({term.rstrip("*")}) - {term}
        if doc_freqs.get(stem) == doc_freq
    }
    return [term for term in doc_freqs if term not in redundant_stems]


def _stems(words: set[str]) -> set[str]:
    return {f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) >= n}


def _chernoff_bound(successes: int, trials: int, base_rate: float) -> float:
    """Return the Chernoff bound on the probability of at least ``successes`` in ``trials``."""
    observed_rate = successes / trials
    if observed_rate <= base_rate:
        return 1.0
    failure_term = (
        (trials - successes) * math.log((1 - base_rate) / (1 - observed_rate))
        if observed_rate < 1
        else 0
    )
    return math.exp(successes * math.log(base_rate / observed_rate) + failure_term)


def _fit_logistic_regression(
    coo_entries: tuple[np.ndarray, ...], labels: np.ndarray, prior: np.ndarray
) -> tuple[float, list[float]]:
    """Fit logistic regression on a sparse COO matrix and return the loss and coefficients.

    The last coefficient is the bias; all others are constrained to be non-negative.
    """
    all_rows = np.arange(len(labels))
    bias_entries = all_rows, np.full(len(labels), len(prior) - 1), np.ones(len(labels))
    rows, columns, values = map(np.concatenate, zip(coo_entries, bias_entries))
    lower_bounds = np.append(np.zeros(len(prior) - 1), -np.inf)
    coefficients = prior.copy()
    mean_sq_grad = np.full(len(prior), 1e-12)
    for step in range(FIT_STEPS):
        logits = np.bincount(rows, values * coefficients[columns])
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        penalty_grad = PRIOR_STRENGTH * (coefficients - prior)
        grad = np.bincount(columns, values * errors[rows]) + penalty_grad
        # RMSProp: dividing by recent gradient magnitude updates rare terms as fast as common ones.
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * grad**2
        learning_rate = 0.1 * (1 - step / FIT_STEPS)
        coefficients = np.maximum(
            lower_bounds,
            coefficients - learning_rate * grad / np.sqrt(mean_sq_grad + 1e-12),
        )
    loss = np.logaddexp(0, (1 - 2 * labels) * logits).sum()
    return (
        loss + PRIOR_STRENGTH / 2 * ((coefficients - prior) ** 2).sum(),
        coefficients.tolist(),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_freqs, toxic_doc_freqs = Counter(), Counter()
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            words = set(normalize_words(text.decode(errors="replace")))
            terms = words | _stems(words)
            doc_freqs.update(terms)
            toxic_doc_freqs.update(terms if label else ())
        yield pa.record_batch(
            {
                "term": pa.array(doc_freqs, pa.string()),
                "documents": pa.array(doc_freqs.values(), pa.int64()),
                "toxic": pa.array(
                    [toxic_doc_freqs.get(term, 0) for term in doc_freqs], pa.int64()
                ),
            }
        )


def _match_terms(text: bytes, matcher: TermMatcher) -> tuple[int, list[int], list[int]]:
    n_words, counts = matcher.count(text)
    return n_words, list(counts), list(counts.values())


def _score_text(
    text: bytes, matcher: TermMatcher, weights: np.ndarray
) -> tuple[int, int, float]:
    n_words, counts = matcher.count(text)
    return (
        n_words,
        counts.total(),
        float(sum(weights[term] * n for term, n in counts.items())),
    )
