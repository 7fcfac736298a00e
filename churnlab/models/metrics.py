"""Binary classification metrics, computed for any number of models in one pass.

Inputs have a 0/1 ``label``, a ``score`` or a 0/1 ``prediction``, and ``keys`` that identify the
model. Rows with non-binary labels, non-binary predictions or a missing score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.values import flag, is_number, double_array, ratio_or_zero
from churnlab.operators.joins import join_lookup
from churnlab.operators.ordered import RangePartitionedWindow, running_sums
from churnlab.operators.quantiles import SKETCH_ACCURACY

# Cell of the confusion matrix -> (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

PREDICTION_METRICS = (
    "area_roc",
    "area_pr",
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
)

# Approximate curves are evaluated at 2**11 - 1 quantiles of the positive-class scores.
CURVE_BITS = 11


def confusion_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per model."""
    label = F.col("label")
    prediction = F.col("prediction")
    cells = [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        predictions.filter(label.isin(0, 1) & prediction.isin(0, 1))
        .groupBy(*keys)
        .agg(*cells)
    )


def with_prediction_metrics(counts: DataFrame) -> DataFrame:
    """Add the six ``PREDICTION_METRICS`` to confusion counts, as MLlib's evaluators define them."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    positives, negatives = tp + fn, fp + tn
    total = positives + negatives
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, positives)
    prevalence = ratio_or_zero(positives, total)

    def weighted_average(pos_metric: Column, neg_metric: Column) -> Column:
        return ratio_or_zero(pos_metric * positives + neg_metric * negatives, total)

    area_roc = (
        F.when(positives == 0, 0.0)
        .when(negatives == 0, 1.0)
        .otherwise((1 + recall - ratio_or_zero(fp, negatives)) / 2)
    )
    area_pr = F.when(tp + fp == 0, prevalence).otherwise(
        recall * precision + (1 - recall) * (precision + prevalence) / 2
    )
    accuracy = ratio_or_zero(tp + tn, total)
    return counts.withColumns(
        {
            "area_roc": area_roc,
            "area_pr": area_pr,
            "accuracy": accuracy,
            "weighted_f1": weighted_average(_f1(tp, fp + fn), _f1(tn, fp + fn)),
            "weighted_precision": weighted_average(
                precision, ratio_or_zero(tn, tn + fn)
            ),
            "weighted_recall": accuracy,
        }
    )


def prediction_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and ``PREDICTION_METRICS`` from each model's 0/1 predictions."""
    return with_prediction_metrics(confusion_counts(predictions, keys))


def ranking_areas(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of each model's scores."""
    return _compute_auc(exact_curve(scores, keys), keys)


def approx_ranking_areas(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate :func:`ranking_areas` within 0.01, shuffling a few thousand rows per model and task.

    Bin edges are quantiles of the positive-class scores, so the recall between edges stays small
    regardless of the score distribution. Each edge value gets a bin of its own, which keeps ties
    exact.
    """
    num_quantiles = 2**CURVE_BITS - 1
    valid_scores = filter_valid_scores(scores, keys)
    probabilities = double_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    )
    quantiles = (
        valid_scores.filter(F.col("label") == 1)
        .groupBy(*keys)
        .agg(
            F.percentile_approx("score", probabilities, 2 * SKETCH_ACCURACY).alias(
                "cuts"
            )
        )
    )

    # Binary search for the number of quantiles below each score.
    score, num_below = F.col("score"), F.col("below")
    indexed = join_lookup(valid_scores, quantiles, keys, "left").withColumn(
        "below", F.lit(0)
    )
    for bit in reversed(range(CURVE_BITS)):
        candidate = num_below + 2**bit
        indexed = indexed.withColumn(
            "below",
            F.when(F.get("cuts", candidate - 1) < score, candidate).otherwise(
                num_below
            ),
        )
    binned = indexed.withColumn(
        "score", 2 * num_below + flag(F.get("cuts", num_below) == score)
    )
    score_window = Window.partitionBy(*keys).orderBy(F.desc("score"))
    return _compute_auc(
        running_sums(_count_by_score(binned, keys), score_window, ["pos", "neg"]), keys
    )


def best_f1_threshold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's highest threshold maximizing positive-class F1, with confusion counts."""
    tp, fp = F.col("pos_so_far"), F.col("neg_so_far")
    fn = F.col("pos_total") - tp
    tn = F.col("neg_total") - fp
    candidate = F.struct(
        _f1(tp, fp + fn).alias("f1"),
        F.col("score").alias("threshold"),
        *[count.alias(cell) for cell, count in zip(CONFUSION_CELLS, (tp, fp, fn, tn))],
    )
    best = exact_curve(scores, keys).groupBy(*keys).agg(F.max(candidate).alias("best"))
    return best.select(
        *keys, *[f"best.{name}" for name in ("threshold", *CONFUSION_CELLS, "f1")]
    )


def cumulative_gains(
    scores: DataFrame, keys: Sequence[str], steps: int = 10
) -> DataFrame:
    """Compute each model's cumulative gains and lift by descending score, in deciles by default.

    ``recall`` is the fraction of positives captured, and ``lift`` its ratio to random selection;
    both are null without positives. Tied scores that span a cutoff are counted proportionally.
    """
    pos = F.col("pos")
    tie_count = F.col("pos") + F.col("neg")
    cumulative_count = F.col("pos_so_far") + F.col("neg_so_far")
    total = F.col("pos_total") + F.col("neg_total")
    # Each step's cutoff falls within exactly one curve point; keep only those points.
    first_step = (
        F.call_function("div", (cumulative_count - tie_count) * steps, total) + 1
    )
    last_step = F.call_function("div", cumulative_count * steps, total)
    cutoffs = exact_curve(scores, keys).withColumn(
        "step",
        F.explode(F.when(first_step <= last_step, F.sequence(first_step, last_step))),
    )
    fraction = F.col("step") / steps
    tp = F.col("pos_so_far") - pos * (cumulative_count - fraction * total) / tie_count
    recall = F.try_divide(tp, "pos_total")
    return cutoffs.select(
        *keys,
        F.col("step").cast("int"),
        fraction.alias("share"),
        F.col("score").alias("threshold"),
        recall.alias("recall"),
        (recall / fraction).alias("lift"),
    )


def calibration(scores: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the mean score and observed positive rate per model and equal-width ``bin``.

    Models with any score outside [0, 1] output margins rather than probabilities and are excluded.
    """
    score = F.col("score")
    bin_index = F.when(
        score.between(0, 1), F.least(F.floor(score * bins), F.lit(bins - 1))
    )
    binned = (
        filter_valid_scores(scores, keys)
        .groupBy(*keys, bin_index.cast("int").alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg("label").alias("positive_share"),
        )
    )
    # Window partitions are small: one row per bin, plus one for out-of-range scores.
    has_margins = F.bool_or(F.col("bin").isNull()).over(Window.partitionBy(*keys))
    return (
        binned.withColumn("margins", has_margins)
        .filter(~F.col("margins"))
        .drop("margins")
    )


def _f1(tp: Column, errors: Column) -> Column:
    return ratio_or_zero(2 * tp, 2 * tp + errors)


def filter_valid_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys``, ``label`` and ``score`` from rows with a binary label and a valid score."""
    is_valid = F.col("label").isin(0, 1) & is_number(F.col("score"))
    return scores.filter(is_valid).select(*keys, "label", "score")


def _count_by_score(valid_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positive and negative rows per model and distinct score."""
    return valid_scores.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def exact_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one point per distinct score, with cumulative class counts at or above that score."""
    counts = _count_by_score(filter_valid_scores(scores, keys), keys)
    return RangePartitionedWindow(counts, keys, [F.desc("score")]).running_sums(
        ["pos", "neg"]
    )


def _compute_auc(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute trapezoidal ROC and PR AUC, deriving the previous point from each row's counts."""
    pos, neg = F.col("pos"), F.col("neg")
    tp, fp = F.col("pos_so_far"), F.col("neg_so_far")
    precision = tp / (tp + fp)
    prev_precision = F.coalesce(F.try_divide(tp - pos, tp + fp - pos - neg), precision)
    positives, negatives = F.sum(pos), F.sum(neg)
    roc_auc = ratio_or_zero(
        F.sum(neg * (tp - pos / 2)), positives.cast("double") * negatives
    )
    return curve.groupBy(*keys).agg(
        (positives + negatives).alias("n"),
        positives.alias("positives"),
        F.when(negatives == 0, 1.0).otherwise(roc_auc).alias("score_roc"),
        ratio_or_zero(F.sum(pos * (precision + prev_precision) / 2), positives).alias(
            "score_pr"
        ),
    )
