"""DeLong test for comparing stored models (DeLong, DeLong and Clarke-Pearson, 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.draws import TEST, VALIDATION
from churnlab.models import metrics
from churnlab.operators.joins import Lookup, join_lookup
from churnlab.sources.scratch import materialize

_PAIR = ["run_a", "run_b"]


def compare_roc_auc(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare ROC AUC on shared users for run pairs with the same study, target and holdout stage.

    ``std_error`` is the standard error of the AUC difference. It is null unless each label occurs
    at least twice, and the AUCs are null unless both labels occur. Users with conflicting rows
    are excluded.
    """
    holdout_runs = runs.filter(F.col("stage").isin(VALIDATION, TEST))
    sides = [
        holdout_runs.select("study", "target", "stage", F.col("run_id").alias(s))
        for s in _PAIR
    ]
    # The run registry has one row per model, so this self-join does not grow with the user count.
    comparable_runs = sides[0].join(sides[1], ["study", "target", "stage"])
    pairs = comparable_runs.filter("run_a < run_b").select(*_PAIR)

    is_positive = F.col("label") == 1

    def normalize(placement: Column, in_class: Column) -> Column:
        return F.try_divide(placement, F.count_if(~in_class))

    def variance_term(in_class: Column) -> Column:
        stddev = normalize(
            F.stddev_samp(F.when(in_class, F.col("a") - F.col("b"))), in_class
        )
        return F.try_divide(stddev**2, F.count_if(in_class))

    placements = _compute_placement_values(_join_paired_scores(pairs, scores))
    pair_stats = placements.groupBy(*_PAIR).agg(
        F.count("*").alias("users"),
        F.count_if(is_positive).alias("positives"),
        *[
            normalize(F.avg(F.when(is_positive, F.col(s))), is_positive).alias(
                f"roc_{s}"
            )
            for s in "ab"
        ],
        F.sqrt(variance_term(is_positive) + variance_term(~is_positive)).alias(
            "std_error"
        ),
    )
    return pairs.join(pair_stats, _PAIR, "left").fillna(0, ["users", "positives"])


def _join_paired_scores(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return scores ``a`` and ``b`` per run pair for users with the same label in both runs."""
    valid_scores = metrics.filter_valid_scores(scores, ["run_id", "user_id"])
    run_ids = pairs.select(F.explode(F.array(*_PAIR)).alias("run_id")).distinct()
    deduplicated = materialize(
        join_lookup(valid_scores, run_ids, ["run_id"], "left_semi")
        .groupBy("run_id", "user_id")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
            F.when(F.min("score") == F.max("score"), F.min("score")).alias("score"),
        )
        .dropna()
    )
    scores_a, scores_b = (
        deduplicated.withColumnsRenamed({"run_id": f"run_{side}", "score": side})
        for side in "ab"
    )
    scores_b = join_lookup(
        scores_b, pairs.select("run_b").distinct(), ["run_b"], "left_semi"
    )
    paired_runs = pairs.groupBy("run_a").agg(F.collect_set("run_b").alias("rivals"))
    paired_scores = (
        join_lookup(scores_a, paired_runs, ["run_a"], "inner")
        .withColumn("run_b", F.explode("rivals"))
        .join(scores_b, ["run_b", "user_id", "label"])
    )
    return materialize(paired_scores.select(*_PAIR, "label", "a", "b"))


def _compute_placement_values(paired_scores: DataFrame) -> DataFrame:
    """Replace each score with the number of opposite-class users it is correctly ranked against.

    Ties count as 0.5. Both values stay in the same row, which avoids another join on the user.
    """
    scores = paired_scores.unpivot([*_PAIR, "label"], ["a", "b"], "side", "score")
    curves = Lookup(
        metrics.exact_curve(scores, [*_PAIR, "side"]).select(
            *[*_PAIR, "side", "score"],
            (F.col("pos") + F.col("neg")).alias("count"),
            (F.col("neg_total") - F.col("neg_so_far") + F.col("neg") / 2).alias(
                "negatives_below"
            ),
            (F.col("pos_so_far") - F.col("pos") / 2).alias("positives_above"),
        )
    )
    placement = F.when(F.col("label") == 1, F.col("negatives_below")).otherwise(
        F.col("positives_above")
    )
    result = paired_scores.withColumn("origin", F.spark_partition_id())
    for side in "ab":
        curve = curves.table.filter(F.col("side") == side).withColumnRenamed(
            "score", side
        )
        result = (
            curves.narrowed(curve)
            .join_counted(result, [*_PAIR, side], F.col("origin"))
            .withColumn(side, placement)
            .select(*result.columns)
        )
    return result.drop("origin")
