"""Reports on previous studies, built from their run registry, scores and feature importances.

The registry has one row per fitted model, so windows over it do not grow with users or events.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import TARGETS
from churnlab.functions.draws import TEST, VALIDATION
from churnlab.functions.values import string_array
from churnlab.models import metrics
from churnlab.models.features import FeatureEncoder, select_features
from churnlab.models.selection import get_selected_features
from churnlab.operators.joins import join_lookup, union_all
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import create_local_df

# Round AUCs to this many decimals so floating-point summation order does not break ties.
TIE_DECIMALS = 9

_REDUCED_SCHEMA = (
    "target string, user_id string, feature string, slot int, value double, label int"
)


def select_best_params(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Average PR AUC across folds per parameter combination, flagging the ``best`` per search."""
    search_keys = ["study", "target", "algorithm"]
    param_cols = ["max_bins", "max_depth"]
    folds = runs.filter(F.col("stage") == "fold")
    fold_scores = join_lookup(scores, folds.select("run_id"), ["run_id"], "left_semi")
    cv_results = (
        folds.join(metrics.ranking_areas(fold_scores, ["run_id"]), "run_id")
        .groupBy(*search_keys, *param_cols)
        .agg(F.count("*").alias("runs"), F.avg("score_pr").alias("mean_area_pr"))
    )
    auc_desc = F.round("mean_area_pr", TIE_DECIMALS).desc()
    rank = F.row_number().over(
        Window.partitionBy(*search_keys).orderBy(auc_desc, *param_cols)
    )
    return cv_results.withColumn("best", rank == 1)


def build_leaderboard(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank the validation runs of each study and target by their predictions' ``area_pr``."""
    run_metrics = metrics.prediction_metrics(scores, ["run_id"])
    num_scored = sum(map(F.col, metrics.CONFUSION_CELLS))
    auc_desc = F.round("area_pr", TIE_DECIMALS).desc_nulls_last()
    rank = F.row_number().over(
        Window.partitionBy("study", "target").orderBy(auc_desc, "run_id")
    )
    return (
        runs.filter(F.col("stage") == VALIDATION)
        .join(run_metrics, "run_id", "left")
        .select(
            *["run_id", "study", "target", "algorithm"],
            F.coalesce(num_scored, F.lit(0)).alias("n"),
            ((F.col("tp") + F.col("fn")) / num_scored).alias("prevalence"),
            "area_pr",
            "weighted_f1",
            rank.alias("rank"),
        )
    )


def get_latest_selected_features(
    runs: DataFrame, importances: DataFrame
) -> dict[str, list[str]]:
    """Return the selected features of each target's most recently finished test run."""
    is_finished_test = (F.col("stage") == TEST) & F.col("finished_at").isNotNull()
    latest_runs = (
        runs.filter(is_finished_test & F.col("target").isin(*TARGETS))
        .groupBy("target")
        .agg(F.max(F.struct("finished_at", "run_id"))["run_id"].alias("run_id"))
    )
    return get_selected_features(importances.join(latest_runs, "run_id"))


def build_reduced_training_rows(
    users: DataFrame, features_by_target: dict[str, list[str]]
) -> DataFrame:
    """Return each target's selected feature values in long format, one row per user and feature."""
    users = materialize(users)
    encoder = FeatureEncoder.fit(users)
    target_dfs = [create_local_df(users.sparkSession, [], _REDUCED_SCHEMA)]
    for target, features in features_by_target.items():
        exploded = select_features(encoder.transform(users, target), features).select(
            F.lit(target).alias("target"),
            "user_id",
            F.col(target).alias("label"),
            F.posexplode(vector_to_array("features")).alias("slot", "value"),
        )
        target_dfs.append(
            exploded.withColumn("feature", F.get(string_array(features), "slot"))
        )
    return union_all(target_dfs)
