"""Feature selection based on tree model feature importances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.values import is_number
from churnlab.models.evaluation import FittedModel
from churnlab.models.training_sets import TrainingSet
from churnlab.sources.tables import create_local_df

# Minimum importance (inclusive) for a feature to be eligible for selection.
MIN_IMPORTANCE = 0.01

# Top-ranked features are selected while their cumulative importance does not exceed this.
MAX_CUMULATIVE_IMPORTANCE = 0.75


def build_importance_table(fitted_models: Sequence[FittedModel]) -> DataFrame:
    """Return impurity-based feature importances, ranked per target."""
    rows = []
    for fitted in fitted_models:
        features = fitted.data.features
        importances = getattr(fitted.model, "featureImportances", [0.0] * len(features))
        rows += [
            {
                "target": fitted.data.target,
                "feature": name,
                "idx": idx,
                "score": importances[idx],
            }
            for idx, name in enumerate(features)
        ]
    importances_df = create_local_df(
        fitted_models[0].data.spark,
        rows,
        "target string, feature string, idx int, score double",
    )
    importance_window = Window.partitionBy("target").orderBy(F.desc("score"), "feature")
    return importances_df.withColumn("rank", F.row_number().over(importance_window))


def important_features(importances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank features that meet ``MIN_IMPORTANCE``, adding cumulative importance and ``selected``.

    Each model's top-ranked one is always selected. Window size is bounded by its feature count.
    """
    score = F.col("score")
    importance_window = Window.partitionBy(*keys).orderBy(score.desc(), "feature")
    ranked = importances.filter(is_number(score) & (score >= MIN_IMPORTANCE)).select(
        *keys,
        "feature",
        score,
        F.row_number().over(importance_window).alias("rank"),
        F.sum(score).over(importance_window).alias("cumulative"),
    )
    within_limit = F.col("cumulative") <= MAX_CUMULATIVE_IMPORTANCE
    return ranked.withColumn("selected", within_limit | (F.col("rank") == 1))


def get_selected_features(importances: DataFrame) -> dict[str, list[str]]:
    """Collect each ``target``'s selected features by rank; the two thresholds cap them at 75."""
    features_by_target: dict[str, list[str]] = {}
    selected = important_features(importances, ["target"]).filter("selected")
    for target, _, feature in sorted(
        selected.select("target", "rank", "feature").collect()
    ):
        features_by_target.setdefault(target, []).append(feature)
    return features_by_target


def reduce_training_sets(fitted_models: Sequence[FittedModel]) -> list[TrainingSet]:
    """Restrict each model's training set to its selected features.

    If none meets ``MIN_IMPORTANCE``, fall back to the top feature so a model can still be fitted.
    """
    importances = build_importance_table(fitted_models)
    top_features = importances.filter(F.col("rank") == 1).collect()
    features_by_target = {
        row.target: [row.feature] for row in top_features
    } | get_selected_features(importances)
    return [
        fitted.data.reduced_to(features_by_target[fitted.data.target])
        for fitted in fitted_models
    ]
