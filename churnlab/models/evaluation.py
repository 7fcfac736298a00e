"""Model fitting and holdout evaluation."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.models import classifiers, metrics
from churnlab.models.classifiers import TreeSettings
from churnlab.models.concurrency import map_concurrently
from churnlab.models.training_sets import TrainingSet
from churnlab.operators.joins import union_all
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import create_local_df

_MODEL_METADATA_SCHEMA = (
    "target string, model string, split string, all_users bigint, all_positives bigint, "
    "features array<string>, n_features int, max_depth int, max_bins int, cv_area_pr double"
)


@dataclass(frozen=True)
class FittedModel:
    """A model fitted on the training split of ``data``. Its ``name`` is unique per target."""

    name: str
    data: TrainingSet
    model: Transformer
    settings: TreeSettings | None = None
    cv_area_pr: float | None = None

    def scores(self, df: DataFrame) -> DataFrame:
        """Score rows of the training set, adding ``target`` and ``model`` columns."""
        return classifiers.score(self.model, df).select(
            F.lit(self.data.target).alias("target"),
            F.lit(self.name).alias("model"),
            *["user_id", "label", "split", "score", "prediction"],
        )

    def describe(self) -> dict:
        """Return the model metadata included in reports."""
        features = self.data.features
        return {
            **self.data.describe(),
            **(asdict(self.settings) if self.settings else {}),
            "model": self.name,
            "features": features,
            "n_features": len(features),
            "cv_area_pr": self.cv_area_pr,
        }


def fit_models(
    training_sets: Sequence[TrainingSet], algorithm: str
) -> list[FittedModel]:
    """Fit one of ``classifiers.ALGORITHMS`` on the training split of each dataset."""

    def fit(data: TrainingSet) -> FittedModel:
        return FittedModel(
            algorithm, data, data.fit(classifiers.ALGORITHMS[algorithm]())
        )

    return map_concurrently(training_sets[0].spark, fit, training_sets)


def fit_boosted_trees(
    name: str,
    data: TrainingSet,
    settings: TreeSettings,
    cv_area_pr: float | None = None,
) -> FittedModel:
    """Fit gradient-boosted trees with the given settings on the training split."""
    return FittedModel(
        name, data, data.fit(classifiers.boosted_trees(settings)), settings, cv_area_pr
    )


def holdout_report(models: Sequence[FittedModel], splits: Sequence[str]) -> DataFrame:
    """Return one row per model and split with metadata, confusion counts, metrics and ROC/PR AUC.

    An empty split still gets a row, filled with zeros.
    """
    join_keys = ["target", "model", "split"]
    scores = materialize(
        union_all([fitted.scores(fitted.data.part(*splits)) for fitted in models])
    )
    metadata_rows = [
        fitted.describe() | {"split": split} for fitted in models for split in splits
    ]
    report = (
        create_local_df(scores.sparkSession, metadata_rows, _MODEL_METADATA_SCHEMA)
        .join(metrics.confusion_counts(scores, join_keys), join_keys, "left")
        .join(
            metrics.ranking_areas(scores, join_keys).drop("n", "positives"),
            join_keys,
            "left",
        )
        .fillna(0, [*metrics.CONFUSION_CELLS, "score_roc", "score_pr"])
    )
    return metrics.with_prediction_metrics(report)
