"""Churn and downgrade risk models: persistence, user scoring and score explanations."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.domain import MEASURES, TARGETS
from churnlab.models import classifiers
from churnlab.models.classifiers import TreeSettings
from churnlab.models.concurrency import map_concurrently
from churnlab.models.evaluation import FittedModel, fit_boosted_trees
from churnlab.models.features import (
    FeatureEncoder,
    unpivot_measures,
    select_features,
    get_feature_names,
)
from churnlab.models.training_sets import build_training_sets
from churnlab.operators.ordered import RangePartitionedWindow
from churnlab.operators.quantiles import compute_discrete_quantiles
from churnlab.sources.tables import create_local_df
from churnlab.sources.versioned import VersionedFolder

_METADATA_SCHEMA = "features array<string>, max_bins int, max_depth int"


@dataclass(frozen=True)
class Scorer:
    """A boosted-tree model for one target, with the encoder and features used to train it."""

    target: str
    encoder: FeatureEncoder
    features: Sequence[str]
    settings: TreeSettings
    model: Transformer

    def score(self, users: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the positive-class probability to a user table as ``output_col``."""
        vectors = self.encoder.transform(users, self.target)
        if get_feature_names(vectors) != list(self.features):
            vectors = select_features(vectors, self.features)
        scored = classifiers.score(self.model, vectors)
        return scored.select(*users.columns, F.col("score").alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {"features": self.features, **asdict(self.settings)}
        create_local_df(spark, [metadata], _METADATA_SCHEMA).write.parquet(
            f"{path}/description"
        )
        self.encoder.save(spark, f"{path}/encoder")
        classifiers.save(self.model, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str, target: str) -> "Scorer":
        features, *settings = (
            spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/description").first()
        )
        encoder = FeatureEncoder.load(spark, f"{path}/encoder")
        model = classifiers.load(f"{path}/trees")
        return cls(target, encoder, features, TreeSettings(*settings), model)


@dataclass(frozen=True)
class RiskModel:
    """A scorer for each target."""

    scorers: Mapping[str, Scorer]

    @classmethod
    def of(
        cls, encoder: FeatureEncoder, fitted_models: Sequence[FittedModel]
    ) -> "RiskModel":
        """Build from models fitted on this encoder's features, or on a subset of them."""
        scorers = [
            Scorer(
                fitted.data.target,
                encoder,
                fitted.data.features,
                fitted.settings,
                fitted.model,
            )
            for fitted in fitted_models
        ]
        return cls({scorer.target: scorer for scorer in scorers})

    @classmethod
    def fit(cls, users: DataFrame, targets: Sequence[str] = TARGETS) -> "RiskModel":
        """Fit with default hyperparameters on the training split of a user table."""
        encoder, training_sets = build_training_sets(users, targets=targets)
        fitted_models = map_concurrently(
            users.sparkSession,
            lambda data: fit_boosted_trees("default", data, TreeSettings()),
            training_sets,
        )
        return cls.of(encoder, fitted_models)

    def save(self, spark: SparkSession, path: str, **tables: DataFrame) -> None:
        """Save the scoring artifacts and any extra ``tables`` as a new version at ``path``."""
        with VersionedFolder(spark, path).writing() as folder:
            map_concurrently(
                spark,
                lambda name: self.scorers[name].save(spark, f"{folder}/{name}"),
                TARGETS,
            )
            for name, table in tables.items():
                table.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the latest version saved at ``path``."""
        folder = VersionedFolder(spark, path).latest()
        scorers = map_concurrently(
            spark, lambda name: Scorer.load(spark, f"{folder}/{name}", name), TARGETS
        )
        return cls(dict(zip(TARGETS, scorers)))

    def score(self, users: DataFrame) -> DataFrame:
        """Add the probabilities ``churn_score`` and ``downgrade_score`` to a user table."""
        for target, scorer in self.scorers.items():
            users = scorer.score(users, f"{target}_score")
        return users

    def risk_list(self, users: DataFrame) -> DataFrame:
        """Rank non-churned users by descending churn score."""
        scores = self.score(users.filter(F.col("churn") == 0)).select(
            "user_id", "events", *[f"{target}_score" for target in TARGETS]
        )
        return RangePartitionedWindow(
            scores, [], [F.desc("churn_score"), "user_id"]
        ).ranked("risk_rank")


def explain_risk_scores(scorer: Scorer, users: DataFrame) -> DataFrame:
    """Rank the measures by their contribution to each non-churned user's score.

    ``effect`` is the actual score minus the score with that measure alone replaced by its lower
    median over all users (``typical``). The user table is scanned several times.
    """
    medians_df = compute_discrete_quantiles(
        unpivot_measures(users), ["measure"], {"typical": 0.5}
    )
    medians = dict.fromkeys(MEASURES, 0.0) | dict(medians_df.collect())
    variants = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).cast("double").alias("value"),
            F.lit(medians[name]).alias("typical"),
        )
        for name in MEASURES
    ]
    median_overrides = {
        name: F.when(F.col("measure") == name, medians[name]).otherwise(F.col(name))
        for name in MEASURES
    }
    scored = scorer.score(users.filter(F.col("churn") == 0), "own_score")
    counterfactuals = scored.select("*", F.inline(F.array(*variants))).withColumns(
        median_overrides
    )
    effect = F.col("own_score") - F.col("score_if_typical")
    effect_window = Window.partitionBy("user_id").orderBy(effect.desc(), "measure")
    return scorer.score(counterfactuals, "score_if_typical").select(
        *["user_id", "measure", "value", "typical"],
        F.col("own_score").alias("score"),
        "score_if_typical",
        effect.alias("effect"),
        F.row_number().over(effect_window).alias("rank"),
    )
