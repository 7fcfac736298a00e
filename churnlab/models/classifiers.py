"""The five supported classifiers and a common interface for fitting and scoring them."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import SEED
from churnlab.functions.values import flag
from churnlab.models.features import (
    get_numeric_feature_names,
    get_feature_names,
    with_feature_values,
)

TREES = 20
STEP_SIZE = 0.1


@dataclass(frozen=True, order=True)
class TreeSettings:
    """Tunable hyperparameters of a tree model. Simpler settings sort first."""

    max_bins: int = 32
    max_depth: int = 5


def boosted_trees(settings: TreeSettings = TreeSettings()) -> GBTClassifier:
    return GBTClassifier(
        maxIter=TREES,
        stepSize=STEP_SIZE,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=SEED,
    )


def random_forest(settings: TreeSettings = TreeSettings()) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=TREES,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=SEED,
    )


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(maxIter=100, regParam=0.0)


def linear_svc() -> LinearSVC:
    return LinearSVC(maxIter=100, regParam=0.0)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


ALGORITHMS = {
    "logistic_regression": logistic_regression,
    "gradient_boosted_trees": boosted_trees,
    "linear_svc": linear_svc,
    "random_forest": random_forest,
    "naive_bayes": naive_bayes,
}


def fit(
    estimator: Estimator, df: DataFrame, labels: Collection[int] | None = None
) -> Transformer:
    """Fit on ``label`` and ``features``. A model trained on a single class predicts that class.

    Passing the distinct ``labels`` avoids an extra pass over the data.
    """
    if isinstance(estimator, NaiveBayes):
        return estimator.fit(
            _with_both_classes(_clip_negative_features(df)),
            {estimator.weightCol: "weight"},
        )
    if labels is None:
        labels = df.agg(F.collect_set("label")).first()[0]
    if len(labels) > 1:
        return estimator.fit(df)
    label = max(labels, default=0)
    constant_score = 2 * label - 1 if isinstance(estimator, LinearSVC) else label
    return SQLTransformer(
        statement=f"SELECT *, DOUBLE({constant_score}) AS score, {label} AS prediction FROM __THIS__"
    )


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``score``, which is higher for label 1, and the 0/1 ``prediction``.

    The score is the margin for the support vector classifier, the log odds for naive Bayes, and
    the probability of label 1 for all other models.
    """
    if isinstance(model, SQLTransformer):
        return model.transform(df)
    raw = vector_to_array("rawPrediction")
    if isinstance(model, NaiveBayesModel):
        df = _clip_negative_features(df)
        score_col = raw[1] - raw[0]
        threshold = 0.0
    elif isinstance(model, LinearSVCModel):
        score_col, threshold = raw[1], 0.0
    else:
        score_col = vector_to_array("probability")[1]
        threshold = 0.5
    scored = model.transform(df).select(*df.columns, score_col.alias("score"))
    return scored.withColumn("prediction", flag(F.col("score") > threshold))


def save(model: Transformer, path: str) -> None:
    """Save a model returned by :func:`fit`. The path must not already exist."""
    PipelineModel([model]).save(path)


def load(path: str) -> Transformer:
    return PipelineModel.load(path).stages[0]


def _clip_negative_features(df: DataFrame) -> DataFrame:
    """Clip negative features (from late sign-ups) to 0, since naive Bayes treats them as counts.

    Only the few vectors with a negative value are rewritten; the others stay sparse.
    """
    clipped = F.transform(
        vector_to_array("features"), lambda value: F.greatest(value, F.lit(0.0))
    )
    has_negative = F.array_min("_amounts") < 0
    nonnegative = F.when(has_negative, array_to_vector(clipped)).otherwise(
        F.col("features")
    )
    return (
        with_feature_values(df, get_numeric_feature_names(df), "_amounts")
        .withColumn("features", nonnegative)
        .withMetadata("features", df.schema["features"].metadata)
        .drop("_amounts")
    )


def _with_both_classes(df: DataFrame) -> DataFrame:
    """Add a placeholder row per class so that a missing class still gets smoothed estimates.

    MLlib rejects a class with zero weight, so these rows get a weight too small to affect any sum.
    """
    placeholders = df.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), len(get_feature_names(df)))).alias(
            "features"
        ),
        F.lit(1e-100).alias("weight"),
    )
    return df.select("label", "features", F.lit(1.0).alias("weight")).unionByName(
        placeholders
    )
