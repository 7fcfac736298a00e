"""Model diagnostics: churn log-odds coefficients and boosting learning curves."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.functions.draws import TRAIN, VALIDATION
from churnlab.models import classifiers
from churnlab.models.evaluation import FittedModel
from churnlab.models.features import with_measure_vector
from churnlab.models.training_sets import TrainingSet
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import create_local_df

# Finite substitute for infinite log odds, used when a model was trained on a single class.
SATURATED_LOG_ODDS = 20.0


def log_odds_coefficients(users: DataFrame) -> DataFrame:
    """Estimate the maximum-likelihood log odds of ``churn`` per unit of each unscaled measure."""
    data = TrainingSet.of(with_measure_vector(materialize(users)), "churn")
    model = classifiers.fit(LogisticRegression(maxIter=1000, tol=1e-10), data.rows)
    if isinstance(model, LogisticRegressionModel):
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    else:
        intercept = SATURATED_LOG_ODDS if data.positives else -SATURATED_LOG_ODDS
        weights = [0.0] * len(MEASURES)

    features = vector_to_array("features")
    log_odds = sum(
        (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
    )
    fit_summary = {
        "log_loss": _log_loss(data.rows, log_odds),
        "users": data.users,
        "positives": data.positives,
    }
    terms = zip(("intercept", *MEASURES), (intercept, *weights))
    return create_local_df(
        data.spark,
        [
            {"term": term, "coefficient": coefficient, **fit_summary}
            for term, coefficient in terms
        ],
        "term string, coefficient double, log_loss double, users bigint, positives bigint",
    )


def learning_curve(models: Sequence[FittedModel]) -> DataFrame:
    """Return train and validation log loss per boosting iteration, flagging the ``best`` one."""
    points = [
        fitted.data.describe()
        | {"trees": num_trees, "train_loss": train_loss, "validation_loss": val_loss}
        for fitted in models
        for num_trees, (train_loss, val_loss) in enumerate(
            zip(_staged_losses(fitted, TRAIN), _staged_losses(fitted, VALIDATION)),
            start=1,
        )
    ]
    curve = create_local_df(
        models[0].data.spark,
        points,
        "target string, trees int, all_users bigint, all_positives bigint, "
        "train_loss double, validation_loss double",
    )
    loss_window = Window.partitionBy("target").orderBy("validation_loss", "trees")
    return curve.withColumn("best", F.row_number().over(loss_window) == 1)


def _staged_losses(fitted: FittedModel, split: str) -> list[float | None]:
    split_df = fitted.data.part(split)
    if split not in fitted.data.split_sizes:
        return [None] * classifiers.TREES
    if isinstance(fitted.model, GBTClassificationModel):
        # MLlib reports the deviance, which is twice the negative log likelihood.
        return [
            deviance / 2 for deviance in fitted.model.evaluateEachIteration(split_df)
        ]
    log_odds = (2 * F.col("prediction") - 1) * SATURATED_LOG_ODDS
    return [_log_loss(fitted.scores(split_df), log_odds)] * classifiers.TREES


def _log_loss(df: DataFrame, log_odds: Column) -> float | None:
    """Compute the mean negative log likelihood of ``label`` in a form that avoids overflow."""
    negative_margin = log_odds * (1 - 2 * F.col("label"))
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    return df.agg(F.avg(loss)).first()[0]
