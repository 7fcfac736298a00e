"""Out-of-time backtesting of churn forecasts.

The study's features cover a user's whole history, cancellation included, so its scores explain
churn after the fact. A backtest avoids this leakage by using only data available at a cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.functions.times import DAY_MS, elapsed_ms
from churnlab.models import classifiers
from churnlab.models.features import with_measure_vector
from churnlab.models.training_sets import TrainingSet
from churnlab.operators import summaries
from churnlab.sources.scratch import materialize

# Event log periods: up to the early cutoff, between the cutoffs, and after the late cutoff.
_EARLY, _LATE, _FINAL = range(3)


def backtest(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Train at a cutoff two horizons before the log ends, and forecast one horizon later.

    Returns the users who had not cancelled at the late cutoff, with their measures at that time,
    whether they cancelled within the horizon (``label``) and its predicted probability (``score``).
    """
    age_ms = elapsed_ms(F.col("ts"), F.lit(events.agg(F.max("ts")).first()[0]))
    horizon_ms = horizon_days * DAY_MS
    period = (
        F.when(age_ms >= 2 * horizon_ms, _EARLY)
        .when(age_ms >= horizon_ms, _LATE)
        .otherwise(_FINAL)
    )
    period_summaries = materialize(
        summaries.summarize(events, by=[period.alias("part")])
    )

    training_set = TrainingSet.of(_candidates(period_summaries, _EARLY), "label")
    model = classifiers.fit(classifiers.boosted_trees(), training_set.rows)
    forecast = classifiers.score(model, _candidates(period_summaries, _LATE))
    return forecast.select("user_id", *MEASURES, "label", "score")


def _candidates(period_summaries: DataFrame, cutoff_period: int) -> DataFrame:
    """Return users not churned by the end of ``cutoff_period``, labelled by next-period churn."""
    period = F.col("part")
    active_users = summaries.merge_summaries(
        period_summaries.filter(period <= cutoff_period)
    ).filter(F.col("churn") == 0)
    outcomes = period_summaries.filter(period == cutoff_period + 1).select(
        "user_id", F.col("churn").alias("label")
    )
    labelled = active_users.select("user_id", *summaries.measures()).join(
        outcomes, "user_id", "left"
    )
    return with_measure_vector(labelled.fillna(0, ["label"]))
