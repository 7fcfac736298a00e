"""Outcome rates and feature drift across single-feature user segments.

Categorical features have one segment per value. Measures are bucketed into ``low`` (up to Q1),
``middle`` (up to Q3) and ``high``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.domain import TARGETS
from churnlab.models.features import CATEGORIES, measure_quartiles
from churnlab.operators import labels
from churnlab.operators.frequencies import as_dimensions, count_values
from churnlab.sources.scratch import materialize

# Round measures to this many decimals so floating-point summation order does not affect bucketing.
SEGMENT_DECIMALS = 9

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

# Added to every segment count in both populations, so empty segments have a finite log ratio.
SMOOTHING_PSEUDOCOUNT = 0.5

# Conventional population stability index (PSI) at or above which a feature is flagged as drifted.
DRIFT_THRESHOLD = 0.1


def compute_outcome_rates(users: DataFrame) -> DataFrame:
    """Compute each segment's churn and downgrade rates with Wilson confidence intervals."""
    users = materialize(users)
    rates = labels.compute_positive_rates(
        count_values(users, _build_segment_columns(users), TARGETS),
        ["dimension", "value"],
    )
    positives, z = F.col("positives"), CONFIDENCE_Z
    adjusted_count = F.col("users") + z**2
    centre = (positives + z**2 / 2) / adjusted_count
    half_width = z * F.sqrt(positives * (1 - F.col("rate")) + z**2 / 4) / adjusted_count
    return rates.withColumnsRenamed(
        {"dimension": "feature", "value": "segment"}
    ).withColumns(
        {
            "rate_low": F.greatest(centre - half_width, F.lit(0.0)),
            "rate_high": F.least(centre + half_width, F.lit(1.0)),
        }
    )


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two user tables.

    Quartiles come from ``baseline``, and null is its own segment. ``unseen_users`` counts the
    ``current`` users in segments that are empty in the baseline.
    """
    baseline = materialize(baseline)
    combined = baseline.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    count = F.col("count")
    is_current = F.col("is_current")
    segment_counts = (
        count_values(
            combined, _build_segment_columns(baseline), ["is_current"], keep_null=True
        )
        .groupBy(F.col("dimension").alias("feature"), "value")
        .agg(
            F.sum(F.when(~is_current, count).otherwise(0)).alias("before"),
            F.sum(F.when(is_current, count).otherwise(0)).alias("now"),
        )
    )

    # Population totals cancel out of the log term, so no proportions need to be joined back.
    expected = F.col("before") + SMOOTHING_PSEUDOCOUNT
    actual = F.col("now") + SMOOTHING_PSEUDOCOUNT
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return segment_counts.groupBy("feature").agg(
        F.sum("before").alias("earlier_users"),
        F.sum("now").alias("current_users"),
        F.sum(F.when(F.col("before") == 0, F.col("now")).otherwise(0)).alias(
            "unseen_users"
        ),
        psi.alias("stability_index"),
        (psi >= DRIFT_THRESHOLD).alias("drifted"),
    )


def _build_segment_columns(users: DataFrame) -> dict[str, Column]:
    """Build a segment expression per feature, bucketing measures by the quartiles of ``users``."""

    def bucketize(measure: str, q1: float, q3: float) -> Column:
        unrounded = (F.col(measure).cast("double"), F.lit(q1), F.lit(q3))
        value, low_max, middle_max = (
            F.round(expr, SEGMENT_DECIMALS) for expr in unrounded
        )
        return (
            F.when(value <= low_max, "low")
            .when(value <= middle_max, "middle")
            .otherwise("high")
        )

    buckets = {
        name: bucketize(name, *quartiles)
        for name, quartiles in measure_quartiles(users).items()
    }
    return buckets | as_dimensions(["gender", *CATEGORIES])
