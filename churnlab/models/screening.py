"""Univariate feature screening before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.domain import MEASURES, TARGETS
from churnlab.models import features
from churnlab.operators import labels
from churnlab.operators.frequencies import count_values


def compute_label_correlations(users: DataFrame) -> DataFrame:
    """Compute class means and Pearson correlation for each target and churn vector feature.

    The mean is null for an empty class, and the correlation is null if the feature or label is
    constant. Categorical statistics are derived from counts, so no vector is built.
    """
    label, value = F.col("label"), F.col("value")
    scaled = features.scaled_measures(features.interquartile_ranges(users))
    numeric_cols = dict(zip(MEASURES, scaled.values()))
    numeric_cols |= {"gender": features.is_male(), "end_level": F.col("downgrade")}
    wide = users.select(
        *TARGETS, *[v.cast("double").alias(name) for name, v in numeric_cols.items()]
    )
    numeric_stats = (
        labels.unpivot_targets(wide.unpivot(list(TARGETS), None, "feature", "value"))
        .groupBy("target", "feature")
        .agg(
            F.sum(F.when(label == 1, value)).alias("positive_sum"),
            F.sum(F.when(label == 0, value)).alias("negative_sum"),
            F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("spread"),
        )
    )

    names = {
        c: F.concat(F.lit(f"{prefix}="), c) for c, prefix in features.CATEGORIES.items()
    }
    categorical_stats = labels.compute_positive_rates(
        count_values(users, names, TARGETS), ["value"]
    ).select(
        "target",
        value.alias("feature"),
        F.col("positives").alias("positive_sum"),
        (F.col("users") - F.col("positives")).alias("negative_sum"),
        _bernoulli_stddev(F.col("users") / users.count()).alias("spread"),
    )

    # One row per target, so it is safe to broadcast.
    label_stats = labels.prevalence(users)
    mean_positive = F.try_divide("positive_sum", "positives")
    mean_negative = F.try_divide("negative_sum", F.col("users") - F.col("positives"))
    scaled_mean_diff = (mean_positive - mean_negative) * _bernoulli_stddev(
        F.col("prevalence")
    )
    correlation = F.try_divide(scaled_mean_diff, "spread")
    return (
        numeric_stats.unionByName(categorical_stats)
        .join(F.broadcast(label_stats), "target")
        .select(
            "target",
            "feature",
            mean_positive.alias("mean_positive"),
            mean_negative.alias("mean_negative"),
            # Snap near-perfect correlations to +/-1 to absorb floating-point error.
            F.when(F.abs(correlation) > 1 - 1e-12, F.signum(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )
    )


def _bernoulli_stddev(probability: Column) -> Column:
    """Return the standard deviation of a Bernoulli variable with the given success probability."""
    return F.sqrt(probability * (1 - probability))
