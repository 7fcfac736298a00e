"""Quartiles and box-plot statistics of a column named ``value``. Null and NaN are excluded.

Spark's exact ``percentile`` collects all of a group's distinct values in one task. The exact
operators here count each value, then locate quantiles using distributed cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.values import is_number
from churnlab.operators.joins import join_lookup
from churnlab.operators.ordered import RangePartitionedWindow

QUARTILES = (0.25, 0.5, 0.75)

# Whiskers extend at most this many interquartile ranges beyond the box (Tukey's rule).
WHISKER_IQR_MULTIPLIER = 1.5

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_discrete_quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``q1`` and ``q3`` per group: the smallest values with 25% and 75% at or below."""
    return compute_discrete_quantiles(df, keys, {"q1": 0.25, "q3": 0.75})


def compute_discrete_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per group, the smallest value whose empirical CDF reaches each named probability."""
    quantiles = [
        _min_value_where(
            F.col("copies_so_far") >= F.col("copies_total") * probability
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        _build_histogram_window(df, keys)
        .running_sums(["copies"])
        .groupBy(*keys)
        .agg(*quantiles)
    )


def approx_discrete_quartiles(value: Column) -> Column:
    """Aggregate to an array of three observed values near the quartiles, in bounded memory."""
    return F.percentile_approx(value, QUARTILES, SKETCH_ACCURACY)


def compute_boxplot_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the min, max, exact interpolated quartiles, whiskers and outlier count per group."""
    histogram = _build_histogram_window(df, keys)
    quartile_array = F.array(*map(_interpolated_quantile, QUARTILES)).alias("box")
    quartiles = histogram.running_sums(["copies"]).groupBy(*keys).agg(quartile_array)
    if keys:
        return _aggregate_boxplot_stats(
            join_lookup(histogram.rows, quartiles, keys, "inner"), keys
        )
    return _aggregate_boxplot_stats(
        histogram.rows.withColumn("box", quartiles.scalar()), keys
    )


def compute_approx_boxplot_stats(df: DataFrame) -> DataFrame:
    """Approximate :func:`compute_boxplot_stats` with a sketch: two scans, no values shuffled."""
    numeric_values = _numbers(df, ())
    quartiles = numeric_values.agg(approx_discrete_quartiles(F.col("value")))
    return _aggregate_boxplot_stats(
        numeric_values.withColumns({"box": quartiles.scalar(), "copies": F.lit(1)}), ()
    )


def _numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.col("value").cast("double")).filter(
        is_number(F.col("value"))
    )


def _build_histogram_window(
    df: DataFrame, keys: Sequence[str]
) -> RangePartitionedWindow:
    counts = (
        _numbers(df, keys).groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    )
    return RangePartitionedWindow(counts, keys, ["value"])


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))


def _interpolated_quantile(share: float) -> Column:
    """Aggregate to the linearly interpolated value at 0-based sorted position (n - 1) * share."""
    position = (F.col("copies_total") - 1) * share
    lower = _min_value_where(F.col("copies_so_far") > F.floor(position))
    upper = _min_value_where(F.col("copies_so_far") > F.ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def _aggregate_boxplot_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows of ``value``, its frequency (``copies``) and group quartiles (``box``)."""
    value, frequency = F.col("value"), F.col("copies")
    q1, median, q3 = (F.col("box")[index] for index in range(3))
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(frequency), F.lit(0)).alias("n"),
        F.min(value).alias("minimum"),
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(q1).alias("q1"),
        F.max(median).alias("median"),
        F.max(q3).alias("q3"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        F.max(value).alias("maximum"),
        F.coalesce(F.sum(F.when(~is_inlier, frequency)), F.lit(0)).alias("outliers"),
    )
