"""Column statistics for the activity log, before and after filtering out guests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructField

from churnlab.functions.events import is_logged_in
from churnlab.functions.values import is_number
from churnlab.operators.frequencies import as_dimensions, count_values
from churnlab.sources.tables import create_local_df

STAGES = ["raw", "members"]


def profile_columns(log: DataFrame) -> DataFrame:
    """Return each column's position, type, and present and missing counts per cleaning stage."""
    wide_counts = log.groupBy(is_logged_in().alias("member")).agg(
        F.count("*").alias("rows"),
        *[F.count(_nan_to_null(field)).alias(field.name) for field in log.schema],
    )
    counts = wide_counts.unpivot(
        ["member", "rows"], log.columns, "column_name", "present"
    )
    per_stage = _group_by_stage(counts).agg(
        F.sum("present").alias("present"),
        F.sum(F.col("rows") - F.col("present")).alias("missing"),
    )
    return _fill_missing_stat_rows(log, per_stage).fillna(0, ["present", "missing"])


def describe_columns(log: DataFrame) -> DataFrame:
    """Return each column's count, mean, sample standard deviation and range per cleaning stage."""
    numeric_fields = [
        field for field in log.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_columns = [
        field.name for field in log.schema if field not in numeric_fields
    ]
    flagged_log = log.withColumn("member", is_logged_in())
    stats = _describe_numeric_columns(flagged_log, numeric_fields).unionByName(
        _describe_string_columns(flagged_log, non_numeric_columns),
        allowMissingColumns=True,
    )
    return (
        _fill_missing_stat_rows(log, stats)
        .drop("ordinal", "data_type")
        .fillna(0, ["n"])
    )


def _describe_numeric_columns(
    flagged_log: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Compute moments for members and guests in one scan, then pool them for each stage."""
    # IDs and timestamps are large values in a narrow range. Shifting them by any observed value
    # avoids precision loss in the variance.
    integer_columns = [
        field.name for field in fields if isinstance(field.dataType, IntegralType)
    ]
    offsets = dict(
        zip(integer_columns, flagged_log.select(*integer_columns).first() or ())
    )

    def compute_moments(field: StructField) -> Column:
        value = _nan_to_null(field).cast("double")
        return F.struct(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.var_pop(value - (offsets.get(field.name) or 0)).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        ).alias(field.name)

    partial_stats = (
        flagged_log.groupBy("member")
        .agg(*map(compute_moments, fields))
        .unpivot("member", None, "column_name", "moments")
        .select("member", "column_name", "moments.*")
    )
    n, total = F.col("n"), F.sum("n")
    # A stage has at most two groups, so min and max suffice for the between-group sum of squares.
    between_group_ss = (
        (F.max("mean") - F.min("mean")) ** 2 * F.min(n) * F.max(n) / total
    )
    total_ss = F.sum(n * F.col("variance")) + between_group_ss
    return _group_by_stage(partial_stats.filter(n > 0)).agg(
        total.alias("n"),
        (F.sum(n * F.col("mean")) / total).alias("mean"),
        F.sqrt(F.try_divide(total_ss, total - 1)).alias("stddev"),
        F.min("min").alias("min_number"),
        F.max("max").alias("max_number"),
    )


def _describe_string_columns(
    flagged_log: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute count, min and max, pre-aggregating by value to avoid costly per-row comparisons."""
    counts = count_values(flagged_log, as_dimensions(columns), ["member"])
    return _group_by_stage(counts.withColumnRenamed("dimension", "column_name")).agg(
        F.sum("count").alias("n"),
        F.min("value").alias("min_text"),
        F.max("value").alias("max_text"),
    )


def _nan_to_null(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        F.when(is_number(value), value)
        if isinstance(field.dataType, FractionalType)
        else value
    )


def _group_by_stage(partial_stats: DataFrame) -> GroupedData:
    """Group member and guest statistics by stage and column. Members are in both stages."""
    stages = F.when(F.col("member"), F.lit(STAGES)).otherwise(F.lit(STAGES[:1]))
    return partial_stats.withColumn("stage", F.explode(stages)).groupBy(
        "stage", "column_name"
    )


def _fill_missing_stat_rows(log: DataFrame, stats: DataFrame) -> DataFrame:
    """Return a row for every stage and column, including those with no statistics."""
    records = [
        {
            "stage": stage,
            "column_name": name,
            "ordinal": ordinal,
            "data_type": data_type,
        }
        for stage in STAGES
        for ordinal, (name, data_type) in enumerate(log.dtypes, start=1)
    ]
    ddl = "stage string, column_name string, ordinal int, data_type string"
    return create_local_df(log.sparkSession, records, ddl).join(
        stats, ["stage", "column_name"], "left"
    )
