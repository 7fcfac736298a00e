"""Data quality checks to run on raw log lines before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from churnlab.functions.events import is_logged_in
from churnlab.sources import json_lines
from churnlab.sources.json_lines import (
    ACCEPTED,
    VALIDATION_STATUSES,
    infer_tagged_type,
    decode_tagged_value,
    parse_lines,
)
from churnlab.sources.scratch import materialize


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, and its accepted lines missing a user, session or name."""
    status = F.col("verdict")
    missing_checks = {
        "empty_user": F.col("user_id") == "",
        "no_session": F.col("session_id").isNull(),
        "guests": ~is_logged_in(),
    }
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            *[F.count_if(status == name).alias(name) for name in VALIDATION_STATUSES],
            *[
                F.count_if((status == ACCEPTED) & is_missing).alias(name)
                for name, is_missing in missing_checks.items()
            ],
        )
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the narrowest common type for each top-level key of the well-formed lines."""
    entries = _explode_json_entries(lines).filter(F.col("field").isNotNull())
    type_counts = entries.groupBy(
        "field", infer_tagged_type(F.col("value")).alias("kind")
    ).count()
    observed_types = F.collect_set("kind")
    data_type = (
        F.when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("field").agg(
        data_type.alias("data_type"),
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "non_null"
        ),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute type counts and summary statistics for each top-level key of the well-formed lines.

    An absent key or a null value counts as ``missing``. Booleans, objects, arrays and numbers that
    overflow a double count as ``others``.
    """
    value = F.col("value")
    parsed_double = decode_tagged_value(value, DoubleType())
    number = F.when(F.abs(parsed_double) < float("inf"), parsed_double)
    text = F.when(value.startswith(" "), decode_tagged_value(value, StringType()))
    field_stats = materialize(
        _explode_json_entries(lines)
        .groupBy("field")
        .agg(
            F.count("*").alias("lines"),
            F.count(number).alias("numbers"),
            F.count(text).alias("texts"),
            (F.count(value) - F.count(number) - F.count(text)).alias("others"),
            F.avg(number).alias("mean"),
            F.stddev_samp(number).alias("stddev"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
            # String min/max would make Spark sort all of a task's entries (SortAggregate). A dummy
            # collect_set forces ObjectHashAggregate, which keeps one buffer per field instead.
            F.collect_set(F.lit(None).cast("int")).alias("_empty"),
        )
    ).drop("_empty")
    total_lines = field_stats.agg(F.max("lines")).scalar()
    missing = total_lines - F.col("numbers") - F.col("texts") - F.col("others")
    return field_stats.filter(F.col("field").isNotNull()).select(
        "field", missing.alias("missing"), *field_stats.columns[2:]
    )


def _explode_json_entries(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into ``field`` and tagged ``value``, plus a null field per line."""
    tagged = json_lines.tag_json_values(F.col("line"))
    parsed = json_lines.with_json_object(
        lines, "map", tagged, MapType(StringType(), StringType())
    )
    entries = F.array_append(_deduplicate_map_entries(F.col("map")), F.lit(None))
    field = F.substr("key", F.lit(2)).alias("field")
    return parsed.select(F.inline(entries)).select(field, "value")


def _deduplicate_map_entries(json_map: Column) -> Column:
    """Return the last entry per key, as a map parsed from JSON can contain duplicate keys."""
    keys = F.map_keys(json_map)
    entries = F.map_entries(json_map)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"]) + index
        == F.size(keys),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
