"""Data quality checks and profiling jobs for event logs."""

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import column_stats, profiling, raw_checks
from churnlab.sources.json_lines import read_line_table, read_lines
from churnlab.sources.tables import read_member_events, read_table


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's malformed, mistyped and incomplete lines."""
    return raw_checks.build_validation_report(read_line_table(spark, data_dir))


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the raw lines to detect extra fields and type drift."""
    return raw_checks.infer_fields(read_line_table(spark, data_dir))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min and max for each field in the raw lines."""
    return raw_checks.profile_fields(read_line_table(spark, data_dir))


def validate_log_files(
    spark: SparkSession, log_path: str, number_lines: bool = False
) -> DataFrame:
    """Like validate_event_log, but read directly from a directory of JSON Lines files."""
    return raw_checks.build_validation_report(read_lines(spark, log_path, number_lines))


def infer_log_files_schema(spark: SparkSession, log_path: str) -> DataFrame:
    """Like infer_log_schema, but read directly from a directory of JSON Lines files."""
    return raw_checks.infer_fields(read_lines(spark, log_path))


def profile_log_files(spark: SparkSession, log_path: str) -> DataFrame:
    """Like profile_raw_fields, but read directly from a directory of JSON Lines files."""
    return raw_checks.profile_fields(read_lines(spark, log_path))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's present and missing values, with and without guest events."""
    return column_stats.profile_columns(read_table(spark, data_dir, "activity_log"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column, with and without guest events."""
    return column_stats.describe_columns(read_table(spark, data_dir, "activity_log"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by filtering out guest events, by auth status and by page."""
    return profiling.audit_cleaning(
        read_table(spark, data_dir, "activity_log"), ["auth", "page"]
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays and distinct users, sessions and songs in the cleaned log."""
    return profiling.compute_distinct_counts(read_member_events(spark, data_dir))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, sessions and songs per day, per month and overall."""
    return profiling.estimate_distinct_counts(read_member_events(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per user, page, level, location and user agent to detect data skew."""
    columns = ["user_id", "page", "level", "location", "user_agent"]
    return profiling.value_counts(read_table(spark, data_dir, "activity_log"), columns)


def rarest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parsed user attribute values by ascending frequency to surface parsing errors."""
    return profiling.rank_rarest_values(read_member_events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest events in the raw log."""
    return profiling.get_earliest_events(read_table(spark, data_dir, "activity_log"), 5)


def distinct_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's distinct attribute values to find users with more than one."""
    attributes = ["gender", "level", "location", "user_agent", "registration"]
    return profiling.find_attribute_variants(
        read_member_events(spark, data_dir), attributes
    )


def os_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user agent to its operating system with the lookup used for models."""
    return profiling.parse_os_by_lookup(read_member_events(spark, data_dir))


def os_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user agent to its operating system with the pattern matching used for reports."""
    return profiling.parse_os_by_pattern(read_member_events(spark, data_dir))


def location_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to its state with both the model and the report parsing rules."""
    return profiling.parse_location_states(read_member_events(spark, data_dir))
