"""Jobs that derive churn and downgrade labels and attach them to users and events."""

from pyspark.sql import DataFrame, SparkSession

from churnlab.domain import CANCELLATION, DOWNGRADE, UPGRADE
from churnlab.operators import enrich, labels, users
from churnlab.sources.tables import read_member_events


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every user for churn and downgrade."""
    return labels.build_user_labels(read_member_events(spark, data_dir))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and downgrade prevalence, the baseline for model evaluation."""
    return labels.prevalence(
        labels.compute_outcomes(read_member_events(spark, data_dir))
    )


def users_with_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who ever cancelled, downgraded or upgraded."""
    pages = [CANCELLATION, DOWNGRADE, UPGRADE]
    return labels.find_users_with_event(read_member_events(spark, data_dir), pages)


def users_by_final_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users who changed level by direction (up, down or both) and latest change."""
    return labels.classify_users_by_final_direction(read_member_events(spark, data_dir))


def first_and_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last events, including initial profile and last seen level."""
    return users.get_first_and_last_event(read_member_events(spark, data_dir))


def retained_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the events of users who never cancelled."""
    retained_events = labels.get_retained_user_events(
        read_member_events(spark, data_dir)
    )
    return retained_events.select(
        "event_id", "ts", "user_id", "session_id", "page", "level"
    )


def prepared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with calendar fields, device, state and labels for modelling."""
    return enrich.enrich_for_modelling(read_member_events(spark, data_dir))


def exploration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, human-readable events for analysis, without user names or raw strings."""
    return enrich.enrich_for_exploration(read_member_events(spark, data_dir))
