"""Jobs that analyze the subscription lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import lifecycle, users
from churnlab.sources.tables import read_member_events


def subscription_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's signup time, last activity time and tenure in days."""
    return users.compute_subscription_span(read_member_events(spark, data_dir))


def transition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's upgrades and downgrades in order and flag the latest."""
    return lifecycle.get_transition_events(read_member_events(spark, data_dir))


def level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's history of free and paid periods from the log."""
    return lifecycle.build_level_periods(read_member_events(spark, data_dir))


def churn_after_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each churned user's latest prior downgrade, if any, and the days until cancellation."""
    return lifecycle.find_churn_after_downgrade(read_member_events(spark, data_dir))


def daily_subscription_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrading, downgrading, cancelling and paying users per day."""
    return lifecycle.count_daily_subscription_changes(
        read_member_events(spark, data_dir)
    )


def weekly_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly snapshots of each user's running totals with a near-term churn label."""
    return lifecycle.build_weekly_snapshots(read_member_events(spark, data_dir))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly signup cohort by weeks since signup."""
    return lifecycle.compute_signup_retention(read_member_events(spark, data_dir))


def decision_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-submit conversion funnels for upgrades, downgrades and cancellations."""
    return lifecycle.compute_conversion_funnels(read_member_events(spark, data_dir))


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier customer survival curve by days since signup."""
    return lifecycle.estimate_survival_curve(read_member_events(spark, data_dir))
