"""Exploratory analysis jobs that describe service usage and compare churned and retained users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions import draws
from churnlab.operators import cohorts, listening, quantiles, summaries
from churnlab.sources import json_lines
from churnlab.sources.scratch import new_scratch_path
from churnlab.sources.tables import read_member_events

SAMPLE_SHARE = 0.01


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by time, device, location and profile, overall and by label."""
    return cohorts.build_exploration_report(read_member_events(spark, data_dir))


def song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the song play events of signed-in users."""
    return listening.plays(read_member_events(spark, data_dir)).select(
        "event_id", "ts", "user_id", "session_id", "level", "artist", "song", "length"
    )


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 750 most played titles."""
    return listening.get_top_songs(read_member_events(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 750 most played titles without fully counting the long tail."""
    return listening.get_approx_top_songs(read_member_events(spark, data_dir))


def song_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the play count per title."""
    play_counts = listening.count_song_plays(read_member_events(spark, data_dir))
    return quantiles.compute_boxplot_stats(
        play_counts.select(F.col("plays").alias("value"))
    )


def song_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of song length over all plays."""
    return quantiles.compute_boxplot_stats(_read_play_lengths(spark, data_dir))


def approx_song_length_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of song length using approximate quartiles."""
    return quantiles.compute_approx_boxplot_stats(_read_play_lengths(spark, data_dir))


def session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum listening hours per user and session."""
    return listening.compute_session_hours(read_member_events(spark, data_dir))


def activity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per month, date, weekday and hour."""
    return listening.count_activity_by_time(read_member_events(spark, data_dir))


def cohort_listening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listening hours per user across cohorts."""
    return cohorts.summarize_listening_hours(read_member_events(spark, data_dir))


def cohort_lifetime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare days from sign-up to last activity across cohorts."""
    return cohorts.summarize_lifetime_days(read_member_events(spark, data_dir))


def cohort_activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of events by time, state and page across cohorts."""
    return cohorts.compute_activity_shares(read_member_events(spark, data_dir))


def cohort_action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare action rates per play and per active day across cohorts."""
    return cohorts.compute_action_rates(read_member_events(spark, data_dir))


def cohort_users_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and downgrade rates per operating system."""
    return cohorts.compute_rates_by_os(read_member_events(spark, data_dir))


def churn_downgrade_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users' churn and downgrade labels, by gender and by initial level."""
    return cohorts.build_churn_downgrade_crosstab(read_member_events(spark, data_dir))


def churner_events_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned users' activity by subscription level at event time."""
    return cohorts.count_churner_activity_by_level(read_member_events(spark, data_dir))


def sample_user_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all events of about 1% of users as raw logs; return every user with a sampled flag."""
    events = read_member_events(spark, data_dir)
    is_sampled = draws.is_sampled(SAMPLE_SHARE)
    # Rebalance to avoid writing one small file per task of the full scan.
    sampled_events = events.filter(is_sampled).hint("rebalance")
    json_lines.write_events(
        sampled_events, out_dir or new_scratch_path(spark, "sample")
    )
    users = summaries.summarize(events)
    return users.select("user_id", "events", "churn", is_sampled.alias("sampled"))


def _read_play_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.plays(read_member_events(spark, data_dir)).select(
        F.col("length").alias("value")
    )
