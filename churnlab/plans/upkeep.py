"""Incremental batch and streaming jobs that update stored tables.

Each job returns its updated table. Rerunning a job with the same ``out_dir`` resumes it.
"""

from pyspark.sql import DataFrame, SparkSession

from churnlab.functions.events import is_logged_in
from churnlab.incremental.event_store import EVENT_SOURCES, EventStore
from churnlab.incremental.ingest import IngestedLog
from churnlab.incremental.summary_store import SummaryStore, user_statuses
from churnlab.operators.users import summarize_users_in_event_id_order
from churnlab.sources.json_lines import read_line_table, read_lines, stream_lines
from churnlab.sources.scratch import new_scratch_path
from churnlab.sources.tables import read_table, stream_table
from churnlab.sources.versioned import VersionedTable
from churnlab.streaming.aggregates import (
    StreamingAggregate,
    aggregate_hourly_activity,
    aggregate_user_labels,
)
from churnlab.streaming.ingest import StreamedLog
from churnlab.streaming.scores import StreamingChurnScores
from churnlab.streaming.sessions import StreamingSessions


def ingest_log_files(
    spark: SparkSession,
    log_path: str,
    out_dir: str | None = None,
    number_lines: bool = False,
) -> DataFrame:
    """Load a directory of raw JSON Lines files into a typed table, quarantining invalid lines."""
    log = IngestedLog(spark, out_dir or new_scratch_path(spark, "ingested-log"))
    log.load(read_lines(spark, log_path, number_lines))
    return log.read()


def users_from_unnumbered_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute user labels and measures from raw lines without event IDs; fail if no line loads."""
    out_dir = out_dir or new_scratch_path(spark, "unnumbered-log")
    log = IngestedLog(spark, f"{out_dir}/log")
    log.load(read_line_table(spark, data_dir, number_lines=True))
    log.require_events()
    users = summarize_users_in_event_id_order(log.read().filter(is_logged_in()))
    table = VersionedTable(spark, f"{out_dir}/users", users.schema)
    table.replace(users)
    return table.read()


def merge_log_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the log, then merge the next batch into it, deduplicating events."""
    store = EventStore(spark, out_dir or new_scratch_path(spark, "events"))
    for name in EVENT_SOURCES:
        store.merge(read_table(spark, data_dir, name), source=name)
    return store.read()


def upsert_user_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the user table built from the log, then upsert the users in the next batch."""
    store = SummaryStore(spark, out_dir or new_scratch_path(spark, "users"))
    for name in EVENT_SOURCES:
        store.apply(read_table(spark, data_dir, name), source=name)
    return user_statuses(store)


def stream_ingest_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw lines into a cleaned event table, quarantining invalid lines."""
    table = StreamedLog(spark, out_dir or new_scratch_path(spark, "streamed-log"))
    table.start(stream_table(spark, data_dir, "log_lines")).awaitTermination()
    return table.read()


def stream_log_files(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Like stream_ingest_log, but read new JSON Lines files from a directory."""
    table = StreamedLog(spark, out_dir)
    table.start(stream_lines(spark, log_path)).awaitTermination()
    return table.read()


def stream_user_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each user's labels and latest level from a stream, handling out-of-order events."""
    path = out_dir or new_scratch_path(spark, "labels")
    table = StreamingAggregate(spark, path, aggregate_user_labels, keys=["user_id"])
    table.start(stream_table(spark, data_dir, "activity_log")).awaitTermination()
    return table.read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update event counts and listening time per hour and page from a stream."""
    path = out_dir or new_scratch_path(spark, "hours")
    table = StreamingAggregate(
        spark, path, aggregate_hourly_activity, keys=["hour_start", "page"]
    )
    table.start(stream_table(spark, data_dir, "activity_log")).awaitTermination()
    return table.read()


def stream_session_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each session's time range and listening hours from a stream, deduplicating events."""
    table = StreamingSessions(spark, out_dir or new_scratch_path(spark, "sessions"))
    table.start(stream_table(spark, data_dir, "activity_log")).awaitTermination()
    return table.read()


def stream_churn_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a churn model on the log, then update users' churn scores as new events stream in."""
    table = StreamingChurnScores(
        spark, out_dir or new_scratch_path(spark, "churn-scores")
    )
    table.prepare(read_table(spark, data_dir, "activity_log"))
    table.start(stream_table(spark, data_dir, "activity_updates")).awaitTermination()
    return table.read()
