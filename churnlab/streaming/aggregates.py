"""Streaming aggregations over the raw log, and a table that materializes their results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions import times
from churnlab.functions.events import (
    event_ordered_struct,
    is_logged_in,
    listening_hours,
)
from churnlab.operators import summaries
from churnlab.sources.schemas import EVENTS
from churnlab.sources.tables import create_local_df
from churnlab.sources.versioned import VersionedTable
from churnlab.streaming.sinks import create_checkpointed_writer, use_rocksdb_state_store


def aggregate_user_labels(log: DataFrame) -> DataFrame:
    """Compute each user's labels and latest level. The state is one small row per user."""
    last_event = F.max(event_ordered_struct("level")).alias("last")
    return summaries.summarize(log.filter(is_logged_in()), extra=[last_event]).select(
        "user_id",
        "churn",
        summaries.downgrade(),
        "last_ts",
        F.col("last.level").alias("last_level"),
    )


def aggregate_hourly_activity(log: DataFrame) -> DataFrame:
    """Aggregate event counts and listening time by hour and page.

    State size grows with the time range covered, not with event volume.
    """
    hour_start = times.to_timestamp(F.col("ts"), times.HOUR_MS).alias("hour_start")
    return (
        log.filter(is_logged_in())
        .groupBy(hour_start, "page")
        .agg(F.count("*").alias("events"), listening_hours().alias("hours"))
    )


class StreamingAggregate:
    """Materializes a streaming ``aggregate`` of the log as a table keyed by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        schema = aggregate(create_local_df(spark, [], EVENTS.toDDL())).schema
        self._path = path
        self._aggregate = aggregate
        self._table = VersionedTable(spark, f"{path}/table", schema, tuple(keys))

    def start(self, log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start upserting changed rows, versioned by batch id so that replays are idempotent."""
        writer = create_checkpointed_writer(
            self._aggregate(log), self._path, every
        ).outputMode("update")
        with use_rocksdb_state_store(log.sparkSession):
            return writer.foreachBatch(self._table.upsert).start()

    def read(self) -> DataFrame:
        return self._table.read()
