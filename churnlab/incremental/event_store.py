"""An event store that keeps each event exactly once, despite duplicate or late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from churnlab import settings
from churnlab.domain import MEASURES
from churnlab.functions import times
from churnlab.functions.events import is_logged_in
from churnlab.operators import summaries
from churnlab.operators.joins import Lookup, join_lookup
from churnlab.operators.users import build_user_table
from churnlab.sources.schemas import EVENTS, extended
from churnlab.sources.tables import read_table
from churnlab.sources.versioned import NO_VERSION, VersionedTable

# Event tables in a data directory, in arrival order.
EVENT_SOURCES = ("activity_log", "activity_updates")


def read_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user table as of the latest batch, counting only each event's first occurrence.

    Duplicates do not affect labels or initial profiles, so only the columns needed for the measures
    are deduplicated. This avoids shuffling user agents and locations for every event.
    """
    log, updates = (read_table(spark, data_dir, name) for name in EVENT_SOURCES)
    duplicate_ids = join_lookup(
        log.select("event_id"),
        updates.select("event_id").distinct(),
        ["event_id"],
        "left_semi",
    )
    new_events = join_lookup(
        updates, duplicate_ids.distinct(), ["event_id"], "left_anti"
    )
    logged_in_events = log.unionByName(new_events).filter(is_logged_in())
    users = build_user_table(logged_in_events)
    user_summaries = summaries.summarize(
        logged_in_events.select(*summaries.INPUT_COLUMNS).distinct()
    )
    measures = user_summaries.select("user_id", "events", *summaries.measures())
    return (
        users.drop("events", *MEASURES).join(measures, "user_id").select(*users.columns)
    )


class EventStore:
    """Deduplicated events with their ``event_date`` and the ``source`` they first arrived from.

    Merges are insert-only and never rewrite existing data. To identify new events, a merge scans
    only the ID column of blocks whose key range contains an incoming ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = tuple(EVENTS.names),
        by_date: bool = True,
    ):
        """Store the given event ``columns``, partitioned by ``event_date`` if ``by_date`` is set."""
        event_schema = StructType([EVENTS[name] for name in columns])
        schema = extended(event_schema, event_date=DateType(), source=StringType())
        self.columns = tuple(columns)
        partition_cols = ("event_date",) if by_date else ()
        self.table = VersionedTable(
            spark, path, schema, partition_by=partition_cols, block_key="event_id"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: DataFrame, source: str) -> DataFrame:
        """Insert events with a new ``event_id`` and return the stored row for each incoming ID."""
        base_version = self.table.version()
        new_events = batch.select(*self.columns)
        existing = self.table.history(after=base_version)
        id_counts = batch.groupBy("event_id").count()
        if base_version != NO_VERSION:
            id_lookup = Lookup(id_counts)
            id_counts = id_lookup.table
            candidates = self.table.history_near(id_lookup.table)
            existing = id_lookup.join(
                candidates, ["event_id"], "left_semi", unique_rows=True
            )
            new_events = id_lookup.narrowed(existing.select("event_id")).join(
                new_events, ["event_id"], "left_anti"
            )
        new_events = new_events.withColumns(
            {"event_date": times.to_date(F.col("ts")), "source": F.lit(source)}
        )

        # Range partitioning co-locates duplicates, so deduplication can reuse that shuffle. Only hot
        # keys too large for one task need an extra shuffle, which reduces duplicates map-side first.
        if not id_counts.filter(
            F.col("count") > settings.HOT_KEY_ROWS.get(new_events.sparkSession)
        ).isEmpty():
            new_events = self._without_copies(new_events)
        self.table.append(self._without_copies(self.table.in_ranges(new_events)))
        return existing.unionByName(self.table.history(after=base_version)).drop(
            "version"
        )

    def _without_copies(self, events: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.table.partition_by, "event_id").orderBy(
            "event_id"
        )
        return (
            events.withColumn("copy", F.row_number().over(window))
            .filter("copy = 1")
            .drop("copy")
        )
