"""Incrementally maintained activity summaries that match a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnlab.functions.events import is_logged_in
from churnlab.incremental.event_store import EventStore
from churnlab.operators import summaries
from churnlab.operators.joins import Lookup
from churnlab.sources.schemas import EVENTS, build_schema
from churnlab.sources.versioned import FIRST_VERSION, NO_VERSION, VersionedTable


class SummaryStore:
    """A ``ledger`` of processed events and a ``table`` of their summaries.

    Table version n covers the ledger up to version n. If a job fails between the two writes, the
    next run applies the pending ledger versions, so no event is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = ()):
        """Key summaries by ``user_id`` and any ``by`` columns, which must not be null."""
        keys = ("user_id", *by)
        schema = build_schema(
            **{name: EVENTS[name].dataType for name in keys},
            **{
                name: data_type
                for name, (_, data_type) in summaries.SUMMARY_FIELDS.items()
            },
            first_version=LongType(),
            last_version=LongType(),
        )
        self._by = by
        ledger_cols = (*summaries.INPUT_COLUMNS, "first_name", *by)
        self.ledger = EventStore(spark, f"{path}/ledger", ledger_cols, by_date=False)
        self.table = VersionedTable(
            spark, f"{path}/summaries", schema, keys, block_key="user_id"
        )

    def apply(self, batch: DataFrame, source: str) -> DataFrame:
        """Aggregate the batch's new events and upsert only the affected summaries.

        Returns the ledger row for each ``event_id`` in the batch.
        """
        ledger_rows = self.ledger.merge(batch, source)
        applied_version = self.table.version()
        ledger_version = self.ledger.table.version()
        pending_events = self.ledger.table.history(after=applied_version).filter(
            is_logged_in()
        )
        version_funcs = {"first_version": F.min, "last_version": F.max}
        version_aggs = [
            agg_func(name).alias(name) for name, agg_func in version_funcs.items()
        ]
        # Attribute events left by a failed run to this batch, unless they are from the initial load.
        batch_version = F.when(
            F.col("version") > FIRST_VERSION, ledger_version
        ).otherwise(F.col("version"))
        versioned_events = pending_events.withColumns(
            dict.fromkeys(version_funcs, batch_version)
        )
        updates = summaries.summarize(versioned_events, self._by, version_aggs)
        if applied_version != NO_VERSION:
            deltas = Lookup(updates)
            updates = summaries.merge_summaries(
                deltas.table.unionByName(self.of(deltas)), self._by, version_aggs
            )
        self.table.upsert(updates, ledger_version)
        # Compaction discards per-event versions, so it is safe only once the ledger is fully applied.
        self.ledger.table.merge_small_writes()
        return ledger_rows

    def of(self, key_lookup: Lookup) -> DataFrame:
        """Return summaries for the distinct keys in ``key_lookup``, scanning only their blocks."""
        candidates = self.table.history_near(key_lookup.table)
        return self.table.newest(
            key_lookup.join(candidates, self.table.keys, "left_semi", unique_rows=True)
        )


def user_view(user_summaries: DataFrame) -> DataFrame:
    """Select each user's measures and labels from the stored summaries."""
    return user_summaries.select(
        "user_id", *summaries.measures(), "churn", summaries.downgrade()
    )


def user_statuses(store: SummaryStore) -> DataFrame:
    """Return :func:`user_view` plus each user's change status in the latest batch with changes."""
    last_change_version = (
        store.table.history(after=FIRST_VERSION).agg(F.max("last_version")).scalar()
    )
    base_version = last_change_version - 1
    status = (
        F.when(F.col("first_version") > base_version, "inserted")
        .when(F.col("last_version") > base_version, "updated")
        .otherwise("unchanged")
    )
    return store.table.read().select(
        "user_id",
        *summaries.measures(),
        "churn",
        summaries.downgrade(),
        status.alias("status"),
    )
