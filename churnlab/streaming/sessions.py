"""Session aggregates over an event stream with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.events import is_logged_in
from churnlab.incremental.summary_store import SummaryStore
from churnlab.operators import summaries
from churnlab.sources.scratch import materialize
from churnlab.streaming.sinks import create_checkpointed_writer


class StreamingSessions:
    """Maintains each session's time range and listening time from deduplicated events.

    Duplicates can arrive arbitrarily late, so every event id must be retained. That is too much
    for streaming state, so each micro-batch is deduplicated against a Parquet ledger of ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._sessions = SummaryStore(spark, path, by=["session_id"])

    def start(self, log: DataFrame, every: str | None = None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._sessions.apply(materialize(batch_df), f"batch {batch_id}")

        session_events = log.filter(is_logged_in() & F.col("session_id").isNotNull())
        projected_df = session_events.select(*self._sessions.ledger.columns)
        return (
            create_checkpointed_writer(projected_df, self._path, every)
            .foreachBatch(process_batch)
            .start()
        )

    def read(self) -> DataFrame:
        return self._sessions.table.read().select(
            "user_id",
            "session_id",
            F.col("first_ts").alias("start_ts"),
            F.col("last_ts").alias("end_ts"),
            "events",
            "plays",
            summaries.hours().alias("hours"),
        )
