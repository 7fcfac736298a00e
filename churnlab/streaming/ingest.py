"""Streaming ingestion of raw log lines into a validated event table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from churnlab.functions import times
from churnlab.functions.events import is_logged_in
from churnlab.incremental.ingest import (
    VALIDATED_SCHEMA,
    get_rejected_lines,
    validate_lines,
)
from churnlab.sources.json_lines import ACCEPTED, get_accepted_events
from churnlab.sources.schemas import extended
from churnlab.streaming.sinks import create_checkpointed_writer


@dataclass(frozen=True)
class StreamedLog:
    """Logged-in users' events and quarantined lines, appended exactly once by Spark's file sink.

    The table is not partitioned by date: files already arrive in roughly chronological order, and
    late events would add small files to many old partitions in every micro-batch.
    """

    spark: SparkSession
    path: str

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream with ``file_name`` and ``line`` columns."""
        filtered_df = validate_lines(lines).filter(
            is_logged_in() | (F.col("verdict") != ACCEPTED)
        )
        output_df = filtered_df.withColumn("event_date", times.to_date(F.col("ts")))
        writer = create_checkpointed_writer(output_df, self.path, every).partitionBy(
            "verdict"
        )
        return writer.format("parquet").start(f"{self.path}/table")

    def read(self) -> DataFrame:
        return get_accepted_events(self._triaged())

    def quarantine(self) -> DataFrame:
        return get_rejected_lines(self._triaged())

    def _triaged(self) -> DataFrame:
        schema = extended(VALIDATED_SCHEMA, event_date=DateType())
        return self.spark.read.schema(schema).parquet(f"{self.path}/table")
