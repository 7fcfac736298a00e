"""Ingest raw log files into a typed table, quarantining invalid lines.

Accepted events and rejected lines share one table, partitioned by ``verdict``. This lets a single
write parse each line once and commit both atomically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlab.sources import json_lines
from churnlab.sources.json_lines import ACCEPTED, BLANK
from churnlab.sources.schemas import EVENTS, extended
from churnlab.sources.versioned import VersionedTable

VALIDATED_SCHEMA = extended(
    EVENTS, file_name=StringType(), line=StringType(), verdict=StringType()
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, keeping the event fields if accepted and the raw text if rejected."""
    is_accepted = F.col("verdict") == ACCEPTED
    parsed = json_lines.parse_lines(lines).filter(F.col("verdict") != BLANK)
    return parsed.select(
        *[F.when(is_accepted, F.col(name)).alias(name) for name in EVENTS.names],
        "file_name",
        F.when(~is_accepted, F.col("line")).alias("line"),
        "verdict",
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the file name, raw text and ``reason`` for each rejected line."""
    rejected = validated.filter(F.col("verdict") != ACCEPTED)
    return rejected.select("file_name", "line", F.col("verdict").alias("reason"))


@dataclass(frozen=True)
class IngestedLog:
    """A typed table ingested from raw log files, stored at ``path``."""

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame) -> None:
        """Validate the raw lines and overwrite the table in a single commit."""
        self._table().replace(validate_lines(lines))

    def require_events(self) -> None:
        """Raise if every line was rejected."""
        json_lines.require_accepted(self._table().read())

    def read(self) -> DataFrame:
        """Return one row per accepted line, including guest events and duplicates."""
        return json_lines.get_accepted_events(self._table().read())

    def quarantine(self) -> DataFrame:
        """Return one row per rejected line."""
        return get_rejected_lines(self._table().read())

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, VALIDATED_SCHEMA, partition_by=("verdict",)
        )
