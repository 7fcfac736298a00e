"""Append-only, versioned storage for tables and models.

Each write goes to a new directory, ``version=<n>/attempt=<since>-<level>-<id>``, and becomes
visible only once its commit marker exists. A commit covers the versions from ``since`` through its
own: a single version, a compacted range, or a full snapshot. A job that fails midway therefore
leaves the committed state unchanged, and nothing is ever overwritten, moved or deleted. Each path
supports one writer at a time; a batch job that hits a version conflict on commit fails and can be
retried.
"""

import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from churnlab import settings
from churnlab.sources import blocks
from churnlab.sources.schemas import extended
from churnlab.sources.tables import create_local_df

logger = logging.getLogger(__name__)

NO_VERSION = -1
FIRST_VERSION = 0

# Number of commits at one level that triggers compaction into a single commit at the next level.
# Snapshots are never compacted.
WRITES_PER_MERGE = 16
SNAPSHOT_LEVEL = 99

_MARKER = "_COMMITTED"
_ATTEMPT = re.compile(rf"attempt=(\d+)-(\d+)-\w+(?=/{_MARKER}$)")


class WriteConflict(RuntimeError):
    """Raised when another job commits to the same path during a write."""


@dataclass(frozen=True, order=True)
class Commit:
    """A committed directory. Within a version, the commit that sorts first takes precedence."""

    since: int
    level: int
    version: int
    folder: str


class _HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, for any storage that Spark can access."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(conf)

    def exists(self, location: str) -> bool:
        return self._system.exists(self._path(location))

    def matching(self, pattern: str) -> list[str]:
        return [
            f.getPath().toString() for f in self._system.globStatus(self._path(pattern))
        ]

    def touch(self, location: str) -> None:
        self._system.create(self._path(location), False).close()

    def make_folder(self, location: str) -> None:
        self._system.mkdirs(self._path(location))


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versioned commits: full snapshots, deltas and compacted deltas."""

    spark: SparkSession
    path: str

    @contextmanager
    def writing(
        self,
        version: int | None = None,
        level: int = SNAPSHOT_LEVEL,
        since: int | None = None,
    ) -> Iterator[str]:
        """Yield a new directory for ``version`` (default: the next) and commit it on success."""
        last_version = self.version()
        target_version = last_version + 1 if version is None else version
        if (
            level == SNAPSHOT_LEVEL
            or last_version == NO_VERSION
            or target_version == FIRST_VERSION
        ):
            since, level = FIRST_VERSION, SNAPSHOT_LEVEL
        fs = _HadoopFileSystem(self.spark, self.path)
        for skipped_version in range(last_version + 1, target_version):
            fs.make_folder(f"{self.path}/version={skipped_version}")
        attempt = (
            f"{target_version if since is None else since}-{level}-{uuid.uuid4().hex}"
        )
        folder = f"{self.path}/version={target_version}/attempt={attempt}"
        yield folder
        if version is None and self.version() >= target_version:
            raise WriteConflict(
                f"Another job has committed version {target_version} of {self.path}."
            )
        fs.touch(f"{folder}/{_MARKER}")
        logger.info("Committed %s.", folder)

    def writes(self) -> Iterator[Commit]:
        """Yield the active commits, newest first, without listing the versions they supersede."""
        fs = _HadoopFileSystem(self.spark, self.path)

        def is_unused(version: int) -> bool:
            return not fs.exists(f"{self.path}/version={version}")

        # Version directories are contiguous, so find the latest with an exponential search.
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_unused) - 1
        )
        while version >= FIRST_VERSION:
            parent = f"{self.path}/version={version}"
            matches = map(_ATTEMPT.search, fs.matching(f"{parent}/attempt=*/{_MARKER}"))
            commits = [
                Commit(int(m[1]), int(m[2]), version, f"{parent}/{m[0]}")
                for m in matches
            ]
            if commits:
                yield min(commits)
            version = (min(commits).since if commits else version) - 1

    def version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION`` if there is none."""
        return next((commit.version for commit in self.writes()), NO_VERSION)

    def latest(self) -> str:
        """Return the directory of the latest commit."""
        for commit in self.writes():
            return commit.folder
        raise FileNotFoundError(f"Nothing has been committed at {self.path}.")


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A versioned Parquet table. With ``keys``, newer rows replace older rows with the same key.

    Set ``block_key`` to index the table for lookups by that column; see
    :mod:`churnlab.sources.blocks`.
    """

    schema: StructType
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    block_key: str | None = None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._combined(list(self.writes()))

    def history(self, after: int = NO_VERSION) -> DataFrame:
        """Read rows newer than version ``after``, including superseded rows, with ``version``."""
        return self._scan(
            [commit.folder for commit in self.writes() if commit.version > after]
        )

    def history_near(self, keys_df: DataFrame) -> DataFrame:
        """Read :meth:`history`, pruned to blocks that may hold a ``block_key`` in ``keys_df``."""
        fs = _HadoopFileSystem(self.spark, self.path)
        folders = [commit.folder for commit in self.writes()]
        indexed = [
            folder for folder in folders if fs.exists(f"{folder}/{blocks.INDEX}")
        ]
        unindexed = [folder for folder in folders if folder not in indexed]
        return self._scan(
            unindexed
            + blocks.find_blocks_for_keys(keys_df.select(self.block_key), indexed)
        )

    def newest(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key from a subset of :meth:`history`.

        Assumes at most one row per key in each commit.
        """
        window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        ranked_df = history.withColumn("recency", F.row_number().over(window))
        return ranked_df.filter(F.col("recency") == 1).select(*self.schema.names)

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows by ``partition_by`` and ``block_key``, if a block key is set."""
        range_cols = [*self.partition_by, self.block_key]
        return rows.repartitionByRange(*range_cols) if self.block_key else rows

    def append(self, rows: DataFrame) -> None:
        """Append rows to a table without keys. They must be partitioned by :meth:`in_ranges`."""
        self._write(rows, level=0)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with a new snapshot of ``rows``."""
        self._write(self.in_ranges(rows))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert one row per key. Replaying the latest version's write is idempotent."""
        self._write(self.in_ranges(rows), version=version, level=0)
        self.merge_small_writes()

    def merge_small_writes(self) -> None:
        """Compact the newest commits at each level that has reached ``WRITES_PER_MERGE``.

        Tiered compaction keeps both write amplification and the number of active directories
        logarithmic. Compacted rows take the version of the newest commit in the compaction.
        """
        level = 0
        while True:
            commits = list(
                takewhile(lambda commit: commit.level <= level, self.writes())
            )
            if len(commits) < WRITES_PER_MERGE:
                return
            level += 1
            merged_df = self.in_ranges(self._combined(commits))
            self._write(
                merged_df,
                version=commits[0].version,
                level=level,
                since=commits[-1].since,
            )

    def _combined(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._scan([commit.folder for commit in commits])
        return (
            self.newest(rows)
            if self.keys and len(commits) > 1
            else rows.drop("version")
        )

    def _write(self, rows: DataFrame, **commit_options: int) -> None:
        rows = rows.select(*self.schema.names)
        with self.writing(**commit_options) as folder:
            if not self.block_key:
                rows.write.partitionBy(*self.partition_by).parquet(folder)
                return
            sorted_df = rows.sortWithinPartitions(*self.partition_by, self.block_key)
            writer = sorted_df.write.option(
                "maxRecordsPerFile", settings.BLOCK_ROWS.get(self.spark)
            )
            writer.partitionBy(*self.partition_by).parquet(folder)
            blocks.write_index(self.spark, folder, self.schema[self.block_key])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = extended(self.schema, version=LongType())
        if not paths:
            return create_local_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)
