"""Persist intermediate results to a shared scratch directory so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, or the context's checkpoint directory.

    If neither is set, create a temporary directory in local mode. On a cluster, raise
    ``ValueError`` instead, because a local directory would not be accessible from other nodes.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs without an explicit output path."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the scratch directory so it can be reused without recomputation."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the scratch directory and read it back.

    Use this for intermediate results that grow with the input. Unlike a checkpoint, the table is
    compressed and supports column pruning. Spark removes the upstream shuffle files right after
    the write, so a chain of such steps only needs enough disk space for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)
