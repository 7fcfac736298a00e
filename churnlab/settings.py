"""Resource limits that can be overridden in the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table; larger tables use a shuffle join.
BROADCAST_BYTES = Setting("spark.churnlab.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per join key in one shuffle join task before the key is salted.
HOT_KEY_ROWS = Setting("spark.churnlab.hotKeyRows", 1_000_000)

# Users per training set partition. A model fit runs about a hundred tasks on each partition.
USERS_PER_PARTITION = Setting("spark.churnlab.usersPerPartition", 25_000)

# Maximum concurrent model fits. Each fit caches its own copy of the training data.
CONCURRENT_FITS = Setting("spark.churnlab.concurrentFits", 12)

# Maximum input bytes per micro-batch, so that a large backlog is committed incrementally.
STREAM_BATCH_BYTES = Setting("spark.churnlab.streamBatchBytes", 512 * 1024**3)

# Rows per file in tables used for key lookups. A lookup reads whole files.
BLOCK_ROWS = Setting("spark.churnlab.blockRows", 1_000_000)
