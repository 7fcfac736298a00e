"""Shared trigger, checkpoint and state store configuration for streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the rows each micro-batch changed; snapshots are taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_checkpointed_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``path``.

    It triggers at the given ``interval`` or, without one, processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{path}/checkpoint"
    ).trigger(**trigger)


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, which lets state exceed the JVM heap.

    Explicitly configured settings are left unchanged.
    """
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
