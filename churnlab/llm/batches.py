"""Memory-efficient helpers for applying Python functions to text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Stay below Spark's 64 MiB default, since several copies of each batch are held off-heap.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

# Maximum rows of an Arrow batch to materialize as Python objects at once.
SLICE_ROWS = 256


def encode_utf8(column: str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def make_elementwise_udf(
    func: Callable[[Any], Any], result_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value of a column."""
    set_default_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slice_batches(batches):
            yield pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return F.arrow_udf(apply, result_type)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield zero-copy slices of at most ``SLICE_ROWS`` rows from each batch."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))
