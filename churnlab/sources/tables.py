"""Readers for Parquet input tables, each stored as a file or directory ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from churnlab import settings
from churnlab.functions.events import is_logged_in
from churnlab.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_member_events(
    spark: SparkSession, data_dir: str, name: str = "activity_log"
) -> DataFrame:
    """Read the events of logged-in users. Guests are excluded because they cannot be identified."""
    return read_table(spark, data_dir, name).where(is_logged_in())


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits the bytes read per micro-batch."""
    return spark.readStream.option(
        "maxBytesPerTrigger", settings.STREAM_BATCH_BYTES.get(spark)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    # A file stream needs a directory or a glob; the braces make single-file tables work too.
    # Spark does not fail on a glob with no matches, so validate the path with a batch read first.
    read_table(spark, data_dir, name)
    return (
        create_file_stream_reader(spark)
        .schema(TABLES[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as model parameters or weights."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
