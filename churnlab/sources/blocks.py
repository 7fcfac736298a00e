"""File-level data skipping for key lookups in large, sorted datasets.

Each file, or *block*, covers a narrow key range. A small min/max index is stored with the files, so
a lookup never lists or opens files that cannot match, however scattered its keys are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnlab.operators.joins import union_all
from churnlab.operators.ordered import RangePartitionedWindow

INDEX = "_index/ranges"

# Up to this many blocks, a full scan is faster than an index lookup.
FEW_BLOCKS = 16


def write_index(spark: SparkSession, folder: str, key: StructField) -> None:
    """Write each block's min and max key to the index if there are more than ``FEW_BLOCKS``."""
    df = spark.read.schema(StructType([key])).parquet(folder)
    if len(df.inputFiles()) > FEW_BLOCKS:
        # Besides the key, the scan has one column per partition directory level.
        block = F.substring_index("_metadata.file_path", "/", -len(df.columns)).alias(
            "block"
        )
        key_bounds = F.min(key.name).alias("low"), F.max(key.name).alias("high")
        df.groupBy(block).agg(*key_bounds).write.parquet(f"{folder}/{INDEX}")


def find_blocks_for_keys(keys: DataFrame, folders: Sequence[str]) -> list[str]:
    """Return the paths of indexed blocks whose range covers a value in the single-column ``keys``.

    Keys and range bounds are sorted together. A block matches if the running key count increases
    between its lower and upper bounds. Only matching paths are collected, as for any file scan.
    """
    if not folders:
        return []
    ranges = union_all(
        [
            keys.sparkSession.read.parquet(f"{folder}/{INDEX}").withColumn(
                "block", F.concat(F.lit(f"{folder}/"), "block")
            )
            for folder in folders
        ]
    )
    keys_and_bounds = (
        ranges.select("low", F.lit(-1), "block")
        .union(keys.distinct().select("*", F.lit(0), F.lit(None)))
        .union(ranges.select("high", F.lit(1), "block"))
        .toDF("key", "side", "block")
        .withColumn("keys", (F.col("side") == 0).cast("long"))
    )
    matching_blocks = (
        RangePartitionedWindow(keys_and_bounds, [], ["key", "side"])
        .running_sums(["keys"])
        .filter(F.col("side") != 0)
        .groupBy("block")
        .agg((F.max("keys_so_far") > F.min("keys_so_far")).alias("needed"))
        .filter("needed")
    )
    return [row.block for row in matching_blocks.collect()]
