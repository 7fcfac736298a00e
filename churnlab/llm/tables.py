"""Helpers for reading and sampling corpus tables and cleaning their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**53


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``.

    Pre-filters to about twice the sample size, so the final sort handles few rows regardless of
    the number of partitions.
    """
    normalized_hash = (
        F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid or conflicting labels."""
    label = F.col(label_col).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(F.col("label").isNotNull())
    )
