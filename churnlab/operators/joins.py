"""Union and join helpers, mainly for joining a large, skewed table to a lookup with unique keys."""

import logging
from collections.abc import Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from churnlab import settings
from churnlab.sources.scratch import materialize

logger = logging.getLogger(__name__)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_by_user(dfs: Sequence[DataFrame]) -> DataFrame:
    """Full outer join DataFrames that have one row per user on ``user_id``."""
    return reduce(lambda left, right: left.join(right, "user_id", "full"), dfs)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    unique_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table without sending all rows of a hot key to one task.

    The lookup is materialized and its size estimated. If small enough, it is broadcast and ``df``
    is not shuffled. Otherwise hot keys are salted, unless ``unique_rows`` indicates there are none.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return Lookup(lookup).join(df, keys, how, unique_rows)


class Lookup:
    """A lookup table, materialized and sized once for reuse across :func:`join_lookup` joins."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        self._is_small = _fits_broadcast(self.table)

    def narrowed(self, table: DataFrame) -> "Lookup":
        """Return a lookup for a subset of these rows and columns, reusing the size check."""
        subset = copy(self)
        subset.table = table
        return subset

    def join(
        self, df: DataFrame, keys: Sequence[str], how: str, unique_rows: bool = False
    ) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(self.table), list(keys), how)
        if unique_rows:
            return df.join(self.table.hint("merge"), list(keys), how)
        return salted_join(df, self.table, keys, how, df.groupBy(*keys).count())

    def join_counted(
        self, df: DataFrame, keys: Sequence[str], partition_id: Column
    ) -> DataFrame:
        """Run an inner :meth:`join` using the lookup's precomputed ``count`` of rows per key.

        Hot keys are salted by ``partition_id``, the row's partition before any join. The current
        partition is unsuitable in chained joins, as an earlier one may have colocated a key's rows.
        """
        if self._is_small:
            return self.join(df, keys, "inner").drop("count")
        rows_per_task = settings.HOT_KEY_ROWS.get(df.sparkSession)
        hot_keys = self.table.filter(F.col("count") > rows_per_task).select(
            *keys, "count"
        )
        annotated = join_lookup(df, hot_keys, keys, "left").withColumn(
            "_origin", partition_id
        )
        num_salts = F.coalesce(F.ceil(F.col("count") / rows_per_task), F.lit(1))
        return _join_with_salts(annotated, self.table, keys, "inner", num_salts).drop(
            "_origin", "count"
        )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, counts: DataFrame
) -> DataFrame:
    """Join with hot keys salted in proportion to their size, replicating lookup rows per salt.

    ``counts`` must contain the row ``count`` of every potentially hot key.
    """
    rows_per_task = settings.HOT_KEY_ROWS.get(df.sparkSession)
    num_salts = F.ceil(F.col("count") / rows_per_task).cast("int").alias("_salts")
    hot_keys = materialize(
        counts.filter(F.col("count") > rows_per_task).select(*keys, num_salts)
    )
    max_salts = hot_keys.agg(F.max("_salts")).first()[0]
    if max_salts is None:
        return df.join(lookup.hint("merge"), list(keys), how)

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    df = df.withColumn("_origin", F.spark_partition_id())
    if _fits_broadcast(hot_keys):
        hot_keys = F.broadcast(hot_keys)
        annotated = df.join(hot_keys, list(keys), "left")
    else:
        annotated = _join_with_salts(df, hot_keys, keys, "left", F.lit(max_salts))
    annotated_lookup = lookup.join(hot_keys, list(keys), "left")
    joined = _join_with_salts(
        annotated, annotated_lookup, keys, how, F.coalesce("_salts", F.lit(1))
    )
    return joined.drop("_origin", "_salts")


def _join_with_salts(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, num_salts: Column
) -> DataFrame:
    salted = df.withColumn("_salt", F.pmod("_origin", num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated hash relation size (values plus row overhead) against the limit."""
    row_bytes = sum(
        (_estimate_value_bytes(field) for field in df.schema), F.lit(32).cast("long")
    )
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    limit = settings.BROADCAST_BYTES.get(df.sparkSession)
    logger.info(
        "Lookup %s takes %d bytes; up to %d are broadcast.", df.columns, size, limit
    )
    return size <= limit


def _estimate_value_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return F.lit(8)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0))
    return 16 + F.coalesce(F.octet_length(value.cast(StringType())), F.lit(0))
