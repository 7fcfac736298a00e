"""Frequency tables, top-k lists and vocabularies for arbitrary columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import SEED
from churnlab.operators.joins import join_lookup
from churnlab.operators.ordered import Order, RangePartitionedWindow
from churnlab.sources.scratch import materialize

# Expected sample count of a value whose relative frequency equals the error tolerance.
SAMPLED_PER_ERROR = 50


def as_dimensions(columns: Sequence[str]) -> dict[str, Column]:
    """Map each name to its column, for use as dimensions."""
    return {name: F.col(name) for name in columns}


def unpivot_dimensions(
    rows: DataFrame, dimensions: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot dimensions to long format: ``id_columns``, ``dimension`` and a string ``value``."""
    wide = rows.select(
        *id_columns,
        *[expr.cast("string").alias(name) for name, expr in dimensions.items()]
    )
    return wide.unpivot(list(id_columns), list(dimensions), "dimension", "value")


def count_values(
    rows: DataFrame,
    dimensions: Mapping[str, Column],
    keys: Sequence[str] = (),
    weight: str | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """Count rows by ``keys``, ``dimension`` and ``value`` in a single pass.

    ``weight`` names a count column, for pre-aggregated input.
    """
    weighted = rows.withColumn("count", F.col(weight) if weight else F.lit(1))
    values = unpivot_dimensions(weighted, dimensions, [*keys, "count"])
    if not keep_null:
        values = values.filter(F.col("value").isNotNull())
    return values.groupBy(*keys, "dimension", "value").agg(
        F.sum("count").alias("count")
    )


def count_derived_values(
    rows: DataFrame,
    sources: Sequence[str],
    dimensions: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`count_values`, but parse once per distinct source value instead of per row.

    Each dimension must depend on a single source column and be null when that column is null.
    """
    per_source = rows.groupingSets(
        [[*keys, source] for source in sources], *keys, *sources
    )
    return count_values(per_source.count(), dimensions, keys, weight="count")


def with_shares(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a ``share`` column: ``count`` divided by its group's total.

    The totals are broadcast, so ``group_keys`` must be low-cardinality columns whose values are
    fixed by the code, such as dimension names, targets and 0/1 labels.
    """
    counts = materialize(counts)
    totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("total"))
    joined = counts.join(F.broadcast(totals), list(group_keys))
    return joined.withColumn("share", F.col("count") / F.col("total")).drop("total")


def get_top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def count_frequent_values(
    values: DataFrame, total_rows: int, k: int, error: float
) -> DataFrame:
    """Return exact counts of the most frequent values, skipping the long tail.

    A fixed-size sample of the ``total_rows`` values selects at least ``k`` candidates, and only
    those are counted. A value with a relative frequency of twice ``error`` is missed with a
    probability below one in ten million.
    """
    (column,) = values.columns
    fraction = min(1.0, SAMPLED_PER_ERROR / error / max(total_rows, 1))
    sample_counts = values.sample(fraction, SEED).groupBy(column).count()
    most_frequent = sample_counts.orderBy(F.desc("count"), column).limit(
        k + math.ceil(1 / error)
    )
    candidates = materialize(most_frequent.select(column))
    if candidates.count() < k:
        candidates = candidates.union(
            values.distinct().orderBy(column).limit(k)
        ).distinct()
    return (
        join_lookup(values, candidates, [column], "left_semi").groupBy(column).count()
    )


def build_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``value`` and its ``count`` per string column (``dimension``).

    ``place`` is the zero-based index within a column, in code point order. Supports any cardinality.
    """
    counts = count_values(rows, as_dimensions(columns))
    ranked = RangePartitionedWindow(counts, ["dimension"], ["value"]).ranked("place")
    return ranked.withColumn("place", (F.col("place") - 1).cast("int"))
