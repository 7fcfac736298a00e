"""Running sums and numbering over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlab.functions.values import flag
from churnlab.sources.scratch import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"


def running_sums(
    rows: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the group total ``<column>_total``."""
    cumulative = {
        f"{name}_so_far": F.sum(name).over(_so_far(window)) for name in columns
    }
    totals = {
        f"{name}_total": F.sum(name).over(_with_unbounded_frame(window))
        for name in columns
    }
    return rows.withColumns(cumulative | totals)


class RangePartitionedWindow:
    """A distributed window grouped by ``keys``, which must not be null, and sorted by ``order``.

    A standard window sends a whole group to one task. This class range-partitions rows into evenly
    sized slices, runs the window within each, and adds offsets for the group's other slices. Range
    boundaries are sampled, so the slices are materialized to keep them consistent across steps.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Order):
        partitioned = rows.repartitionByRange(*keys, *order)
        self._sliced = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id())
        )
        self._slices = max(1, self._sliced.rdd.getNumPartitions())
        self._piece = [*keys, _SLICE]
        self._within = Window.partitionBy(*self._piece).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)

    @property
    def rows(self) -> DataFrame:
        """The materialized input rows."""
        return self._sliced.drop(_SLICE)

    def running_sums(self, columns: Sequence[str]) -> DataFrame:
        """Compute :func:`running_sums` across all slices of each group."""
        return self._running_sums(self._sliced, columns)

    def ranked(self, output_column: str) -> DataFrame:
        """Add ``output_column`` with the 1-based row number within each group."""
        numbered = self._running_sums(
            self._sliced.withColumn("_one", F.lit(1)), ["_one"]
        )
        return numbered.select(
            *self.rows.columns, F.col("_one_so_far").alias(output_column)
        )

    def numbered_runs(self, column: str) -> DataFrame:
        """Number each group's runs of equal, non-null ``column`` values as ``run`` of ``runs``."""
        is_run_start = flag(~F.lag(column).over(self._within).eqNullSafe(F.col(column)))
        flagged = self._one_task_per_slice(self._sliced).withColumn(
            "_starts", is_run_start
        )
        local_runs = running_sums(
            flagged, self._within, ["_starts"]
        ).withColumnsRenamed({"_starts_so_far": "run", "_starts_total": "runs"})

        # A run that crosses a slice boundary is counted on both sides, so subtract the duplicate.
        is_continuation = flag(
            F.lag("closes_with").over(self._across) == F.col("opens_with")
        )
        slice_stats = (
            local_runs.filter(F.col("_starts") == 1)
            .groupBy(*self._piece)
            .agg(
                F.count("*").alias("started"),
                F.min_by(column, "run").alias("opens_with"),
                F.max_by(column, "run").alias("closes_with"),
            )
            .withColumn("new_runs", F.col("started") - is_continuation)
        )
        offsets = {
            "run": F.sum("new_runs").over(_so_far(self._across)) - F.col("started"),
            "runs": F.sum("new_runs").over(_with_unbounded_frame(self._across))
            - F.col("started"),
        }
        return self._add_carry(local_runs.drop("_starts"), slice_stats, offsets)

    def _running_sums(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        local_sums = running_sums(
            self._one_task_per_slice(sliced), self._within, columns
        )
        slice_stats = sliced.groupBy(*self._piece).agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        offsets = {}
        for name in columns:
            offsets[f"{name}_so_far"] = F.sum(name).over(_so_far(self._across)) - F.col(
                name
            )
            offsets[f"{name}_total"] = F.sum(name).over(
                _with_unbounded_frame(self._across)
            ) - F.col(name)
        return self._add_carry(local_sums, slice_stats, offsets)

    def _one_task_per_slice(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice ID, as the window's own hash partitioning would be uneven."""
        return sliced.repartitionById(self._slices, _SLICE)

    def _add_carry(
        self,
        local_results: DataFrame,
        slice_stats: DataFrame,
        offsets: Mapping[str, Column],
    ) -> DataFrame:
        """Evaluate ``offsets`` on ``slice_stats`` and add each to its ``local_results`` column."""
        columns = [name for name in local_results.columns if name != _SLICE]
        if self._slices == 1:
            return local_results.select(*columns)
        # Only a slice's first and last group can span multiple slices, so the broadcast has at
        # most two rows per slice, regardless of the number of groups.
        boundary_offsets = slice_stats.select(
            *self._piece,
            F.count("*").over(_with_unbounded_frame(self._across)).alias("_pieces"),
            *[offset.alias(f"_carry_{name}") for name, offset in offsets.items()],
        ).filter(F.col("_pieces") > 1)
        adjusted = {
            name: F.col(name) + F.coalesce(f"_carry_{name}", F.lit(0))
            for name in offsets
        }
        joined = local_results.join(F.broadcast(boundary_offsets), self._piece, "left")
        return joined.withColumns(adjusted).select(*columns)


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
