"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.batches import iter_rows
from churnlab.operators.joins import join_lookup
from churnlab.sources.scratch import stored

# Number of nodes a task holds in its in-memory union-find forest before flushing.
FOREST_NODES = 500_000

_STARS = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest ID in its component.

    Root nodes do not get a row of their own.

    Iterations alternate the small-star and large-star steps of Kiveris et al. (2014), so even long
    chains converge quickly. Edges are merged within each partition, both before and after
    repartitioning by their larger endpoint. Each root's parent is looked up with a broadcast or
    salted join, so no single task receives all the nodes of a large component.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    ).filter(F.col("node") != F.col("root"))
    while True:
        edges_df = stored(
            _merge_within_partitions(
                _merge_within_partitions(edges_df).repartition("node")
            ),
            "stars",
        )
        unconverged_df = stored(_find_unconverged_nodes(edges_df), "unsettled-nodes")
        if unconverged_df.isEmpty():
            return edges_df
        edges_df = join_lookup(edges_df, unconverged_df, ["root"], "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or with a parent and children."""
    endpoints_df = edges_df.select(
        F.col("node").alias("root"), F.col("root").alias("parent")
    ).unionByName(edges_df.select("root"), allowMissingColumns=True)
    return (
        endpoints_df.groupBy("root")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("edges"))
        .filter(F.col("parent").isNotNull() & (F.col("edges") > 1))
        .drop("edges")
    )


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Merge each partition's edges into stars, sorting first to keep task retries deterministic."""
    sorted_df = edges_df.sortWithinPartitions("node", "root")
    return sorted_df.mapInArrow(_merge_into_stars, "node long, root long")


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on edges sorted by node, linking each node to its smallest reachable node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def build_star_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], _STARS
        )

    prev_node = None
    for node, neighbor in iter_rows(batches):
        if node != prev_node and len(parents) >= FOREST_NODES:
            yield build_star_batch()
            parents.clear()
        prev_node = node
        min_root, max_root = sorted((find_root(node), find_root(neighbor)))
        if min_root != max_root:
            parents[max_root] = min_root
    yield build_star_batch()
