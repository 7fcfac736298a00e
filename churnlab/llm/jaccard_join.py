"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Spark prunes candidates without false negatives, then each task runs a T-occurrence search:

1. Exact deduplication: link documents with identical shingle sets and keep one representative.
2. Prefix filtering: similar sets share many of their smallest shingle hashes, so counting those
   eliminates most documents.
3. Blocking: similar sets also share one of their rarest shingles. Documents connected this way
   form a block (``neighbourhood``); a widely quoted passage does not merge them into one block.
4. Verification: split blocks into tiles of bounded size. Each task indexes one or two tiles and
   uses DivideSkip to find the documents that meet the required overlap.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from churnlab.llm.batches import make_elementwise_udf, encode_utf8
from churnlab.llm.components import connected_components
from churnlab.llm.divide_skip import divide_skip, inverted_lists
from churnlab.llm.hashing import shingle_set
from churnlab.llm.spans import expand_struct_once
from churnlab.operators.joins import join_lookup, salted_join
from churnlab.sources.scratch import stored

# Extra prefix length for step 2, as a percentage of set size, beyond the hashes a match may lack.
EXTRA_PREFIX_PERCENT = 10

# Branching factor of the tree formed by a block's tiles.
TILE_CHILDREN = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles are at least ``percent`` similar.

    ``tile_documents`` and ``tile_shingles`` control the work per search and do not affect results.
    """

    percent: int = 80
    words: int = 5
    tile_documents: int = 128
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "Expected a percent from 1 to 100 and at least one word per shingle."
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum ID).

        ``count_links`` adds ``n_links``, the number of other rows similar to each row. This is
        quadratic in the size of a near-duplicate cluster; without it, documents that are already
        connected are not compared.

        A text shorter than the shingle size yields one shingle. A null or blank text has no
        shingles and no links. Rows that share an ID form one node with the links of all their
        texts. A row with a null ID has no links and a null component.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), encode_utf8().alias("text")
        )
        signature_udf = make_elementwise_udf(
            partial(_compute_signature, words=self.words, percent=self.percent),
            "n_shingles long, digest binary, prefix array<long>",
        )
        signatures = stored(
            texts.select("doc_id", expand_struct_once(signature_udf("text"))),
            "shingle-sets",
        )
        valid_signatures = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = stored(
            valid_signatures.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            ),
            "distinct-sets",
        )

        members = self._neighbourhoods(
            self._candidates(texts, valid_signatures, distinct_sets)
        )
        if count_links:
            unlabelled = members.withColumn("label", F.lit(None).cast("long"))
            links = stored(self._search_tile_pairs(self._tiled(unlabelled)), "links")
            signatures = _with_link_counts(signatures, distinct_sets, links)
        else:
            links = self._connecting_links(members)

        representatives = distinct_sets.filter(F.col("copies") > 1).select(
            "digest", F.col("doc_id").alias("to")
        )
        exact_duplicates = join_lookup(
            valid_signatures.select("digest", "doc_id"),
            representatives,
            ["digest"],
            "inner",
        )
        edges = links.select("doc_id", "to").union(
            exact_duplicates.select("doc_id", "to")
        )
        roots = connected_components(edges)
        return _with_root(signatures.drop("digest", "prefix"), roots, "component_id")

    def one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the minimum ID in each component.

        Ties on ID are broken by the text that sorts first. All rows with a null ID are kept.
        """
        is_representative = F.col("doc_id") == F.col("component_id")
        duplicates = stored(
            self.groups(docs)
            .groupBy("doc_id", "component_id")
            .count()
            .filter(~is_representative | (F.col("count") > 1)),
            "surplus-documents",
        )
        rows = docs.select("doc_id", F.struct("*").alias("row"))
        deduplicated = join_lookup(
            rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        tied_ids = duplicates.filter(is_representative).select("doc_id")
        if not tied_ids.isEmpty():
            tied_rows = join_lookup(rows, tied_ids, ["doc_id"], "left_semi")
            deduplicated = deduplicated.union(
                tied_rows.groupBy("doc_id").agg(
                    F.min_by("row", encode_utf8("row.text"))
                )
            )
        return deduplicated.select("row.*")

    def _candidates(
        self, texts: DataFrame, signatures: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Return the distinct sets that pass the prefix filter, with all their shingles.

        The first k shingles that two similar sets have in common lie within both their prefixes,
        where k is the smaller of the two extra prefix lengths.
        """
        singleton_shingles = (
            signatures.select("doc_id", F.explode("prefix").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("holders") == 1)
            .select("doc_id", F.lit(-1).alias("shared"))
        )
        min_prefix_overlap = F.ceil(self._least_overlap() * EXTRA_PREFIX_PERCENT / 100)
        candidate_ids = (
            signatures.select(
                "doc_id",
                F.size("prefix").alias("shared"),
                min_prefix_overlap.alias("needed"),
            )
            .unionByName(singleton_shingles, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg((F.sum("shared") >= F.min("needed")).alias("promising"))
            .filter("promising")
            .join(distinct_sets, "doc_id", "left_semi")
            .select("doc_id")
        )
        shingle_udf = make_elementwise_udf(
            partial(_digest_and_shingles, words=self.words),
            "digest binary, shingles array<long>",
        )
        candidate_sets = (
            join_lookup(
                texts, stored(candidate_ids, "candidate-ids"), ["doc_id"], "left_semi"
            )
            .select("doc_id", expand_struct_once(shingle_udf("text")))
            .dropDuplicates(["doc_id", "digest"])
        )
        return stored(
            candidate_sets.join(distinct_sets, ["doc_id", "digest"]), "candidate-sets"
        )

    def _neighbourhoods(self, candidates: DataFrame) -> DataFrame:
        """Drop sets that cannot match and assign the rest a ``neighbourhood`` blocking key."""
        postings = candidates.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shared_shingles = stored(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("count"), F.min("doc_id").alias("first"))
            .filter(F.col("count") > 1),
            "shared-shingles",
        )
        # A posting list's ID hashes its length and first entry, with the log length in the high
        # bits so that short lists sort first. The IDs are negative, so they become component roots.
        length_bits = F.shiftleft(F.floor(16 * F.log2("count")) - 2**10, 53)
        list_id = length_bits + F.shiftrightunsigned(F.xxhash64("count", "first"), 11)

        # After dropping its (minimum overlap - 1) longest posting lists, a set still shares at
        # least one list with every match.
        prefix_length = F.size("lists") - self._least_overlap().cast("int") + 1
        rarest_lists = stored(
            salted_join(
                postings, shared_shingles, ["shingle"], "inner", counts=shared_shingles
            )
            .groupBy("doc_id", "n_shingles")
            .agg(F.collect_list(list_id).alias("lists"))
            .filter(prefix_length > 0)
            .withColumn("n_shared", F.size("lists").cast("long"))
            .withColumn(
                "lists",
                F.array_distinct(F.slice(F.sort_array("lists"), 1, prefix_length)),
            ),
            "rarest-lists",
        )
        roots = connected_components(rarest_lists.select("doc_id", F.explode("lists")))
        block_assignments = _with_root(
            rarest_lists.drop("lists"), roots, "neighbourhood"
        )
        initial_state = {"label": F.col("doc_id"), "in_core": F.lit(False)}
        return candidates.join(block_assignments, ["doc_id", "n_shingles"]).withColumns(
            initial_state
        )

    def _connecting_links(self, members: DataFrame) -> DataFrame:
        """Return enough edges to preserve the connected components of the full similarity graph.

        Each tile is first searched together with its parent tile, which connects most of a large
        near-duplicate cluster in linear time. The block's largest component (the core) needs no
        more internal edges, so only documents outside it are then searched against all tiles.
        """
        tiled = stored(self._tiled(members), "tiles")
        tile, other_tile = F.col("tile"), F.col("other")
        children = F.sequence(tile * TILE_CHILDREN + 1, (tile + 1) * TILE_CHILDREN)
        paired = tiled.withColumn("other", F.explode(F.array_append(children, tile)))
        paired = paired.filter(other_tile < F.col("tiles"))
        links = stored(
            self._search(paired, other_tile, tile == other_tile, F.lit(True)), "links"
        )
        unresolved = tiled.filter(F.col("tiles") > 2).select(members.columns)
        if unresolved.isEmpty():
            return links

        roots = connected_components(links.select("doc_id", "to"))
        labelled = stored(_with_root(unresolved, roots, "label"), "labelled-sets")
        cores = (
            labelled.groupBy("neighbourhood", "label")
            .count()
            .groupBy("neighbourhood")
            .agg(F.max(F.struct("count", "label"))["label"].alias("core"))
        )
        with_core_flag = join_lookup(
            labelled, cores, ["neighbourhood"], "inner"
        ).withColumn("in_core", F.col("label") == F.col("core"))
        remaining_links = stored(
            self._search_tile_pairs(self._tiled(with_core_flag)), "links"
        )
        return remaining_links.select("doc_id", "to").union(
            roots.select("node", "root")
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Add a ``tile`` index and ``tiles`` count, numbering core tiles after ``outer_tiles``."""

        def count_tiles(condition: Column) -> Column:
            by_documents = F.count_if(condition) / self.tile_documents
            by_shingles = (
                F.sum(F.when(condition, F.col("n_shingles"))) / self.tile_shingles
            )
            return F.ceil(F.greatest(by_documents, by_shingles))

        in_core = F.col("in_core")
        outer_tiles = F.col("outer_tiles")
        block_stats = members.groupBy("neighbourhood").agg(
            count_tiles(~in_core).alias("outer_tiles"),
            (count_tiles(~in_core) + count_tiles(in_core)).alias("tiles"),
            F.min("n_shingles").alias("smallest"),
        )
        tile_hash = F.xxhash64("digest")
        core_tile = outer_tiles + F.pmod(tile_hash, F.col("tiles") - outer_tiles)
        min_pair_size = F.col("n_shingles") + F.col("smallest")
        return (
            join_lookup(members, block_stats, ["neighbourhood"], "inner")
            .filter(
                (100 + self.percent) * F.col("n_shared") >= self.percent * min_pair_size
            )
            .withColumn(
                "tile",
                F.when(in_core, core_tile).otherwise(F.pmod(tile_hash, outer_tiles)),
            )
        )

    def _search_tile_pairs(self, tiled: DataFrame) -> DataFrame:
        """Search every pair of tiles in a block, except pairs within the core."""
        tile, other_tile = F.col("tile"), F.col("other")
        n_other_tiles = F.when(F.col("in_core"), F.col("outer_tiles")).otherwise(
            F.col("tiles")
        )
        other_tile_ids = F.explode(F.sequence(F.lit(0), n_other_tiles - 1))
        paired = tiled.filter(n_other_tiles > 0).withColumn("other", other_tile_ids)
        pair_id = F.least(tile, other_tile) * F.col("tiles") + F.greatest(
            tile, other_tile
        )
        return self._search(paired, pair_id, tile <= other_tile, tile >= other_tile)

    def _search(
        self,
        candidates: DataFrame,
        search_id: Column,
        is_query: Column,
        is_indexed: Column,
    ) -> DataFrame:
        percent = self.percent
        # Hash partitioning would spread a large block's searches unevenly across tasks.
        n_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = F.pmod(
            F.hash("neighbourhood") + search_id, F.lit(n_partitions)
        ).cast("int")
        search_columns = {
            "task": partition_id,
            "search": search_id,
            "asks": is_query,
            "indexed": is_indexed,
        }
        return (
            candidates.withColumns(search_columns)
            .select(
                "neighbourhood",
                *search_columns,
                "doc_id",
                "digest",
                "label",
                "copies",
                "shingles",
            )
            .repartitionById(n_partitions, "task")
            .groupBy("task", "neighbourhood", "search")
            .applyInArrow(
                lambda table: _link_sets(table, percent),
                "doc_id long, digest binary, to long, links long",
            )
        )

    def _least_overlap(self) -> Column:
        return F.ceil(F.col("n_shingles") * self.percent / 100)


def _with_root(df: DataFrame, roots: DataFrame, output_column: str) -> DataFrame:
    joined = join_lookup(
        df, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn(output_column, F.coalesce("root", "doc_id")).drop("root")


def _with_link_counts(
    signatures: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    counts = (
        links.select("digest", "links")
        .union(
            distinct_sets.filter(F.col("copies") > 1).select(
                "digest", F.col("copies") - 1
            )
        )
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )
    n_links = F.when(F.col("doc_id").isNotNull(), F.col("n_links"))
    joined = join_lookup(signatures, counts, ["digest"], "left")
    return joined.withColumn("n_links", F.zeroifnull(n_links))


def _digest_and_shingles(text: bytes, words: int) -> tuple[bytes, np.ndarray]:
    shingles = shingle_set(text, words)
    return xxh3_128_digest(shingles), shingles


def _compute_signature(
    text: bytes, words: int, percent: int
) -> tuple[int, bytes, np.ndarray]:
    """Return a text's shingle count, shingle set digest and prefix of smallest hashes."""
    digest, shingles = _digest_and_shingles(text, words)
    size = len(shingles)
    max_missing = size * (100 - percent) // 100
    extra_length = (size * EXTRA_PREFIX_PERCENT + 99) // 100
    return size, digest, shingles[: max_missing + extra_length]


def _link_sets(table: pa.Table, percent: int) -> pa.Table:
    """Match each query set (``asks``) against the ``indexed`` sets that precede it.

    Returns the matched sets, each with the minimum ID it is now connected to and the number of
    documents its matches represent. Sets with the same ``label`` are already connected, and labels
    are merged as matches are found. If the labels are null, all pairs are considered.
    """
    table = table.sort_by(
        [("asks", "ascending"), ("indexed", "descending"), ("digest", "ascending")]
    )
    shingles = table["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    posting_lists = inverted_lists(shingles.flatten().to_numpy(), sizes)
    shared_counts = np.array(
        [sum(entry.weight for entry in lists) for lists in posting_lists]
    )
    is_indexed = table["indexed"].to_numpy()
    doc_counts = table["copies"].to_numpy()
    compare_all = table["label"].null_count > 0
    labels = table["doc_id" if compare_all else "label"].to_numpy().copy()
    link_counts = np.zeros(len(table), np.int64)

    for query in np.flatnonzero(table["asks"].to_numpy()):
        min_overlap = -(-percent * (sizes + sizes[query]) // (100 + percent))
        is_candidate = is_indexed & (
            np.minimum(shared_counts, shared_counts[query]) >= min_overlap
        )
        candidates = np.flatnonzero(is_candidate[:query])
        while len(
            candidates := candidates[
                compare_all | (labels[candidates] != labels[query])
            ]
        ):
            hits = divide_skip(
                posting_lists[query],
                int(min_overlap[candidates].min()),
                candidates.tolist(),
            )
            match = next(
                (other for other, overlap in hits if overlap >= min_overlap[other]),
                None,
            )
            if match is None:
                break
            pair = [query, match]
            link_counts[pair] += doc_counts[pair[::-1]]
            labels[labels == labels[pair].max()] = labels[pair].min()
            candidates = candidates[candidates > match]
    result = table.select(["doc_id", "digest"]).append_column("to", [labels])
    return result.append_column("links", [link_counts]).filter(link_counts > 0)
