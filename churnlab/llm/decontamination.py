"""Detect documents that contain an exact or approximate match of a benchmark item.

Items are indexed in blocks of bounded size. Each task scans its own documents against the index in
one pass per block, so an item that appears in many documents does not become a hot key.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.batches import make_elementwise_udf, encode_utf8
from churnlab.llm.cgk import ItemIndex, hash_normalized_words
from churnlab.llm.spans import eval_once
from churnlab.operators.joins import join_lookup, union_all
from churnlab.sources.scratch import stored

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int>>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that contain benchmark items.

    A passage matches an item if their word-level edit distance (insertions, deletions and
    substitutions) is at most ``edit_percent`` percent of the item's word count, ignoring case and
    punctuation. Every match is verified, and exact matches are always found. ``recall`` is the
    minimum recall at the maximum allowed edit distance. Items with fewer than ``min_words`` words,
    including null and blank items, are treated as common phrases and never match.

    Benchmark text is indexed in blocks of about ``block_chars`` characters.
    """

    edit_percent: int = 20
    recall: float = 0.95
    min_words: int = 5
    block_chars: int = 2_000_000

    def matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and ``matches`` (``item_id`` and minimum ``edits``).

        ``benchmark_df`` must have ``item_id`` and ``text`` columns. Its rows are deduplicated, but
        distinct items with the same text are all reported.
        """
        annotated_df = self._with_matches(
            docs_df.select("doc_id", "text"), benchmark_df
        )
        return annotated_df.select(
            "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
        )

    def clean(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return the rows of ``docs_df`` that match no benchmark item, preserving all columns."""
        return (
            self._with_matches(docs_df, benchmark_df)
            .filter(F.size("matches") == 0)
            .select("row.*")
        )

    def _with_matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        items_df = (
            benchmark_df.select("item_id", "text")
            .filter(F.col("text").isNotNull())
            .distinct()
        )
        total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 1
        num_blocks = math.ceil(total_chars / self.block_chars)

        def search_block(block_id: int) -> Column:
            return self._search(
                items_df.filter(
                    F.pmod(F.hash("item_id", "text"), num_blocks) == block_id
                )
            )

        hashed_df = docs_df.select(
            F.struct("*").alias("row"),
            "text",
            F.sha2(encode_utf8(), 256).alias("digest"),
        )
        if num_blocks == 1:
            return hashed_df.select(
                "row", eval_once(F.sort_array(search_block(0))).alias("matches")
            )

        # Materialize each block's matches so its index is released before the next one is built.
        match_dfs = [
            stored(
                hashed_df.select(
                    "digest", F.explode(search_block(block_id)).alias("match")
                ),
                "matches",
            )
            for block_id in range(num_blocks)
        ]
        matches_df = (
            union_all(match_dfs)
            .groupBy("digest")
            .agg(F.collect_set("match").alias("found"))
        )
        matches = F.sort_array(F.coalesce("found", F.array())).alias("matches")
        return join_lookup(
            hashed_df.drop("text"), matches_df, ["digest"], "left"
        ).select("row", matches)

    def _search(self, block_df: DataFrame) -> Column:
        """Index one block of items and return an expression for their matches in column ``text``."""
        ids_by_text = defaultdict(list)
        for item_id, text in block_df.collect():
            ids_by_text[text].append(item_id)
        items = {
            text: hashes
            for text in ids_by_text
            if len(hashes := hash_normalized_words(text)) >= self.min_words
        }
        if not items:
            return F.array().cast(_MATCHES_SCHEMA)
        index = ItemIndex(list(items.values()), self.edit_percent, self.recall)
        search_fn = partial(
            _search_text, index=index, ids=[ids_by_text[text] for text in items]
        )
        return make_elementwise_udf(search_fn, _MATCHES_SCHEMA)(encode_utf8())


def _search_text(
    text: bytes, index: ItemIndex, ids: list[list[int]]
) -> list[tuple[int, int]]:
    matches = index.search(hash_normalized_words(text.decode(errors="replace")))
    return [
        (item_id, edits) for item_idx, edits in matches for item_id in ids[item_idx]
    ]
