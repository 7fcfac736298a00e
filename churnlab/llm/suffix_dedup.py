"""Exact substring deduplication: remove every byte covered by a long, repeated substring.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix
array, so comparing adjacent prefixes identifies the unique ones. A corpus-wide suffix array would
shuffle tens of bytes per byte of text, so it is built in shards instead:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Equal
   windows have the same anchor, so they are partitioned into the same shard.
2. Consecutive windows usually share an anchor and are shuffled together as a *segment* of text.
   Identical segments are deduplicated and shuffled once, with an occurrence count.
3. A segment that shares its anchor with no other needs no sorting, so it is not sent to a shard.
   Segments of a skewed anchor that would overflow a shard are repartitioned by longer substrings.
4. Each shard is suffix-sorted by the difference-cover algorithm, and adjacent windows are compared.

Only unique windows are mapped back to their documents, since each has exactly one position; all
others are duplicates. A passage with a billion copies therefore costs one row per task and no join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnlab.llm import spans
from churnlab.llm.batches import set_default_arrow_batch_size, iter_rows, encode_utf8
from churnlab.llm.difference_cover import MAX_SYMBOLS, equal_to_next, suffix_array
from churnlab.llm.hashing import ngram_hashes, is_run_start, word_hashes
from churnlab.operators.joins import salted_join, union_all
from churnlab.sources.scratch import stored

# Windows per block when computing a text's anchors. Offsets in a block must fit ``_OFFSET_BITS``.
BLOCK_WINDOWS = 2**15
_OFFSET_BITS = 18
MAX_WINDOW_BYTES = 2**17

# Segments per Arrow batch, and the size in bytes at which a shard stops accepting new anchors.
BATCH_SEGMENTS = 20_000
SHARD_BYTES = 2**16

# Factor by which each round narrows the band of anchor offsets in a skewed group.
BAND_FACTOR = 12

_BYTE_HASHES = word_hashes([bytes([value]) for value in range(256)])

# Inclusive range of UTF-8 continuation bytes.
_CONTINUATION_BYTE_RANGE = (b"\x80", b"\xbf")

# Texts are keyed by document ID and checksum, since IDs may be null or duplicated.
_TEXT_KEYS = ["owner", "checksum"]
_POSITION_KEYS = [*_TEXT_KEYS, "start"]
_RUNS_SCHEMA = "owner long, checksum int, start int, windows int"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 200, group_pieces: int = 2000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes for each text.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs at another
    position, in the same text or a different one. All occurrences are removed, and substrings
    never cross texts. A span boundary may split a character, so ``kept`` is binary. Duplicate rows
    count as separate occurrences, and IDs may be null or duplicated. Segments are treated as
    identical if their 64-bit anchor and content hashes both match.

    ``group_pieces`` caps the segments per anchor in a shard and does not affect the result.
    """
    return _with_duplicate_spans(docs, F.col("doc_id"), min_bytes, group_pieces).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        _remove_spans(F.col("removed")).cast("binary").alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, group_pieces: int = 2000
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each text, keeping all columns.

    Partially covered characters are removed entirely, so valid UTF-8 stays valid and the result
    can be tokenized. Null text stays null, and fully duplicated text becomes empty.
    """
    # Shuffle the text only once, as bytes; the row struct just records whether it was null.
    row = (
        F.struct("*")
        .withField("text", F.when(F.col("text").isNotNull(), ""))
        .alias("row")
    )
    deduped_text = F.concat(
        "row.text", _remove_spans(_expand_to_char_boundaries(F.col("removed")))
    )
    docs_with_spans = _with_duplicate_spans(docs, row, min_bytes, group_pieces)
    return docs_with_spans.select(
        spans.expand_struct_once(F.col("row").withField("text", deduped_text))
    )


def _with_duplicate_spans(
    docs: DataFrame, passthrough: Column, min_bytes: int, group_pieces: int
) -> DataFrame:
    """Return each document's ``passthrough`` column, binary ``text`` and ``removed`` spans."""
    if not 0 < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}.")
    group_pieces = max(
        1, min(group_pieces, (MAX_SYMBOLS - SHARD_BYTES) // (2 * min_bytes))
    )
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        passthrough,
        F.zeroifnull(F.col("doc_id").cast("long")).alias("owner"),
        F.hash(encode_utf8()).alias("checksum"),
        encode_utf8().alias("text"),
    )
    segments = texts.select(*_TEXT_KEYS, "text").mapInArrow(
        partial(_split_into_segments, min_bytes=min_bytes),
        f"{_RUNS_SCHEMA}, offset int, anchor long, content long",
    )
    segments_by_text = stored(
        _group_segments_by_text(stored(_deduplicate_segments(segments), "pieces")),
        "pieces-by-text",
    )

    candidates = _with_segment_content(texts, segments_by_text, min_bytes)
    shards = _split_skewed_anchors(candidates, min_bytes, group_pieces).repartition(
        "anchor"
    )
    shard_unique_runs = (
        shards.sortWithinPartitions("anchor")
        .select("anchor", "content", "copies", *_POSITION_KEYS)
        .mapInArrow(
            partial(_find_unique_runs_by_shard, min_bytes=min_bytes), _RUNS_SCHEMA
        )
    )
    unique_runs = (
        stored(shard_unique_runs, "unique-windows")
        .select(*_TEXT_KEYS, F.array(_window_span()).alias("alone"))
        .union(segments_by_text.select(*_TEXT_KEYS, "alone"))
        .groupBy(*_TEXT_KEYS)
        .agg(spans.merge_spans(F.flatten(F.collect_list("alone"))).alias("unique"))
    )
    texts_with_runs = texts.join(stored(unique_runs, "unique-runs"), _TEXT_KEYS, "left")
    return texts_with_runs.withColumn("removed", _duplicate_byte_spans(min_bytes))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping their total ``copies`` and one arbitrary position."""
    copies = F.sum("copies") if "copies" in segments.columns else F.count("*")
    return segments.groupBy("anchor", "content", "offset", "windows").agg(
        copies.alias("copies"), *[F.first(name).alias(name) for name in _POSITION_KEYS]
    )


def _with_anchor_counts(segments: DataFrame) -> DataFrame:
    """Add the segment ``count`` per anchor, or null if the anchor needs no suffix sorting.

    Duplicated segments whose anchor needs no sorting are dropped.
    """
    shared_anchors = stored(
        segments.groupBy("anchor")
        .agg(F.count("*").alias("count"), F.min("copies").alias("fewest"))
        .filter((F.col("count") > 1) & (F.col("fewest") == 1))
        .drop("fewest"),
        "contested-anchors",
    )
    return salted_join(
        segments, shared_anchors, ["anchor"], "left", counts=shared_anchors
    ).filter(F.col("count").isNotNull() | (F.col("copies") == 1))


def _group_segments_by_text(segments: DataFrame) -> DataFrame:
    """Group each text's segments into known-unique windows and duplicate candidates.

    ``alone`` holds window spans with an unshared anchor; ``rivals`` holds the segments to compare.
    """
    is_singleton = F.col("count").isNull()
    candidate = F.struct("anchor", "start", "windows", "offset", "copies", "count")
    return (
        _with_anchor_counts(segments.drop("content"))
        .groupBy(*_TEXT_KEYS)
        .agg(
            spans.merge_spans(
                F.collect_list(F.when(is_singleton, _window_span()))
            ).alias("alone"),
            F.collect_list(F.when(~is_singleton, candidate)).alias("rivals"),
        )
    )


def _with_segment_content(
    texts: DataFrame, segments_by_text: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the candidate segments with their bytes in ``content``."""

    def add_content(segment: Column) -> Column:
        content = F.substring(
            "text", segment.start + 1, segment.windows + min_bytes - 1
        )
        return segment.withField("content", content)

    candidate_texts = texts.join(
        segments_by_text.filter(F.size("rivals") > 0), _TEXT_KEYS
    )
    return stored(
        candidate_texts.select(
            *_TEXT_KEYS, F.inline(F.transform("rivals", add_content))
        ),
        "rival-pieces",
    )


def _split_skewed_anchors(
    segments: DataFrame, min_bytes: int, group_pieces: int
) -> DataFrame:
    """Regroup windows so that no anchor has more than ``group_pieces`` segments.

    Windows whose anchor offsets fall in the same narrow band share a long core substring, which
    becomes their new anchor. At band width 1 the core is the whole window, which leaves a single
    distinct segment per anchor.
    """
    is_skewed = F.zeroifnull("count") > group_pieces
    balanced_dfs = []
    width = min_bytes - _anchor_bytes(min_bytes) + 1
    while width > 1 and not segments.filter(is_skewed).isEmpty():
        balanced_dfs.append(segments.filter(~is_skewed))
        width = -(-width // BAND_FACTOR)
        split_segments = _deduplicate_segments(
            _split_into_bands(segments.filter(is_skewed), width, min_bytes)
        )
        segments = stored(
            _with_anchor_counts(stored(split_segments, "pieces")), "rival-pieces"
        )
    return union_all([*balanced_dfs, segments])


def _split_into_bands(segments: DataFrame, width: int, min_bytes: int) -> DataFrame:
    # The anchor is at ``offset`` in a segment's first window; its offset drops by one per window.
    offset, band = F.col("offset"), F.col("band")
    last_offset = offset - F.col("windows") + 1
    bands = F.sequence(last_offset - last_offset % width, offset, F.lit(width))
    high = F.least(offset, band + width - 1)
    low = F.greatest(last_offset, band)
    core = F.substring("content", offset - band + 1, min_bytes - width + 1)
    return segments.withColumn("band", F.explode(bands)).select(
        *_TEXT_KEYS,
        "copies",
        F.xxhash64("anchor", band, core).alias("anchor"),
        (F.col("start") + offset - high).alias("start"),
        (high - low + 1).alias("windows"),
        high.alias("offset"),
        F.substring("content", offset - high + 1, high - low + min_bytes).alias(
            "content"
        ),
    )


def _duplicate_byte_spans(min_bytes: int) -> Column:
    """Return the byte spans of ``text`` covered by any window outside its ``unique`` runs."""
    gaps = spans.find_gaps(
        F.coalesce("unique", F.array()), F.length("text") - min_bytes + 1
    )
    duplicate_runs = F.filter(gaps, lambda run: run.start < run.end)
    byte_spans = F.transform(
        duplicate_runs, lambda run: spans.span(run.start, run.end + min_bytes - 1)
    )
    return spans.merge_spans(byte_spans)


def _expand_to_char_boundaries(byte_spans: Column) -> Column:
    """Expand byte spans of ``text`` outward to UTF-8 character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = F.sequence(position, position + 3 * direction)
        char_starts = F.filter(
            candidates,
            lambda p: ~F.substring("text", p + 1, 1).between(*_CONTINUATION_BYTE_RANGE),
        )
        return F.coalesce(F.get(char_starts, 0), position)

    def expand_span(span: Column) -> Column:
        return spans.span(
            F.greatest(find_boundary(span.start, -1), F.lit(0)),
            find_boundary(span.end, 1),
        )

    return spans.merge_spans(F.transform(byte_spans, expand_span))


def _remove_spans(byte_spans: Column) -> Column:
    """Remove ``byte_spans`` from ``text`` and return the remaining bytes as a string."""
    retained = spans.byte_slices(
        F.col("text"), spans.find_gaps(byte_spans, F.length("text"))
    )
    return F.array_join(retained.cast("array<string>"), "")


def _window_span() -> Column:
    return spans.span(F.col("start"), F.col("start") + F.col("windows"))


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length in bytes.

    Longer anchors are shared by fewer unrelated windows; shorter ones produce fewer segments.
    """
    return max(1, min_bytes * 2 // 5)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    names = [*_POSITION_KEYS, "windows", "offset", "anchor", "content"]
    dtypes = [np.int64, np.int32, np.int32, np.int32, np.int32, np.int64, np.int64]

    def to_record_batch(blocks: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.concatenate(blocks, axis=1)
        return pa.record_batch(
            [column.astype(dtype) for column, dtype in zip(columns, dtypes)], names
        )

    blocks, n_buffered = [], 0
    for doc_id, checksum, text in iter_rows(batches):
        for block_start in range(0, len(text) - min_bytes + 1, BLOCK_WINDOWS):
            starts, *rest = _pieces(
                text[block_start : block_start + BLOCK_WINDOWS + min_bytes - 1],
                min_bytes,
            )
            block = np.empty((len(names), len(starts)), np.int64)
            block[0], block[1], block[2], block[3:] = (
                doc_id,
                checksum,
                block_start + starts,
                rest,
            )
            blocks.append(block)
            n_buffered += len(starts)
            if n_buffered >= BATCH_SEGMENTS:
                yield to_record_batch(blocks)
                blocks, n_buffered = [], 0
    if blocks:
        yield to_record_batch(blocks)


def _pieces(text: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count, anchor offset, anchor hash and content hash."""
    hashes = ngram_hashes(
        _BYTE_HASHES.take(np.frombuffer(text, np.uint8)), _anchor_bytes(min_bytes)
    )

    # Pack the offset into the low bits so a window's minimum key identifies its leftmost minimizer.
    offset_mask = np.uint64(2**_OFFSET_BITS - 1)
    min_keys = (hashes & ~offset_mask) | np.arange(len(hashes), dtype=np.uint64)
    n_candidates = min_bytes - _anchor_bytes(min_bytes) + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step

    starts = np.flatnonzero(is_run_start(min_keys))
    ends = np.append(starts[1:], len(min_keys))
    anchor_positions = (min_keys[starts] & offset_mask).view(np.int64)
    bounds = zip(starts.tolist(), (ends + min_bytes - 1).tolist())
    content_hashes = np.array(
        [xxh3_64_intdigest(text[start:end]) for start, end in bounds], np.uint64
    )
    return (
        starts,
        ends - starts,
        anchor_positions - starts,
        hashes[anchor_positions].view(np.int64),
        content_hashes.view(np.int64),
    )


def _find_unique_runs_by_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards and yield each shard's unique window runs.

    An anchor is never split across shards.
    """
    shard, shard_bytes, previous_anchor = [], 0, None
    for anchor, content, *rest in iter_rows(batches):
        if shard_bytes >= SHARD_BYTES and anchor != previous_anchor:
            yield _find_unique_runs(shard, min_bytes)
            shard, shard_bytes = [], 0
        shard.append((content, *rest))
        shard_bytes = shard_bytes + len(content)
        previous_anchor = anchor
    if shard:
        yield _find_unique_runs(shard, min_bytes)


def _find_unique_runs(shard: list[tuple], min_bytes: int) -> pa.RecordBatch:
    """Return the runs of windows that occur once in a shard, with their source text positions."""
    contents, *columns = zip(*shard)
    copies, doc_ids, checksums, starts = map(np.array, columns)
    data = b"".join(contents)
    sizes = np.fromiter(map(len, contents), np.int64)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    local_offsets = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    is_window_start = local_offsets <= (sizes - min_bytes)[segment_ids]

    suffixes = suffix_array(np.frombuffer(data, np.uint8) + np.int64(1))
    windows = suffixes[is_window_start[suffixes]]
    matches_next = equal_to_next(data, windows, min_bytes)
    is_unique = is_window_start & (copies == 1)[segment_ids]
    is_unique[windows[:-1][matches_next]] = is_unique[windows[1:][matches_next]] = False

    bounds = np.append(
        np.flatnonzero(is_run_start(is_unique) | (local_offsets == 0)), len(data)
    )
    run_indices = np.flatnonzero(is_unique[bounds[:-1]])
    run_starts = bounds[run_indices]
    run_segment_ids = segment_ids[bounds[run_indices]]
    return pa.record_batch(
        {
            "owner": doc_ids[run_segment_ids],
            "checksum": checksums[run_segment_ids].astype(np.int32),
            "start": (starts[run_segment_ids] + local_offsets[run_starts]).astype(
                np.int32
            ),
            "windows": (bounds[run_indices + 1] - run_starts).astype(np.int32),
        }
    )
