"""Point-in-time filtering of page captures against URL blocklists and the allowlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.spans import let, cumulative_min, cumulative_sum
from churnlab.operators.joins import join_lookup

ALLOWLIST = "allow"

# Matches scheme, credentials, host (group 1), port, and path (group 2) up to the query or fragment.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals in which each ``pattern`` was on a ``list``.

    ``entries`` has ``list``, ``pattern``, ``action`` (``add`` or ``remove``) and the effective date
    ``dated``. A pattern is a host with an optional path, and also matches subdomains and subpaths.
    Open intervals have a null ``valid_to``.

    Duplicate and no-op entries have no effect, and ``add`` takes precedence over ``remove`` on the
    same day. Entries with a null, an unknown action or no host are ignored. Entries are first
    deduplicated to one per day, which bounds a pattern's history however often it is submitted.
    """
    host = _extract_host(F.col("pattern"))
    path = _extract_path_segments(F.col("pattern"))
    daily_entries = (
        entries.filter(F.lower("action").isin("add", "remove") & (host != ""))
        .select(
            "list",
            F.concat_ws("/", host, path).alias("pattern"),
            F.col("dated").cast("date").alias("valid_from"),
            (F.lower("action") == "add").alias("listed"),
        )
        .dropna()
        .groupBy("list", "pattern", "valid_from")
        .agg(F.max("listed").alias("listed"))
    )
    history_window = Window.partitionBy("list", "pattern").orderBy("valid_from")
    return (
        daily_entries.withColumn(
            "was_listed", F.lag("listed", default=False).over(history_window)
        )
        .filter(F.col("listed") != F.col("was_listed"))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter("listed")
        .select("list", "pattern", "valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (``page_id``, ``url``, ``fetched_at``) to its highest-priority entry.

    Adds ``blocked``, and that entry's ``list``, ``pattern``, ``valid_from`` and ``valid_to``, which
    are null if no entry was active on the fetch date (UTC). The list named ``allow`` is the
    allowlist; all others are blocklists. Priority goes to the longest path, then the longest host,
    then the allowlist, then the list whose name sorts last.

    URLs and patterns are compared after decoding percent escapes and resolving ``.`` and ``..``.
    A capture without a host or a timestamp is not blocked. Captures are deduplicated.
    """
    intervals = build_validity_intervals(entries)
    pattern_histories = intervals.groupBy("pattern").agg(
        F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("history")
    )
    # Candidate patterns with more host labels or path segments than these cannot match any entry.
    max_labels, max_segments = (
        entries.select(
            F.size(F.split(_extract_host(F.col("pattern")), r"\.")).alias("labels"),
            F.size(_extract_path_segments(F.col("pattern"))).alias("segments"),
        )
        .agg(F.max("labels"), F.max("segments"))
        .first()
    )
    patterns = _candidate_patterns(
        F.col("url"), max(max_labels or 1, 1), max(max_segments or 0, 0)
    )
    capture_keys = ["page_id", "url", "fetched_at"]
    candidates = captures.select(
        *capture_keys, F.posexplode_outer(patterns).alias("specificity", "pattern")
    )

    epoch_seconds = F.unix_seconds(F.col("fetched_at").cast("timestamp"))
    fetch_date = F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int"))

    def is_active(interval: Column) -> Column:
        return (interval.valid_from <= fetch_date) & F.ifnull(
            fetch_date < interval.valid_to, F.lit(True)
        )

    def to_priority_struct(interval: Column) -> Column:
        return F.struct(
            "specificity",
            (interval.list == ALLOWLIST).alias("allows"),
            interval.list.alias("list"),
            "pattern",
            interval.valid_from.alias("valid_from"),
            interval.valid_to.alias("valid_to"),
        )

    best_match = F.array_max(
        F.transform(F.filter("history", is_active), to_priority_struct)
    )
    return (
        join_lookup(candidates, pattern_histories, ["pattern"], "left")
        .groupBy(*capture_keys)
        .agg(F.max(best_match).alias("entry"))
        .select(
            *capture_keys,
            F.ifnull(~F.col("entry.allows"), F.lit(False)).alias("blocked"),
            *[f"entry.{name}" for name in intervals.columns],
        )
    )


def filter_allowed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``captures`` that :func:`classify_captures` does not block, with all columns.

    Filtering depends only on ``url`` and ``fetched_at``. Duplicate rows are kept or dropped
    together, and captures without a host or a timestamp are kept.
    """
    join_keys = ["url", "fetched_at"]
    classified = classify_captures(
        captures.select(*join_keys, F.lit(0).alias("page_id")), entries
    )
    blocked = classified.filter("blocked").select(*join_keys)
    keyed_rows = captures.select(*join_keys, F.struct("*").alias("row"))
    return join_lookup(keyed_rows, blocked, join_keys, "left_anti").select("row.*")


def _extract_host(url: Column) -> Column:
    return F.btrim(
        F.lower(let(F.regexp_extract(url, _URL_PATTERN, 1), _percent_decode)),
        F.lit("."),
    )


def _extract_path_segments(url: Column) -> Column:
    decoded = F.transform(
        F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), _percent_decode
    )
    return let(
        F.filter(decoded, lambda segment: ~segment.isin("", ".")), _resolve_dot_segments
    )


def _percent_decode(part: Column) -> Column:
    """Decode percent escapes unless any is malformed. ``%2F`` stays encoded: it is no separator."""
    decoded = F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
    slashes_escaped = F.replace(decoded, F.lit("/"), F.lit("%2F"))
    return F.coalesce(F.when(part.contains("%"), slashes_escaped), part)


def _resolve_dot_segments(segments: Column) -> Column:
    """Resolve ``..`` by keeping a segment only if the path never later drops below its depth."""

    def filter_by_depth(depths: Column) -> Column:
        suffix_min = F.reverse(cumulative_min(F.reverse(depths)))
        return let(
            F.zip_with(depths, suffix_min, lambda depth, min_depth: depth == min_depth),
            lambda mask: F.filter(
                segments, lambda segment, i: (segment != "..") & mask[i]
            ),
        )

    depth_deltas = F.transform(
        segments, lambda segment: F.when(segment == "..", -1).otherwise(1)
    )
    resolved = let(cumulative_sum(depth_deltas), filter_by_depth)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of the URL's host suffixes and path prefixes, least specific first."""

    def get_host_suffixes(host: Column) -> Column:
        counts = F.sequence(
            F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
        )
        suffixes = F.transform(
            counts, lambda n: F.array_join(F.slice(F.split(host, r"\."), -n, n), ".")
        )
        return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).when(
            host != "", suffixes
        )

    def build_patterns(hosts: Column, segments: Column) -> Column:
        def with_path_prefix(depth: Column) -> Column:
            return F.transform(
                hosts, lambda h: F.concat_ws("/", h, F.slice(segments, 1, depth))
            )

        depths = F.sequence(
            F.lit(0), F.least(F.array_size(segments), F.lit(max_segments))
        )
        return F.flatten(F.transform(depths, with_path_prefix))

    return let(
        let(_extract_host(url), get_host_suffixes),
        lambda hosts: let(
            _extract_path_segments(url),
            lambda segments: build_patterns(hosts, segments),
        ),
    )
