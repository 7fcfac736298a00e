"""Column expressions for arrays of zero-based, end-exclusive ``(start, end)`` spans.

All operations are subquadratic in the number of spans, so they scale to texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-32 byte order mark (BOM).
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def eval_once(value: Column) -> Column:
    """Wrap ``value`` in a generator for ``select`` so downstream steps do not re-evaluate it."""
    return F.explode(F.array(value))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into one column per field, evaluating it once as in :func:`eval_once`."""
    return F.inline(F.array(struct))


def span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def cumulative_sum(values: Column) -> Column:
    """Return the running sum of an array."""
    return _prefix_scan(values, lambda total, previous: total + F.zeroifnull(previous))


def cumulative_min(values: Column) -> Column:
    """Return the running minimum of an array."""
    return _prefix_scan(values, F.least)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes.

    Each pass combines every element with an earlier one, or with null if out of bounds.
    """

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - stride)))

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, apply_pass)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    # Starts and ends can be sorted independently, since coverage does not depend on their pairing.
    bounds = let(
        spans, lambda array: span(F.sort_array(array.start), F.sort_array(array.end))
    )
    return let(
        bounds,
        lambda sorted_bounds: merge_bounds(sorted_bounds.start, sorted_bounds.end),
    )


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans. Gaps may be empty."""
    return let(
        spans,
        lambda array: F.zip_with(
            F.array_prepend(array.end, F.lit(0)),
            F.array_append(array.start, length),
            span,
        ),
    )


def byte_slices(data: Column, spans: Column) -> Column:
    """Extract the bytes for each span from a binary column."""
    return F.transform(spans, lambda s: F.substring(data, s.start + 1, s.end - s.start))


def text_slices(text: Column, spans: Column) -> Column:
    """Extract the substring for each span from a string column.

    UTF-8 requires a scan from the start for every slice, so the text is sliced as UTF-32. A BOM is
    prepended to each slice so that decoding does not strip a leading BOM from the slice itself.
    """

    def extract_slice(utf32: Column, s: Column) -> Column:
        slice_bytes = F.substring(utf32, 4 * s.start + 1, 4 * (s.end - s.start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_slice(utf32, s)),
    )
