"""Event-level predicates, metrics and sort keys."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, StructType

from churnlab.domain import PLAY
from churnlab.functions.values import is_number

SORT_KEY_TYPE = (
    StructType().add("since_1970", BooleanType()).add("number", DecimalType(38, 0))
)


def is_logged_in() -> Column:
    """Return whether the event is from a logged-in user. Guest rows have a null first name."""
    return F.col("first_name").isNotNull()


def on_page(*pages: str) -> Column:
    """Return whether the event's page exactly matches one of ``pages``."""
    return F.col("page").isin(*pages)


def play_seconds() -> Column:
    """Return a play event's length in seconds, or 0 for other events and missing lengths."""
    length = F.col("length")
    return F.when(on_page(PLAY) & is_number(length), length).otherwise(0.0)


def listening_hours() -> Column:
    """Aggregate function: return the group's total listening time in hours."""
    return F.sum(play_seconds()) / 3600


def event_sort_key(by_time: bool = True) -> Column:
    """Build a sort key on ``(ts, event_id)``, or on ``event_id`` alone if ``by_time`` is false.

    The pair needs 128 bits, one more than a decimal holds, so the sign of ``ts`` has its own field.
    """
    ts = F.col("ts") if by_time else F.lit(0).cast("long")
    packed_key = (ts.bitwiseAND(2**63 - 1) - 2**62) * F.lit(
        Decimal(2**64)
    ) + F.col("event_id")
    return _build_sort_key(ts >= 0, packed_key)


def min_sort_key(positions: Column) -> Column:
    """Aggregate function: return the minimum sort key, avoiding the sort a struct ``min`` needs."""
    return F.coalesce(
        _agg_sort_key_by_sign(F.min, positions, False),
        _agg_sort_key_by_sign(F.min, positions, True),
    )


def latest(positions: Column) -> Column:
    """Aggregate function: return the maximum sort key."""
    return F.coalesce(
        _agg_sort_key_by_sign(F.max, positions, True),
        _agg_sort_key_by_sign(F.max, positions, False),
    )


def event_ordered_struct(*columns: str) -> Column:
    """Build a struct of ``columns`` that sorts by ``ts`` and then ``event_id``.

    Taking its min or max returns values from a single event, including any nulls.
    """
    return F.struct("ts", "event_id", *columns)


def _agg_sort_key_by_sign(
    agg_func: Callable[[Column], Column], positions: Column, since_1970: bool
) -> Column:
    packed_key = agg_func(F.when(positions.since_1970 == since_1970, positions.number))
    return F.when(
        packed_key.isNotNull(), _build_sort_key(F.lit(since_1970), packed_key)
    )


def _build_sort_key(since_1970: Column, packed_key: Column) -> Column:
    return F.struct(since_1970.alias("since_1970"), packed_key.alias("number"))
