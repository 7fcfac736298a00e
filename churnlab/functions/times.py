"""Date and time expressions over epoch milliseconds.

Days and hours use integer arithmetic, so they are in UTC regardless of the session time zone.
For another time zone, convert the milliseconds with :func:`to_local_ms` first.

Numeric and string results are exact for any 64-bit value, even if a client sends nanoseconds. Date
and timestamp results are null outside Spark's range, which ends about 285,000 years from now.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
HOUR_MS = 3600 * SECOND_MS
DAY_MS = 24 * HOUR_MS

# Slightly below Spark's maximum timestamp, in epoch milliseconds.
_MAX_TIMESTAMP_MS = 9 * 10**15

# The Gregorian calendar, including weekdays, repeats every 400 years.
_CYCLE_YEARS = 400
_CYCLE_DAYS = 146_097


def to_local_ms(ms: Column, tz: str) -> Column:
    """Shift ``ms`` so that its calendar fields reflect local time in ``tz``."""
    if tz == "UTC":
        return ms
    return F.coalesce(F.unix_millis(F.from_utc_timestamp(to_timestamp(ms, 1), tz)), ms)


def floor_to(ms: Column, unit_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``unit_ms``, clamping to the minimum 64-bit value."""
    start = F.try_subtract(ms, F.pmod(ms, unit_ms))
    return F.coalesce(start, F.when(ms.isNotNull(), -(2**63)))


def whole(ms: Column, unit_ms: int) -> Column:
    """Return the number of whole units since the epoch, using floor division."""
    return F.call_function("div", ms, F.lit(unit_ms)) - (ms % unit_ms < 0).cast("int")


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, as a decimal to avoid overflow."""
    return end.cast("decimal(19)") - start


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return elapsed_ms(start, end).cast("double") / DAY_MS


def to_timestamp(ms: Column, unit_ms: int = SECOND_MS) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to ``unit_ms``."""
    return F.timestamp_millis(F.when(_fits_timestamp(ms), ms - F.pmod(ms, unit_ms)))


def to_date(ms: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(
        F.when(_fits_timestamp(ms), whole(ms, DAY_MS)).cast("int")
    )


def hour_of_day(ms: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(whole(ms, HOUR_MS), 24).cast("int")


def year_month(ms: Column) -> Column:
    """Format the year and month as a string, such as ``2025-02``."""
    return F.concat(_format_year(ms), F.date_format(_date_in_cycle(ms), "-MM"))


def format_date(ms: Column) -> Column:
    """Format the date as a string, such as ``2025-02-01``."""
    return F.concat(_format_year(ms), F.date_format(_date_in_cycle(ms), "-MM-dd"))


def week_start(ms: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(to_date(ms), "week")


def weekday_name(ms: Column) -> Column:
    """Return the full weekday name, ``Monday`` to ``Sunday``."""
    return F.date_format(_date_in_cycle(ms), "EEEE")


def weekday_abbr(ms: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return F.dayname(_date_in_cycle(ms))


def weekday_number(ms: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(_date_in_cycle(ms)) - 1


def _fits_timestamp(ms: Column) -> Column:
    return ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)


def _date_in_cycle(ms: Column) -> Column:
    """Return the equivalent date between 1970 and 2369, with the same month, day and weekday."""
    return F.date_from_unix_date(F.pmod(whole(ms, DAY_MS), _CYCLE_DAYS).cast("int"))


def _format_year(ms: Column) -> Column:
    cycles = whole(ms, _CYCLE_DAYS * DAY_MS)
    return F.format_string("%04d", F.year(_date_in_cycle(ms)) + _CYCLE_YEARS * cycles)
