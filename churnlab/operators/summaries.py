"""Per-user activity summaries, from which the measures and labels are derived.

Every field is a fixed-width sum, minimum or maximum. A summary is therefore a single hash
aggregate that pre-aggregates skewed users before the shuffle, and partial summaries (per
profile, week or delivery) can be merged into the summary of the full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from churnlab.domain import (
    ACTION_PAGES,
    CANCELLATION,
    DOWNGRADE,
    FREE,
    PAID,
    PLAY,
    UPGRADE,
)
from churnlab.functions.events import (
    SORT_KEY_TYPE,
    latest,
    on_page,
    play_seconds,
    event_sort_key,
)
from churnlab.functions.times import days_between
from churnlab.functions.values import flag

# Event columns required to compute a summary.
INPUT_COLUMNS = ("user_id", "event_id", "ts", "page", "registration", "length")

# Field name -> (aggregate function, data type).
SUMMARY_FIELDS = {
    "events": (F.sum, LongType()),
    "plays": (F.sum, LongType()),
    "play_seconds": (F.sum, DoubleType()),
    **{action: (F.sum, LongType()) for action in ACTION_PAGES},
    "signup_ts": (F.min, LongType()),
    "first_ts": (F.min, LongType()),
    "last_ts": (F.max, LongType()),
    "churn": (F.max, IntegerType()),
    "last_upgrade": (latest, SORT_KEY_TYPE),
    "last_downgrade": (latest, SORT_KEY_TYPE),
}


def summarize(
    events: DataFrame,
    by: Sequence[Column | str] = (),
    extra: Sequence[Column] = (),
    by_time: bool = True,
) -> DataFrame:
    """Aggregate events into one summary per user and ``by`` group, plus any ``extra`` aggregates.

    If ``by_time`` is false, the latest level change is the one with the highest ``event_id``.
    """
    event_exprs = {
        "events": F.lit(1),
        "plays": flag(on_page(PLAY)),
        "play_seconds": play_seconds(),
        **{action: flag(on_page(page)) for action, page in ACTION_PAGES.items()},
        "signup_ts": F.col("registration"),
        "first_ts": F.col("ts"),
        "last_ts": F.col("ts"),
        "churn": flag(on_page(CANCELLATION)),
        "last_upgrade": F.when(on_page(UPGRADE), event_sort_key(by_time)),
        "last_downgrade": F.when(on_page(DOWNGRADE), event_sort_key(by_time)),
    }
    agg_exprs = [
        agg_fn(event_exprs[name]).alias(name)
        for name, (agg_fn, _) in SUMMARY_FIELDS.items()
    ]
    return events.groupBy("user_id", *by).agg(*agg_exprs, *extra)


def merge_summaries(
    summaries: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial summaries of disjoint event sets, grouping as in :func:`summarize`."""
    agg_exprs = [
        agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in SUMMARY_FIELDS.items()
    ]
    return summaries.groupBy("user_id", *by).agg(*agg_exprs, *extra)


def accumulate_summaries(summaries: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each summary field with its aggregate over ``window``."""
    window_fns = {
        name: F.max if agg_fn is latest else agg_fn
        for name, (agg_fn, _) in SUMMARY_FIELDS.items()
    }
    return summaries.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in window_fns.items()}
    )


def hours() -> Column:
    """Return the total listening time in hours."""
    return F.col("play_seconds") / 3600


def tenure_days() -> Column:
    """Return the days from the earliest sign-up to the last event; null without a sign-up time."""
    return days_between(F.col("signup_ts"), F.col("last_ts"))


def measures() -> list[Column]:
    """Return the six numeric feature columns, with missing values filled with 0."""
    return [
        hours().alias("hours"),
        *map(F.col, ACTION_PAGES),
        F.coalesce(tenure_days(), F.lit(0.0)).alias("tenure_days"),
    ]


def chosen_level() -> Column:
    """Return the subscription level after the user's latest submitted change, or null if none."""
    last_change = F.greatest("last_upgrade", "last_downgrade")
    return F.when(last_change == F.col("last_upgrade"), PAID).when(
        last_change.isNotNull(), FREE
    )


def downgrade() -> Column:
    """Return the downgrade label: 1 if the user's latest submitted level change was a downgrade."""
    return flag(chosen_level() == FREE).alias("downgrade")
