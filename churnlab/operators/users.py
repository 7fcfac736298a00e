"""Aggregations that produce one row per user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.domain import ACTION_PAGES
from churnlab.functions import devices, places
from churnlab.functions.events import (
    min_sort_key,
    event_ordered_struct,
    latest,
    event_sort_key,
)
from churnlab.operators import summaries
from churnlab.operators.frequencies import build_vocabulary
from churnlab.operators.joins import Lookup
from churnlab.sources.scratch import materialize


def build_user_profiles(
    events: DataFrame, attributes: Sequence[str], by_time: bool = True
) -> DataFrame:
    """Summarize each user, adding structs of ``attributes`` at their ``first`` and ``last`` events.

    The attributes should have low cardinality per user: events are pre-aggregated by them, so
    only one row per distinct combination is compared. If ``by_time`` is false, events are
    ordered by ``event_id`` alone.
    """
    sort_key = event_sort_key(by_time)
    sort_key_bounds = [
        min_sort_key(sort_key).alias("first_seen"),
        latest(sort_key).alias("last_seen"),
    ]
    partial_summaries = summaries.summarize(
        events, attributes, sort_key_bounds, by_time
    )
    first_last_aggs = [
        F.min(F.struct("first_seen", *attributes)).alias("first"),
        F.max(F.struct("last_seen", *attributes)).alias("last"),
    ]
    return summaries.merge_summaries(partial_summaries, extra=first_last_aggs).select(
        "*", summaries.downgrade()
    )


def build_user_table(events: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Build each user's model inputs in a single scan: labels, measures and initial profile.

    ``tie_breakers`` are columns that order different events with the same ``ts`` and ``event_id``.
    """
    users = build_user_profiles(
        events, [*tie_breakers, "gender", "location", "user_agent"]
    ).withColumn(
        "os_token",
        devices.os_token(devices.extract_platform(F.col("first.user_agent"))),
    )
    return users.select(
        "user_id",
        "churn",
        "downgrade",
        "events",
        *summaries.measures(),
        "first.gender",
        devices.lookup_os_version(F.col("os_token")).alias("os_version"),
        places.extract_state(F.col("first.location")).alias("state"),
    )


def summarize_users_in_event_id_order(events: DataFrame) -> DataFrame:
    """Compute each user's levels, labels and measures, ordering events by ``event_id`` alone."""
    return build_user_profiles(events, ["level"], by_time=False).select(
        "user_id",
        "events",
        F.col("first.level").alias("start_level"),
        F.col("last.level").alias("last_level"),
        "churn",
        "downgrade",
        *summaries.measures(),
    )


def compute_user_measures(events: DataFrame) -> DataFrame:
    """Compute each user's six unscaled measures and churn label."""
    return summaries.summarize(events).select("user_id", *summaries.measures(), "churn")


def compute_subscription_span(events: DataFrame) -> DataFrame:
    """Compute each user's sign-up time, last activity time and tenure in days."""
    return summaries.summarize(events).select(
        "user_id",
        F.col("signup_ts").alias("start_ms"),
        F.col("last_ts").alias("end_ms"),
        summaries.tenure_days().alias("tenure_days"),
    )


def get_first_and_last_event(events: DataFrame) -> DataFrame:
    """Return each user's first and last events, with the profile columns from the first."""
    event_cols = ["event_id", "ts", "page", "level"]
    profile_cols = ["gender", "location", "user_agent"]
    first_last_events = events.groupBy("user_id").agg(
        F.min(event_ordered_struct("page", "level", *profile_cols)).alias("first"),
        F.max(event_ordered_struct("page", "level")).alias("last"),
    )
    return first_last_events.select(
        "user_id",
        *[F.col(f"first.{name}").alias(f"first_{name}") for name in event_cols],
        *[f"first.{name}" for name in profile_cols],
        *[F.col(f"last.{name}").alias(f"last_{name}") for name in event_cols],
    )


def count_page_visits(events: DataFrame) -> DataFrame:
    """Count each user's four actions, plus a dense ``counts`` array by page in code point order."""
    visits = materialize(events.groupBy("user_id", "page").count())
    page_lookup = Lookup(
        build_vocabulary(visits, ["page"]).select(F.col("value").alias("page"), "place")
    )
    visited = F.col("visited")

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return F.array_repeat(
            F.lit(0).cast("long"), next_index - F.ifnull(prev_index, F.lit(-1)) - 1
        )

    def left_pad_count(visit: Column, index: Column) -> Column:
        return F.array_append(
            zeros_between(F.get(visited, index - 1).place, visit.place), visit["count"]
        )

    trailing_zeros = zeros_between(
        F.element_at(visited, -1).place, F.lit(page_lookup.table.count())
    )
    action_counts = [
        F.sum(F.when(F.col("page") == page, F.col("count")).otherwise(0)).alias(action)
        for action, page in ACTION_PAGES.items()
    ]
    return (
        page_lookup.join(visits, ["page"], "inner")
        .groupBy("user_id")
        .agg(
            *action_counts,
            F.sort_array(F.collect_list(F.struct("place", "count"))).alias("visited"),
        )
        .withColumn(
            "counts",
            F.concat(F.flatten(F.transform(visited, left_pad_count)), trailing_zeros),
        )
        .drop("visited")
    )
