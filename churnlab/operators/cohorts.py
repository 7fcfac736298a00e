"""Cohort analysis comparing users who churned or downgraded with those who did not.

A cohort is the set of users with the same ``label`` (0 or 1) for a ``target`` (churn or downgrade).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, PLAY, TARGETS
from churnlab.functions import devices, places, times
from churnlab.functions.events import on_page
from churnlab.operators import labels, summaries
from churnlab.operators.frequencies import (
    count_derived_values,
    count_values,
    with_shares,
)
from churnlab.operators.quantiles import compute_boxplot_stats
from churnlab.operators.users import build_user_profiles
from churnlab.sources.scratch import materialize

COHORT_KEYS = ("target", "label")


def build_exploration_report(events: DataFrame) -> DataFrame:
    """Build event and user frequency tables, overall and for users who churned or downgraded."""
    hour_ms, page = F.col("hour_ms"), F.col("page")
    event_counts = _count_events(
        events,
        sources=["hour_ms", "user_agent", "location", "page"],
        dimensions={
            "all": F.when(page.isNotNull(), "all"),
            "act_year_month": times.year_month(hour_ms),
            "act_date": times.format_date(hour_ms),
            "act_weekday_abbr": times.weekday_abbr(hour_ms),
            "act_hour": times.hour_of_day(hour_ms),
            **_parse_os_columns(F.col("user_agent")),
            "state": places.last_field(F.col("location")),
            "page": page,
        },
    )
    user_counts = count_values(
        build_user_profiles(events, ["gender", "level", "user_agent"]),
        dimensions={
            "all": F.lit("all"),
            "gender": F.col("first.gender"),
            "level": F.col("first.level"),
            "last_level": F.col("last.level"),
            "end_level": F.coalesce(summaries.chosen_level(), "first.level"),
            **_parse_os_columns(F.col("first.user_agent")),
        },
        keys=TARGETS,
    )
    counts = event_counts.withColumn("grain", F.lit("events")).unionByName(
        user_counts.withColumn("grain", F.lit("users"))
    )
    count = F.col("count")
    churn = F.col("churn")
    downgrade = F.col("downgrade")
    return counts.groupBy("grain", "dimension", "value").agg(
        F.sum(count).alias("total"),
        F.sum(count * churn).alias("churned"),
        F.sum(count * downgrade).alias("downgraded"),
        F.sum(count * churn * downgrade).alias("churned_and_downgraded"),
    )


def compute_activity_shares(events: DataFrame) -> DataFrame:
    """Compute each cohort's event counts and shares by month, weekday, hour, state and page."""
    hour_ms = F.col("hour_ms")
    counts = _count_events(
        events,
        sources=["hour_ms", "location", "page"],
        dimensions={
            "month": times.year_month(hour_ms),
            "weekday": times.weekday_abbr(hour_ms),
            "hour": times.hour_of_day(hour_ms),
            "state": places.last_field(F.col("location")),
            "page": F.col("page"),
        },
    )
    shares = with_shares(
        _sum_per_cohort(counts, ["dimension", "value"]), [*COHORT_KEYS, "dimension"]
    )
    return shares.withColumnRenamed("count", "events")


def compute_action_rates(events: DataFrame) -> DataFrame:
    """Compute each cohort's visits to each page, per song played and per active day."""
    page, count = F.col("page"), F.col("count")
    # Rows with a page hold a user's visit count; each row with a null page is one active day.
    activity = (
        events.withColumn("day", times.whole(F.col("ts"), times.DAY_MS))
        .groupingSets(
            [["user_id", "page"], ["user_id", "day"]], "user_id", "page", "day"
        )
        .count()
        .select(
            "user_id", page, F.when(page.isNull(), 1).otherwise(count).alias("count")
        )
    )
    labelled = labels.with_labels(activity, events, aggregated=True)
    counts = materialize(_sum_per_cohort(labelled, ["page"]))
    # Broadcast the totals: there are at most four cohorts, regardless of the number of pages.
    totals = counts.groupBy(*COHORT_KEYS).agg(
        F.sum(F.when(page == PLAY, count).otherwise(0)).alias("cohort_plays"),
        F.sum(F.when(page.isNull(), count).otherwise(0)).alias("cohort_days"),
    )
    visits = counts.filter(page.isNotNull()).withColumnRenamed("count", "events")
    return visits.join(F.broadcast(totals), list(COHORT_KEYS)).withColumns(
        {
            "per_play": F.try_divide("events", "cohort_plays"),
            "per_day": F.try_divide("events", "cohort_days"),
        }
    )


def summarize_listening_hours(events: DataFrame) -> DataFrame:
    """Compute box plot statistics of total listening hours per cohort, for users with any plays."""
    listeners = summaries.summarize(events).filter(F.col("plays") > 0)
    hours = listeners.select(
        "churn", summaries.downgrade(), summaries.hours().alias("value")
    )
    return compute_boxplot_stats(labels.unpivot_targets(hours), COHORT_KEYS)


def summarize_lifetime_days(events: DataFrame) -> DataFrame:
    """Compute box plot statistics per cohort of the days from each sign-up to its last activity."""
    signups = (
        events.filter(F.col("registration").isNotNull())
        .groupBy(
            "user_id",
            times.floor_to(F.col("registration"), times.SECOND_MS).alias("start"),
        )
        .agg(times.floor_to(F.max("ts"), times.SECOND_MS).alias("end"))
    )
    days = times.days_between(F.col("start"), F.col("end"))
    labelled = labels.with_labels(signups, events, aggregated=True)
    return compute_boxplot_stats(
        labels.unpivot_targets(labelled.select(*TARGETS, days.alias("value"))),
        COHORT_KEYS,
    )


def compute_rates_by_os(events: DataFrame) -> DataFrame:
    """Compute churn and downgrade rates by each user's first operating system."""
    users = build_user_profiles(events, ["user_agent"]).select(
        *TARGETS, "first.user_agent"
    )
    counts = count_derived_values(
        users, ["user_agent"], _parse_os_columns(F.col("user_agent")), TARGETS
    )
    return labels.compute_positive_rates(counts, ["dimension", "value"])


def build_churn_downgrade_crosstab(events: DataFrame) -> DataFrame:
    """Count users for each churn and downgrade combination, by gender and by starting level."""
    dimensions = {"gender": F.col("first.gender"), "start_level": F.col("first.level")}
    counts = count_values(
        build_user_profiles(events, ["gender", "level"]), dimensions, TARGETS
    )
    return counts.select(
        "dimension", "value", "downgrade", "churn", F.col("count").alias("users")
    )


def count_churner_activity_by_level(events: DataFrame) -> DataFrame:
    """Count distinct churned users and their events by subscription level at event time."""
    return (
        events.groupBy("user_id", "level")
        .agg(
            F.count("*").alias("events"),
            F.bool_or(on_page(CANCELLATION)).alias("cancelled"),
        )
        .withColumn(
            "churned", F.bool_or("cancelled").over(Window.partitionBy("user_id"))
        )
        .filter(F.col("churned") & F.col("level").isNotNull())
        .groupBy("level")
        .agg(F.sum("events").alias("events"), F.count("*").alias("users"))
    )


def _count_events(
    events: DataFrame, sources: Sequence[str], dimensions: Mapping[str, Column]
) -> DataFrame:
    """Count events by dimension, value and label pair. ``hour_ms`` is ``ts`` floored to the hour."""
    hourly = events.withColumn("hour_ms", times.floor_to(F.col("ts"), times.HOUR_MS))
    grouping_sets = [["user_id", source] for source in sources]
    per_user = hourly.groupingSets(grouping_sets, "user_id", *sources).count()
    per_source = (
        labels.with_labels(per_user, events, aggregated=True)
        .groupBy(*TARGETS, *sources)
        .agg(F.sum("count").alias("count"))
    )
    return count_values(per_source, dimensions, TARGETS, weight="count")


def _sum_per_cohort(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        labels.unpivot_targets(counts)
        .groupBy(*COHORT_KEYS, *keys)
        .agg(F.sum("count").alias("count"))
    )


def _parse_os_columns(user_agent: Column) -> dict[str, Column]:
    platform = devices.extract_platform(user_agent)
    return {
        "os_family": devices.classify_os_family(platform),
        "os_version": devices.classify_os_version(platform),
    }
