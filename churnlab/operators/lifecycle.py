"""Subscription lifecycle analysis.

Per-user windows run on daily or weekly aggregates, so the date range bounds their size.
Event-level window operations use :mod:`churnlab.operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, DECISION_PAGES, DOWNGRADE, PAID, UPGRADE
from churnlab.functions import times
from churnlab.functions.events import (
    min_sort_key,
    event_ordered_struct,
    latest,
    on_page,
    event_sort_key,
)
from churnlab.functions.values import flag
from churnlab.operators import summaries
from churnlab.operators.joins import join_lookup
from churnlab.operators.ordered import RangePartitionedWindow
from churnlab.operators.users import build_user_profiles
from churnlab.sources.scratch import materialize


def get_transition_events(events: DataFrame) -> DataFrame:
    """Return submitted upgrades and downgrades, numbered per user. Duplicates share a ``step``."""
    columns = ["event_id", "user_id", "ts", "page", "level"]
    # Breaking ties by input partition ID lets a heavily duplicated event span several slices.
    changes = events.filter(on_page(UPGRADE, DOWNGRADE)).select(
        *columns, F.spark_partition_id().alias("origin")
    )
    user_window = RangePartitionedWindow(
        changes, ["user_id"], ["ts", "event_id", "origin"]
    )
    return user_window.numbered_runs("event_id").select(
        *columns,
        F.col("run").alias("step"),
        (F.col("run") == F.col("runs")).alias("is_last"),
    )


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build each user's contiguous periods on one level. A period ends when the next begins."""
    segments = _collapse_single_level_days(events.filter(F.col("level").isNotNull()))
    numbered = RangePartitionedWindow(
        segments, ["user_id"], ["ts", "event_id"]
    ).numbered_runs("level")

    # Assign each segment to its own period and to the previous one, which needs it for its to_ts.
    exploded = numbered.withColumn(
        "period_no", F.explode(F.array("run", F.col("run") - 1))
    )
    in_period = F.col("period_no") == F.col("run")
    return (
        exploded.filter(F.col("period_no") > 0)
        .groupBy("user_id", "period_no")
        .agg(
            F.max(F.when(in_period, F.col("level"))).alias("level"),
            F.min(F.when(in_period, F.col("ts"))).alias("from_ts"),
            F.min(F.when(~in_period, F.col("ts"))).alias("to_ts"),
            F.sum(F.when(in_period, F.col("count"))).alias("events"),
        )
    )


def _collapse_single_level_days(events: DataFrame) -> DataFrame:
    """Aggregate each single-level user-day to one row; mixed-level days keep a row per event."""
    dated_events = events.select(
        "user_id",
        "level",
        "ts",
        "event_id",
        times.whole(F.col("ts"), times.DAY_MS).alias("day"),
    )
    daily_levels = materialize(
        dated_events.groupBy("user_id", "day", "level")
        .agg(F.min("ts").alias("ts"), F.count("*").alias("count"))
        .withColumn(
            "mixed", F.count("*").over(Window.partitionBy("user_id", "day")) > 1
        )
    )
    mixed_days = daily_levels.filter("mixed").select("user_id", "day")
    mixed_day_events = (
        join_lookup(dated_events, mixed_days, ["user_id", "day"], "left_semi")
        .groupBy("user_id", "level", "ts", "event_id")
        .count()
    )
    single_level_days = daily_levels.filter(~F.col("mixed")).select(
        "user_id", "level", "ts", "count"
    )
    return mixed_day_events.unionByName(single_level_days, allowMissingColumns=True)


def find_churn_after_downgrade(events: DataFrame) -> DataFrame:
    """Return each churned user's first cancellation and the last downgrade before it, if any."""
    first_event = F.min(event_ordered_struct("level"))
    cancellations = (
        events.filter(on_page(CANCELLATION))
        .groupBy("user_id")
        .agg(
            *[
                first_event[name].alias(f"cancel_{name}")
                for name in ("ts", "event_id", "level")
            ]
        )
    )
    is_before_cancellation = event_ordered_struct() < F.struct(
        "cancel_ts", "cancel_event_id"
    )
    downgrades = (
        join_lookup(
            events.filter(on_page(DOWNGRADE)), cancellations, ["user_id"], "inner"
        )
        .filter(is_before_cancellation)
        .groupBy("user_id")
        .agg(F.max("ts").alias("downgrade_ts"))
    )
    start_levels = build_user_profiles(events, ["level"]).withColumn(
        "start_level", F.col("first.level")
    )
    churned_users = cancellations.join(start_levels, "user_id").join(
        downgrades, "user_id", "left"
    )
    days_between = times.days_between(F.col("downgrade_ts"), F.col("cancel_ts"))
    return churned_users.select(
        *["user_id", "start_level", "cancel_ts", "cancel_level", "downgrade_ts"],
        days_between.alias("days_between"),
    )


def count_daily_subscription_changes(events: DataFrame) -> DataFrame:
    """Count active, upgrading, downgrading, cancelling and total paying users per day."""
    change_pages = {
        "upgraders": UPGRADE,
        "downgraders": DOWNGRADE,
        "cancellers": CANCELLATION,
    }
    is_paying_after_event = on_page(UPGRADE) | (
        (F.col("level") == PAID) & ~on_page(DOWNGRADE, CANCELLATION)
    )
    user_days = events.groupBy(
        "user_id", times.to_date(F.col("ts")).alias("event_date")
    ).agg(
        flag(
            latest(F.when(is_paying_after_event, event_sort_key()))
            == latest(event_sort_key())
        ).alias("paying"),
        *[F.bool_or(on_page(page)).alias(name) for name, page in change_pages.items()],
    )
    was_paying = F.lag("paying", 1, 0).over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    daily_counts = (
        user_days.withColumn("gain", F.col("paying") - was_paying)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("active_users"),
            *[F.count_if(name).alias(name) for name in change_pages],
            F.sum("gain").alias("gain"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    paying_users = F.sum("gain").over(Window.orderBy("event_date"))
    return daily_counts.withColumn("paying_users", paying_users).drop("gain")


def build_weekly_snapshots(events: DataFrame, horizon_weeks: int = 2) -> DataFrame:
    """Snapshot each user's cumulative metrics per active week before their first cancellation.

    ``cancels_soon`` indicates whether that cancellation falls in the next ``horizon_weeks`` weeks.
    It is null if the log ends too early to determine this (right-censored).
    """
    week = F.col("week_start")
    weekly_summaries = summaries.summarize(
        events, by=[times.week_start(F.col("ts")).alias("week_start")]
    )
    user_window = Window.partitionBy("user_id")
    cancel_week = F.min(F.when(F.col("churn") == 1, week)).over(user_window)
    cumulative = summaries.accumulate_summaries(
        weekly_summaries.withColumn("cancel_week", cancel_week),
        user_window.orderBy(week),
    )

    horizon_end = F.date_add(week, 7 * (horizon_weeks + 1))
    last_day = events.agg(times.to_date(F.max("ts"))).scalar()
    cancels_soon = F.when(F.col("cancel_week") < horizon_end, 1).when(
        horizon_end <= last_day, 0
    )
    return cumulative.filter(F.col("churn") == 0).select(
        "user_id", week, *summaries.measures(), cancels_soon.alias("cancels_soon")
    )


def compute_signup_retention(events: DataFrame) -> DataFrame:
    """Count active and cancelling users per weekly sign-up cohort and week since sign-up."""
    weekly_summaries = summaries.summarize(
        events, by=[times.week_start(F.col("ts")).alias("week")]
    )
    user_window = Window.partitionBy("user_id")
    user_weeks = weekly_summaries.select(
        "week",
        "churn",
        times.week_start(F.min("signup_ts").over(user_window)).alias("signup_week"),
        (F.col("week") == F.min("week").over(user_window)).alias("first_seen"),
    )
    week_no = (F.datediff("week", "signup_week") / 7).cast("int")
    cohort_weeks = (
        user_weeks.filter(F.col("signup_week").isNotNull())
        .groupBy("signup_week", week_no.alias("week_no"))
        .agg(
            F.count_if("first_seen").alias("newcomers"),
            F.count("*").alias("active_users"),
            F.sum("churn").alias("cancellers"),
        )
        .withColumn(
            "cohort_users", F.sum("newcomers").over(Window.partitionBy("signup_week"))
        )
    )
    return cohort_weeks.filter(F.col("week_no") >= 0).select(
        *["signup_week", "week_no", "cohort_users", "active_users", "cancellers"],
        (F.col("active_users") / F.col("cohort_users")).alias("active_share"),
    )


def compute_conversion_funnels(
    events: DataFrame, window_ms: int = times.DAY_MS
) -> DataFrame:
    """Count the users who viewed each decision page and how many of them converted.

    A user has ``converted`` if a submission follows one of their page views, ordered by ``ts`` and
    ``event_id``, within ``window_ms``. ``unprompted`` counts the other users who submitted.
    """
    decision = F.coalesce(
        *[F.when(on_page(*pages), name) for name, pages in DECISION_PAGES.items()]
    )
    view_pages, submit_pages = zip(*DECISION_PAGES.values())
    is_view = on_page(*view_pages)
    is_submit = on_page(*submit_pages)
    ts = F.col("ts")
    viewed_before_submit = min_sort_key(F.when(is_view, event_sort_key())) < latest(
        F.when(is_submit, event_sort_key())
    )
    periods = (
        events.filter(is_view | is_submit)
        .groupBy(
            "user_id",
            decision.alias("decision"),
            times.whole(ts, window_ms).alias("period"),
        )
        .agg(
            viewed_before_submit.alias("own"),
            F.max(F.when(is_view, ts)).alias("last_look"),
            F.min(F.when(is_submit, ts)).alias("first_submission"),
        )
    )
    # Periods are window_ms long, so a qualifying view is in the same period or the previous one.
    period_window = Window.partitionBy("user_id", "decision").orderBy("period")
    previous_view_ts = F.lag("last_look").over(period_window)
    converted_across_periods = (
        times.elapsed_ms(previous_view_ts, F.col("first_submission")) <= window_ms
    )
    users = (
        periods.withColumn("converted", F.col("own") | converted_across_periods)
        .groupBy("user_id", "decision")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("converted", "last_look", "first_submission")
            ]
        )
    )
    converted_count = F.count_if("converted")
    return users.groupBy("decision").agg(
        F.count("last_look").alias("viewers"),
        converted_count.alias("converted"),
        (F.count("first_submission") - converted_count).alias("unprompted"),
        F.try_divide(converted_count, F.count("last_look")).alias("conversion"),
    )


def estimate_survival_curve(events: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival at each ``day`` since sign-up that has a cancellation.

    A user is at risk from their first event to their first cancellation, or else their last event.
    This handles left truncation (sign-ups before the log began) and right censoring.
    """
    cancelled_at = F.min(F.when(on_page(CANCELLATION), F.col("ts"))).alias(
        "cancelled_at"
    )

    def days_since_signup(ts: Column) -> Column:
        return times.whole(times.elapsed_ms(F.col("signup_ts"), ts), times.DAY_MS)

    risk_intervals = summaries.summarize(events, extra=[cancelled_at]).select(
        "churn",
        F.greatest(days_since_signup(F.col("first_ts")), F.lit(0)).alias("entry"),
        days_since_signup(F.coalesce("cancelled_at", "last_ts")).alias("exit"),
    )
    is_entry = F.col("step") == "entry"
    daily_counts = (
        risk_intervals.filter(F.col("exit") >= 0)
        .unpivot("churn", ["entry", "exit"], "step", "day")
        .groupBy("day")
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(~is_entry).alias("exits"),
            F.count_if(~is_entry & (F.col("churn") == 1)).alias("cancellers"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day of tenure.
    tenure_window = Window.orderBy("day")
    at_risk = F.sum(F.col("entries") - F.col("exits")).over(tenure_window) + F.col(
        "exits"
    )
    return (
        daily_counts.select("day", at_risk.alias("at_risk"), "cancellers")
        .filter(F.col("cancellers") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("cancellers") / F.col("at_risk")).over(tenure_window),
        )
    )
