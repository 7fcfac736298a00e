"""User engagement features: activity regularity, session length, ratings and subscription level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import PAID
from churnlab.functions import times
from churnlab.functions.values import ratio_or_zero
from churnlab.operators import summaries
from churnlab.operators.joins import merge_by_user

HABIT_FEATURES = (
    "sessions",
    "active_days",
    "longest_break_days",
    "hours_per_session",
    "thumbs_down_share",
    "paid_share",
)


def compute_user_habits(events: DataFrame) -> DataFrame:
    """Compute each user's labels, six measures and ``HABIT_FEATURES``.

    Ratios with a zero denominator are 0. A break is a run of inactive days between two active
    days. Events are pre-aggregated per session, and per user and day, before grouping by user.
    """
    day = times.whole(F.col("ts"), times.DAY_MS).alias("day")
    daily_summaries = summaries.summarize(
        events, [day], [F.count_if(F.col("level") == PAID).alias("paid")]
    )
    previous_day = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    user_summaries = summaries.merge_summaries(
        daily_summaries.withColumn("days_away", F.col("day") - previous_day - 1),
        extra=[
            F.count("*").alias("active_days"),
            F.max("days_away").alias("longest_break_days"),
            F.sum("paid").alias("paid"),
        ],
    )
    session_counts = events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    thumbs_down = F.col("thumbs_down")
    thumbs_up = F.col("thumbs_up")
    ratios = {
        "hours_per_session": ratio_or_zero(summaries.hours(), F.col("sessions")),
        "thumbs_down_share": ratio_or_zero(thumbs_down, thumbs_down + thumbs_up),
        "paid_share": F.col("paid") / F.col("events"),
    }
    return (
        merge_by_user([user_summaries, session_counts])
        .fillna(0, ["longest_break_days"])
        .withColumns(ratios)
        .select(
            "user_id",
            "churn",
            summaries.downgrade(),
            *summaries.measures(),
            *HABIT_FEATURES
        )
    )
