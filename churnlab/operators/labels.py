"""Churn and downgrade labels.

A user has churned if they ever confirmed a cancellation. They have downgraded if the last change
of level that they submitted was a downgrade. The two labels are independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, DOWNGRADE, FREE, PAID, TARGETS, UPGRADE
from churnlab.functions.events import on_page
from churnlab.operators import summaries
from churnlab.operators.joins import join_lookup
from churnlab.operators.users import build_user_profiles


def end_level() -> Column:
    """Return the end level used by the models: free after a downgrade, otherwise paid."""
    return F.when(F.col("downgrade") == 1, FREE).otherwise(PAID).alias("end_level")


def compute_outcomes(events: DataFrame) -> DataFrame:
    """Compute the ``churn`` and ``downgrade`` labels for each user."""
    return summaries.summarize(events).select("user_id", "churn", summaries.downgrade())


def build_user_labels(events: DataFrame) -> DataFrame:
    """Return each user's labels, ``end_level`` (for models) and ``final_level`` (for reports).

    The final level is the last one selected, or the initial level if the user never changed it.
    """
    final_level = F.coalesce(summaries.chosen_level(), "first.level").alias(
        "final_level"
    )
    return build_user_profiles(events, ["level"]).select(
        "user_id", *TARGETS, end_level(), final_level
    )


def with_labels(
    df: DataFrame, events: DataFrame, aggregated: bool = False
) -> DataFrame:
    """Add each user's ``churn``, ``downgrade`` and ``chosen_level``, derived from ``events``.

    Only users who cancelled or changed level are looked up, which keeps the lookup small.
    Set ``aggregated`` to skip hot key detection when ``df`` is already aggregated per user.
    """
    decisions = summaries.summarize(
        events.filter(on_page(CANCELLATION, UPGRADE, DOWNGRADE))
    )
    lookup = decisions.select(
        "user_id",
        "churn",
        summaries.downgrade(),
        summaries.chosen_level().alias("chosen_level"),
    )
    return join_lookup(df, lookup, ["user_id"], "left", aggregated).fillna(
        0, list(TARGETS)
    )


def unpivot_targets(df: DataFrame) -> DataFrame:
    """Unpivot the two label columns into rows of ``target`` and ``label``."""
    id_columns = [name for name in df.columns if name not in TARGETS]
    return df.unpivot(id_columns, list(TARGETS), "target", "label")


def compute_positive_rates(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute users, positives and ``rate`` per target and group from counts per label pair."""
    count = F.col("count")
    return (
        unpivot_targets(counts)
        .groupBy("target", *keys)
        .agg(
            F.sum(count).alias("users"),
            F.sum(count * F.col("label")).alias("positives"),
        )
        .withColumn("rate", F.col("positives") / F.col("users"))
    )


def prevalence(users: DataFrame) -> DataFrame:
    """Compute users, positives and prevalence (the random-classifier baseline) per target."""
    target_stats = [
        F.struct(
            F.lit(target).alias("target"),
            F.count("*").alias("users"),
            F.count_if(F.col(target) == 1).alias("positives"),
            F.avg(target).alias("prevalence"),
        )
        for target in TARGETS
    ]
    return users.agg(F.array(*target_stats).alias("reports")).select(
        F.inline("reports")
    )


def find_users_with_event(events: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Return the distinct users of each of ``pages``, with the timestamp of their first visit."""
    visits = events.filter(on_page(*pages))
    return visits.groupBy("page", "user_id").agg(F.min("ts").alias("first_ts"))


def classify_users_by_final_direction(events: DataFrame) -> DataFrame:
    """Classify users who changed level as upgrade only, downgrade only, or both by last change."""
    category = (
        F.when(F.col("last_downgrade").isNull(), "upgrade_only")
        .when(F.col("last_upgrade").isNull(), "downgrade_only")
        .when(summaries.chosen_level() == PAID, "both_upgrade_last")
        .otherwise("both_downgrade_last")
    )
    users_with_changes = summaries.summarize(events.filter(on_page(UPGRADE, DOWNGRADE)))
    return users_with_changes.select("user_id", category.alias("category"), "last_ts")


def get_churned_user_events(events: DataFrame) -> DataFrame:
    """Return all events of users who cancelled, including those after the cancellation."""
    return join_lookup(
        events, _get_churned_user_ids(events), ["user_id"], "left_semi"
    ).select(*events.columns)


def get_retained_user_events(events: DataFrame) -> DataFrame:
    """Return all events of users who never cancelled."""
    return join_lookup(
        events, _get_churned_user_ids(events), ["user_id"], "left_anti"
    ).select(*events.columns)


def _get_churned_user_ids(events: DataFrame) -> DataFrame:
    return events.filter(on_page(CANCELLATION)).select("user_id").distinct()
