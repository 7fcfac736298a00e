"""Test that skew-aware operators match their standard equivalents and balance partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab import settings
from churnlab.operators import frequencies, ordered, quantiles, users
from churnlab.operators.joins import join_lookup
from churnlab.plans import exploration, subscriptions
from churnlab.sources.tables import read_member_events, create_local_df
from tests.builders import collect_by_key
from tests.plans import find_scan_exchanges


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 12 partitions, with two thirds of the rows on one hot key."""
    row_id = F.col("id")
    return spark.range(0, 6000, numPartitions=12).select(
        row_id,
        F.when(row_id % 3 > 0, 0).otherwise(row_id % 101).alias("key"),
        (F.abs(F.hash(row_id)) % 7).alias("amount"),
        (F.abs(F.hash((row_id / 400).cast("int"))) % 2).alias("level"),
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_standard_window(skewed, as_if_large, keys):
    actual_df = ordered.RangePartitionedWindow(
        skewed, keys, [F.desc("id")]
    ).running_sums(["amount"])
    expected_df = ordered.running_sums(
        skewed, Window.partitionBy(keys).orderBy(F.desc("id")), ["amount"]
    )
    assert collect_by_key(actual_df, "id") == collect_by_key(expected_df, "id")
    assert max_partition_fraction(actual_df) < 0.2


def test_runs_are_numbered_across_range_partitions(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("id")
    level_changed = ~F.lag("level").over(window).eqNullSafe(F.col("level"))
    expected_df = skewed.withColumn(
        "run", F.count_if(level_changed).over(window)
    ).withColumn("runs", F.max("run").over(Window.partitionBy("key")))
    actual_df = ordered.RangePartitionedWindow(skewed, ["key"], ["id"]).numbered_runs(
        "level"
    )
    assert collect_by_key(actual_df, "id") == collect_by_key(expected_df, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 101, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert collect_by_key(joined_df, "id") == collect_by_key(
        skewed.join(lookup_df, "key", how), "id"
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("broadcast_bytes", [-1, 700_000])
def test_salts_all_hot_keys_regardless_of_key_count(
    spark, as_if_large, configure, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES.key, broadcast_bytes)
    configure(settings.HOT_KEY_ROWS.key, 1)
    df = spark.range(0, 12 * 12_000, numPartitions=12).select(
        (F.col("id") % 12_000).alias("key")
    )
    lookup_df = spark.range(12_000).select(
        F.col("id").alias("key"), F.lit("x" * 50).alias("value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], "inner")
    partitions_per_key = joined_df.rdd.mapPartitions(
        lambda partition: {row.key for row in partition}
    ).countByValue()
    assert len(partitions_per_key) == 12_000 and min(partitions_per_key.values()) > 1
    assert joined_df.count() == df.count()


@pytest.mark.parametrize(
    "job",
    [
        exploration.exploration_report,
        exploration.cohort_activity_shares,
        exploration.churner_events_by_level,
        subscriptions.churn_after_downgrade,
    ],
)
def test_reports_aggregate_or_filter_events_before_shuffle(
    spark, awkward_dir, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(frequencies, "materialize", lambda df: df)
    exchanges = find_scan_exchanges(job(spark, awkward_dir))
    assert exchanges
    assert all(
        "partial_" in subplan or "= Submit Downgrade" in subplan
        for _, subplan in exchanges
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, configure):
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("v")
    )
    configure(settings.BROADCAST_BYTES.key, 20_000)
    assert "SortMergeJoin" not in get_executed_plan(
        join_lookup(skewed, lookup_df, ["key"], "left")
    )
    configure(settings.BROADCAST_BYTES.key, 5_000)
    assert "SortMergeJoin" in get_executed_plan(
        join_lookup(skewed, lookup_df, ["key"], "left")
    )


def test_exact_quartiles_match_numpy_across_group_sizes(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        n: [float(rng.randrange(12)) ** 3 for _ in range(n)]
        for n in [*range(1, 14), 900]
    }
    rows = [
        {"size": n, "value": value} for n, values in groups.items() for value in values
    ]
    df = create_local_df(spark, rows, "size int, value double")
    boxplot_stats = collect_by_key(
        quantiles.compute_boxplot_stats(df, ["size"]), "size"
    )
    discrete_quartiles = collect_by_key(
        quantiles.compute_discrete_quartiles(df, ["size"]), "size"
    )
    for n, values in groups.items():
        stats = boxplot_stats[n]
        assert [stats.q1, stats.median, stats.q3] == list(
            np.quantile(values, [0.25, 0.5, 0.75])
        )
        assert discrete_quartiles[n][1:] == tuple(
            np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        )


def test_user_table_uses_single_pruned_scan_without_joins(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        users.build_user_table(read_member_events(spark, small_dir))
    )
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "PushedFilters: [IsNotNull(first_name)]" in scan
    assert "song" not in scan and "last_name" not in scan
    assert "Join" not in plan and "Window" not in plan.replace("Windows", "")
    assert plan.rindex("HashAggregate") > plan.rindex("Sort")
