"""Tests for feature encoding, feature names, and deterministic user splits and sampling."""

import math
import re

import numpy as np
import pytest
from pyspark.ml.feature import RobustScaler
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.functions import draws
from churnlab.models import classifiers, features
from churnlab.models.features import FeatureEncoder
from churnlab.models.training_sets import TrainingSet
from churnlab.operators.users import build_user_table
from churnlab.plans import exploration, featurizing
from churnlab.sources import json_lines
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import read_member_events, create_local_df
from tests.builders import collect_by_key


@pytest.fixture(scope="module")
def users(spark, awkward_dir):
    return materialize(build_user_table(read_member_events(spark, awkward_dir)))


@pytest.fixture(scope="module")
def encoder(users):
    return FeatureEncoder.fit(users)


def test_vocabulary_names_and_counts_match_feature_vectors(
    spark, awkward_dir, users, encoder
):
    vocabulary = sorted(featurizing.feature_vocabulary(spark, awkward_dir).collect())
    encoded_df = encoder.transform(users, "churn")
    rows = encoded_df.collect()
    os_features = sorted(
        {f"os={row.os_version}" for row in rows if row.os_version is not None}
    )
    state_features = sorted(
        {f"state={row.state}" for row in rows if row.state is not None}
    )
    expected = [*MEASURES, "gender", *os_features, *state_features, "end_level"]
    assert [(slot.idx, slot.feature) for slot in vocabulary] == list(
        enumerate(expected)
    )
    assert features.get_feature_names(encoded_df) == expected

    feature_sums = np.sum([row.features.toArray() for row in rows], axis=0)
    for slot in vocabulary:
        assert slot.users == (feature_sums[slot.idx] if "=" in slot.feature else None)
        assert re.fullmatch(r"[a-z0-9_]+", slot.column_name)
    assert len({slot.column_name for slot in vocabulary}) == len(vocabulary)


def test_named_feature_table_expands_vectors_into_vocabulary_columns(
    spark, awkward_dir, users, encoder
):
    features_df = featurizing.named_feature_table(spark, awkward_dir)
    feature_cols = [
        slot.column_name for slot in sorted(features.vocabulary_table(users).collect())
    ]
    assert features_df.columns == ["user_id", "churn", "downgrade", *feature_cols]
    rows_by_user = collect_by_key(features_df, "user_id")
    for user in encoder.transform(users, "churn").collect():
        expected = [user.churn, user.downgrade, *user.features.toArray()]
        assert list(rows_by_user.pop(user.user_id)[1:]) == pytest.approx(expected)
    assert not rows_by_user


def test_downgrade_features_exclude_end_level(users, encoder):
    churn_df, downgrade_df = (
        encoder.transform(users, target) for target in ("churn", "downgrade")
    )
    assert features.get_feature_names(downgrade_df) + [
        "end_level"
    ] == features.get_feature_names(churn_df)


def test_sanitized_column_names_are_unique(spark):
    names = [
        "os=Windows 8.1",
        "os=Windows 8_1",
        "os=windows 8 1",
        "os=Windows 8.1__1",
        "os=",
    ]
    rows = [{"idx": idx, "feature": name} for idx, name in enumerate(names)]
    vocabulary_df = features.with_column_names(
        create_local_df(spark, rows, "idx int, feature string")
    )
    assert [slot.column_name for slot in sorted(vocabulary_df.collect())] == [
        "os_windows_8_1",
        "os_windows_8_1__1",
        "os_windows_8_1__2",
        "os_windows_8_1_1",
        "os_",
    ]


def test_encoder_ranges_match_exact_robust_scaler(users, encoder):
    scaler = RobustScaler(inputCol="features", outputCol="scaled", relativeError=0.0)
    expected = scaler.fit(features.with_measure_vector(users)).range
    assert list(encoder.ranges.values()) == pytest.approx(list(expected))


def test_encoder_save_load_round_trip(spark, encoder, tmp_path):
    encoder.save(spark, str(tmp_path / "encoder"))
    loaded = FeatureEncoder.load(spark, str(tmp_path / "encoder"))
    assert loaded.ranges == encoder.ranges
    assert collect_by_key(loaded.categories.slots(), "idx") == collect_by_key(
        encoder.categories.slots(), "idx"
    )


def test_large_vocabulary_is_not_collected_to_driver(spark, monkeypatch):
    users_df = spark.range(150_000).selectExpr(
        "'Linux' AS os_version", "string(id) AS state"
    )
    original_collect = type(users_df).collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) < 10
        return rows

    monkeypatch.setattr(type(users_df), "collect", collect_with_size_check)
    vocabulary_df = features.vocabulary_table(users_df)
    distinct_counts = [
        F.count_distinct(name) for name in ("idx", "feature", "column_name")
    ]
    assert (
        vocabulary_df.agg(*distinct_counts, F.max("idx") + 1).first() == (150_009,) * 4
    )


def build_training_set(spark, num_users: int, **extra_cols):
    measure_cols = {name: (F.col("id") % 7).cast("double") for name in MEASURES}
    users_df = spark.range(num_users).selectExpr(
        "id", "string(id) AS user_id", "int(id % 5 = 0) AS churn"
    )
    features_df = features.with_measure_vector(
        users_df.withColumns(measure_cols | extra_cols), list(extra_cols)
    )
    return TrainingSet.of(features_df, "churn")


def test_fold_assignment_is_independent_of_other_users(spark):
    subset_df, full_df = (
        build_training_set(spark, n).rows.select("user_id", "fold")
        for n in (9_999, 10_000)
    )
    assert dict(subset_df.collect()).items() < dict(full_df.collect()).items()


def test_partition_count_scales_with_user_count(spark):
    sizes = (5_000, 100_000, 400_000)
    assert [
        build_training_set(spark, size).rows.rdd.getNumPartitions() for size in sizes
    ] == [2, 4, 16]


def test_can_fit_on_feature_subset_with_extra_measure(spark):
    training_set = build_training_set(
        spark, 500, active_days=F.col("id") % 5
    ).reduced_to(["hours", "active_days"])
    scores_df = classifiers.score(
        training_set.fit(classifiers.random_forest()), training_set.rows
    )
    assert scores_df.where("prediction != label").isEmpty()


@pytest.mark.parametrize(
    "job", [featurizing.split_three_way, featurizing.split_two_stage]
)
def test_splits_match_expected_proportions(spark, large_dir, job):
    splits_pdf = job(spark, large_dir).toPandas()
    assert splits_pdf.user_id.is_unique
    assert (
        len(splits_pdf)
        == read_member_events(spark, large_dir).select("user_id").distinct().count()
    )
    strata = [
        group
        for target in ("churn", "downgrade")
        if target in splits_pdf
        for _, group in splits_pdf.groupby(target)
    ]
    for group in (splits_pdf, *strata):
        for name, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
            deviation = (group.split == name).sum() - fraction * len(group)
            assert abs(deviation) <= 1 + 2 * math.sqrt(len(group))
    if "first_stage" in splits_pdf:
        assert (
            (splits_pdf.first_stage == "train") == (splits_pdf.split == "train")
        ).all()


def test_split_assignment_is_independent_of_other_users(spark, small_dir, large_dir):
    small_splits = collect_by_key(
        featurizing.split_three_way(spark, small_dir), "user_id"
    )
    large_splits = collect_by_key(
        featurizing.split_three_way(spark, large_dir), "user_id"
    )
    common_ids = small_splits.keys() & large_splits.keys()
    assert common_ids and all(
        small_splits[user_id].split == large_splits[user_id].split
        for user_id in common_ids
    )


def test_sampling_is_independent_of_split_assignment(spark):
    population_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("user_id")
    )
    sample_df = population_df.where(draws.is_sampled(0.1))
    split_sizes = dict(sample_df.groupBy(draws.three_way_split()).count().collect())
    assert split_sizes == pytest.approx(
        {"train": 18_000, "validation": 6000, "test": 6000}, rel=0.05
    )


def test_sample_contains_all_events_of_sampled_users(spark, large_dir, tmp_path):
    report = exploration.sample_user_histories(
        spark, large_dir, str(tmp_path / "raw")
    ).collect()
    sampled_ids = [row.user_id for row in report if row.sampled]
    assert abs(len(sampled_ids) - len(report) / 100) <= 2 + 4 * math.sqrt(
        len(report) / 100
    )

    actual = json_lines.read_events(spark, str(tmp_path / "raw")).toArrow()
    expected = (
        read_member_events(spark, large_dir)
        .where(F.col("user_id").isin(sampled_ids))
        .toArrow()
    )
    assert actual.sort_by("event_id") == expected.sort_by("event_id")
    assert actual.num_rows == sum(row.events for row in report if row.sampled)
