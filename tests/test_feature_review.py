"""Tests for habit features, segment rates, feature drift and holdout evaluation of extra features."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, MEASURES
from churnlab.models import segments, study
from churnlab.operators.engagement import HABIT_FEATURES, compute_user_habits
from churnlab.operators.joins import merge_by_user
from churnlab.operators.users import build_user_table
from churnlab.plans import modelling
from churnlab.sources.tables import create_local_df
from tests.builders import collect_by_key, event, create_events_df


@pytest.fixture
def ten_users(spark):
    """Return a user table with five users each in CA and NY. Users 0 and 1 (CA) have churned."""
    locations = ["Town, CA"] * 5 + ["Town, NY"] * 5
    pages = [CANCELLATION] * 2 + ["Home"] * 8
    events = [event(i, str(i), pages[i], location=locations[i]) for i in range(10)]
    return build_user_table(create_events_df(spark, events))


def test_compute_user_habits(spark):
    events = [
        event(1, "a", day=0, length=1800.0),
        event(2, "a", "Thumbs Down", day=1.5),
        event(3, "a", day=5, session_id=2, length=5400.0, level="paid"),
        event(4, "a", "Thumbs Up", day=5.5, session_id=2, level=None),
        event(5, "b", "Home", session_id=None),
    ]
    habits = collect_by_key(
        compute_user_habits(create_events_df(spark, events)).select(
            "user_id", *HABIT_FEATURES
        ),
        "user_id",
    )
    assert habits == {
        "a": ("a", 2, 3, 3, 1.0, 0.5, 0.25),
        "b": ("b", 0, 1, 0, 0.0, 0.0, 0.0),
    }


def test_merge_by_user_performs_full_outer_join(spark):
    feature_dfs = [
        create_local_df(
            spark,
            [{"user_id": user_id, name: 1} for user_id in user_ids],
            f"user_id string, {name} int",
        )
        for name, user_ids in dict(x="ab", y="bc", z="cd").items()
    ]
    merged = {
        user_id: row[1:]
        for user_id, row in collect_by_key(
            merge_by_user(feature_dfs), "user_id"
        ).items()
    }
    assert merged == dict(
        a=(1, None, None), b=(1, 1, None), c=(None, 1, 1), d=(None, None, 1)
    )


def test_segment_rates_include_wilson_intervals(ten_users):
    rates = collect_by_key(
        segments.compute_outcome_rates(ten_users), "target", "feature", "segment"
    )
    assert rates["churn", "state", "CA"][3:] == pytest.approx(
        (5, 2, 0.4, 0.1176, 0.7693), abs=1e-4
    )
    assert rates["churn", "state", "NY"][3:] == pytest.approx(
        (5, 0, 0.0, 0.0, 0.4345), abs=1e-4
    )


def test_drift_is_flagged_only_for_shifted_feature(ten_users):
    shifted_df = ten_users.withColumn(
        "state", F.replace("state", F.lit("NY"), F.lit("TX"))
    )
    report = collect_by_key(
        segments.compute_feature_drift(ten_users, shifted_df), "feature"
    )
    state_drift = report.pop("state")
    assert (state_drift.drifted, state_drift.unseen_users) == (True, 5)
    assert state_drift.stability_index == pytest.approx(
        2 * 5 / 11.5 * math.log(5.5 / 0.5)
    )
    assert {(row.stability_index, row.drifted) for row in report.values()} == {
        (0.0, False)
    }


def test_predictive_extra_feature_improves_holdout_auc(spark):
    rng = random.Random(4)
    rows = [{name: rng.random() for name in (*MEASURES, "clue")} for _ in range(600)]
    rows = [
        row | {"user_id": str(i), "left": int(row["clue"] > 0.7)}
        for i, row in enumerate(rows)
    ]
    features_ddl = ", ".join(f"{name} double" for name in (*MEASURES, "clue"))
    users_df = create_local_df(spark, rows, f"user_id string, left int, {features_ddl}")
    report = collect_by_key(
        study.compare_extra_features(users_df, "left", ["clue"]), "model"
    )
    assert report["measures"].score_roc < 0.7 and report["extended"].score_roc > 0.95


def test_habit_model_comparison_uses_same_holdout_set(spark, planted_dir):
    report = collect_by_key(
        modelling.habit_model_comparison(spark, planted_dir), "model"
    )
    assert report["measures"].features == [*MEASURES]
    assert report["extended"].features == [*MEASURES, *HABIT_FEATURES]
    assert len({(row.tp + row.fn, row.fp + row.tn) for row in report.values()}) == 1
    assert all(row.score_roc > 0.8 for row in report.values())
