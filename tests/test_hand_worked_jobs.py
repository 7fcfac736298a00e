"""Tests that check job output against hand-computed results on small input tables."""

import math
from datetime import date

import pytest

from churnlab.domain import CANCELLATION, DOWNGRADE, UPGRADE
from churnlab.incremental.event_store import read_current_users
from churnlab.models import segments
from churnlab.operators.labels import get_churned_user_events
from churnlab.operators.users import build_user_table
from churnlab.plans import (
    exploration,
    featurizing,
    featurizing_sql,
    labelling,
    past_runs,
    subscriptions,
)
from churnlab.sources.tables import read_member_events
from tests.builders import collect_by_key, event, create_events_df, write_tables
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the given tables and returns its rows sorted."""

    def run_job(job, **tables):
        return sorted(
            job(
                spark, write_tables(tmp_path_factory.mktemp("data"), **tables)
            ).collect()
        )

    return run_job


def make_run_scores(run_id: int, labels: str, scores: list[float]) -> list[dict]:
    rows = enumerate(zip(map(int, labels), scores))
    return [
        dict(
            run_id=run_id,
            user_id=str(i),
            label=label,
            score=score,
            prediction=float(score > 0.5),
        )
        for i, (label, score) in rows
    ]


def make_model_run(run_id: int, stage: str, **columns) -> dict:
    return (
        dict(run_id=run_id, study="s", target="churn", algorithm="trees", stage=stage)
        | columns
    )


@pytest.mark.parametrize("ts", [1_740_000_000_000_000_000, 2**63 - 6])
def test_out_of_range_timestamps_preserve_event_order(run, ts):
    events = [
        event(3, "a"),
        event(1, "a", DOWNGRADE, ts=ts + 5, level="paid"),
        event(2, "a", UPGRADE, ts=ts),
    ]
    assert run(labelling.user_labels, activity_log=events)[0].downgrade == 1
    (user,) = run(labelling.users_by_final_direction, activity_log=events)
    assert user.category == "both_downgrade_last"
    periods = run(subscriptions.level_periods, activity_log=events)
    assert [(period.level, period.events) for period in periods] == [
        ("free", 2),
        ("paid", 1),
    ]


def test_int64_boundary_timestamps_and_ids_are_ordered_and_counted(run):
    min_long, max_long = -(2**63), 2**63 - 1
    events = [
        event(max_long, "a", UPGRADE, ts=-1),
        event(min_long, "a", DOWNGRADE, ts=0),
        event(2, "b", UPGRADE, ts=min_long),
        event(1, "b", DOWNGRADE, ts=min_long + 1),
        event(3, "b", ts=max_long),
    ]
    assert [
        user.downgrade for user in run(labelling.user_labels, activity_log=events)
    ] == [1, 1]
    counts = run(exploration.activity_by_time, activity_log=events)
    assert sum(row.events for row in counts) == 4 * len(events)
    assert sorted(
        (row.sort_order, row.value) for row in counts if row.dimension == "date"
    ) == [
        (1, "-292275055-05-16"),
        (2, "1969-12-31"),
        (3, "1970-01-01"),
        (4, "292278994-08-17"),
    ]


def test_conversion_funnels(run):
    events = [
        *[event(1, "tie, look first", "Upgrade"), event(2, "tie, look first", UPGRADE)],
        *[event(4, "tie, look last", "Upgrade"), event(3, "tie, look last", UPGRADE)],
        *[
            event(5, "overnight", "Upgrade", day=0.9),
            event(6, "overnight", UPGRADE, day=1.8),
        ],
        *[event(7, "much later", "Upgrade"), event(8, "much later", UPGRADE, day=55)],
        event(9, "only looks", "Upgrade"),
        event(10, "never looks", CANCELLATION),
    ]
    assert run(subscriptions.decision_funnels, activity_log=events) == [
        ("cancel", 0, 0, 1, None),
        ("upgrade", 5, 2, 2, 0.4),
    ]


def test_drift_compares_train_split_with_non_churned_users(run):
    splits = run(
        featurizing.split_three_way, activity_log=[event(i, str(i)) for i in range(20)]
    )
    retained_id, churned_id, *_ = [
        user.user_id for user in splits if user.split == "train"
    ]
    holdout_id = next(user.user_id for user in splits if user.split == "test")
    locations = {
        retained_id: "Town, CA",
        churned_id: "Town, CA",
        holdout_id: "Town, NY",
    }
    events = [
        event(i, user_id, location=location)
        for i, (user_id, location) in enumerate(locations.items())
    ]
    updates = [event(9, churned_id, CANCELLATION, day=1)]
    report = run(
        featurizing.feature_drift, activity_log=events, activity_updates=updates
    )
    (state_drift,) = [row for row in report if row.feature == "state"]
    # With additive smoothing of 0.5 per state, the proportions shift from (5/6, 1/6) to (1/2, 1/2).
    assert state_drift[1:] == pytest.approx((2, 2, 1, math.log(5) / 3, True))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_full_population_drift_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    baseline_df = build_user_table(read_member_events(spark, data_dir))
    drift_df = segments.compute_feature_drift(
        baseline_df, read_current_users(spark, data_dir)
    )
    assert_matches_sql(drift_df, data_dir, featurizing_sql.DRIFT_OF_ALL_USERS)


def test_churn_survival(run):
    spans = {"a": (0, 2, CANCELLATION), "b": (0, 3, "Home"), "c": (0, 9, "Home")}
    spans["late entry"] = (4, 5, CANCELLATION)
    events = [
        event(i, user_id, day=span[0])
        for i, (user_id, span) in enumerate(spans.items())
    ]
    events += [
        event(i, user_id, span[2], span[1])
        for i, (user_id, span) in enumerate(spans.items(), 10)
    ]
    first, second = run(subscriptions.churn_survival, activity_log=events)
    assert (*first, *second) == pytest.approx((2, 3, 1, 2 / 3, 5, 2, 1, 1 / 3))


def test_weekly_snapshots_and_retention(run):
    events = [
        event(1, "a", length=3600.0),
        event(2, "a", "Thumbs Up", day=8),
        event(3, "a", CANCELLATION, day=22),
        event(4, "b", day=1, length=1800.0),
        event(5, "b", "Home", day=23),
    ]
    snapshots = run(subscriptions.weekly_user_snapshots, activity_log=events)
    assert [
        (*row[:3], row.thumbs_up, row.tenure_days, row.cancels_soon)
        for row in snapshots
    ] == [
        ("a", date(2024, 1, 1), 1.0, 0, 0.0, 0),
        ("a", date(2024, 1, 8), 1.0, 1, 8.0, 1),
        ("b", date(2024, 1, 1), 0.5, 0, 1.0, 0),
        ("b", date(2024, 1, 22), 0.5, 0, 23.0, None),
    ]
    assert [
        row[1:] for row in run(subscriptions.signup_retention, activity_log=events)
    ] == [
        (0, 2, 2, 0, 1.0),
        (1, 2, 1, 0, 0.5),
        (3, 2, 2, 1, 1.0),
    ]


def test_daily_subscription_changes_and_churn_after_downgrade(run):
    events = [
        event(1, "a", UPGRADE),
        event(2, "b", level="paid"),
        event(3, "a", DOWNGRADE, day=1, level="paid"),
        event(4, "a", CANCELLATION, day=3.5),
        event(5, "b", CANCELLATION, day=3, level="paid"),
        event(6, "b", DOWNGRADE, day=3, level="paid"),
    ]
    assert run(subscriptions.daily_subscription_moves, activity_log=events) == [
        (date(2024, 1, 1), 2, 1, 0, 0, 2),
        (date(2024, 1, 2), 1, 0, 1, 0, 1),
        (date(2024, 1, 4), 2, 0, 1, 2, 0),
    ]
    churned_users = run(subscriptions.churn_after_downgrade, activity_log=events)
    assert [
        (row.start_level, row.cancel_level, row.days_between) for row in churned_users
    ] == [
        ("free", "free", 2.5),
        ("paid", "paid", None),
    ]


def test_churned_user_events_are_counted_before_and_after_cancellation(spark, run):
    events = [
        event(1, "a", level="paid"),
        event(2, "a", CANCELLATION, level=None),
        event(3, "a"),
    ]
    events += [event(4, "a"), event(5, "b")]
    assert collect_by_key(
        get_churned_user_events(create_events_df(spark, events)), "event_id"
    ).keys() == {1, 2, 3, 4}
    counts_by_level = run(exploration.churner_events_by_level, activity_log=events)
    assert counts_by_level == [("free", 2, 1), ("paid", 1, 1)]


def test_threshold_gains_and_calibration(run):
    scores = make_run_scores(1, "10100", [0.95, 0.65, 0.65, 0.25, 0.21])
    assert run(past_runs.best_f1_threshold, run_scores=scores) == [
        (1, 0.65, 2, 1, 0, 2, 0.8)
    ]
    recalls = [
        decile.recall for decile in run(past_runs.score_gains, run_scores=scores)
    ]
    assert recalls == pytest.approx([0.25, 0.5, 0.625, 0.75, 0.875, 1, 1, 1, 1, 1])
    bins = run(past_runs.score_calibration, run_scores=scores)
    expected = [(1, 2, 2, 0.23, 0.0), (1, 6, 2, 0.65, 0.5), (1, 9, 1, 0.95, 1.0)]
    assert bins == [pytest.approx(row) for row in expected]


def test_best_grid_cell_breaks_ties_by_lowest_complexity(run):
    param_grid = [(16, 4), (16, 4), (16, 5), (32, 4)]
    runs = [
        make_model_run(i, "fold", max_bins=bins, max_depth=depth)
        for i, (bins, depth) in enumerate(param_grid)
    ]
    scores_by_run = [[0.9, 0.1], [0.5, 0.5], [0.9, 0.1], [0.9, 0.1]]
    scores = [
        row
        for i, run_scores in enumerate(scores_by_run)
        for row in make_run_scores(i, "10", run_scores)
    ]
    report = run(past_runs.best_grid_cell, model_runs=runs, run_scores=scores)
    assert [row[3:] for row in report] == [
        (16, 4, 2, 0.75, False),
        (16, 5, 1, 1.0, True),
        (32, 4, 1, 1.0, False),
    ]


def test_leaderboard_and_pairwise_auc_comparison(run):
    tables = {
        "model_runs": [make_model_run(run_id, "validation") for run_id in (1, 2, 3)],
        "run_scores": make_run_scores(1, "1100", [0.9, 0.3, 0.6, 0.1])
        + make_run_scores(2, "1100", [0.9, 0.8, 0.2, 0.1]),
    }
    leaderboard = run(past_runs.model_leaderboard, **tables)
    assert [(r.n, r.area_pr, r.rank) for r in leaderboard] == [
        (4, 0.5, 2),
        (4, 1.0, 1),
        (0, None, 3),
    ]
    # In each class, the DeLong placement values differ by 0 and 1/2: variance 1/8 with n = 2.
    assert run(past_runs.run_difference_tests, **tables) == [
        (1, 2, 4, 2, 0.75, 1.0, pytest.approx(math.sqrt(1 / 8))),
        (1, 3, 0, 0, None, None, None),
        (2, 3, 0, 0, None, None, None),
    ]


def test_end_level_leaks_downgrade_label(spark, small_dir):
    report = collect_by_key(
        featurizing.feature_label_correlations(spark, small_dir), "target", "feature"
    )
    assert report["downgrade", "end_level"][2:] == (1.0, 0.0, 1.0)
