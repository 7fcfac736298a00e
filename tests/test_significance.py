"""Test ROC AUC comparisons between runs: edge-case inputs and shuffle behaviour."""

import math

import pytest

from churnlab import settings
from churnlab.models import significance
from churnlab.plans import past_runs, past_runs_sql
from churnlab.sources.scratch import materialize
from tests.builders import write_tables
from tests.comparison import assert_matches_sql


def register(
    *run_ids: int | None, stage: str = "test", study: str | None = "s"
) -> list[dict]:
    return [
        dict(run_id=run_id, study=study, target="churn", stage=stage)
        for run_id in run_ids
    ]


def make_run_scores(run_id: int | None, *rows: tuple) -> list[dict]:
    return [
        dict(run_id=run_id, user_id=user_id, label=label, score=score)
        for user_id, label, score in rows
    ]


FIRST_RUN_SCORES = make_run_scores(
    1, ("p", 1, 0.9), ("q", 1, 0.3), ("m", 0, 0.6), ("n", 0, 0.1)
)
SECOND_RUN_SCORES = make_run_scores(
    2, ("p", 1, math.inf), ("q", 1, 0.0), ("m", 0, -0.0), ("n", 0, -math.inf)
)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")


def test_materializes_only_compared_runs_and_one_row_per_user_and_run_pair(
    spark, tmp_path, monkeypatch, as_if_large
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(significance, "materialize", materialize_spy)
    runs = register(1, 2) + register(3, 4, stage="fold") + register(5, study="alone")
    excluded_scores = [
        row | {"run_id": run_id} for run_id in (3, 4, 5, 6) for row in FIRST_RUN_SCORES
    ]
    data_dir = write_tables(
        tmp_path,
        model_runs=runs,
        run_scores=FIRST_RUN_SCORES + SECOND_RUN_SCORES + excluded_scores,
    )
    result_df = past_runs.run_difference_tests(spark, data_dir)
    assert [df.count() for df in materialized_dfs] == [8, 4]
    assert "user_id" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_null_duplicate_and_conflicting_rows(spark, tmp_path, either_join):
    runs = register(1, 2, 2, 3, None) + register(4, 5, study=None)
    invalid_rows = [
        (None, 1, 0.5),
        ("u", None, 0.5),
        ("v", 2, 0.5),
        ("w", 1, None),
        ("x", 0, math.nan),
    ]
    scores = (
        FIRST_RUN_SCORES * 2
        + SECOND_RUN_SCORES
        + [
            row
            for run_id in (1, 2, None)
            for row in make_run_scores(run_id, *invalid_rows)
        ]
    )
    scores += make_run_scores(
        1, ("p", 1, None), ("y", 1, 0.1), ("y", 1, 0.2), ("z", 1, 0.4)
    )
    scores += make_run_scores(2, ("y", 1, 0.1), ("z", 0, 0.4)) + make_run_scores(
        3, ("p", 1, 0.5), ("q", 1, 0.4)
    )
    data_dir = write_tables(tmp_path, model_runs=runs, run_scores=scores)
    # Each class has two users, with placement value differences of 0 and 1/4 (variance 1/32).
    assert sorted(past_runs.run_difference_tests(spark, data_dir).collect()) == [
        *[(1, 2, 4, 2, 0.75, 0.875, pytest.approx(math.sqrt(1 / 32)))] * 2,
        (1, 3, 2, 2, None, None, None),
        *[(2, 3, 2, 2, None, None, None)] * 2,
    ]


def test_matches_sql_with_tied_scores_and_partially_overlapping_users(
    spark, tmp_path, either_join
):
    score_cardinalities = {1: 1, 2: 97, 3: 3, 4: 1}
    scores = [
        dict(
            run_id=run_id,
            user_id=str(user_id),
            label=int(user_id % 7 < 2),
            score=float(user_id % cardinality),
        )
        for run_id, cardinality in score_cardinalities.items()
        for user_id in range(10 * run_id, 200 + 10 * run_id)
    ]
    data_dir = write_tables(
        tmp_path, model_runs=register(*score_cardinalities), run_scores=scores
    )
    result_df = past_runs.run_difference_tests(spark, data_dir)
    assert_matches_sql(result_df, data_dir, past_runs_sql.RUN_DIFFERENCE_TESTS)


def test_tied_scores_in_both_runs_do_not_skew_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 200)
    configure(settings.HOT_KEY_ROWS.key, 500)
    paired_scores_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "1L AS run_a", "2L AS run_b", "int(id % 2) AS label", "0.5D AS a", "0.25D AS b"
    )
    partitions = (
        significance._compute_placement_values(materialize(paired_scores_df))
        .rdd.glom()
        .collect()
    )
    assert [(row.a, row.b) for partition in partitions for row in partition] == [
        (1500, 1500)
    ] * 6000
    assert max(map(len, partitions)) <= 1000
    assert sum(map(bool, partitions)) >= 11
