"""Test that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from churnlab.cli import jobs
from tests.comparison import assert_matches_sql


def _jobs_with_sql():
    for name, job in jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if sql:
                yield pytest.param(job, sql, id=name)


pytestmark = pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))


def test_matches_sql_on_realistic_tables(spark, small_dir, job, sql):
    result_df = job(spark, small_dir)
    assert_matches_sql(result_df, small_dir, sql)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


def test_matches_sql_on_edge_case_tables_with_large_input_strategies(
    spark, awkward_dir, as_if_large, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), empty_dir, sql)
