"""Test raw log field profiling: the computed statistics and the physical plan."""

import json
import math

import pytest

from churnlab.operators import raw_checks
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import create_local_df
from tests.builders import collect_by_key


def profile_lines(spark, lines: list[str | None]) -> dict[str, tuple]:
    lines_df = create_local_df(spark, [{"line": line} for line in lines], "line string")
    return {
        key: row[1:]
        for key, row in collect_by_key(
            raw_checks.profile_fields(lines_df), "field"
        ).items()
    }


def test_profiling_does_not_sort_or_shuffle_field_values(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(raw_checks, "materialize", materialize_spy)
    profile_lines(spark, ['{"a":"x"}', '{"a":1}'])
    (plan,) = plans
    assert "Sort" not in plan
    (exchange,) = [line for line in plan.splitlines() if "Exchange" in line]
    assert "hashpartitioning(field#" in exchange and exchange.count("#") == 1


def test_profiles_null_duplicate_and_malformed_lines(spark):
    # Synthetic lines, some deliberately malformed.
    lines = [
        None,
        "",
        "junk",
        '{"a":',
        "[1]",
        "{}",
        '{"a":null,"b":null}',
        '{"a":1e999,"":[]}',
    ]
    lines += ['{"a":"lost","a":1}', '{"a":3,"A":""}', '{"a":"\\ud83c\\udfb5","A":" 7"}']
    lines += ['{"a":"\\uff21"}'] * 2
    assert profile_lines(spark, lines) == {
        "a": (
            2,
            2,
            3,
            1,
            2.0,
            pytest.approx(math.sqrt(2)),
            1.0,
            3.0,
            "Ａ",
            "\U0001f3b5",
        ),
        "A": (6, 0, 2, 0, None, None, None, None, "", " 7"),
        "b": (8, 0, 0, 0, None, None, None, None, None, None),
        "": (7, 0, 0, 1, None, None, None, None, None, None),
    }


def test_profiles_field_count_above_aggregation_fallback_threshold(spark):
    keys = [f"key{n}" for n in range(300)]
    lines = [
        json.dumps(dict.fromkeys(keys, value)) for value in ("b", 2, "a", None, True)
    ]
    assert profile_lines(spark, lines) == dict.fromkeys(
        keys, (1, 1, 2, 1, 2.0, None, 2.0, 2.0, "a", "b")
    )
