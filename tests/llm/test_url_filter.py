"""Tests for point-in-time URL filtering. All hosts and list entries are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from churnlab.llm.url_filter import (
    filter_allowed_captures,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.corpus import assert_no_python_udfs, collect_sorted_by_id, table


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def timestamp_at_day(days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days)


def create_filter_entries_df(spark, rows):
    return table(spark, rows, "list string, pattern string, action string, dated date")


def run_url_filter(spark, captures, entries) -> list:
    rows = [(page_id, *capture) for page_id, capture in enumerate(captures)]
    captures_df = table(spark, rows, "page_id long, url string, fetched_at timestamp")
    result = classify_captures(captures_df, create_filter_entries_df(spark, entries))
    assert_no_python_udfs(result)
    return collect_sorted_by_id(result)


def test_builds_validity_intervals_from_entries(spark):
    actions = [
        (0, "remove"),
        (1, "add"),
        (1, "add"),
        (2, "ADD"),
        (4, "remove"),
        (5, "remove"),
    ]
    actions += [(7, "remove"), (7, "add"), (8, "review"), (9, None)]
    entries = [
        ("spam", "HTTP://Bad.Example./", action, day(n)) for n, action in actions
    ]
    entries += [(None, "a.example", "add", day(0)), ("spam", "a.example", "add", None)]
    entries += [("spam", None, "add", day(0)), ("spam", "/path", "add", day(0))]
    assert sorted(
        build_validity_intervals(create_filter_entries_df(spark, entries)).collect()
    ) == [
        ("spam", "bad.example", day(1), day(4)),
        ("spam", "bad.example", day(7), None),
    ]


def test_validity_interval_includes_add_date_and_excludes_remove_date(spark):
    entries = [
        ("spam", "bad.example", "add", day(1)),
        ("spam", "bad.example", "remove", day(3)),
    ]
    captures = [
        ("http://bad.example/", timestamp_at_day(days))
        for days in (0.9999, 1, 2.9999, 3)
    ]
    assert [row.blocked for row in run_url_filter(spark, captures, entries)] == [
        False,
        True,
        True,
        False,
    ]


def test_patterns_match_urls_by_host_and_path(spark):
    blocked_patterns = ["bad.example", "mixed.example/ads", "10.0.0.1", "0.2", "[::1]"]
    entries = [("spam", pattern, "add", day(0)) for pattern in blocked_patterns]
    entries += [("allow", "help.bad.example", "add", day(0))]
    expected = {
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z": True,
        "bad.example": True,
        "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000: True,
        "http://mixed.example//ads/1.html": True,
        "http://10.0.0.1/": True,
        "http://[::1]:80/": True,
        "http://notbad.example/": False,
        "http://bad.example@good.example/": False,
        "http://good.example/bad.example?to=@bad.example": False,
        "http://mixed.example/adsl": False,
        "http://en.help.bad.example/": False,
        "http://10.0.0.2/": False,
        "": False,
        None: False,
    }
    rows = run_url_filter(
        spark, [(url, timestamp_at_day(1)) for url in expected], entries
    )
    assert {row.url: row.blocked for row in rows} == expected


def test_percent_encoding_and_dot_segments_do_not_bypass_filter(spark):
    blocked_patterns = [
        "bad.example",
        "mixed.example/ads",
        "mixed.example/x/../caf%C3%A9+t",
    ]
    entries = [("spam", pattern, "add", day(0)) for pattern in blocked_patterns]
    entries += [("allow", "bad.example/help", "add", day(0))]
    expected = {
        "http://%42ad%2Eexample/": True,
        "http://mixed.example/%61ds/100%": True,
        "http://mixed.example/./a/b/../%2e%2E/ads": True,
        "http://mixed.example/../../ads": True,
        "http://mixed.example" + "/a" * 20_000 + "/.." * 20_000 + "/ads": True,
        "http://mixed.example/café+t": True,
        "http://bad.example/help/../shop": True,
        "http://bad.example/help%2Fshop": True,
        "http://bad.example/help/a/..": False,
        "http://mixed.example/ads/..": False,
        "http://mixed.example/%2561ds": False,
        "http://mixed.example/caf%C3%A9%20t": False,
    }
    rows = run_url_filter(
        spark, [(url, timestamp_at_day(1)) for url in expected], entries
    )
    assert [row.blocked for row in rows] == list(expected.values())


@pytest.mark.parametrize("strategies", [None, "as_if_large"])
def test_classification_matches_per_capture_replay(spark, request, strategies):
    if strategies:
        request.getfixturevalue(strategies)
    rng = random.Random(1)
    patterns_by_specificity = [
        "example",
        "hot.example",
        "m.hot.example",
        "hot.example/a",
        "hot.example/a/b",
    ]
    list_names = ["malware", "spam", "allow"]
    actions = ["add", "remove", "remove"]
    entries = [
        (
            *map(rng.choice, (list_names, patterns_by_specificity, actions)),
            day(rng.randrange(40)),
        )
        for _ in range(150)
    ]
    urls = [
        "cold.example/a",
        "hot.example",
        *(f"m.hot.example/{p}" for p in ("b", "a", "a/b")),
    ]
    captures = [
        (rng.choice(urls), timestamp_at_day(rng.uniform(-1, 41))) for _ in range(400)
    ]

    def find_expected_rule(url: str, fetched_at: datetime) -> tuple:
        last_action = {}
        for name, pattern, action, effective_date in sorted(
            entries, key=lambda e: (e[3], e[2] == "add")
        ):
            if (
                effective_date <= fetched_at.date()
                and pattern in patterns_by_specificity[: urls.index(url) + 1]
            ):
                last_action[name, pattern] = action
        rules_by_priority = [
            (name, pattern)
            for pattern in patterns_by_specificity
            for name in list_names
        ]
        return [
            (None, None),
            *(key for key in rules_by_priority if last_action.get(key) == "add"),
        ][-1]

    rows = run_url_filter(spark, captures, entries)
    assert [(row.list, row.pattern) for row in rows] == [
        find_expected_rule(*capture) for capture in captures
    ]
    assert all(row.blocked == (row.list in ("malware", "spam")) for row in rows)


@pytest.mark.parametrize("strategies", [None, "as_if_large"])
def test_filter_allowed_captures_preserves_columns_and_duplicates(
    spark, request, strategies
):
    if strategies:
        request.getfixturevalue(strategies)
    allowed = [
        (None, None, timestamp_at_day(2)),
        (1, "bad.example", None),
        (2, "bad.example", timestamp_at_day(0)),
    ]
    allowed += [(3, "good.example", timestamp_at_day(2))] * 2
    blocked = [
        (page_id, "bad.example", timestamp_at_day(2))
        for page_id in (None, *range(3, 60))
    ]
    captures = table(
        spark, allowed + blocked, "page_id long, url string, fetched_at timestamp"
    )
    filtered_df = filter_allowed_captures(
        captures,
        create_filter_entries_df(spark, [("spam", "bad.example", "add", day(1))]),
    )
    assert_no_python_udfs(filtered_df)
    assert filtered_df.dtypes == captures.dtypes
    assert [row[:2] for row in collect_sorted_by_id(filtered_df)] == [
        row[:2] for row in allowed
    ]


def test_handles_duplicate_captures_nulls_and_empty_input(spark):
    entries = [("spam", "bad.example", "add", day(0))]
    rows = [(None, "bad.example", timestamp_at_day(1))] * 2 + [(1, "bad.example", None)]
    captures = table(spark, rows, "page_id long, url string, fetched_at timestamp")
    result = classify_captures(captures, create_filter_entries_df(spark, entries))
    assert [row.blocked for row in collect_sorted_by_id(result)] == [True, False]
    assert run_url_filter(spark, [], entries) == []
    assert not run_url_filter(spark, [("bad.example", timestamp_at_day(1))], [])[
        0
    ].blocked
