"""Test labels, measures and parsed fields against hand-computed values for a 15-event log."""

from datetime import date

import pytest

from churnlab.domain import CANCELLATION, DOWNGRADE, UPGRADE
from churnlab.functions.events import is_logged_in
from churnlab.functions.times import DAY_MS
from churnlab.models import features
from churnlab.operators import enrich, labels, lifecycle, listening, users
from tests.builders import T0, collect_by_key, event, create_events_df

# User ID -> (gender, days since registration, location, platform).
PROFILES = {
    "1": ("M", 10, "Fresno, CA", "Macintosh; Intel Mac OS X 10_9"),
    "2": ("F", 20, "Newark, NY-NJ-PA", "Windows NT 6.3; WOW64"),
    "3": ("M", 30, "Tacoma, Pierce, WA", "iPhone; CPU iPhone OS 7_1"),
    "4": ("F", 40, "Unknown", "compatible; MSIE 10.0; Windows NT 6.2"),
    "5": ("F", 50, "Austin, TX", "Android; Mobile"),
}

# (user ID, day, page, level, length). User 3's level changes share a timestamp, and user 4's
# arrive out of order.
HISTORY = [
    ("1", 0, "NextSong", "free", 1800.0),
    ("1", 1, "NextSong", "free", 1800.0),
    ("1", 1, "Thumbs Down", "free", None),
    ("1", 2, CANCELLATION, "free", None),
    ("2", 0, "NextSong", "paid", 7200.0),
    ("2", 3, DOWNGRADE, "paid", None),
    ("3", 1, DOWNGRADE, "paid", None),
    ("3", 1, UPGRADE, "free", None),
    ("3", 4, "NextSong", "paid", 10800.0),
    ("4", 5, DOWNGRADE, "paid", None),
    ("4", 1, UPGRADE, "free", None),
    ("4", 2, "NextSong", "paid", 14400.0),
    ("5", 0, "Downgrade", "paid", None),
    ("5", 6, "Add Friend", "paid", None),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [event(15, "", CANCELLATION, first_name=None)]
    for event_id, (user_id, day, page, level, length) in enumerate(HISTORY, start=1):
        gender, account_age_days, location, platform = PROFILES[user_id]
        profile = {
            "gender": gender,
            "registration": T0 - account_age_days * DAY_MS,
            "location": location,
            "user_agent": f"Mozilla/5.0 ({platform})",
        }
        rows.append(
            event(event_id, user_id, page, day, level=level, length=length, **profile)
        )
    return create_events_df(spark, rows).filter(is_logged_in())


def collect_sorted_by_user(df, *columns):
    rows = df.select("user_id", *columns).distinct().collect()
    return [tuple(row[1:]) for row in sorted(rows, key=lambda row: row.user_id)]


def test_labels(events):
    labels_df = labels.build_user_labels(events)
    assert collect_sorted_by_user(
        labels_df, "churn", "downgrade", "end_level", "final_level"
    ) == [
        (1, 0, "paid", "free"),
        (0, 1, "free", "free"),
        (0, 0, "paid", "paid"),
        (0, 1, "free", "free"),
        (0, 0, "paid", "paid"),
    ]


def test_measures_and_iqr_scaling(events):
    users_df = users.build_user_table(events)
    scaled_df = users_df.withColumns(
        features.scaled_measures(features.interquartile_ranges(users_df))
    )
    assert collect_sorted_by_user(
        scaled_df, "hours", "tenure_days", "hours_scaled", "thumbs_down_scaled"
    ) == [
        (1.0, 12.0, 0.5, 0.0),
        (2.0, 23.0, 1.0, 0.0),
        (3.0, 34.0, 1.5, 0.0),
        (4.0, 45.0, 2.0, 0.0),
        (0.0, 56.0, 0.0, 0.0),
    ]


def test_parses_os_and_state_for_modelling(events):
    assert collect_sorted_by_user(
        enrich.enrich_for_modelling(events), "os_family", "os_version", "state"
    ) == [
        ("Mac", "Mac", "CA"),
        ("Windows", "Windows 8.1", "NY-NJ-PA"),
        ("Mac", "iPhone", "Pierce"),
        ("Windows", "Windows 7", None),
        ("Android", "Android", "TX"),
    ]


def test_parses_os_and_state_for_exploration(events):
    assert collect_sorted_by_user(
        enrich.enrich_for_exploration(events), "os_version", "state"
    ) == [
        ("Mac", "CA"),
        ("Windows 8.1", "NY-NJ-PA"),
        ("iPhone", "WA"),
        ("Windows 8", "Unknown"),
        ("Android; Mobile", "TX"),
    ]


def test_level_changes_with_same_timestamp_produce_zero_length_period(events):
    periods = collect_by_key(
        lifecycle.build_level_periods(events.filter("user_id = '3'")), "period_no"
    )
    assert [
        (row.level, row.from_ts - T0, row.to_ts) for _, row in sorted(periods.items())
    ] == [
        ("paid", DAY_MS, T0 + DAY_MS),
        ("free", DAY_MS, T0 + 4 * DAY_MS),
        ("paid", 4 * DAY_MS, None),
    ]


def test_calendar_fields_use_requested_time_zone(events):
    first_event = (
        enrich.enrich_for_modelling(events, zone="America/New_York")
        .filter("event_id = 1")
        .first()
    )
    assert (first_event.event_date, first_event.year_month) == (
        date(2023, 12, 31),
        "2023-12",
    )
    assert (first_event.event_hour, first_event.week_day) == (19, 0)
    hourly_df = listening.count_activity_by_time(events, zone="Asia/Tokyo").filter(
        "dimension = 'hour'"
    )
    assert [(row.value, row.events) for row in hourly_df.collect()] == [
        ("9", len(HISTORY))
    ]


def test_out_of_range_timestamps_do_not_fail_job(spark):
    # Deliberately corrupted timestamps.
    rows = [
        event(1, "a", DOWNGRADE, ts=2**63 - 1, registration=-(2**63)),
        event(2, "a", UPGRADE),
    ]
    enriched_by_id = collect_by_key(
        enrich.enrich_for_exploration(create_events_df(spark, rows)), "event_id"
    )
    assert (enriched_by_id[1].act_time, enriched_by_id[1].regis_time) == (None, None)
    assert enriched_by_id[1].act_year_month == "292278994-08"
    assert enriched_by_id[2].act_date == date(2024, 1, 1)
    assert users.build_user_table(create_events_df(spark, rows)).first().downgrade == 1
