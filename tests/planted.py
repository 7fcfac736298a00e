"""Synthetic activity log with known churn signals, combined with the edge-case rows.

Users who cancel registered more recently and give more thumbs down. Users who downgrade add fewer
friends and playlist entries. Everything else is noise.
"""

import random

from churnlab.domain import CANCELLATION, DOWNGRADE, PLAY
from churnlab.functions.times import DAY_MS
from tests import awkward
from tests.builders import T0, event, to_log_line

NUM_USERS = 1200
LOG_DAYS = 60
DELIVERY_DAYS = 7


def tables() -> dict[str, list[dict]]:
    rng = random.Random(13)
    rows = [
        row
        for user_index in range(NUM_USERS)
        for row in _generate_user_history(rng, user_index)
    ]
    log_end_ts = T0 + LOG_DAYS * DAY_MS
    log = [row for row in rows if row["ts"] < log_end_ts]
    updates = [row for row in rows if row["ts"] >= log_end_ts]
    lines = [
        {
            "line_id": row["event_id"],
            "file_name": "planted.json",
            "line": to_log_line(row),
        }
        for row in log
    ]
    edge_cases = awkward.generate_tables()
    return {
        "activity_log": log + edge_cases["activity_log"],
        "activity_updates": updates
        + rng.sample(log, 200)
        + edge_cases["activity_updates"],
        "log_lines": lines + edge_cases["log_lines"],
    }


def _generate_user_history(rng: random.Random, user_index: int) -> list[dict]:
    cancels = rng.random() < 0.25
    downgrades = rng.random() < 0.15
    page_weights = {
        PLAY: 10,
        "Thumbs Up": 2,
        "Thumbs Down": 2 if cancels else 1,
        "Add Friend": 0.7 if downgrades else 2,
        "Add to Playlist": 0.7 if downgrades else 2,
    }
    last_day = (
        rng.uniform(20, LOG_DAYS + DELIVERY_DAYS)
        if cancels
        else LOG_DAYS + DELIVERY_DAYS
    )
    pages = rng.choices(
        list(page_weights), list(page_weights.values()), k=int(last_day * 0.6)
    )
    visits = [
        (page, rng.uniform(0, last_day)) for page in pages + [DOWNGRADE] * downgrades
    ]
    profile = {
        "gender": rng.choice("MF"),
        "registration": T0 - int(rng.uniform(0, 90 if cancels else 150) * DAY_MS),
        "location": rng.choice(awkward.LOCATIONS),
        "user_agent": rng.choice(awkward.AGENTS),
    }
    return [
        event(
            10_000 + 100 * user_index + n,
            f"u{user_index}",
            page,
            day,
            length=rng.randrange(400),
            **profile,
        )
        for n, (page, day) in enumerate(visits + [(CANCELLATION, last_day)] * cancels)
    ]
