"""Small synthetic test tables with a high proportion of edge cases."""

import random
from datetime import datetime, timezone

from churnlab.domain import (
    ACTION_PAGES,
    CANCELLATION,
    DOWNGRADE,
    MEASURES,
    PLAY,
    UPGRADE,
)
from churnlab.functions.times import DAY_MS
from tests.builders import T0, event, to_log_line

NAN = float("nan")

PAGES = [PLAY] * 12 + [*ACTION_PAGES.values()] * 3 + [UPGRADE, DOWNGRADE] * 2
EDGE_CASE_PAGES = [
    CANCELLATION,
    "Cancel",
    "Downgrade",
    "nextsong",
    "Thumbs Up ",
    "a.b`c",
    "",
]

LOCATIONS = [
    "Fresno, CA",
    "Newark, NY-NJ-PA",
    "Tacoma, Pierce, WA",
    "Unknown",
    "Town,",
    "",
    None,
]
LOCATIONS += ["Town, CA", "Town,  ca ", "Town, Ａ", "Town, \U0001f3b5", 'Town, "Q\\']

AGENTS = [
    f"Player/1.0 ({platform}) Engine/2 (like Gecko)"
    for platform in [
        "Macintosh; Intel",
        "iPad; CPU",
        "Windows NT 6.2; x64",
        "Windows NT 6x1",
        "Windows NT 10.0",
        "compatible; MSIE 10.0; Windows NT 6.3",
        "X11; Windows",
        " X11",
        "outer (inner; X11",
        "",
    ]
]
AGENTS += [
    "no parentheses",
    "closed) before (open",
    "line\nbreak (Mac\nintosh)",
    "",
    None,
]

SONGS = ["Tune", "tune", "Tune ", "Café", "Café", "Ａ", "\U0001f3b5", "", None]

# Deliberately unusual or corrupted raw lines. ``@`` is a placeholder for the four required fields.
EDGE_CASE_LINES = [
    line.replace("@", '"eventId":1,"ts":2,"userId":"u","page":"Home"')
    for line in [
        "",
        " \t",
        "plain text",
        "null",
        "7",
        '"text"',
        "{}",
        "[{@}]",
        "{@",
        "{@} trailing",
        "{@}{@}",
        "{@},{@}",
        "{@}]",
        "{@,}",
        "{@,'level':'free'}",
        '\t{ @ , "firstName" : "" } ',
        '{@,"firstName":"A","ts":"3"}',
        '{"ts":"first try",@,"firstName":"A"}',
        '{@,"page":null}',
        '{@,"ts":2.0}',
        '{@,"sessionId":1e3}',
        '{@,"sessionId":9223372036854775807,"registration":-9223372036854775808}',
        '{@,"sessionId":9223372036854775808}',
        '{@,"registration":true}',
        '{@,"length":"NaN"}',
        '{@,"length":NaN}',
        '{@,"length":7,"firstName":"A"}',
        '{@,"length":1.5e2,"firstName":"A"}',
        '{@,"length":[1]}',
        '{@,"userId":7,"firstName":false,"song":{"a": [1, "b"]},"artist":1.5}',
        '{@,"PAGE":"x","Ts":"y","client":{"ts":"z","page":null}}',
        '{@,"song":"\\u00e9 \\"q\\" \\\\ \\ud83c\\udfb5","first\\u004eame":"A"}',
        '{@,"always_null":null,"mixed":1,"number":1,"list":[],"flag":true,"a \\"b\\" c":"1"}',
        '{@,"mixed":[],"number":2.5,"client":{"a":1,"a":2},"flag":"x","flag":false,"":0}',
    ]
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    log = _generate_events(rng, range(-20, 900), users=45)
    redelivered = rng.sample(log, 25)
    conflicting = [
        row | {"user_id": "other", "ts": row["ts"] + DAY_MS} for row in log[:5]
    ]
    updates = _generate_events(rng, range(900, 1100), users=70)
    updates += [row for row in redelivered if row not in log[:5]] + conflicting
    updates.append(
        event(2000, "newcomer", location="Town, ZZ", user_agent="Player (Toaster)")
    )
    lines = [
        to_log_line(row) for row in log[:200] if row["length"] == row["length"]
    ] + EDGE_CASE_LINES
    return {
        "activity_log": log,
        "activity_updates": updates,
        "log_lines": [
            {"line_id": line_id, "file_name": f"day-{line_id % 4}.json", "line": line}
            for line_id, line in enumerate(lines)
        ],
        **_generate_model_run_tables(rng),
    }


def _generate_events(rng: random.Random, ids: range, users: int) -> list[dict]:
    """Generate events with key skew, timestamp ties and duplicates.

    One user accounts for about a third of the events, and one event is heavily duplicated.
    """
    rows = []
    for event_id in ids:
        user = 0 if rng.random() < 1 / 3 else rng.randrange(users)
        user_rng = rng if rng.random() < 0.2 else random.Random(user)
        rows.append(
            event(
                event_id,
                "" if user == 1 else str(user),
                page=rng.choice(PAGES + EDGE_CASE_PAGES),
                ts=T0
                + rng.randrange(-3, 45) * DAY_MS
                + rng.choice([-1, 0, 0, 1, 45_000_500]),
                session_id=rng.choice([1, 2, 3, None]),
                level=user_rng.choice(["free", "paid", "paid", "trial", None]),
                auth=rng.choice(["Logged In", "Guest", None]),
                first_name=rng.choice(["Ann"] * 8 + ["", None]),
                gender=user_rng.choice(["M", "F", "m", "", None]),
                registration=user_rng.choice(
                    [T0 - user * 50_000_123, T0 + 30 * DAY_MS, -1500, None]
                ),
                location=user_rng.choice(LOCATIONS),
                user_agent=user_rng.choice(AGENTS),
                song=rng.choice(SONGS),
                length=rng.choice(
                    [0.0, 180.5, 240.25, rng.uniform(1, 600), 9000.0, NAN, None]
                ),
            )
        )
    upgrade = next(
        row for row in rows[5:] if row["page"] == UPGRADE and row["first_name"]
    )
    return rows + rng.sample(rows[5:], 30) + [upgrade] * 60


def _generate_model_run_tables(rng: random.Random) -> dict[str, list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "study": rng.choice(["spring", "Spring"]),
            "target": rng.choice(["churn", "downgrade", "upgrade"]),
            "algorithm": rng.choice(["gradient_boosted_trees", "naive_bayes"]),
            "stage": rng.choice(["fold", "fold", "validation", "test", "Fold"]),
            "max_depth": rng.choice([4, 5, None]),
            "max_bins": rng.choice([16, None]),
            "finished_at": rng.choice(
                [datetime(2024, 1, 1, tzinfo=timezone.utc), None]
            ),
        }
        for run_id in range(70)
    ]
    scores = [
        {
            "run_id": run_id,
            "user_id": str(rng.randrange(50)),
            "label": rng.choice([0, 0, 0, 1, 1, 2, None]),
            "score": rng.choice(
                [0.0, -0.0, 0.5, rng.gauss(0, 3), rng.random(), NAN, None]
            ),
            "prediction": rng.choice([0.0, 0.0, 1.0, 1.0, 0.5, NAN, None]),
        }
        for run_id in range(75)
        for _ in range(500 if run_id == 3 else rng.choice([0, 1, 2, 4, 30]))
    ]
    features = [
        *MEASURES,
        "gender",
        "os=Mac",
        "os=",
        "state=CA",
        "state=gone",
        "end_level",
    ]
    weights = [0.0, 0.0078125, 0.01, 0.0625, 0.0625, 0.125, 0.125, NAN]
    importances = [
        {"run_id": run_id, "idx": idx, "feature": feature, "score": rng.choice(weights)}
        for run_id in range(70)
        for idx, feature in enumerate(rng.sample(features, len(features)))
    ]
    importances.append({"run_id": 99, "idx": 0, "feature": "hours", "score": 0.875})
    return {"model_runs": runs, "run_scores": scores, "run_importances": importances}
