"""Tests for JSON Lines parsing, using Python's strict JSON parser as the reference."""

import io
import json
import random
import re
from contextlib import redirect_stdout

import pytest

from churnlab.operators.users import build_user_table
from churnlab.plans import modelling, upkeep
from churnlab.sources import json_lines
from churnlab.sources.json_lines import to_json_key
from churnlab.sources.schemas import EVENTS
from churnlab.sources.tables import read_table, create_local_df
from tests.awkward import EDGE_CASE_LINES
from tests.builders import event, to_log_line, write_tables


def expected_parse_status(line: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip():
        return "blank"
    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    non_null_fields = {key: value for key, value in parsed.items() if value is not None}
    integer_values = [
        non_null_fields.get(key, 0)
        for key in ("eventId", "ts", "sessionId", "registration")
    ]
    if any(
        type(value) is not int or not -(2**63) <= value < 2**63
        for value in integer_values
    ):
        return "mistyped"
    if type(non_null_fields.get("length", 0)) not in (int, float):
        return "mistyped"
    return (
        "accepted"
        if non_null_fields.keys() >= {"eventId", "ts", "userId", "page"}
        else "incomplete"
    )


def generate_corrupted_lines() -> list[str]:
    """Return every truncation of a synthetic log line, plus random mutations of it."""
    line = to_log_line(
        event(1, "u", song='é "x"\\', length=1.5) | {"extra": {"list": [1, None]}}
    )
    lines = [line[:pos] for pos in range(len(line))] + [
        line[pos:] for pos in range(len(line))
    ]
    rng = random.Random(3)
    for _ in range(6000):
        corrupted = line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(corrupted) + 1)
            replacement = rng.choice(["", *"{}[]\",:\\ \t.e-0'"])
            corrupted = (
                corrupted[:pos] + replacement + corrupted[pos + rng.randint(0, 2) :]
            )
        lines.append(corrupted)
    return lines


def parse(spark, lines):
    return json_lines.parse_lines(
        create_local_df(spark, [{"line": line} for line in lines], "line string")
    )


def test_statuses_and_values_match_strict_parser(spark):
    rows = parse(spark, EDGE_CASE_LINES + generate_corrupted_lines()).collect()
    assert [
        row.line for row in rows if row.verdict != expected_parse_status(row.line)
    ] == []
    assert {row.verdict for row in rows} == set(json_lines.VALIDATION_STATUSES)
    for row in rows:
        if row.verdict == "accepted" and row.line not in EDGE_CASE_LINES:
            parsed = json.loads(row.line)
            assert [row[name] for name in EVENTS.names] == [
                parsed.get(to_json_key(name)) for name in EVENTS.names
            ]


def test_non_string_values_in_string_fields_are_read_as_json_text(spark):
    line = '{"eventId":1,"ts":2,"userId":7,"page":true,"song":{"a": [1, "b"]}}'
    row = parse(spark, [line]).first()
    assert (row.user_id, row.page, row.song) == ("7", "true", '{"a":[1,"b"]}')


REQUIRED_FIELDS_JSON = '"eventId":1,"ts":2,"userId":"u","page":"Home"'


@pytest.mark.parametrize(
    "written",
    [
        "12345678901234567890.5",
        "1e400",
        "1.50",
        "1e3",
        "-0",
        '{"a":[1.10,"#1"," x\\"",null]}',
    ],
)
def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark, written):
    row = parse(
        spark,
        [f'{{{REQUIRED_FIELDS_JSON},"userId" : {written},"song":"#2","length":1.5}}'],
    ).first()
    assert (row.verdict, row.user_id, row.song, row.length) == (
        "accepted",
        written,
        "#2",
        1.5,
    )


def test_duplicate_nested_keys_spoofed_sentinels_and_unicode_whitespace(spark):
    # Synthetic adversarial inputs for the parser.
    expected = {
        f'{{"ts":{{"a":1,"a":2}},{REQUIRED_FIELDS_JSON}}}': "accepted",
        f'{{{REQUIRED_FIELDS_JSON},"length":{{"a":1,"a":2}}}}': "mistyped",
        f'{{{REQUIRED_FIELDS_JSON},"ts":"#2"}}': "mistyped",
        f'{{{REQUIRED_FIELDS_JSON}}},{{"_churnlab_envelope":1}}]}} junk': "malformed",
        f'{{{REQUIRED_FIELDS_JSON}}},{{"_churnlab_envelope":""}}]}}': "malformed",
        f"{{{REQUIRED_FIELDS_JSON},1.5:2.5}}": "malformed",
        f'{{{REQUIRED_FIELDS_JSON},"song":01.5}}': "malformed",
        "\u2003\u00a0": "blank",
    }
    assert {
        row.line: row.verdict for row in parse(spark, expected).collect()
    } == expected
    assert expected == {line: expected_parse_status(line) for line in expected}


def test_study_fails_when_all_lines_are_rejected(spark, tmp_path):
    (tmp_path / "log.json").write_text(
        '{"ts":1,"userId":"u","page":"Home","firstName":"Ann"}'
    )
    with pytest.raises(ValueError, match="Every line was rejected.*incomplete"):
        modelling.churn_study(
            spark, str(tmp_path / "log.json"), str(tmp_path / "study")
        )
    assert not (tmp_path / "study").exists()


def test_user_table_is_not_written_when_all_lines_are_rejected(spark, tmp_path):
    lines = [
        dict(line_id=i, file_name="day", line=line)
        for i, line in enumerate(["", "{}", "junk"])
    ]
    data_dir = write_tables(tmp_path, log_lines=lines)
    with pytest.raises(ValueError, match="Every line was rejected"):
        upkeep.users_from_unnumbered_log(spark, data_dir, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["log"]


def test_events_write_read_round_trip(spark, small_dir, tmp_path):
    events_df = read_table(spark, small_dir, "activity_log")
    json_lines.write_events(events_df, str(tmp_path / "raw"))
    reloaded_df = json_lines.read_events(spark, str(tmp_path / "raw"))
    assert reloaded_df.toArrow().sort_by("event_id") == events_df.toArrow().sort_by(
        "event_id"
    )


def test_filters_do_not_duplicate_from_json_calls(spark, tmp_path):
    def count_from_json_calls(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    (tmp_path / "day.json").write_text(to_log_line(event(1, "u")))
    parsed_df = json_lines.parse_lines(json_lines.read_lines(spark, str(tmp_path)))
    member_events_df = json_lines.get_accepted_events(parsed_df).filter(
        "first_name IS NOT NULL"
    )
    assert (
        count_from_json_calls(member_events_df) == count_from_json_calls(parsed_df) == 2
    )


def test_generated_event_ids_preserve_line_order_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    for user_id in "ab":
        records = [
            {"ts": 1, "userId": user_id, "page": "Home", "sessionId": i}
            for i in range(200)
        ]
        (tmp_path / f"{user_id}.json").write_text("\n".join(map(json.dumps, records)))
    assert json_lines.read_events(spark, str(tmp_path)).isEmpty()

    events_df = json_lines.read_events(spark, str(tmp_path), number_lines=True)
    assert events_df.columns == EVENTS.names
    rows = sorted(events_df.select("event_id", "user_id", "session_id").collect())
    assert len({row.event_id for row in rows}) == 400
    for user_id in "ab":
        assert [row.session_id for row in rows if row.user_id == user_id] == list(
            range(200)
        )


def test_validation_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, configure
):
    """HotSpot does not JIT-compile methods larger than 8,000 bytes, however often they run."""
    configure("spark.sql.adaptive.enabled", "false")
    (tmp_path / "day.json").write_text(to_log_line(event(1, "u")))
    events_df = json_lines.read_events(spark, str(tmp_path))
    with redirect_stdout(io.StringIO()) as codegen_output:
        build_user_table(events_df, tie_breakers=["page"]).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        <= 8000
    )


def test_all_string_fields_preserve_literals_spark_would_normalize(spark):
    # Synthetic lines, each with a number, object or array in one string field.
    numbers = [
        "1.50",
        "1e2",
        "12E-1",
        "0.10",
        "-0",
        "-0.00",
        "-7.0e0",
        "1e999",
        "-1e999",
        "1e-999",
    ]
    string_cols = [
        field.name for field in EVENTS if field.dataType.typeName() == "string"
    ]
    prefix = '{"eventId":1,"ts":1,"userId":"u","page":"Home"'
    cases = {
        f'{prefix},"{to_json_key(name)}" : {value}}}': (name, value)
        for name in string_cols
        for value in [*numbers, '{"a":1.50}', "[1e2]"]
    }
    rows = parse(spark, list(cases)).collect()
    assert len(rows) == len(cases)
    for row in rows:
        name, value = cases[row.line]
        assert (row.verdict, row[name]) == ("accepted", value)
