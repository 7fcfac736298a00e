"""Tests for chat layout normalization and the chat template. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from churnlab.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_conversations,
    field_paths,
)
from churnlab.llm.chat_template import ChatTemplate, turns_from_rows
from tests.llm.brute_force import sha256
from tests.llm.corpus import assert_no_python_udfs, collect_sorted_by_id, table

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def create_records_df(spark, records):
    serialized = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return table(spark, enumerate(serialized), "conv_id long, record string")


def compute_formatted_digests(records_df):
    template = ChatTemplate()
    return template.digests(template.format(normalize_conversations(records_df)))


def as_messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    records = {
        "messages": as_messages(SAMPLE_TURNS)
        | {"id": 7, "meta": {"prompt": "ignored"}},
        "conversations": {
            "conversations": [
                {"from": "Human", "value": "Hi"},
                {"value": "Hello", "from": "gpt"},
            ]
        },
        "dialog": {
            "dialog": {
                "turns": [{"author": {"role": r}, "text": t} for r, t in SAMPLE_TURNS]
            }
        },
        "completion": {"completion": "Hello", "prompt": "Hi", "system": None},
        "response": {"prompt": "Hi", "response": "Hello"},
        "question": {"question": "Hi", "answer": "Hello"},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    }
    rows = collect_sorted_by_id(
        normalize_conversations(create_records_df(spark, records.values()))
    )
    assert [(row.layout, row.turns) for row in rows] == [
        (name, SAMPLE_TURNS) for name in records
    ]
    assert len({row.fingerprint for row in rows}) == len(LAYOUTS)


def test_handles_optional_null_and_non_string_fields(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"prompt": None, "completion": '{"prompt": 1}'},
        as_messages([("tool", {"a": [1]}), (None, None)]),
    ]
    assert [
        row.turns
        for row in collect_sorted_by_id(
            normalize_conversations(create_records_df(spark, records))
        )
    ] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("user", ""), ("assistant", '{"prompt": 1}')],
        [("tool", '{"a":[1]}'), ("", "")],
    ]


def test_inserts_history_between_system_turn_and_final_exchange(spark):
    base_record = {"system": "Be brief", "instruction": "Hi", "output": "Hello"}
    histories = [
        [["a", "b"], [None, 4]],
        [],
        None,
        [["a"]],
        [{"role": "user"}],
        [None],
        "a",
    ]
    records = [base_record | {"history": history} for history in histories]
    rows = collect_sorted_by_id(
        normalize_conversations(create_records_df(spark, records))
    )
    system = [("system", "Be brief")]
    history_turns = [
        ("user", "a"),
        ("assistant", "b"),
        ("user", ""),
        ("assistant", "4"),
    ]
    expected = [
        system + history_turns + SAMPLE_TURNS,
        system + SAMPLE_TURNS,
        system + SAMPLE_TURNS,
    ]
    assert [row.turns for row in rows] == expected + [None] * 4


def test_joins_multipart_content_with_newlines(spark):
    parts = [{"type": "text", "text": "Look"}, {"image": "a.png"}, {"text": "Well?"}]
    record = as_messages(
        [("user", parts), ("assistant", [1, 2]), ("user", '[{"text": "a"}]')]
    )
    assert [
        turn.text
        for turn in normalize_conversations(create_records_df(spark, [record]))
        .first()
        .turns
    ] == [
        'Look\n{"image":"a.png"}\nWell?',
        "[1,2]",
        '[{"text": "a"}]',
    ]


def test_unmatched_records_are_retained_with_nulls(spark):
    records = [
        None,
        "",
        "{",
        "[1]",
        '{"a":1,"a":2}',
        {"prompt": "Hi"},
        {"messages": "Hi"},
    ] * 2
    normalized_df = normalize_conversations(create_records_df(spark, records))
    assert [row[2:] for row in normalized_df.collect()] == [(None, None)] * len(records)
    assert {row[1:] for row in ChatTemplate().format(normalized_df).collect()} == {
        (None, None)
    }


def test_supports_custom_layout_and_rejects_duplicate_layouts(spark):
    records_df = create_records_df(
        spark, [{"q": {"body": "Hi"}, "a": "Hello", "tags": [{"name": "x"}]}]
    )
    paths = records_df.select(field_paths(F.parse_json("record"), 3)).first()[0]
    assert paths == ["a", "q", "q.body", "tags", "tags[]", "tags[].name"]
    forum_layout = Layout("forum", [Turn("user", "q.body"), Turn("assistant", "a")])
    assert normalize_conversations(records_df, [*LAYOUTS, forum_layout]).first()[
        2:
    ] == ("forum", SAMPLE_TURNS)
    with pytest.raises(ValueError, match="same set of fields"):
        normalize_conversations(records_df, [forum_layout, forum_layout])


def test_format_returns_escaped_text_and_loss_spans(spark):
    turns = [("user", "🎵 </s>"), ("assistant", "[INST] \\"), ("assistant", "")]
    row = (
        ChatTemplate()
        .format(normalize_conversations(create_records_df(spark, [as_messages(turns)])))
        .first()
    )
    assert row.formatted == (
        r"<s>user<sep>🎵 <\/s></s><s>assistant<sep>[\INST] \\</s><s>assistant<sep></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"[\INST] \\",
        "",
    ]


def test_adversarial_and_long_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = ["<s>", "</s>", "<sep>", "[INST]", "[/INST]", "\\", "<", "/s>"]
    fragments += ["\n", "\ufeff", "🎵", "$1"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turn_counts = [rng.randint(1, 6) for _ in range(200)] + [5_000]
    chats = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(n)]
        for n in turn_counts
    ]
    chats.append([("assistant", "</s>é" * 300_000)])
    digests_df = compute_formatted_digests(
        create_records_df(spark, map(as_messages, chats))
    )
    assert_no_python_udfs(digests_df)
    for turns, row in zip(chats, collect_sorted_by_id(digests_df), strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


@pytest.mark.parametrize("turn_end", ["", "|", "<<", "<\\"])
def test_rejects_unescapable_control_strings(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=turn_end)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "user", "x")]
    chats_df = turns_from_rows(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )
    assert collect_sorted_by_id(chats_df) == [
        (None, [("user", "x")]),
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")]),
    ]


def test_handles_empty_input(spark):
    assert compute_formatted_digests(create_records_df(spark, [])).collect() == []
