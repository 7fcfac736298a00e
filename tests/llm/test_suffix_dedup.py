"""Tests comparing suffix arrays and substring deduplication with brute-force results."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnlab.llm import jobs
from churnlab.llm.difference_cover import suffix_array
from churnlab.llm.suffix_dedup import find_duplicate_spans, deduplicate_substrings
from churnlab.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_sorted_by_id,
    generate_text,
    table,
)


def collect_dedup_results(df) -> list[tuple[list, bytes]]:
    return [(row.removed, row.kept) for row in collect_sorted_by_id(df)]


@given(
    st.lists(st.integers(1, 3), max_size=60)
    | st.lists(st.integers(1, 256), max_size=60)
)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared_passage = generate_text(rng, 70)
    repeated_passage = generate_text(rng, 50)
    long_text = generate_text(rng, 30_000)
    overlapping_texts = [
        generate_text(rng, rng.randint(0, 40)) + shared_passage + generate_text(rng, 30)
        for _ in range(60)
    ]
    periodic_texts = ["a" * 200, "b" * 201, "é€" * 300, "c" * 70_000]
    substring_cases = [
        f"{repeated_passage}{generate_text(rng, 40)}{repeated_passage}",
        long_text,
        long_text[32_700:33_100] + "é" + long_text[90_000:],
    ]
    return (
        EDGE_CASE_TEXTS
        + overlapping_texts
        + overlapping_texts[:3]
        + periodic_texts
        + substring_cases
    )


def test_duplicate_spans_match_brute_force(spark, texts):
    assert collect_dedup_results(
        find_duplicate_spans(create_docs_df(spark, texts))
    ) == brute_force.remove_repeated_substrings(texts)


def test_splitting_skewed_anchors_preserves_results(spark, texts, as_if_large):
    result = find_duplicate_spans(create_docs_df(spark, texts), group_pieces=2)
    assert collect_dedup_results(result) == brute_force.remove_repeated_substrings(
        texts
    )


@pytest.mark.parametrize("length", [1, 7, 14])
def test_short_windows_match_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(length**2)
    ] + ["abc"]
    result = find_duplicate_spans(create_docs_df(spark, texts), length, group_pieces=20)
    assert collect_dedup_results(result) == brute_force.remove_repeated_substrings(
        texts, length
    )


def test_respects_min_length_and_document_boundaries(spark):
    text = generate_text(random.Random(5), 200)
    at_min_length = text[:200]
    too_short = text[200:399]
    split_text = text[400:700]
    texts = [
        f"<{at_min_length}>",
        at_min_length,
        f"<{too_short}>",
        f"({too_short})",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    removed_spans = [
        spans
        for spans, _ in collect_dedup_results(
            find_duplicate_spans(create_docs_df(spark, texts))
        )
    ]
    assert removed_spans == [[(1, 201)], [(0, 200)], [], [], [], [], []]


def test_span_can_end_inside_multibyte_character(spark):
    result = find_duplicate_spans(
        create_docs_df(spark, ["abcdé", "abcdè"]), min_bytes=5
    )
    assert collect_dedup_results(result) == [([(0, 5)], b"\xa9"), ([(0, 5)], b"\xa8")]


def test_deduplication_preserves_columns_and_drops_partial_characters(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aéèũ€₭🎵🎶", k=rng.randint(0, 25))) for _ in range(20)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], "é" + "€" * 40_000 + "₭"]

    def remove_spans(text: str, spans: list) -> str:
        byte_to_char_index = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        removed_indices = {
            index for start, end in spans for index in byte_to_char_index[start:end]
        }
        return "".join(
            character
            for index, character in enumerate(text)
            if index not in removed_indices
        )

    removed_spans = [
        spans for spans, _ in brute_force.remove_repeated_substrings(texts, 9)
    ]
    docs = create_docs_df(spark, texts)
    result = deduplicate_substrings(docs, min_bytes=9)
    assert result.dtypes == docs.dtypes
    assert [(row.text, row.row) for row in collect_sorted_by_id(result)] == [
        (text and remove_spans(text, spans), "extra")
        for text, spans in zip(texts, removed_spans)
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rng = random.Random(6)
    duplicate_text, *unique_texts = (generate_text(rng, 60) for _ in range(4))
    rows = [(1, duplicate_text), (1, duplicate_text), *zip([1, None, 0], unique_texts)]
    result = find_duplicate_spans(
        table(spark, rows, "doc_id long, text string")
    ).collect()
    actual = sorted((row.kept.decode(), row.doc_id) for row in result)
    assert actual == sorted([("", 1), ("", 1), *zip(unique_texts, [1, None, 0])])


@pytest.mark.parametrize("operator", [find_duplicate_spans, deduplicate_substrings])
def test_handles_empty_input(spark, operator):
    assert operator(create_docs_df(spark, [])).collect() == []


def test_dedup_job_matches_brute_force_on_realistic_corpus(spark, small_dir):
    corpus = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    texts = [doc.text for doc in corpus]
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            doc.doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
        )
        for doc, size, (spans, retained_bytes) in zip(
            corpus, sizes, brute_force.remove_repeated_substrings(texts)
        )
    ]
    assert collect_sorted_by_id(jobs.deduplicate_passages(spark, small_dir)) == expected
