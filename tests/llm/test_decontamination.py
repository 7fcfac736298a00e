"""Tests for fuzzy matching of benchmark items, checked against brute-force edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnlab.llm import cgk, jobs
from churnlab.llm.decontamination import Decontaminator
from churnlab.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
    words,
)

BENCHMARK_ITEM = "Which planet of the solar system has the longest day, and why?"


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert cgk.infix_distance(pattern, text) == brute_force.substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [2_000_000, 2_500])
def test_high_recall_and_no_false_positives_at_max_edit_distance(spark, block_chars):
    rng = random.Random(1)
    items = [words(rng, size) for size in range(5, 100, 4)]
    extra_edits = [0] * 12 + [2]
    cases = [
        (n, len(item) // 5 + extra)
        for n, item in enumerate(items)
        for extra in extra_edits
    ]
    texts = [
        words(rng, rng.randrange(20))
        + apply_random_edits(rng, items[n], num_edits)
        + words(rng, rng.randrange(3))
        for n, num_edits in cases
    ]
    expected = {
        (doc_id, n, distance)
        for doc_id, ((n, _), text) in enumerate(zip(cases, texts))
        if (distance := brute_force.substring_edit_distance(items[n], text))
        <= len(items[n]) // 5
    }
    docs_df = create_docs_df(spark, [" ".join(text) for text in texts])
    benchmark_df = create_benchmark_df(
        spark, enumerate(" ".join(item) for item in items)
    )
    rows = (
        Decontaminator(block_chars=block_chars).matches(docs_df, benchmark_df).collect()
    )
    actual = {(row.doc_id, *match) for row in rows for match in row.matches}
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    rng = random.Random(2)
    chinese_item = "太阳系中哪颗行星的一天最长"
    texts = [
        "“WHICH planet of the Solar-System\nhas the longest day… and why”",
        f"{generate_text(rng, 150_000)} {BENCHMARK_ITEM}",
        f"问题：{chinese_item}呢",
        "Which planet of the solar system has rings?",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_docs_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, [(7, BENCHMARK_ITEM), (8, chinese_item)])
    rows = collect_sorted_by_id(Decontaminator().matches(docs_df, benchmark_df))
    assert [row.matches for row in rows] == [[(7, 0)], [(7, 0)], [(8, 0)]] + [[]] * 6
    clean_df = Decontaminator().clean(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted_by_id(clean_df)] == texts[3:]


def test_handles_edge_case_items_duplicate_rows_and_empty_inputs(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "and why"),
    ]
    docs_df = create_docs_with_invalid_ids(spark, BENCHMARK_ITEM)
    benchmark_df = create_benchmark_df(spark, items)
    rows = Decontaminator().matches(docs_df, benchmark_df).collect()
    assert [row.matches for row in rows] == [[(None, 0), (1, 0), (2, 0)]] * 3
    assert Decontaminator().clean(docs_df, create_benchmark_df(spark, [])).count() == 3
    assert (
        Decontaminator().matches(create_docs_df(spark, []), benchmark_df).collect()
        == []
    )


def test_handles_long_benchmark_item(spark):
    rng = random.Random(3)
    item = words(rng, 3_000)
    docs_df = create_docs_df(
        spark, [" ".join(apply_random_edits(rng, item, 500)), " ".join(item[:2_000])]
    )
    rows = collect_sorted_by_id(
        Decontaminator().matches(
            docs_df, create_benchmark_df(spark, [(1, " ".join(item))])
        )
    )
    assert [row.contaminated for row in rows] == [True, False]


def test_job_detects_contamination_in_realistic_corpus(spark, small_dir):
    items = collect_sorted_by_id(read_corpus_table(spark, small_dir, "benchmark"))
    corpus = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    expected_ids = [
        [item.item_id for item in items if item.text in doc.text] for doc in corpus
    ]
    report_rows = collect_sorted_by_id(jobs.detect_contamination(spark, small_dir))
    assert [row.item_ids for row in report_rows] == expected_ids
    assert any(expected_ids)
