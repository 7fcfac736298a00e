"""Tests for the Jaccard join, T-occurrence search and connected components against brute force."""

import random

import numpy as np
import pytest

from churnlab.llm import components, jobs
from churnlab.llm.divide_skip import divide_skip, inverted_lists
from churnlab.llm.jaccard_join import JaccardJoin
from churnlab.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    collect_sorted_by_id,
    table,
    words,
)


@pytest.fixture(scope="module")
def texts():
    """Build two large near-threshold clusters, a chain, duplicates, boilerplate and edge cases."""
    rng = random.Random(1)
    word_lists = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in [words(rng, 110)] * 60
    ]
    word_lists += [
        apply_random_edits(rng, base, rng.randint(1, 3))
        for base in [words(rng, 70)] * 25
    ]
    chain = words(rng, 400)
    boilerplate = words(rng, 50)
    long_doc = words(rng, 60_000)
    word_lists += [chain[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [boilerplate + words(rng, rng.randint(1, 40)) for _ in range(40)]
    word_lists += [long_doc, apply_random_edits(rng, long_doc, 50)]
    corpus = [" ".join(doc_words) for doc_words in word_lists] + EDGE_CASE_TEXTS * 2
    corpus += ["ONE\t", "É a", "é a", "a b", "ab"]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.fixture(scope="module")
def expected(texts):
    return brute_force.find_jaccard_components(texts)


def collect_groups_by_doc_id(groups_df) -> dict:
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups_df.collect()
    }


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_returns_exactly_the_sets_meeting_overlap_threshold(seed):
    rng = random.Random(seed)
    sets = [
        set(rng.sample(range(40), rng.randint(1, 38)))
        for _ in range(rng.randint(1, 25))
    ]
    tokens = np.array([token for token_set in sets for token in token_set])
    for query, posting_lists in enumerate(
        inverted_lists(tokens, np.array([len(s) for s in sets]))
    ):
        candidates = [i for i in range(len(sets)) if i != query and rng.random() < 0.8]
        overlaps = [(i, len(sets[query] & sets[i])) for i in candidates]
        for threshold in range(1, 40, 3):
            expected_matches = [pair for pair in overlaps if pair[1] >= threshold]
            assert (
                list(divide_skip(posting_lists, threshold, candidates))
                == expected_matches
            )


def test_groups_match_brute_force(spark, texts, expected):
    groups_df = JaccardJoin().groups(create_docs_df(spark, texts))
    assert collect_groups_by_doc_id(groups_df) == {
        doc_id: stats[:2] for doc_id, stats in expected.items()
    }


def test_groups_match_brute_force_with_small_tiles_and_salting(
    spark, texts, expected, as_if_large
):
    groups_df = JaccardJoin(tile_documents=4).groups(create_docs_df(spark, texts))
    assert collect_groups_by_doc_id(groups_df) == {
        doc_id: stats[:2] for doc_id, stats in expected.items()
    }


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (50, 2)])
def test_counts_each_edge_once(spark, texts, percent, size):
    jaccard_join = JaccardJoin(percent, size, tile_documents=16)
    rows = jaccard_join.groups(create_docs_df(spark, texts), count_links=True).collect()
    actual = {
        row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in rows
    }
    assert actual == brute_force.find_jaccard_components(texts, percent, size)


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(2)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    docs_df = create_docs_df(
        spark,
        [
            " ".join(text)
            for text in (
                at_threshold,
                at_threshold[:84],
                below_threshold,
                below_threshold[:83],
            )
        ],
    )
    assert collect_groups_by_doc_id(JaccardJoin().groups(docs_df)) == {
        0: (100, 0),
        1: (80, 0),
        2: (100, 2),
        3: (79, 3),
    }


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (4, "c"),
        (5, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string")
    group_rows = collect_sorted_by_id(JaccardJoin().groups(docs_df))
    assert [row.component_id for row in group_rows] == [None, 1, 1, 2, 2, 2, 2, 5]
    deduplicated_df = JaccardJoin().one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(create_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_realistic_corpus(spark, small_dir):
    corpus = {
        d.doc_id: d.text
        for d in read_corpus_table(spark, small_dir, "documents").collect()
    }
    expected = {
        doc_id: stats[:2]
        for doc_id, stats in brute_force.find_jaccard_components(corpus).items()
    }
    assert (
        collect_groups_by_doc_id(jobs.find_near_duplicates(spark, small_dir))
        == expected
    )


def test_connected_components_on_long_chain_and_large_star(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(components, "FOREST_NODES", 50)
    chain = random.Random(3).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((3000, leaf) for leaf in range(1000, 3000)),
        (5000, 5000),
    ]
    roots_df = components.connected_components(
        table(spark, edges, "a long, b long").select("a", "b")
    )
    expected = dict.fromkeys(range(1, 500), 0) | dict.fromkeys(range(1001, 3001), 1000)
    assert sorted(roots_df.collect()) == sorted(expected.items())
