"""Tests for rule statistics against brute force and the isolation forest on held-out documents."""

import random

import numpy as np
import pytest

from churnlab.llm import jobs
from churnlab.llm.isolation_forest import IsolationForest
from churnlab.llm.quality_rules import QualityModel, rule_statistics
from churnlab.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
)


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def assert_counts(rows, texts) -> None:
    for row, text in zip(rows, texts, strict=True):
        assert row.asDict().items() >= brute_force.compute_quality_counts(text).items()


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "A\t",
        "é|",
        "\n",
        "\r\n",
        "\u00a0",
        "\v",
        "#<",
        "x y z x y z ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        generate_text(rng, 19),
        generate_text(rng, 20),
        generate_text(rng, 50_000) * 2,
    ]
    rows = collect_sorted_by_id(
        QualityModel().judge(rule_statistics(create_docs_df(spark, texts)))
    )
    assert_counts(rows, texts)
    assert all(row.kept != row.base_failed for row in rows)


def test_outliers_have_highest_anomaly_scores():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    points[:5] += 12
    scores = IsolationForest.fit(points).scores(points)
    assert set(np.argsort(-scores)[:5]) == set(range(5))
    assert np.median(scores) < 0.5 < scores[:5].min()


def test_identical_points_have_neutral_anomaly_scores():
    points = np.ones((50, 2))
    assert IsolationForest.fit(points).scores(points) == pytest.approx(0.5)


def test_rejects_unlabelled_corrupted_docs_and_keeps_clean_docs(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(40, 400)) for _ in range(600)]
    # Corrupt every twelfth document and label only the first half of the corpus.
    texts[::12] = [
        text.replace(" ", rng.choice([" | ", "### "])) for text in texts[::12]
    ]
    labels = [(n, int(n % 12 > 0)) for n in range(300)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (5, 1),
    ]
    docs_df = create_docs_df(spark, texts + EDGE_CASE_TEXTS)
    model = QualityModel.fit(rule_statistics(docs_df), create_labels_df(spark, labels))
    assert model.keep(docs_df).columns == docs_df.columns
    for filtered_df in (
        model.keep(docs_df),
        model.judge(rule_statistics(docs_df)).where("kept"),
    ):
        assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
            n for n in range(600) if n % 12
        ]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (1, 1)]])
def test_falls_back_to_base_rules_without_negative_examples(spark, labels):
    docs_df = create_docs_with_invalid_ids(spark, generate_text(random.Random(3), 30))
    assert (
        QualityModel.fit(rule_statistics(docs_df), create_labels_df(spark, labels))
        .keep(docs_df)
        .count()
        == 3
    )


def test_handles_empty_input(spark):
    stats_df = rule_statistics(create_docs_df(spark, []))
    model = QualityModel.fit(stats_df, create_labels_df(spark, [(1, 1)]))
    assert model.judge(stats_df).collect() == []


def test_held_out_accuracy_on_realistic_corpus(spark, large_dir):
    stats_df = rule_statistics(read_corpus_table(spark, large_dir, "documents"))
    labels_df = read_corpus_table(spark, large_dir, "labels")
    predictions_df = QualityModel.fit(
        stats_df, labels_df.where("doc_id % 2 = 0")
    ).judge(stats_df)
    held_out_pdf = predictions_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    pass_rates = held_out_pdf[~held_out_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99


def test_quality_report_on_realistic_corpus(spark, small_dir):
    rows = collect_sorted_by_id(jobs.quality_report(spark, small_dir))
    corpus = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    assert_counts(rows, [doc.text for doc in corpus])
    outcomes = {(row.base_failed, row.kept) for row in rows}
    assert outcomes == {(True, False), (False, False), (False, True)}
