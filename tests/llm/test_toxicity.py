"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from churnlab.llm import jobs
from churnlab.llm.lexicon import TermMatcher
from churnlab.llm.tables import read_corpus_table
from churnlab.llm.toxicity import ToxicityModel, is_held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
    words,
)


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT!", 1),
        ("1d10t, id!ots and l0$3r", 3),
        ("1oser", 1),
        ("\u0456d\u0456\u043et \uff54rash i\u200bdiot", 3),
        ("trash$$$ tr@sh!!", 2),
        ("Shut\n  up", 1),
        ("closer, trashy, losers", 0),
        ("the trash can", 0),
        ("the tr4sh-can is trash", 1),
    ],
)
def test_matches_obfuscated_terms(text, hits):
    matcher = TermMatcher(["idiot*", "loser", "trash", "shut up"], ["trash can"])
    assert matcher.count(text.encode())[1].total() == hits


def test_score_decreases_with_text_length(spark):
    rng = random.Random(1)
    texts = [
        f"You stupid idiot. {generate_text(rng, size)}" for size in (0, 2_000, 200_000)
    ]
    short, long, longest = collect_sorted_by_id(
        ToxicityModel().score(create_docs_df(spark, texts))
    )
    assert short.score > long.score > longest.score
    assert (short.predicted, longest.predicted, longest.n_hits) == (1, 0, 2)


def test_keeps_documents_below_threshold_and_preserves_columns(spark):
    docs = create_docs_df(
        spark, ["You stupid 1d1ot", "An ugly day", "Take out the trash", None]
    )
    model = ToxicityModel()
    assert collect_sorted_by_id(model.keep(docs)) == collect_sorted_by_id(docs)[1:]
    assert [
        row.doc_id for row in collect_sorted_by_id(model.keep(docs, threshold=0.2))
    ] == [2, 3]
    assert [
        model.keep(create_docs_with_invalid_ids(spark, text)).count()
        for text in ("Hello", "moron")
    ] == [3, 0]
    assert model.keep(create_docs_df(spark, [])).collect() == []


def test_handles_edge_case_rows_and_empty_input(spark):
    model = ToxicityModel()
    (result,) = {
        row[1:] for row in model.score(create_docs_df(spark, EDGE_CASE_TEXTS)).collect()
    }
    assert result == pytest.approx((0.0474, 0, 0), abs=1e-4)
    assert [
        row.predicted
        for row in model.score(create_docs_with_invalid_ids(spark, "moron")).collect()
    ] == [1] * 3
    empty_df = create_docs_df(spark, [])
    assert model.fit(empty_df, table(spark, [], "doc_id long, toxic int")) == model
    assert model.score(empty_df).collect() == []


def test_fit_learns_new_stems_but_ignores_words_from_duplicated_text(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60) + (f" grxmp{n}x" if n % 8 == 0 else "")
        for n in range(400)
    ]
    texts += ["grxmpy quokka " + texts[1]] * 50 + [None]
    labels = [(n, int("grxmp" in (text or ""))) for n, text in enumerate(texts)]
    labels += [(3, 1), (5, None), (None, 1), labels[8]]
    labels_df = table(spark, labels, "doc_id long, toxic int")
    model = ToxicityModel().fit(create_docs_df(spark, texts), labels_df)
    test_docs = create_docs_df(
        spark, ["What a GRXMPER", "What a quokka", "What a stupid moron, an idiot"]
    )
    assert [row.predicted for row in collect_sorted_by_id(model.score(test_docs))] == [
        1,
        0,
        1,
    ]


def test_fit_avoids_overstemming(spark):
    rng = random.Random(3)
    injected_terms = {0: "walnutbrain", 1: "harbour", 2: "harbourr{}"}
    texts = [
        f"{generate_text(rng, 60)} {injected_terms.get(n % 8, '').format(words(rng, 1)[0])}"
        for n in range(400)
    ]
    labels = table(
        spark, [(n, int(n % 8 in (0, 2))) for n in range(400)], "doc_id long, toxic int"
    )
    model = ToxicityModel().fit(create_docs_df(spark, texts), labels)
    test_docs = create_docs_df(
        spark, ["You walnutbrain", "You harbourrat", "A walnut", "The harbour"]
    )
    rows = collect_sorted_by_id(model.score(test_docs))
    assert [(row.predicted, row.n_hits) for row in rows] == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_holdout_accuracy_on_realistic_corpus(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    holdout = jobs.toxicity_scores(spark, large_dir).where("held_out")
    scores = holdout.join(labels, "doc_id").toPandas()
    assert scores.score.between(0, 1).all()
    assert scores.predicted[scores.toxic == 1].mean() >= 0.85
    assert scores.predicted[scores.toxic == 0].mean() <= 0.01


def test_holdout_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, flipped_scores = (
        jobs.toxicity_scores(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
    )
    assert collect_sorted_by_id(original_scores) == collect_sorted_by_id(flipped_scores)
