"""Tests for the corpus pipeline, where each stage consumes the previous stage's full output."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlab.llm.byte_bpe import ByteBpe
from churnlab.llm.secret_scan import REDACTION
from churnlab.llm.tables import read_corpus_table
from churnlab.sources.scratch import stored
from tests.llm.corpus import collect_sorted_by_id, generate_text, table

_RNG = random.Random(1)
CLEAN_DOCS = {
    doc_id: generate_text(_RNG, _RNG.randint(120, 300)) for doc_id in range(150)
}
CLEAN_DOCS[150] = generate_text(_RNG, 100_000)
BENCHMARK_ITEM = generate_text(_RNG, 24)

# Deliberately corrupted, duplicated and contaminated documents, plus one with a fake password.
LOW_QUALITY_DOCS = {
    200 + n: generate_text(_RNG, 100).replace(" ", " | ") for n in range(12)
} | {220: None, 221: ""}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[2] + " One more line."}
CONTAMINATED_DOCS = {
    400: f"{generate_text(_RNG, 96)}\n{BENCHMARK_ITEM}\n{generate_text(_RNG, 96)}"
}
DOCS_WITH_SECRETS = {500: generate_text(_RNG, 96) + " Use password=made-up-value here."}


def write_corpus(spark, output_dir, rows) -> str:
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_DOCS)) for doc_id, _ in rows[::2]]
    docs_df = table(spark, rows, "doc_id long, text string").withColumn(
        "n_chars", F.length("text")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
    ):
        output_df = stored(stage(spark, docs_df, data_dir), name)
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        assert (input_ids - output_ids, output_df.dtypes) == (
            set(expected_dropped),
            docs_df.dtypes,
        )
        docs_df = output_df
    assert docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_output_tokens_decode_to_clean_and_redacted_texts(spark, data_dir):
    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = tokens_df.select(
        "doc_id", ByteBpe().decode(F.col("token_ids")).cast("string")
    )
    expected = CLEAN_DOCS | {
        500: DOCS_WITH_SECRETS[500].replace("password=made-up-value", REDACTION)
    }
    assert collect_sorted_by_id(decoded_df) == sorted(expected.items())


@pytest.mark.parametrize("rows", [[], [(None, CLEAN_DOCS[0])]])
def test_handles_empty_corpus_and_null_doc_id(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows)
    ).count() == len(rows)
