"""Tests that BPE encoding matches tiktoken on unchunked text and decoding restores the bytes."""

import base64
import os
import random
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlab.llm import jobs
from churnlab.llm.byte_bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    split_into_chunks,
)
from churnlab.llm.tables import read_corpus_table
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def packed_ids():
    """Return a function that encodes unchunked text to packed token IDs using tiktoken."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    enc = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", rank) for rank in enc.encode_ordinary(text)
    )


@given(st.text("ast'l1²_.,。漢é \n\t\r\x1c\x85\u00a0", max_size=40), st.integers(1, 5))
def test_chunking_preserves_split_pattern_matches(text, chunk_chars):
    matches = [
        m
        for chunk in split_into_chunks(text, chunk_chars)
        for m in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [7, 2**16])
def test_encoding_matches_tiktoken_and_round_trips(spark, packed_ids, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  <|endoftext|>\n\n 漢字，漢字。" * 9,
        generate_text(random.Random(1), 50_000),
    ]
    tokenizer = ByteBpe(chunk_chars=chunk_chars)
    encoded_df = tokenizer.encode(create_docs_df(spark, texts))
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("token_ids")))
    )
    for text, row in zip(texts, rows, strict=True):
        expected_ids = packed_ids(text or "")
        assert row[1:] == (len(expected_ids) // 4, expected_ids, (text or "").encode())


@pytest.mark.parametrize("character", " a7\n")
def test_long_run_without_chunk_boundary_round_trips(character):
    tokenizer = ByteBpe()
    text = (character * 1_200_000 + "x").encode()
    assert tokenizer.decode_ids(tokenizer.encode_text(text)) == text


def test_decodes_partial_character_to_bytes_and_invalid_ids_to_null(spark):
    tokenizer = ByteBpe()
    first_id = tokenizer.encode_text("\U00013000".encode())[:4]
    rows = enumerate([first_id, None, b"\0", struct.pack("<I", 10**6)])
    ids_df = table(spark, rows, "n int, ids binary")
    prefix, *invalid_results = (
        row[1]
        for row in collect_sorted_by_id(
            ids_df.select("n", tokenizer.decode(F.col("ids")))
        )
    )
    assert prefix == "\U00013000".encode()[: len(prefix)] and 0 < len(prefix) < 4
    assert invalid_results == [None] * 3


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, packed_ids):
    rows = ByteBpe().encode(create_docs_with_invalid_ids(spark, "a b")).collect()
    assert [row.token_ids for row in rows] == [packed_ids("a b")] * 3
    assert ByteBpe().encode(create_docs_df(spark, [])).collect() == []


def test_job_matches_tiktoken_on_realistic_corpus(spark, small_dir, packed_ids):
    expected = [
        (
            doc.doc_id,
            len(ids := packed_ids(doc.text)) // 4,
            sha256(ids),
            sha256(doc.text),
        )
        for doc in collect_sorted_by_id(
            read_corpus_table(spark, small_dir, "documents")
        )
    ]
    assert collect_sorted_by_id(jobs.token_digests(spark, small_dir)) == expected
