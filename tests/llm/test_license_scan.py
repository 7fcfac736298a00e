"""Tests for license detection. The copyright holders and the custom license are fictional."""

import random
import textwrap

from churnlab.llm import jobs
from churnlab.llm.license_scan import scan_licenses
from churnlab.llm.license_texts import (
    FULL_TEXTS,
    RESERVED_RIGHTS,
    known_licenses,
    read_licenses,
)
from churnlab.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_docs_df,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
)


def run_license_scan(spark, texts, catalog_df=None) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_by_id(
            scan_licenses(create_docs_df(spark, texts), catalog_df)
        )
    ]


def test_detects_license_across_formatting_and_spelling_variants(spark):
    def generate_variants(text: str) -> list[str]:
        paragraphs = text.strip().split("\n\n")
        wrapped = "\n\n".join(textwrap.fill(paragraph, 31) for paragraph in paragraphs)
        return [
            text,
            text.upper().replace('"', "”").replace("\n", "\r\n"),
            f"Copyright (c) 2019-2024 Ann Example\nAll rights reserved.\n© Bo Example\n\n{wrapped}",
            textwrap.indent(f"Copyright 2020 Example Ltd.\n{text}", " * "),
            text.replace("icense", "icence")
            .replace("HOLDER", "OWNER")
            .replace(" and ", " & "),
            text.replace("\n1. ", "\n(a) ")
            .replace("\n2. ", "\n* ")
            .replace("http:", "https:"),
        ]

    cases = [
        (license_id, variant)
        for license_id, text in FULL_TEXTS.items()
        for variant in generate_variants(text)
    ]
    assert run_license_scan(spark, [variant for _, variant in cases]) == [
        ([name], True) for name, _ in cases
    ]


def test_modified_license_text_does_not_match(spark):
    mit = FULL_TEXTS["MIT"]
    texts = [
        mit.replace("sell", "not sell"),
        mit[:-60],
        "Not released under the MIT License.",
    ]
    assert run_license_scan(spark, texts + EDGE_CASE_TEXTS) == [([], False)] * (
        3 + len(EDGE_CASE_TEXTS)
    )


def test_detects_embedded_license_notices(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 200_000)}\n// SPDX-License-Identifier: Apache-2.0\nAll rights reserved",
        f"{generate_text(rng, 30)}\n\nThis work is licenced under\nthe MIT licence.\n\n{generate_text(rng, 30)}",
    ]
    assert run_license_scan(spark, texts) == [
        (["Apache-2.0", RESERVED_RIGHTS], False),
        (["MIT"], False),
    ]


def test_supports_custom_license_catalog(spark, as_if_large):
    license_rows = [
        ("B", "Use it freely."),
        ("A", "USE IT, FREELY"),
        ("A", "Use it freely!"),
    ]
    license_rows += [("C", None), ("D", "..."), (None, "one")]
    catalog_df = table(spark, license_rows, "license string, text string")
    actual = run_license_scan(
        spark, ["use it freely"] * 50 + ["...", "one"], catalog_df
    )
    assert actual == [(["A", "B"], True)] * 50 + [([], False)] * 2
    assert run_license_scan(spark, ["one"], catalog_df.limit(0)) == [([], False)]


def test_extends_catalog_from_license_directory(spark, tmp_path):
    terms = "\n\n".join(generate_text(random.Random(n), 300) for n in range(20))
    (tmp_path / "House-1.0+.txt").write_text(f"Copyright (c) <year> <owner>\n\n{terms}")
    (tmp_path / "Empty.txt").touch()
    catalog_df = known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    texts = [
        f"© 2021 Ann Example\n{textwrap.fill(terms, 50)}",
        FULL_TEXTS["MIT"],
        terms[:-20],
        "",
    ]
    expected = [(["House-1.0+"], True), (["MIT"], True), ([], False), ([], False)]
    assert run_license_scan(spark, texts, catalog_df) == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = collect_sorted_by_id(
        scan_licenses(create_docs_with_invalid_ids(spark, FULL_TEXTS["ISC"]))
    )
    assert rows == [(None, ["ISC"], True), (1, ["ISC"], True)]
    assert run_license_scan(spark, []) == []


def test_job_detects_mit_license_in_realistic_corpus(spark, small_dir):
    report_df = jobs.license_report(spark, small_dir)
    assert_no_python_udfs(report_df)
    corpus = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    expected_ids = [doc.doc_id for doc in corpus if "MIT License" in doc.text]
    assert (
        [row.doc_id for row in collect_sorted_by_id(report_df) if "MIT" in row.licenses]
        == expected_ids
        != []
    )
