"""Tests for secret scanning. All keys and passwords here are synthetic."""

import random
import re
import string

import pytest

from churnlab.llm import jobs
from churnlab.llm.secret_scan import REDACTION, SecretScanner, build_training_samples
from churnlab.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_docs_df,
    collect_sorted_by_id,
    create_docs_with_invalid_ids,
    generate_text,
    table,
)

HEX = "0123456789abcdef01234567"
RANDOM_KEY = "q8Zr3XvB1mK7wT0yLp5N"


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(1)
    docs = create_docs_df(spark, [generate_text(rng, 200) for _ in range(20)])
    return SecretScanner.fit(build_training_samples(docs))


def run_secret_scan(scanner, spark, texts) -> list[list]:
    return [
        row.secrets
        for row in collect_sorted_by_id(scanner.scan(create_docs_df(spark, texts)))
    ]


def test_rule_based_detection_matches_brute_force(spark, scanner):
    parts = [
        "token",
        "API_Key",
        "paſſword",
        "secret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "🎵",
        "é",
    ]
    parts += ["abc", "x.y-z", "AKIA", "ABCD1234", HEX, HEX[:12]]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefgh", f"token = '{HEX}'"]
    matches = [
        [s for s in row if s.kind != "random"]
        for row in run_secret_scan(scanner, spark, texts)
    ]
    assert matches == [brute_force.find_secrets_by_rules(text) for text in texts]
    assert matches[-2:] == [[], [("assign", 0, 33), ("hex", 9, 33)]]


def test_detects_unseen_random_strings(spark, scanner):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(a, k=rng.randint(20, 48))) for a in alphabets * 100]
    matches = run_secret_scan(scanner, spark, [f"é {key}." for key in keys])
    assert (
        sum(row == [("random", 2, 2 + len(key))] for row, key in zip(matches, keys))
        >= 0.97 * 400
    )


def test_does_not_flag_unseen_identifiers_or_numbers(spark, scanner):
    non_secrets = """
        internationalization getElementsByTagName AbstractSingletonProxyFactoryBean
        maximum_retry_attempts_exceeded DEFAULT_SOCKET_TIMEOUT_MILLIS /usr/share/applications
        how-to-bake-sourdough-bread-2024 Donaudampfschifffahrtsgesellschaft CONGRATULATIONS-EVERYONE
        XMLHttpRequestUpload2 shouldComponentUpdate -------------------- 12345678901234567890
        2024-01-31_12-30-59 hahahahahahahahahaha
    """.split()
    matches = dict(zip(non_secrets, run_secret_scan(scanner, spark, non_secrets)))
    assert matches == dict.fromkeys(non_secrets, [])


def test_markov_chains_learn_from_labelled_samples(spark):
    rows = [
        ("xy" * 50, True),
        ("xz" * 50, False),
        (None, True),
        ("", False),
        ("xy", None),
    ]
    fitted_scanner = SecretScanner.fit(
        table(spark, rows, "sample string, is_secret boolean")
    )
    assert run_secret_scan(fitted_scanner, spark, ["xy" * 8, "xz" * 8]) == [
        [("random", 0, 16)],
        [],
    ]


def test_redaction_replaces_overlapping_secrets_once(spark, scanner):
    texts = [
        f"🎵 token={HEX}.x\ufeffy, {RANDOM_KEY}",
        "Nothing here.",
        *EDGE_CASE_TEXTS,
    ]
    docs = create_docs_df(spark, texts)
    redacted = scanner.redact(docs)
    assert redacted.columns == docs.columns
    expected = [f"🎵 {REDACTION}\ufeffy, {REDACTION}", *texts[1:]]
    assert [row.text for row in collect_sorted_by_id(redacted)] == expected
    assert_no_python_udfs(redacted)


def test_handles_very_long_texts(spark, scanner):
    texts = [f"é {HEX} {RANDOM_KEY}\n" * 20_000, "f" * 1_000_000]
    repeated_matches, hex_matches = run_secret_scan(scanner, spark, texts)
    assert (len(repeated_matches), repeated_matches[-1].end, hex_matches) == (
        40_000,
        len(texts[0]) - 1,
        [("hex", 0, 1_000_000)],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, scanner):
    result = scanner.scan(create_docs_with_invalid_ids(spark, HEX))
    assert [row.secrets for row in result.collect()] == [[("hex", 0, 24)]] * 3
    empty_df = create_docs_df(spark, [])
    assert (
        SecretScanner.fit(build_training_samples(empty_df)).scan(empty_df).collect()
        == []
    )


def test_secret_report_matches_brute_force_on_realistic_corpus(spark, small_dir):
    report = jobs.secret_report(spark, small_dir)
    assert_no_python_udfs(report)
    corpus = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    for doc, row in zip(corpus, collect_sorted_by_id(report), strict=True):
        rule_matches = brute_force.find_secrets_by_rules(doc.text)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in rule_matches
        )
        assert row.base_sha256 == brute_force.sha256(expected_spans)
        assert re.sub(r",random:\d+:\d+", "", row.spans) == expected_spans
        assert row.n_assign + row.n_access + row.n_hex == len(rule_matches)
