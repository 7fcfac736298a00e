"""Detect licenses by the digest of their normalized text.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list numbering, copyright lines and spelling variants are ignored. Any other change to the text
prevents a match, so a modified license is not mistaken for the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.license_texts import known_licenses
from churnlab.llm.spans import let
from churnlab.operators.joins import join_lookup
from churnlab.sources.scratch import materialize

# Spelling variants mapped to their canonical forms, with spaces and punctuation removed.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright statement or list number after a newline and any comment markers. A statement
# requires a year, symbol or placeholder, since wrapped prose can also start with "copyright".
_LINE_NOISE = (
    r"\n(?:[^\p{L}\p{N}\n(©]*+"
    r"(?:(?:copyright[ :]*+(?:\(c\)|[©\d<\[{])|©|\(c\) *+\d).*|\(?(?:\d{1,2}|[a-z])[.)](?= +\S)))"
)
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]++"

# Next to a copyright line this phrase is part of the statement; on its own it is a license notice.
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` found in the text, and an ``is_license`` flag.

    Matches the full text and each paragraph and line, so notices embedded in prose are detected.
    ``is_license`` is true when the full text matches; paragraph and line matches are then ignored.
    ``catalogue`` has ``license`` and ``text`` columns and defaults to the built-in catalogue. A text
    listed under several licenses matches all of them; rows with nulls or no words are ignored.

    A null or empty text has no licenses. Rows with the same ID, including null, are merged.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    normalized_catalogue = materialize(
        catalogue.select(
            "license",
            _join_normalized_lines(_normalize_lines(F.col("text"))).alias("wording"),
        )
        .dropna()
        .filter(F.col("wording") != "")
    )
    max_bytes = (
        normalized_catalogue.agg(F.max(F.octet_length("wording"))).first()[0] or 0
    )
    license_digests = normalized_catalogue.groupBy(_digest("wording")).agg(
        F.collect_set("license").alias("licenses")
    )

    def extract_segments(lines: Column) -> Column:
        parts = F.concat(F.split(lines, r"\n\n+"), F.split(lines, r"\n"))
        return F.concat(
            F.array(_join_normalized_lines(lines)),
            F.array_distinct(F.transform(parts, _join_normalized_lines)),
        )

    segments = docs.select(
        "doc_id",
        F.posexplode(let(_normalize_lines(F.col("text")), extract_segments)).alias(
            "place", "wording"
        ),
    )
    candidates = segments.filter(F.octet_length("wording").between(1, max_bytes))
    candidate_digests = candidates.select(
        "doc_id", (F.col("place") == 0).alias("entire"), _digest("wording")
    )
    matches = join_lookup(
        candidate_digests, license_digests, ["digest"], "inner"
    ).select("doc_id", "entire", F.explode("licenses").alias("license"))
    full_text_licenses = F.collect_set(F.when(F.col("entire"), F.col("license")))
    is_license = F.size(full_text_licenses) > 0
    licenses = F.when(is_license, full_text_licenses).otherwise(
        F.collect_set("license")
    )
    return (
        docs.select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(licenses).alias("licenses"), is_license.alias("is_license"))
    )


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256)).alias("digest")


def _normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase alphanumerics, stripping copyright lines and list numbers."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), _LINE_NOISE, "\n")
    return F.regexp_replace(
        F.replace(lines, F.lit(" & "), F.lit("and")), _NON_ALPHANUMERIC, ""
    )


def _join_normalized_lines(lines: Column) -> Column:
    """Concatenate normalized lines and replace spelling variants with their canonical forms."""
    normalized = F.replace(lines, F.lit("\n"), F.lit(""))
    for variant, canonical in SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return let(
        normalized,
        lambda text: F.when(text == _ALL_RIGHTS_RESERVED, text).otherwise(
            F.replace(text, F.lit(_ALL_RIGHTS_RESERVED), F.lit(""))
        ),
    )
