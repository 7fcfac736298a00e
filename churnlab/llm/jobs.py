"""Predefined jobs that each apply one corpus operator to the tables in a data directory.

Large outputs are summarized as counts and SHA-256 digests so that runs can be compared. The
underlying operators return the full texts, spans and IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.byte_bpe import ByteBpe
from churnlab.llm.decontamination import Decontaminator
from churnlab.llm.jaccard_join import JaccardJoin
from churnlab.llm.license_scan import scan_licenses
from churnlab.llm.quality_rules import QualityModel, rule_statistics
from churnlab.llm.secret_scan import (
    RANDOM_KIND,
    RULES,
    SecretScanner,
    build_training_samples,
)
from churnlab.llm.suffix_dedup import find_duplicate_spans
from churnlab.llm.tables import read_corpus_table
from churnlab.llm.toxicity import ToxicityModel, is_held_out
from churnlab.sources.scratch import stored


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a Jaccard similarity threshold of 0.8."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as ``kind:start:end``, with counts and a rule-match digest."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")

    kinds = [rule.kind for rule in RULES]
    return (
        SecretScanner.fit(build_training_samples(docs))
        .scan(docs)
        .select(
            "doc_id",
            *map(count_secrets, kinds),
            F.sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
            count_secrets(RANDOM_KIND),
        )
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 200+ bytes and summarize each document's removed and retained text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_duplicate_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a lexicon fitted without the labels of the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = ToxicityModel().fit(docs, labels).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return (
        ByteBpe()
        .round_trip(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_tokens",
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def detect_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = Decontaminator().matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and isolation forest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    statistics = stored(rule_statistics(docs), "rule-statistics")
    model = QualityModel.fit(statistics, read_corpus_table(spark, data_dir, "labels"))
    return model.judge(statistics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, matched on embedded notices or on its full text."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
