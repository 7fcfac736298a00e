"""Five-stage ``churnlab.llm`` pipeline that turns raw documents into token ids for training.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.byte_bpe import ByteBpe
from churnlab.llm.decontamination import Decontaminator
from churnlab.llm.jaccard_join import JaccardJoin
from churnlab.llm.quality_rules import QualityModel, rule_statistics
from churnlab.llm.secret_scan import SecretScanner, build_training_samples
from churnlab.llm.tables import read_corpus_table
from churnlab.sources.scratch import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the isolation forest."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return QualityModel.fit(rule_statistics(docs), labels).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin().one_per_group(docs)


def drop_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator().clean(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if present."""
    redacted = SecretScanner.fit(build_training_samples(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``."""
    return ByteBpe().encode(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_docs),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the scratch directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
