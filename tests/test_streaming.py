"""Test that streaming results match batch results despite out-of-order events and restarts."""

import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from churnlab.models import classifiers
from churnlab.models.features import with_measure_vector
from churnlab.plans import quality, upkeep, upkeep_sql
from churnlab.sources import json_lines
from churnlab.sources.tables import read_table, stream_table
from churnlab.sources.versioned import VersionedFolder
from churnlab.streaming.aggregates import (
    StreamingAggregate,
    aggregate_hourly_activity,
    aggregate_user_labels,
)
from churnlab.streaming.ingest import StreamedLog
from churnlab.streaming.scores import StreamingChurnScores
from churnlab.streaming.sessions import StreamingSessions
from tests import awkward, brute_force
from tests.builders import add_parquet_file
from tests.comparison import assert_matches_sql
from tests.faults import fail_after_commit, fail_before_commit


def make_shuffled_batches(table_name: str) -> list[list[dict]]:
    rows = awkward.generate_tables()[table_name]
    random.Random(1).shuffle(rows)
    return [rows[batch_index::3] for batch_index in range(3)]


def feed_batches_with_failures(
    spark, sink, table_name: str, input_dir, last_output_name: str
) -> None:
    """Stream a table in three batches. The second and third each fail once and are replayed."""

    def run_stream():
        sink.start(stream_table(spark, str(input_dir), table_name)).awaitTermination()

    for batch, inject_fault in zip(
        make_shuffled_batches(table_name), (None, fail_after_commit, fail_before_commit)
    ):
        add_parquet_file(input_dir, table_name, batch)
        if inject_fault:
            with inject_fault(last_output_name), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                run_stream()
        run_stream()


@pytest.mark.parametrize(
    ("aggregate", "keys", "sql"),
    [
        pytest.param(
            aggregate_user_labels,
            ["user_id"],
            upkeep_sql.STREAM_USER_LABELS,
            id="labels",
        ),
        pytest.param(
            aggregate_hourly_activity,
            ["hour_start", "page"],
            upkeep_sql.STREAM_HOURLY_ACTIVITY,
            id="hours",
        ),
    ],
)
def test_aggregates(spark, awkward_dir, tmp_path, aggregate, keys, sql):
    original_conf = spark.conf.getAll
    sink = StreamingAggregate(spark, str(tmp_path / "out"), aggregate, keys)
    feed_batches_with_failures(spark, sink, "activity_log", tmp_path / "inbox", "table")
    assert_matches_sql(sink.read(), awkward_dir, sql)
    assert spark.conf.getAll == original_conf


def test_sessions(spark, awkward_dir, tmp_path):
    sink = StreamingSessions(spark, str(tmp_path / "out"))
    feed_batches_with_failures(
        spark, sink, "activity_log", tmp_path / "inbox", "summaries"
    )
    assert_matches_sql(sink.read(), awkward_dir, upkeep_sql.STREAM_SESSION_HOURS)


def test_churn_scores(spark, awkward_dir, tmp_path):
    sink = StreamingChurnScores(spark, str(tmp_path / "out"))
    for _ in range(2):
        sink.prepare(read_table(spark, awkward_dir, "activity_log"))
    feed_batches_with_failures(
        spark, sink, "activity_updates", tmp_path / "inbox", "scores"
    )
    measures_df = sink.read().drop("churn_score")
    assert_matches_sql(measures_df, awkward_dir, upkeep_sql.STREAMED_USER_MEASURES)

    model_store = VersionedFolder(spark, str(tmp_path / "out" / "model"))
    assert model_store.version() == 0
    rescored_df = classifiers.score(
        classifiers.load(model_store.latest()), with_measure_vector(sink.read())
    )
    assert all(row.churn_score == row.score for row in rescored_df.collect())


def test_streaming_churn_scores_beat_random_baseline(spark, planted_dir):
    scores_pdf = upkeep.stream_churn_scores(spark, planted_dir).toPandas()
    assert brute_force.roc_auc(scores_pdf.cancelled, scores_pdf.churn_score) >= 0.55


def test_raw_files_are_ingested_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sink = StreamedLog(spark, str(tmp_path / "out"))
    for batch_index, batch in enumerate(make_shuffled_batches("log_lines")):
        (input_dir / f"{batch_index}.json").write_text(
            "\n".join(row["line"] for row in batch)
        )
        query = sink.start(
            json_lines.stream_lines(spark, str(input_dir)), every="100 milliseconds"
        )
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(sink.read(), awkward_dir, upkeep_sql.STREAM_INGEST_LOG)

    rejected_pdf = sink.quarantine().toPandas()
    expected_pdf = quality.validate_event_log(spark, awkward_dir).toPandas()
    assert set(rejected_pdf.line) < set(awkward.EDGE_CASE_LINES)
    assert rejected_pdf.reason.value_counts().to_dict() == (
        expected_pdf[["malformed", "mistyped", "incomplete"]].sum().to_dict()
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upkeep.stream_user_labels(spark, str(tmp_path))
