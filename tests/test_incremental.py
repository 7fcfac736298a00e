"""Tests that incremental loads give the same tables when batches are split, replayed or interrupted."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnlab import settings
from churnlab.incremental.event_store import EventStore, read_current_users
from churnlab.incremental.ingest import IngestedLog
from churnlab.incremental.summary_store import SummaryStore, user_statuses
from churnlab.plans import upkeep_sql
from churnlab.sources import blocks, versioned
from churnlab.sources.json_lines import read_lines
from churnlab.sources.tables import read_table, create_local_df
from churnlab.sources.versioned import FIRST_VERSION, VersionedTable, WriteConflict
from tests.builders import event, create_events_df, to_log_line
from tests.comparison import assert_matches_sql
from tests.faults import Stopped, fail_before_commit
from tests.plans import find_scan_exchanges


@pytest.fixture
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "activity_log")


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "activity_updates")


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    # Synthetic lines, three of them deliberately invalid.
    valid_line = to_log_line(event(1, "a"))
    invalid_lines = {
        valid_line[:30]: "malformed",
        to_log_line(event(2, "a", ts="9")): "mistyped",
        "{}": "incomplete",
    }
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "day.json").write_text(
        "\n".join([valid_line, " ", *invalid_lines, valid_line + "\r", ""])
    )
    ingested_log = IngestedLog(spark, str(tmp_path / "table"))
    for _ in range(2):
        ingested_log.load(read_lines(spark, str(tmp_path / "raw")))
        assert [row.asDict() for row in ingested_log.read().collect()] == [
            event(1, "a")
        ] * 2
        assert sorted(ingested_log.quarantine().collect()) == sorted(
            ("day.json", line, reason) for line, reason in invalid_lines.items()
        )


def test_incremental_merge_is_atomic_and_idempotent(
    spark, awkward_dir, log, updates, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    store.merge(log, "activity_log")
    store.merge(updates.filter(F.col("event_id") > 1000), "activity_updates")
    count_before = store.read().count()
    with fail_before_commit(), pytest.raises(Stopped):
        store.merge(updates, "activity_updates")
    assert store.read().count() == count_before

    for _ in range(2):
        EventStore(spark, str(tmp_path)).merge(updates, "activity_updates")
        assert_matches_sql(store.read(), awkward_dir, upkeep_sql.MERGE_LOG_DELIVERY)


@pytest.mark.parametrize("stopped_at", ["ledger", "summaries"])
def test_user_table_recovers_after_failed_commit(
    spark, awkward_dir, log, updates, tmp_path, stopped_at
):
    store = SummaryStore(spark, str(tmp_path))
    store.apply(log, "log")
    with fail_before_commit(stopped_at), pytest.raises(Stopped):
        store.apply(updates.filter(F.col("event_id") > 1000), "first piece")
    for _ in range(2):
        SummaryStore(spark, str(tmp_path)).apply(updates, "whole delivery")
        users_df = user_statuses(store)
        assert_matches_sql(users_df, awkward_dir, upkeep_sql.UPSERT_USER_TABLE)

    upserted_count = store.table.history(after=FIRST_VERSION).count()
    assert (
        upserted_count
        == users_df.filter("status != 'unchanged'").count()
        < users_df.count()
    )


def test_ledger_compaction_does_not_double_count_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 2)
    store = SummaryStore(spark, str(tmp_path))

    def apply_events_through(max_id: int) -> None:
        store.apply(
            create_events_df(spark, [event(i, "a") for i in range(max_id + 1)]),
            f"piece {max_id}",
        )

    apply_events_through(0)
    apply_events_through(1)
    with fail_before_commit("summaries"), pytest.raises(Stopped):
        apply_events_through(2)
    for max_id in (3, 4, 5, 6):
        apply_events_through(max_id)

    assert [(w.since, w.version) for w in store.ledger.table.writes()] == [
        (6, 6),
        (1, 5),
        (0, 0),
    ]
    ledger_df = store.ledger.read().select("event_id", "source")
    assert sorted(ledger_df.collect()) == [(i, f"piece {i}") for i in range(7)]
    assert store.table.read().select("user_id", "events").collect() == [("a", 7)]


def test_upserts_are_compacted_without_deleting_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 2)
    ddl = "key int, value int"
    table = VersionedTable(
        spark, str(tmp_path), create_local_df(spark, [], ddl).schema, keys=("key",)
    )
    expected, files = {}, set()
    for version in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        changes = {version % 2: version, 10 + version: version}
        rows = [{"key": key, "value": value} for key, value in changes.items()]
        table.upsert(create_local_df(spark, rows, ddl), version)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(list(table.writes())) <= 3
        assert files < (files := set(Path(tmp_path).rglob("*")))


def create_event_ids_df(spark, ids):
    return create_local_df(
        spark, [{"event_id": event_id} for event_id in ids], "event_id bigint"
    )


def test_sparse_duplicate_id_lookup_scans_only_matching_blocks(
    spark, tmp_path, configure
):
    configure(settings.BLOCK_ROWS.key, 1000)
    store = EventStore(spark, str(tmp_path), ["event_id", "ts"], by_date=False)
    store.merge(spark.range(200_000).selectExpr("id AS event_id", "id AS ts"), "log")
    rng = random.Random(2)
    duplicate_ids = [
        start + i for start in rng.sample(range(199_000), 50) for i in range(0, 80, 2)
    ]

    pruned_df = store.table.history_near(create_event_ids_df(spark, duplicate_ids))
    matching_files_df = (
        store.read()
        .filter(F.col("event_id").isin(duplicate_ids))
        .select(F.input_file_name())
    )
    assert len(pruned_df.inputFiles()) == matching_files_df.distinct().count() < 60
    assert pruned_df.filter(F.col("event_id").isin(duplicate_ids)).count() == len(
        set(duplicate_ids)
    )

    store.merge(
        create_event_ids_df(spark, [*duplicate_ids, 200_000]).withColumn(
            "ts", F.col("event_id")
        ),
        "update",
    )
    assert dict(store.read().groupBy("source").count().collect()) == {
        "log": 200_000,
        "update": 1,
    }


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5, 5],
        [-(2**63), -1, 2**63 - 1],
        range(2**62, 2**62 + 3000),
        range(-500, 500),
    ],
)
def test_block_pruning_finds_every_stored_id(
    spark, tmp_path, configure, monkeypatch, ids
):
    monkeypatch.setattr(blocks, "FEW_BLOCKS", 0)
    configure(settings.BLOCK_ROWS.key, 1 + len(ids) // 10)
    store = EventStore(spark, str(tmp_path / "a folder"), ["event_id", "ts"])
    for source in ("first", "again"):
        store.merge(
            create_event_ids_df(spark, ids).withColumn("ts", F.col("event_id")), source
        )
    stored_df = store.read().select("event_id", "source")
    assert sorted(stored_df.collect()) == [
        (event_id, "first") for event_id in sorted(set(ids))
    ]


def test_small_batch_prunes_reads_and_writes_only_affected_summaries(
    spark, tmp_path, configure
):
    configure(settings.BLOCK_ROWS.key, 10)
    store = SummaryStore(spark, str(tmp_path))
    store.apply(
        create_events_df(spark, [event(i, f"user {i}") for i in range(300)]), "log"
    )
    batch_df = create_events_df(spark, [event(300, "user 17"), event(301, "user 250")])
    assert store.table.history_near(batch_df).count() == 20
    store.apply(batch_df, "batch")
    upserted_df = store.table.history(after=FIRST_VERSION).select("user_id", "events")
    assert sorted(upserted_df.collect()) == [("user 17", 2), ("user 250", 2)]


def test_superseded_versions_are_not_listed(spark, tmp_path, monkeypatch):
    folder = versioned.VersionedFolder(spark, str(tmp_path))
    for version in [*range(40), 45, 70]:
        with folder.writing(version):
            pass
    glob_patterns = []
    original_matching = versioned._HadoopFileSystem.matching
    monkeypatch.setattr(
        versioned._HadoopFileSystem,
        "matching",
        lambda fs, p: glob_patterns.append(p) or original_matching(fs, p),
    )
    assert [write.version for write in folder.writes()] == [70]
    assert len(glob_patterns) == 1


def test_upsert_status_persists_until_next_new_batch(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    statuses = []
    for first_event_id, user_ids in [(0, "ab"), (10, "bc"), (20, "a"), (20, "a")]:
        store.apply(
            create_events_df(
                spark,
                [
                    event(i, user_id)
                    for i, user_id in enumerate(user_ids, first_event_id)
                ],
            ),
            "piece",
        )
        statuses.append([row.status for row in sorted(user_statuses(store).collect())])
    assert statuses == [
        ["unchanged", "unchanged"],
        ["unchanged", "updated", "inserted"],
        ["updated", "unchanged", "unchanged"],
        ["updated", "unchanged", "unchanged"],
    ]


def test_rescoring_does_not_shuffle_user_agent_per_event(spark, awkward_dir):
    exchanges = find_scan_exchanges(read_current_users(spark, awkward_dir))
    assert any("user_agent" in exchange.columns for exchange in exchanges)
    assert not any(
        {"user_agent", "event_id"} <= exchange.columns for exchange in exchanges
    )


def test_concurrent_commit_raises_write_conflict(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), create_event_ids_df(spark, []).schema)
    with pytest.raises(WriteConflict), table.writing(level=0) as write_dir:
        create_event_ids_df(spark, [1]).write.parquet(write_dir)
        table.append(create_event_ids_df(spark, [2]))
    assert table.read().collect() == [(2,)]
