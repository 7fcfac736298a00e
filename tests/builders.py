"""Builders for small test inputs. All users, names and titles in the tests are synthetic."""

import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from churnlab.functions.times import DAY_MS
from churnlab.sources.json_lines import to_json_key
from churnlab.sources.schemas import EVENTS, TABLES
from churnlab.sources.tables import create_local_df

# Monday, 2024-01-01 00:00 UTC.
T0 = 1_704_067_200_000


def event(
    event_id: int, user_id: str, page: str = "NextSong", day: float = 0, **columns
) -> dict:
    """Build an event for a registered user, ``day`` days after ``T0``."""
    base = {
        "event_id": event_id,
        "ts": T0 + int(day * DAY_MS),
        "user_id": user_id,
        "page": page,
    }
    defaults = {
        "session_id": 1,
        "level": "free",
        "first_name": "Ann",
        "registration": T0,
    }
    return dict.fromkeys(EVENTS.names) | base | defaults | columns


def create_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return create_local_df(spark, events, EVENTS.toDDL())


def to_log_line(row: dict) -> str:
    """Serialize an event as a raw JSON log line."""
    return json.dumps({to_json_key(name): value for name, value in row.items()})


def add_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    pq.write_table(arrow_table, table_dir / f"part-{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table round-robin across three Parquet files. Omitted tables are written empty."""
    for table_name in TABLES:
        for file_index in range(3):
            add_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::3]
            )
    return str(data_dir)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows by key, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key
