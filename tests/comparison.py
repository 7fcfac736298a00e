"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, within floating-point tolerance."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(query_duckdb(data_dir, sql))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_types(table: pa.Table) -> pa.Table:
    """Strip time zones, nullability constraints and list element names from the schema."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(f.name, normalize_type(f.type)) for f in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        rounded_floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), repr(
            rounded_floats
        )

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
