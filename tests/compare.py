"""Compare Spark results with DuckDB results or plain Python rows as multisets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def normalize_value(value):
    """Convert timestamps to naive UTC and format floats to 12 significant digits, as float sums are order-dependent."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return f"{value:.12g}" if isinstance(value, float) else value


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(
        tuple(map(normalize_value, row.values())) for row in records(df)
    )
    expected_counts = Counter(tuple(map(normalize_value, row)) for row in expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra rows {extra[:3]}; {len(missing)} lacking rows {missing[:3]}"
        )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of a DuckDB statement."""
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)
