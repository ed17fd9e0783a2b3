"""Helpers for collecting results and comparing them regardless of row order."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# JSON string columns, parsed before comparison so that key order, whitespace and number formatting are ignored.
_JSON_COLUMNS = {"item", "input_json"}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run DuckDB SQL with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return 4, [_sort_key(item) for _, item in sorted(value.items())]
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, int) or (isinstance(value, float) and math.isfinite(value)):
        return 2, value if value % 1 == 0 else float(f"{value:.9g}")
    return (
        (0, "")
        if value is None
        else (1, str(value.astimezone(UTC) if isinstance(value, datetime) else value))
    )


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def normalize(rows: list[dict]) -> list[dict]:
        parsed = [
            {
                key: json.loads(value) if key in _JSON_COLUMNS and value else value
                for key, value in row.items()
            }
            for row in rows
        ]
        return sorted(parsed, key=_sort_key)

    for actual_row, expected_row in zip(
        normalize(actual), normalize(expected), strict=False
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows, got\n{actual_row}\ninstead of\n{expected_row}"
    assert len(actual) == len(expected)
