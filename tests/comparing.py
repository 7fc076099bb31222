"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tramlake.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: Path | str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: Iterable) -> list:
    """Build a nulls-first sort key that compares floats last, so rounding error cannot reorder rows."""
    ordered_values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (value is not None, type(value).__name__, value) for value in ordered_values
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = result.select(list(columns)) if columns else result
    return sorted(
        (tuple(record.values()) for record in records(selected)), key=_sort_key
    )


def values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def parse_json_exact(text: str) -> object:
    return json.loads(text, parse_float=Decimal)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _column_types(table: pa.Table) -> Sequence[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_same_table(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
