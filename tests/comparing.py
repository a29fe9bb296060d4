"""Helpers for comparing Spark results against their SQL definitions in DuckDB."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.definitions import load_sql_definition, prepend_dependencies
from tests.snapshots import SCHEMAS


def run_sql(data_dir: str, sql: str, uses: str = "") -> pa.Table:
    """Run `sql` against a snapshot; it may reference the definitions named in `uses`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        statement = prepend_dependencies(f"-- uses: {uses}\n{sql}") if uses else sql
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _to_arrow(result).columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_is_close, row, expected_row))
        )
        assert (
            is_match
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(
    actual: DataFrame | pa.Table, job: Callable, data_dir: str
) -> None:
    """Assert that `actual` has the columns, types and rows produced by `job`'s SQL definition."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, load_sql_definition(job))
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list:
    """Sort nulls first and NaNs last. Assumes each job's key columns precede computed floats."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
