"""Helpers for comparing results as multisets of rows and running reference SQL over a folder of tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ledgersift.queries import Query, get_reference_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def run_sql(folder: str | Path, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by key (`acct` by default), asserting that the key is unique."""
    rows = df.collect()
    get_key = itemgetter(*key_cols or ["acct"])
    rows_by_key = {get_key(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder distinct rows."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats have a tolerance, which is looser for std and net flow columns."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    columns = df.columns
    tolerances = [
        1e-6 if "std" in name or "net_flow" in name else 1e-12 for name in columns
    ]
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            cells = zip(columns, actual_row, expected_row, tolerances, strict=True)
            mismatches = {
                name: (a, b)
                for name, a, b, tolerance in cells
                if not _values_match(a, b, tolerance)
            }
            assert (
                not mismatches
            ), f"(actual, expected) {mismatches} in {actual_row[:3]}"


def assert_matches_sql(
    spark: SparkSession, folder: str | Path, query: Query, df: DataFrame | None = None
):
    """Assert that the query result, or `df` if given, has the schema and rows of the reference SQL."""
    df = query(spark, str(folder)) if df is None else df
    sql = get_reference_sql(query)
    reference_schema = run_sql(folder, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype, *_ in reference_schema
    ]
    assert_rows_equal(df, run_sql(folder, sql))
