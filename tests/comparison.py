"""Helpers for comparing Spark results with DuckDB reference results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.sources.layouts import LAYOUTS, STORED_TABLES
from rollbook.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for table in (*LAYOUTS, *STORED_TABLES):
        path = table_path(data_dir, table)
        if os.path.exists(path):
            parquet_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.read_parquet(parquet_glob).create_view(table.table)
    return conn


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(table: pa.Table) -> Counter:
    """Return a table's rows as a multiset for order-insensitive comparison."""
    return Counter(
        zip(
            *(map(_to_hashable, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{field.type.value_type}]"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that two row multisets are equal, reporting a sample of the differences on failure."""
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {sorted(unexpected, key=repr)[:3]};"
        f" {len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, reference_sql: str, data_dir: str) -> None:
    """Assert that `df` matches the DuckDB result of `reference_sql` in column names, types, column order and rows."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(reference_sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(to_multiset(actual), to_multiset(expected))


def assert_has_records(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that the rows of `df` equal the expected records, comparing only the columns in `df`."""
    columns = df.columns
    assert_same_rows(
        to_multiset(df.toArrow()),
        Counter(tuple(row[name] for name in columns) for row in expected),
    )
