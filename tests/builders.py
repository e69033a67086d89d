"""Helpers for building small test tables and files. All students, names and editors in the tests are fictional."""

import csv
import io
import os
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.layouts import LOADER_COLUMNS, Layout, StoredTable
from rollbook.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
}

_NON_NULL_DEFAULTS = {
    "district": "north",
    "file_name": "SKR1.csv",
    "file_path": "oral/fall.csv",
    "modified_at": datetime(2022, 2, 1),
    "requested_at": datetime(2022, 2, 1),
}
_AUTO_INCREMENT_COLUMNS = ("row_id", "result_id", "request_id", "file_id")


def make_arrow_table(table: Layout | StoredTable, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`.

    Omitted IDs auto-increment from 1, omitted non-nullable columns get a default, and other omitted columns are null.
    """
    if isinstance(table, Layout):
        types = {
            name: LOADER_COLUMNS[name] for name in table.loader_columns
        } | dict.fromkeys(table.fields, "string")
    else:
        types = table.types
    filled_rows = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(
            types
        ), f"{table.table} has no columns {set(row) - set(types)}"
        filled_rows.append(
            _NON_NULL_DEFAULTS
            | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number)
            | dict(row)
        )
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _ARROW_TYPES[type_name] for name, type_name in types.items()}),
    )


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(
    spark: SparkSession, table: Layout | StoredTable, columns: str = "", *rows: Sequence
) -> DataFrame:
    """Build a DataFrame with the schema of `table` from values for a subset of its columns."""
    return spark.createDataFrame(
        make_arrow_table(table, records(columns, *rows)), table.schema
    )


def write_test_table(
    data_dir: Path, table: Layout | StoredTable, rows: Iterable[Mapping]
) -> str:
    """Write rows as a Parquet table in `data_dir` and return its path."""
    path = table_path(str(data_dir), table)
    pq.write_table(make_arrow_table(table, rows), path, row_group_size=100)
    return path


def collect_sorted(df: DataFrame, columns: str = "") -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row) for row in (df.select(*columns.split()) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_csv_bytes(header: Sequence[str], rows: Iterable[Sequence], **dialect) -> bytes:
    """Serialize a header and rows to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\r\n", **dialect}).writerows(
        [header, *rows]
    )
    return buffer.getvalue().encode()


def make_feed_file(layout: Layout, columns: str = "", *rows: Sequence) -> bytes:
    """Build CSV bytes with the layout's full header from values for a subset of its fields."""
    csv_rows = [
        [row.get(name) for name in layout.fields] for row in records(columns, *rows)
    ]
    return make_csv_bytes(list(layout.headers.values()), csv_rows)


def make_zip_bytes(members: Mapping[str, bytes]) -> bytes:
    """Build a ZIP archive from a mapping of member names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def write_input_file(path: Path, data: bytes, mtime_offset: int = 0) -> None:
    """Write a file and set its modification time to `mtime_offset` seconds after a fixed timestamp."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    os.utime(path, (1_600_000_000 + mtime_offset,) * 2)


def read_exported_rows(export_dir: Path) -> list[dict[str, str]]:
    """Read all CSV files under `export_dir` in path order, using a reader independent of Spark."""
    rows = []
    for path in sorted(export_dir.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows
