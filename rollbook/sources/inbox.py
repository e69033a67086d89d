"""Read delivered files stored as table rows, with their content in `file_bytes` and their type in `feed`.

Files are decoded on the executors into pages of records. All later processing, such as resolving fields against
each file's own header, uses native Spark expressions.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import first_match
from rollbook.operators.joins import broadcast_if_small
from rollbook.operators.reduce import earliest, keep_last
from rollbook.operators.shaping import columns_except, drop_null_rows
from rollbook.sources import decoding
from rollbook.sources.layouts import FEED_MEMBERS, LAYOUTS, Layout
from rollbook.sources.storage import materialize

cloudpickle.register_pickle_by_value(decoding)

PAGE_COLUMNS = ("damage", "member", "header", "records_before", "records")


def file_sort_key(files: DataFrame) -> Column:
    """Return the sort key for delivery order. File names aren't chronological, so they only break ties."""
    return F.struct(
        *[
            name
            for name in ("modified_at", "file_name", "file_path", "file_id")
            if name in files.columns
        ]
    )


def get_latest_file_metadata(metadata: DataFrame) -> DataFrame:
    """Return the row of the latest file per district and feed from a metadata-only table."""
    return keep_last(metadata, ["district", "feed"], file_sort_key(metadata))


def filter_selected_files(files: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter `files` to those in `selected`. The scan skips the bytes of files older than the earliest one selected."""
    selected_keys = materialize(selected.select("file_id", "modified_at"))
    recent_files = files.filter(
        F.col("modified_at") >= earliest(selected_keys, "modified_at")
    )
    return recent_files.join(
        broadcast_if_small(selected_keys.select("file_id")), "file_id", "semi"
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per district and feed, selected without reading `file_bytes`."""
    return filter_selected_files(
        files, get_latest_file_metadata(files.drop("file_bytes"))
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `PAGE_COLUMNS`, producing one row per page of records.

    Every CSV file and required archive member has a first page, with `records_before` 0, even if it has no records.
    A corrupt file has only that page, with the error message in `damage`.
    """
    metadata_ddl = files.drop("file_bytes").schema.toDDL()
    decode = partial(decoding.decode_batches, members=FEED_MEMBERS)
    return files.mapInArrow(decode, f"{metadata_ddl}, {decoding.PAGE_SCHEMA}")


def get_file_columns(pages: DataFrame) -> list[str]:
    """Return the names of the file metadata columns in `pages`."""
    return columns_except(pages, *PAGE_COLUMNS)


def damaged_files(pages: DataFrame) -> DataFrame:
    """Return one row per corrupt file, with the error message in `damage`."""
    return drop_null_rows(pages, "damage").select(*get_file_columns(pages), "damage")


def is_first_page() -> Column:
    """Return a predicate that matches only the first page of each readable CSV file or archive member."""
    return F.col("damage").isNull() & (F.col("records_before") == 0)


def matches_layout(layout: Layout) -> Column:
    """Return a predicate that matches pages from a file or archive member with this layout."""
    return (F.col("feed") == layout.feed) & F.col("member").eqNullSafe(layout.member)


def missing_headers(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return the headers that a page's layout expects but its file lacks."""
    expected = first_match(
        [
            (matches_layout(layout), F.lit(list(layout.headers.values())))
            for layout in layouts
        ]
    )
    return F.array_except(expected, "header")


def get_extra_headers(headers: Mapping[str, str]) -> Column:
    """Return the distinct names in a page's header that aren't in `headers`, ignoring unnamed columns."""
    return F.array_except("header", F.lit([*headers.values(), ""]))


def explode_records(
    pages: DataFrame, headers: Mapping[str, str], extra_fields_col: str | None = None
) -> DataFrame:
    """Return one row per record, with file metadata, a 1-based `record_no` and a string column per `headers` entry.

    A field is null if its header is missing or the record is too short. Duplicate headers resolve to the first one.
    If `extra_fields_col` is set, add an array column of that name with the values for `get_extra_headers`.
    """
    index_cols = {
        f"_at{index}": _header_index(header)
        for index, header in enumerate(headers.values())
    }
    fields = [
        F.get("record", F.col(index_col)).alias(name)
        for name, index_col in zip(headers, index_cols, strict=True)
    ]
    if extra_fields_col:
        index_cols["_added"] = F.transform(get_extra_headers(headers), _header_index)
        fields.append(
            F.transform("_added", lambda index: F.get("record", index)).alias(
                extra_fields_col
            )
        )
    records = pages.withColumns(index_cols).select(
        "*", F.posexplode("records").alias("place", "record")
    )
    record_no = F.col("records_before") + F.col("place") + 1
    return records.select(
        *get_file_columns(pages), record_no.alias("record_no"), *fields
    )


def _header_index(header: Column | str) -> Column:
    return F.array_position("header", header).cast("int") - 1


def explode_headers(pages: DataFrame) -> DataFrame:
    """Return one row per header of each file, with file metadata, `member`, a 1-based `position` and `header_name`."""
    metadata_cols = [*get_file_columns(pages), "member"]
    headers = pages.filter(is_first_page()).select(
        *metadata_cols, F.posexplode("header").alias("place", "header_name")
    )
    return headers.select(
        *metadata_cols, (F.col("place") + 1).alias("position"), "header_name"
    )


def explode_cells(pages: DataFrame) -> DataFrame:
    """Return one row per record and header, with the columns of `explode_headers` plus the field's `value`."""
    metadata_cols = [*get_file_columns(pages), "member"]
    records = pages.select(
        *metadata_cols, "header", F.explode("records").alias("record")
    )
    cells = records.select(
        *metadata_cols, "record", F.posexplode("header").alias("place", "header_name")
    )
    position = F.col("place") + 1
    value = F.get("record", F.col("place"))
    return cells.select(
        *metadata_cols, position.alias("position"), "header_name", value.alias("value")
    )
