"""Decode raw file bytes into a header and records on the Python workers.

Spark's built-in CSV reader can neither open an archive nor flag a whole file as corrupt. This module is pickled
by value for the workers, so it imports nothing else from the package.
"""

import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa

PAGE_SCHEMA = "damage string, member string, header array<string>, records_before bigint, records array<array<string>>"
_PAGE_TYPE = pa.struct(
    [
        ("damage", pa.string()),
        ("member", pa.string()),
        ("header", pa.list_(pa.string())),
        ("records_before", pa.int64()),
        ("records", pa.list_(pa.list_(pa.string()))),
    ]
)
PAGE_RECORDS = 2000
_HELD_PAGES = 50
_LONGEST_FIELD = 2**31 - 1

NO_HEADER = "no header"
OPEN_QUOTE = "a quote is left open"
SURPLUS_FIELD = "a record has more fields than the header"

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Lines end in LF or CRLF, but `csv` also treats a lone CR as a line terminator. While parsing, a lone CR is
# replaced by a surrogate, which valid UTF-8 can't contain.
_LONE_CR = re.compile("\r(?!\n)")
_HIDDEN_CR = "\ud800"


class CorruptFileError(Exception):
    """Raised when a file is corrupt and none of its records can be trusted. The message gives the reason."""


def parse_csv_rows(stream: BinaryIO, encoding: str) -> Iterator[list[str]]:
    """Yield the rows of a CSV stream, skipping empty lines."""
    csv.field_size_limit(_LONGEST_FIELD)
    lines = map(
        partial(_LONE_CR.sub, _HIDDEN_CR),
        io.TextIOWrapper(stream, encoding, newline="\n"),
    )
    row = []
    try:
        # Append an empty line as a sentinel: it parses as an empty row unless an unclosed quote consumes it.
        for row in csv.reader(chain(lines, ["\n"])):
            if _HIDDEN_CR in "".join(row):
                yield [field.replace(_HIDDEN_CR, "\r") for field in row]
            elif row:
                yield row
    except UnicodeDecodeError:
        raise CorruptFileError("not valid UTF-8") from None
    if row:
        raise CorruptFileError(OPEN_QUOTE)


def read_csv_rows(stream: BinaryIO) -> Iterator[list[str]]:
    """Yield a CSV file's header followed by its records. Short records are not padded."""
    num_columns = 0
    for row in parse_csv_rows(stream, "utf-8-sig"):
        num_columns = num_columns or len(row)
        if len(row) > num_columns:
            raise CorruptFileError(SURPLUS_FIELD)
        yield row
    if not num_columns:
        raise CorruptFileError(NO_HEADER)


def read_zip_member_rows(stream: BinaryIO, member: str) -> Iterator[list[str]]:
    """Yield the rows of one ZIP archive member using `read_csv_rows`."""
    try:
        with zipfile.ZipFile(stream) as archive, archive.open(member) as member_stream:
            yield from read_csv_rows(member_stream)
    except KeyError:
        raise CorruptFileError(f"{member} is absent") from None
    except CorruptFileError as exc:
        raise CorruptFileError(f"{member}: {exc}") from None
    except _ARCHIVE_ERRORS:
        raise CorruptFileError("the archive can't be opened") from None


def decode_file_pages(data: bytes, members: Sequence[str]) -> Iterable[tuple]:
    """Decode a CSV file, or the given members of an archive, into rows of `PAGE_SCHEMA`.

    Corruption may only surface on the last line, so no pages are emitted until the whole file is validated.
    A file that is too large to buffer is parsed a second time.
    """
    pages = _iter_pages(data, members)
    try:
        buffered_pages = list(islice(pages, _HELD_PAGES))
        num_remaining_pages = sum(1 for _ in pages)
    except CorruptFileError as exc:
        return [(str(exc), None, None, 0, [])]
    return _iter_pages(data, members) if num_remaining_pages else buffered_pages


def _iter_pages(data: bytes, members: Sequence[str]) -> Iterator[tuple]:
    for member in members or [None]:
        rows = (
            read_zip_member_rows(io.BytesIO(data), member)
            if member
            else read_csv_rows(io.BytesIO(data))
        )
        header, offset = next(rows), 0
        while records := list(islice(rows, PAGE_RECORDS)):
            yield None, member, header, offset, records
            offset += len(records)
        if not offset:
            yield None, member, header, 0, []


def decode_batches(
    batches: Iterable[pa.RecordBatch], members: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Replace `file_bytes` with the file's decoded pages. `members` maps each `feed` to its archive members."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        file_indices, pages, num_records = [], [], 0
        for index, (feed, data) in enumerate(
            zip(batch["feed"].to_pylist(), batch["file_bytes"], strict=True)
        ):
            for page in decode_file_pages(data.as_py(), members.get(feed, ())):
                file_indices.append(index)
                pages.append(page)
                num_records += len(page[-1])
                if num_records >= PAGE_RECORDS:
                    yield _build_page_batch(metadata, file_indices, pages)
                    file_indices, pages, num_records = [], [], 0
        if pages:
            yield _build_page_batch(metadata, file_indices, pages)


def _build_page_batch(
    metadata: pa.RecordBatch, file_indices: list[int], pages: list[tuple]
) -> pa.RecordBatch:
    columns = [
        *metadata.take(file_indices).columns,
        *pa.array(pages, _PAGE_TYPE).flatten(),
    ]
    return pa.RecordBatch.from_arrays(
        columns, [*metadata.schema.names, *(field.name for field in _PAGE_TYPE)]
    )
