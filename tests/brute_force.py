"""Pure-Python reference implementation of inbox parsing, independent of the library's parser."""

import io
import re
import zipfile
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from rollbook.sources.layouts import INBOX, LAYOUTS, Layout
from rollbook.sources.tables import table_path

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)"|(?!"))((?:[^,\r\n]|\r(?!\n))*+)(,|\r?\n|\Z)'
)


def parse_csv(data: bytes) -> list[list[str]]:
    """Parse CSV bytes into rows, header first. Raise `ValueError` if the file is malformed."""
    text, position, rows, row = data.decode().removeprefix("\ufeff"), 0, [], []
    while position < len(text) or row:
        field_match = _CSV_FIELD_PATTERN.match(text, position)
        if not field_match:
            raise ValueError("open quote")
        quoted, unquoted, delimiter = field_match.groups()
        row.append((quoted or "").replace('""', '"') + unquoted)
        position = field_match.end()
        if delimiter != ",":
            if row != [""] or quoted is not None:
                rows.append(row)
            row = []
    if not rows or any(len(row) > len(rows[0]) for row in rows):
        raise ValueError("no header, or a surplus field")
    return rows


@dataclass
class InboxFile:
    file_id: int
    district: str
    feed: str
    file_name: str
    modified_at: datetime
    file_bytes: bytes

    def __post_init__(self) -> None:
        self.layouts = [layout for layout in LAYOUTS if layout.feed == self.feed]
        try:
            self.lines = {
                layout.table: parse_csv(self._content(layout))
                for layout in self.layouts
            }
        except (ValueError, KeyError, zipfile.BadZipFile):
            self.lines = {}

    def _content(self, layout: Layout) -> bytes:
        return (
            zipfile.ZipFile(io.BytesIO(self.file_bytes)).read(layout.member)
            if layout.member
            else self.file_bytes
        )

    def missing_headers(self) -> int:
        return sum(
            name not in self.lines[layout.table][0]
            for layout in self.layouts
            for name in layout.headers.values()
        )

    def records(self, layout: Layout) -> list[dict]:
        """Return one dict per record with the file metadata, `record_no` and the layout's fields."""
        header, *rows = self.lines.get(layout.table, [[]])
        file_metadata = {
            "file_id": self.file_id,
            "district": self.district,
            "file_name": self.file_name,
        }
        parsed_records = []
        for record_no, row in enumerate(rows, 1):
            raw_values = dict(reversed(list(zip(header, row, strict=False))))
            non_null_values = {
                name: value
                for name, value in raw_values.items()
                if value not in layout.null_tokens
            }
            parsed_records.append(
                file_metadata
                | {"record_no": record_no}
                | {
                    field: non_null_values.get(name)
                    for field, name in layout.headers.items()
                }
            )
        return parsed_records


def read_inbox(data_dir: str) -> list[InboxFile]:
    return [
        InboxFile(**row)
        for row in pq.read_table(table_path(data_dir, INBOX)).to_pylist()
    ]


def collect_records(files: Iterable[InboxFile], layout: Layout) -> list[dict]:
    return [record for file in files for record in file.records(layout)]


def newest(files: list[InboxFile]) -> dict[tuple[str, str], InboxFile]:
    """Return the latest file per district and feed, ignoring episode files that don't match `SKR*.csv`."""
    sorted_files = sorted(
        files, key=lambda file: (file.modified_at, file.file_name, file.file_id)
    )
    eligible_files = [
        file
        for file in sorted_files
        if file.feed != "episodes" or re.fullmatch(r"SKR.*\.csv", file.file_name)
    ]
    return {(file.district, file.feed): file for file in eligible_files}


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( \d\d:\d\d:\d\d)?", text or "", re.ASCII
    ):
        return None
    first, second, third, *time_parts = map(int, re.findall(r"\d+", text))
    try:
        parsed = (
            datetime(third, first, second, *time_parts)
            if "/" in text
            else datetime(first, second, third, *time_parts)
        )
    except ValueError:
        return None
    return parsed if 1900 <= parsed.year <= 2099 else None
