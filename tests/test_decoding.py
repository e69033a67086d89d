"""Tests for decoding CSV files and ZIP archives from bytes. The corrupt files are synthetic."""

import csv

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.sources.decoding import PAGE_RECORDS, decode_file_pages
from tests.builders import make_csv_bytes, make_zip_bytes

FIELDS = st.text(alphabet='a0 ,"\\\r\n\x00é𝔠 ', max_size=6)


def decode_or_error(data: bytes, *members: str) -> list[list[str]] | str:
    """Return the first header followed by all records, or the error message if the file is corrupt."""
    pages = list(decode_file_pages(data, members))
    error, _, header, _, _ = pages[0]
    return error or [header, *(record for page in pages for record in page[-1])]


@given(
    st.lists(st.lists(FIELDS, min_size=1, max_size=3), max_size=5),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([b"", b"\xef\xbb\xbf"]),
)
def test_csv_round_trip_is_lossless(rows, quoting, line_terminator, bom):
    data = bom + make_csv_bytes(
        ["a", "b", "c"], rows, quoting=quoting, lineterminator=line_terminator
    )
    assert decode_or_error(data) == [["a", "b", "c"], *rows]


@given(st.binary(max_size=60))
def test_decoder_does_not_raise_on_arbitrary_bytes(data):
    assert decode_or_error(data) and decode_or_error(data, "users.csv")


@given(st.integers(0, 120), st.integers(0, 255))
def test_archive_with_modified_byte_decodes_correctly_or_reports_error(offset, byte):
    data = bytearray(make_zip_bytes({"users.csv": b"a,b\n1,2\n"}))
    data[offset] = byte
    result = decode_or_error(bytes(data), "users.csv")
    assert isinstance(result, str) or result == [["a", "b"], ["1", "2"]]


@pytest.mark.parametrize(
    ("data", "records"),
    [
        (b"a,b", []),
        (b"\n\na,b\r\n\r\n1,2\n\n", [["1", "2"]]),
        (b'a,b\n5" tall,back\\\n', [['5" tall', "back\\"]]),
        (b"a,b\nx\ry, \n", [["x\ry", " "]]),
        (b'a,b\n""\n,\n', [[""], ["", ""]]),
    ],
)
def test_decodes_valid_edge_case_files(data, records):
    assert decode_or_error(data) == [["a", "b"], *records]


@pytest.mark.parametrize(
    ("data", "damage"),
    [
        (b"", "no header"),
        (b"\xef\xbb\xbf\r\n", "no header"),
        (b"a,b\na\xf1o,1\n", "not valid UTF-8"),
        (b"a,b\n1,\xc3", "not valid UTF-8"),
        (b'a,b\n1,"cut o', "a quote is left open"),
        (b'a,b\n1,"cut""\n\n', "a quote is left open"),
        (b"a,b\n1,2,\n", "a record has more fields than the header"),
    ],
)
def test_corrupt_files_report_specific_error(data, damage):
    assert decode_or_error(data) == damage
    assert (
        decode_or_error(
            make_zip_bytes({"ok.csv": b"a\n", "bad.csv": data}), "ok.csv", "bad.csv"
        )
        == f"bad.csv: {damage}"
    )


def test_ignores_archive_members_in_subdirectories():
    assert (
        decode_or_error(make_zip_bytes({"export/users.csv": b"a\n1\n"}), "users.csv")
        == "users.csv is absent"
    )


def test_large_file_is_paginated_and_rejected_entirely_if_corrupt():
    record_count = 60 * PAGE_RECORDS + 1
    data = make_csv_bytes(["n"], ([i] for i in range(record_count)))
    pages = list(decode_file_pages(data, ()))
    assert [page[3] for page in pages] == list(range(0, record_count, PAGE_RECORDS))
    assert all(page[4][0] == [str(page[3])] for page in pages)
    assert decode_or_error(data + b'"') == "a quote is left open"
