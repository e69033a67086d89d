"""Generate small random tables covering the edge cases that the schemas allow.

Values are drawn from short lists to produce key collisions, timestamp ties, and chains and cycles of correction
requests. All data, including the corrupt files, is synthetic.
"""

import csv
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from rollbook.sources import layouts
from rollbook.sources.layouts import Layout
from tests.builders import make_csv_bytes, write_test_table, make_zip_bytes

DISTRICTS = ["north", "north", "north", "North", "007", "7", "NA", "", " é/%2F=x: "]
IDS = [
    "001",
    "001",
    "01",
    "1",
    "1 ",
    " 1",
    "000",
    "a",
    "A",
    "é",
    "e\u0301",
    *(f"{number:04d}" for number in range(25)),
]
NULL_LIKE_VALUES = [
    None,
    None,
    None,
    "",
    " ",
    "NA",
    "N/A",
    "nan",
    "null",
    "#N/A N/A",
    "None",
]
FREE_TEXT = [
    "plain",
    " outer ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "line\r\nbreak",
    "\n",
    "lone\rreturn",
    "ends in return\r",
    "#comment",
    "\ttab",
    "\ufeffmark",
    "nul\x00byte",
    "𝔘𝔫𝔦 ✓ \u2028",
    "long " * 3000,
]
DATES = [
    *(
        "2022-03-01",
        "2022-03-01 12:00:00",
        "3/1/2022 12:00:01",
        "2022-03-02",
        "2099-12-31",
        "1/1/1900",
    ),
    *(
        "2021-12-31 12:00:00",
        "12/31/2021",
        "2022-01-01",
        "2021-03-01 12:00:00",
        "3/1/2021 12:00:01",
        "2020-02-29",
    ),
    *(
        "2/21/2022 12:00:00",
        "2/21/2022 12:00:01",
        "2022-02-14",
        "2022-02-08",
        "02/01/2022",
        "2021-03-14 02:30:00",
    ),
    *(
        "2021-07-31",
        "8/1/2021",
        "2020-08-01",
        "7/31/2020",
        "2018-03-01 12:00:00",
        "9/1/2019",
        "10/1/2020",
        "2020-09-30",
    ),
]
INVALID_DATES = [
    *(
        "TBD",
        "2/30/2021",
        "8/20/19",
        "12/31/9999",
        " 2021-01-01",
        "2021-1-1",
        "2021-01-01\n",
        "2021-01-01T00:00:00",
    ),
    *(
        "2021-01-01 24:00:00",
        "13/1/2021",
        "0/1/2021",
        "1899-12-31",
        "２０２１-01-01",
        "2021-02-29",
        "1/1/2021 1:00:00",
    ),
]
LEVELS = [
    "Beginning",
    "Early Intermediate",
    "Intermediate",
    "Early Advanced",
    "Advanced",
    "advanced",
]
SCORES = [
    "0",
    "007",
    "412",
    "413",
    "9999",
    "10000",
    "412.0",
    "ABS",
    "<1",
    "-5",
    "12\n",
    "４１２",
]
CODES = {
    "user_role": ["student", "student", "student", "Student", "teacher"],
    "grades": ["PK", "PK", "0PK", "00", "09", "10", "09,10"],
    "grade": ["K", "EE", "PK", "k", "5", "12"],
    "grade_assessed": ["K", "01", "1", "5"],
    "lep_status": [
        "1",
        "1",
        "0",
        "0",
        "F",
        "S",
        "3",
        "4",
        "5",
        "f",
        "1 ",
        None,
        None,
        None,
    ],
    "parent_permission_code": ["A", "B", "C", "c", "C "],
    "parent_permission_codes": ["3", "E", "G", "A", "A", None, None, None],
    "home_language": ["English", "english", "Spanish", "Spanish"],
    "student_language": ["English", "Spanish", "Spanish"],
    "native_language": ["98", "01", "098"],
    "home_lang": ["98", "01", "02"],
    "iep": ["Yes", "No", "yes"],
    "student_status": ["A", "A", "I", "a"],
    "school_code": ["001", "002"],
    "dyslexia_identified": ["Yes", "No", "Pending"],
    "years_in_us_schools": ["1", "9", "10", "Blank - Not Applicable", "～", "𝟗"],
    "refused_services": ["TRUE", "FALSE", "FALSE", "FALSE", "true"],
    "program_participation": [
        "Student Participates in an ESL Program",
        "Other",
        "Other",
        "Other",
    ],
    "race": ["r1", "r2", "r3", None, None, None, None],
    "elp_designation": ["Y", "Y", "Y", "N", "y"],
    "oral_prof_level": LEVELS,
    **dict.fromkeys(
        ("oral_scaled_score", "oral_percentile", "oral_raw_score", "oral_plac_nce"),
        SCORES,
    ),
    **dict.fromkeys(("sourced_id", "per_id", "local_student_id"), IDS),
}
EPISODE_FILES = ["SKR1.csv", "SKR2.csv", "SKR.csv", "skr9.csv", "SKR9.csv.bak"]
ASSESSMENT_FILES = [
    "oral/fall (1).csv",
    "a+b 50%/é.csv",
    "x-processed/a.csv",
    "b-processed.csv",
    "c-Processed.csv",
    "d.txt",
]
TIMES = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2022, 2, 22, 12),
    datetime(2022, 2, 22, 11, 59, 59, 999999),
    datetime(2022, 2, 28, 23, 59, 59, 500000),
]
TEST_TIMES = [datetime(2021, 5, 1)] * 4 + [
    datetime(2021, 5, 1, 9),
    datetime(2020, 8, 1),
    datetime(2019, 9, 1),
]
EXTREME_TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1899, 12, 31),
    datetime(9999, 12, 31, 23, 59, 59),
]
STUDENT_IDS = [15812, 15812, 15812, 16096, 16096, 0, -3, 2**62, *range(1, 30)]
TEST_TYPES = [77, 79, 84, 90, 90, 12]
EDITORS = ["100", "200", "200 ", "", None]
NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Änna",
    "A\u0308nna",
    "Hanna",
    "Lu",
    "L",
    "𝔄na",
    "Maximiliana" * 30,
    "Maximiliana" * 30 + "s",
]


def _random_field(rng: Random, field_name: str) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(NULL_LIKE_VALUES)
    if "date" in field_name or field_name == "first_entry_dt":
        return rng.choice(
            rng.choices([DATES, INVALID_DATES, [None]], weights=[6, 1, 2])[0]
        )
    return rng.choice(CODES.get(field_name, FREE_TEXT))


def _unique_ids(rng: Random, count: int) -> list[int]:
    """Return shuffled unique IDs from widely spaced ranges, including the int64 minimum and maximum."""
    ids = {-(2**63), 2**63 - 1}
    while len(ids) < count:
        ids.add(
            rng.choice([-(2**40), 0, 2**18, 2**19, 2**33])
            + rng.randrange(-count, count)
        )
    return rng.sample(sorted(ids), count)


def _generate_extract(rng: Random, layout: Layout, count: int) -> list[dict]:
    loader_values = {
        "district": DISTRICTS,
        "file_name": EPISODE_FILES,
        "file_path": ASSESSMENT_FILES,
        "modified_at": TIMES,
    }
    rows = [
        {
            name: rng.choice(loader_values[name])
            for name in layout.loader_columns
            if name in loader_values
        }
        | {name: _random_field(rng, name) for name in layout.fields}
        for _ in range(count)
    ]
    rows = _add_duplicates(rng, rows)
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, _unique_ids(rng, len(rows)), strict=True)
    ]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_rows(rng: Random, count: int, **choices: Sequence) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_csv_file(rng: Random, layout: Layout) -> bytes:
    fields = (
        layout.fields
        if rng.random() < 0.6
        else rng.sample(layout.fields, len(layout.fields))
    )
    columns = [(layout.headers[name], name) for name in fields]
    columns += rng.choice(
        [[], [], [("Room No., `Bldg`", "room")], [columns[0]], [("", "unnamed")]]
    )
    if rng.random() < 0.08:
        del columns[1]
    rows = [
        [_random_field(rng, name) for _, name in columns]
        for _ in range(rng.choice([0, 3, 12, 12, 30]))
    ]
    rows += rng.choice([[], [], [[]], [["Total", "3"]]])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    data = make_csv_bytes(
        [header for header, _ in columns],
        rows,
        quoting=quoting,
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    corrupt_variants = [
        b"",
        b"\r\n",
        data + b"a\xf1o\n",
        data + b'1,"cut o',
        data + b"," * 40,
    ]
    return (
        rng.choice(corrupt_variants)
        if rng.random() < 0.1
        else rng.choice([b"", b"\xef\xbb\xbf"]) + data
    )


def _generate_inbox(rng: Random, count: int) -> list[dict]:
    layout_by_feed = {layout.feed: layout for layout in layouts.LAYOUTS}
    file_names = [*EPISODE_FILES, "fall (1) + 5%.csv", "fall-processed.csv"]
    files = _generate_rows(
        rng,
        count,
        district=DISTRICTS,
        feed=[*layout_by_feed, "Roster"],
        file_name=file_names,
        modified_at=TIMES,
    )
    for file in files:
        if file["feed"] == "roster":
            users_path = rng.choice(["users.csv"] * 9 + ["export/users.csv"])
            members = {
                "demographics.csv": _generate_csv_file(rng, layouts.DEMOGRAPHICS),
                users_path: _generate_csv_file(rng, layouts.USERS),
            }
            file["file_bytes"] = make_zip_bytes(members | {"old/users.csv": b"\xff"})[
                : rng.choice([None] * 9 + [60])
            ]
        else:
            file["file_bytes"] = _generate_csv_file(
                rng, layout_by_feed.get(file["feed"], layouts.USERS)
            )
    files += [
        file | {"modified_at": rng.choice(TIMES)}
        for file in rng.choices(files, k=count // 5)
    ]
    return [
        file | {"file_id": file_id}
        for file, file_id in zip(files, _unique_ids(rng, len(files)), strict=True)
    ]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Generate all edge-case tables and write them to `data_dir`."""
    rng = Random(seed)
    for layout in layouts.LAYOUTS:
        write_test_table(
            data_dir,
            layout,
            _generate_extract(rng, layout, 2500 if layout is layouts.EPISODES else 500),
        )
    write_test_table(data_dir, layouts.INBOX, _generate_inbox(rng, 130))

    master_rows = _generate_rows(
        rng,
        150,
        student_id=[*STUDENT_IDS[:-5], *range(100, 160)],
        district=DISTRICTS,
        local_student_id=[*IDS, "", "NA", None],
        state_student_id=["S1", "s1", "S2", "S3", *[""] * 20, *[None] * 20],
        given_name=[*NAMES, "", " ", None],
        family_name=["Lee", "Lee", "LEE", "Le", "Ling", "", None],
        birth_date=[
            date(2010, 1, 1),
            date(2010, 1, 1),
            date(2012, 2, 29),
            date(1, 1, 1),
            None,
        ],
        student_active=[0, 0, 1, 2, None],
    )
    write_test_table(
        data_dir, layouts.STUDENT_MASTER, _add_duplicates(rng, master_rows)
    )

    results = _generate_rows(
        rng,
        900,
        student_id=[*STUDENT_IDS, None],
        assessment_date=[*TEST_TIMES * 5, *EXTREME_TIMES, None],
        assessment_type=[*TEST_TYPES, None],
        scale_score=[0, 412, 413, 500, 2**31 - 1, -(2**31), None],
        last_changed=[*TIMES, *EXTREME_TIMES, None],
        last_changed_by=EDITORS,
    )
    write_test_table(
        data_dir,
        layouts.RESULTS,
        [row | {"result_id": 7 * index - 50} for index, row in enumerate(results)],
    )

    purge_day = datetime(2022, 2, 15)
    edit_times = [
        purge_day + timedelta(minutes=15 * step)
        for step in (-2, 0, 1, 2, 4, 7, 9, 94, 96, 98)
    ]
    edit_times += [time - timedelta(microseconds=1) for time in edit_times[1::2]]
    accommodations = _generate_rows(
        rng,
        500,
        student_id=[*STUDENT_IDS, None],
        accommodation_code=[1, 1, 2, None],
        assessment_type=[77, None],
        last_changed=[*edit_times * 3, *TIMES, *EXTREME_TIMES, None],
        last_changed_by=[*EDITORS, *["300"] * 20, *map(str, range(10))],
        remarks=[*FREE_TEXT, *NULL_LIKE_VALUES],
    )
    write_test_table(
        data_dir, layouts.ACCOMMODATIONS, _add_duplicates(rng, accommodations)
    )

    correction_requests = _generate_rows(
        rng,
        110,
        request_kind=["reassign", "reassign", "reassign", "purge", "purge", "Purge"],
        district=DISTRICTS,
        requested_by=EDITORS,
        from_student_id=[*STUDENT_IDS, None],
        to_student_id=[*STUDENT_IDS, None],
        assessment_date=[*TEST_TIMES[:5] * 2, None],
        assessment_types=[[77, 79, 84], [77, 79, 84], [77, 77, None], [90], [], None],
        accommodation_code=[1, 2, None],
        changed_on=[
            date(2022, 2, 14),
            date(2022, 2, 15),
            date(2022, 2, 15),
            date(2022, 2, 16),
            date(1, 1, 1),
            None,
        ],
    )
    requests_with_ids = [
        row | {"request_id": request_id}
        for row, request_id in zip(
            correction_requests, _unique_ids(rng, len(correction_requests)), strict=True
        )
    ]
    write_test_table(
        data_dir, layouts.CORRECTION_REQUESTS, _add_duplicates(rng, requests_with_ids)
    )
