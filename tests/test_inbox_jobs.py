"""Test the inbox jobs and scans against a brute-force reference that parses the same raw files."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, time

import pyarrow.parquet as pq
import pytest

from rollbook.cli import main
from rollbook.plans.consolidation import sql
from rollbook.plans.consolidation.assessments import ORAL_TEST_MAPPING, run_conformance
from rollbook.plans.consolidation.backfill import backfill_roster, roster_backfill
from rollbook.plans.consolidation.history import HISTORY_DATE_FIELDS, STALE_FIELDS
from rollbook.plans.consolidation.imports import assessment_inbox_run, import_records
from rollbook.plans.consolidation.roster import ROSTER_LAYOUTS
from rollbook.plans.steps import scans
from rollbook.sources.layouts import (
    ASSESSMENTS,
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    INBOX,
    LAYOUTS,
    STUDENT_MASTER,
    STUDENTS,
    SUPPLEMENT,
    USERS,
)
from rollbook.sources.sql import NOW
from rollbook.sources.tables import table_path
from tests.brute_force import collect_records, read_inbox, newest, parse_timestamp
from tests.builders import (
    make_csv_bytes,
    write_input_file,
    read_exported_rows,
    make_feed_file,
    make_df,
    collect_sorted,
    write_test_table,
    make_zip_bytes,
)
from tests.comparison import (
    assert_has_records,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
)


def is_sound(file) -> bool:
    return bool(file and file.lines and not file.missing_headers())


def is_waiting(file) -> bool:
    return (
        file.feed == "assessment"
        and file.file_name.endswith(".csv")
        and "-processed" not in file.file_name
    )


def write_extracts(output_dir, layouts, files_by_key: dict) -> None:
    """Write the files' records as extract tables, storing each key in the district column."""
    for layout in layouts:
        rows = [
            {"row_id": record["record_no"], "district": key}
            | {name: record[name] for name in layout.fields}
            for key, files in files_by_key.items()
            for record in collect_records(files, layout)
        ]
        write_test_table(output_dir, layout, rows)


def test_layouts_define_expected_null_tokens():
    default_tokens = "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|N/A|NA|NULL|NaN|n/a|nan|null".split(
        "|"
    )
    for layout in LAYOUTS:
        assert list(layout.null_tokens) == (
            ["", " ", "NA", "nan"] if layout is EPISODES else default_tokens
        )


def test_scans_read_all_readable_files(spark, data_dir):
    files = sorted(read_inbox(data_dir), key=lambda file: (file.district, file.file_id))
    unprocessed_records = collect_records(filter(is_waiting, files), ASSESSMENTS)
    column_mapping = {
        "source_file": "file_name",
        "student_local_id": "local_student_id",
        "test_date": "oral_test_date",
    }
    expected = {
        scans.student_file_records: collect_records(files, STUDENTS),
        scans.episode_file_records: collect_records(files, EPISODES),
        scans.history_file_records: [
            row | {name: parse_timestamp(row[name]) for name in HISTORY_DATE_FIELDS}
            for row in collect_records(files, HISTORY)
        ],
        scans.unprocessed_file_records: unprocessed_records,
        scans.stamped_file_records: [
            {"district_db_name": f"DB-{row['district'].upper()}"}
            | {target: row[source] for target, source in column_mapping.items()}
            for row in unprocessed_records
        ],
        scans.newest_file_records: collect_records(newest(files).values(), EPISODES),
        scans.ordered_file_records: [
            row | {"place": position}
            for position, row in enumerate(collect_records(files, SUPPLEMENT), 1)
        ],
    }
    for scan, records in expected.items():
        assert_has_records(scan(spark, data_dir), records)


def parse_cleaned_records(file, layout) -> tuple[list[str], list[dict]]:
    """Return a file's distinct headers and its records keyed by header, with null tokens replaced by None."""
    header, *lines = file.lines[layout.table]
    columns = [name for name in dict.fromkeys(header) if name]
    raw_records = [
        dict(reversed(list(zip(header, line, strict=False)))) for line in lines
    ]
    cleaned_records = [
        {
            name: value
            for name, value in record.items()
            if value not in layout.null_tokens
        }
        for record in raw_records
    ]
    return columns, [
        {name: record.get(name) for name in columns} for record in cleaned_records
    ]


def joined(
    left: dict, right_columns: list[str], right_records, join_key: str, student_id
) -> dict:
    match = next(
        (record for record in right_records if record[join_key] == student_id), {}
    )
    right = {name: match.get(name) for name in right_columns if name != join_key}
    suffixed = {name + "_x" * (name in right): value for name, value in left.items()}
    return suffixed | {
        name + "_y" * (name in left): value for name, value in right.items()
    }


def expected_roster_cells(archive, supplement):
    user_columns, users = parse_cleaned_records(archive, USERS)
    accounts = [
        user | {"grades": user["grades"] and user["grades"].lstrip("0")}
        for user in users
    ]
    students = [account for account in accounts if account["role"] == "student"]
    for student_id, row in {
        row["sourcedId"]: row
        for row in reversed(parse_cleaned_records(archive, DEMOGRAPHICS)[1])
    }.items():
        supplemented = joined(
            row, *parse_cleaned_records(supplement, SUPPLEMENT), "PER_ID", student_id
        )
        yield student_id, joined(
            supplemented, user_columns, students, "sourcedId", student_id
        )


def expected_history_cells(students_file, history_file):
    history_columns, episodes = parse_cleaned_records(history_file, HISTORY)
    layout_headers = {*STUDENTS.headers.values(), *HISTORY.headers.values()}
    for row in parse_cleaned_records(students_file, STUDENTS)[1]:
        student_id = row["LocalStudentID"]
        student_episodes = [
            episode for episode in episodes if episode["LocalStudentID"] == student_id
        ]
        last_episode = student_episodes[-1] if student_episodes else {}
        if (
            (
                student_id is not None
                and any(
                    parse_timestamp(episode["LEPStartDate"])
                    for episode in student_episodes
                )
            )
            or {("RefusedServices", "TRUE"), ("LEPStatus", "1")} & last_episode.items()
            or last_episode.get("ParentPermissionCodes") in ("3", "E", "G")
            or last_episode.get("Program Participation")
            == "Student Participates in an ESL Program"
            or {row["NativeLanguage"], last_episode.get("HomeLang")} - {"98", None}
        ):
            current = {
                name: row[name]
                for name in row.keys() - map(STUDENTS.headers.get, STALE_FIELDS)
            }
            cells = joined(
                current,
                history_columns,
                student_episodes[-1:],
                "LocalStudentID",
                student_id,
            )
            yield student_id, {
                name: value
                for name, value in cells.items()
                if name not in layout_headers
            }


def expected_episode_cells(episodes_file):
    last_race, first_by_student = None, {}
    for row in parse_cleaned_records(episodes_file, EPISODES)[1]:
        last_race = row["Race"] = row["Race"] or last_race
        if (
            not first_by_student.setdefault(row["Local Student ID"], row)["Start Date"]
            and row["Start Date"]
        ):
            first_by_student[row["Local Student ID"]] = row
    return first_by_student.items()


def test_backfill_builds_point_in_time_roster_for_each_day(spark, data_dir, tmp_path):
    files = [
        file for file in read_inbox(data_dir) if file.feed in ("roster", "supplement")
    ]
    runs = {}
    for district, day in {(file.district, file.modified_at.date()) for file in files}:
        latest_files = newest(
            [
                file
                for file in files
                if file.district == district and file.modified_at.date() <= day
            ]
        )
        input_files = [
            latest_files.get((district, feed)) for feed in ("roster", "supplement")
        ]
        if all(map(is_sound, input_files)):
            runs[f"{day}{district}"] = input_files
    write_extracts(tmp_path, ROSTER_LAYOUTS, runs)

    expected = Counter()
    with connect_duckdb(str(tmp_path)) as connection:
        for day in {date.fromisoformat(key[:10]) for key in runs}:
            as_of_query = sql.ROSTER_CONSOLIDATION.replace(
                NOW, f"TIMESTAMP '{datetime.combine(day, time(12))}'"
            )
            for key, sourced_id, *fields in (
                connection.sql(as_of_query).filter(f"district LIKE '{day}%'").fetchall()
            ):
                expected[
                    key[10:],
                    day,
                    sourced_id,
                    *(file.file_id for file in runs[key]),
                    *fields[-3:],
                ] += 1
    assert expected
    assert_same_rows(to_multiset(roster_backfill(spark, data_dir).toArrow()), expected)


def test_backfill_overwrites_only_reprocessed_exports(spark, tmp_path):
    def make_roster_delivery(day, *ids):
        members = {
            "demographics.csv": make_feed_file(DEMOGRAPHICS, "sourced_id", *zip(ids)),
            "users.csv": make_feed_file(USERS),
        }
        return "roster", datetime(2022, 1, day), make_zip_bytes(members)

    def run_backfill(log_name, *deliveries, **date_range):
        files_df = make_df(spark, INBOX, "feed modified_at file_bytes", *deliveries)
        backfill_roster(
            spark, files_df, f"{tmp_path}/out", f"{tmp_path}/{log_name}", **date_range
        )
        return {
            path.name[-1]: [row["sourced_id"] for row in read_exported_rows(path)]
            for path in tmp_path.glob("out/*/*")
        }

    supplement = "supplement", datetime(2022, 1, 2), make_feed_file(SUPPLEMENT)
    deliveries = [
        make_roster_delivery(1, "a"),
        supplement,
        make_roster_delivery(3, "b"),
        ("roster", datetime(2022, 1, 4), b"made-up damage"),
    ]
    assert run_backfill("first", *deliveries) == {"2": ["a"], "3": ["b"]}
    outcomes = collect_sorted(spark.read.parquet(f"{tmp_path}/first"), "day outcome")
    assert [outcome for _, outcome in outcomes] == [
        "no_input",
        "done",
        "done",
        "failed",
    ]
    deliveries = [make_roster_delivery(1, "c"), supplement, make_roster_delivery(3)]
    assert run_backfill("second", *deliveries, first_day=date(2022, 1, 3)) == {
        "2": ["a"],
        "3": [],
    }


def test_assessment_run_reports_outcome_and_counts_per_file(spark, data_dir):
    master_rows = pq.read_table(table_path(data_dir, STUDENT_MASTER)).to_pylist()
    master_keys = {
        (row["district"], row["local_student_id"])
        for row in master_rows
        if row["local_student_id"] is not None
    }
    expected = Counter()
    for file in filter(is_waiting, read_inbox(data_dir)):
        records = file.records(ASSESSMENTS)
        ids_with_valid_date = [
            record["local_student_id"]
            for record in records
            if parse_timestamp(record["oral_test_date"])
        ]
        matched_ids = [
            local_id
            for local_id in ids_with_valid_date
            if (file.district, local_id) in master_keys
        ]
        success_result = (
            "done",
            len(matched_ids),
            len(records) - len(matched_ids),
            len(set(matched_ids)),
        )
        rejected_result = (
            "missing_columns" if file.lines else "damaged",
            None,
            None,
            None,
        )
        expected[
            file.file_id,
            file.district,
            file.file_name,
            *(success_result if is_sound(file) else rejected_result),
        ] += 1
    assert_same_rows(
        to_multiset(assessment_inbox_run(spark, data_dir).toArrow()), expected
    )


@pytest.mark.parametrize(
    ("local_id", "students"),
    [(None, [5, None, None, None]), ("local_student_id", [5, 7, None, None])],
)
def test_matches_students_by_state_id_with_or_without_local_id(
    spark, tmp_path, local_id, students
):
    master_df = make_df(
        spark,
        STUDENT_MASTER,
        "student_id local_student_id state_student_id",
        *zip([5, 6, 7], "abc", "SST"),
    )
    rows = [
        ("known.csv", None, "S"),
        ("other.csv", "c", "X"),
        ("other.csv", "x", "X"),
        ("other.csv", None, None),
    ]
    records_df = make_df(
        spark, ASSESSMENTS, "file_path local_student_id oral_raw_score", *rows
    )
    mapping = replace(
        ORAL_TEST_MAPPING,
        local_id=local_id,
        state_id="oral_raw_score",
        test_date=None,
        default_date="9/1/2021",
    )

    report_df = run_conformance(
        spark, records_df, master_df, f"{tmp_path}/checked", mapping=mapping
    ).report
    assert collect_sorted(
        report_df, "file_path missing_ids unknown_students passed"
    ) == [
        ("known.csv", 0, 0, True),
        ("other.csv", 1, students.count(None) - 1, False),
    ]
    validated_df = import_records(
        records_df, master_df, mapping, f"{tmp_path}/imported"
    )
    assert [
        student_id
        for _, student_id in collect_sorted(validated_df, "row_id stored_student_id")
    ] == students
    assert len(read_exported_rows(tmp_path / "imported/export")) == 4 - students.count(
        None
    )


def test_cli_accepts_mapping_file_and_output_headers(spark, tmp_path):
    slot = {
        "label": "Form",
        "kind": "Level",
        "source": "Form No.",
        "recoded": {"77": "Reading"},
    }
    name_fields = {
        "test_name": "State",
        "test_type_name": "Spring",
        "test_subject_name": "All",
    }
    mapping = name_fields | {
        "mask": "state*.csv",
        "state_id": "Pupil",
        "default_date": "2021-09-01",
        "slots": [slot],
    }
    (tmp_path / "tests.json").write_text(json.dumps([mapping]))
    write_input_file(
        tmp_path / "in/state1.csv", make_csv_bytes(["Form No.", "Pupil"], [["77", "S"]])
    )
    write_input_file(tmp_path / "in/state2.csv", make_csv_bytes(["Pupil"], [["T"]]))
    write_input_file(tmp_path / "in/unknown.csv", make_csv_bytes(["Pupil"], [["U"]]))
    options = f"--mapping {tmp_path}/tests.json --district north --headers score1_value=Score1Value".split()

    assert (
        main(
            [
                "import-tests",
                *options,
                f"--files={tmp_path}/in/*",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    [row] = read_exported_rows(tmp_path / "out/export")
    assert (row["student_state_id"], row["test_date"], row["Score1Value"]) == (
        "S",
        "2021-09-01",
        "Reading",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/report"), "file_name outcome"
    ) == [
        ("state1.csv", "done"),
        ("state2.csv", "missing_columns"),
        ("unknown.csv", "no_mapping"),
    ]

    master_path = write_test_table(
        tmp_path, STUDENT_MASTER, [{"student_id": 1, "state_student_id": "S"}]
    )
    input_args = [f"--assessments={tmp_path}/in/*", f"--student-master={master_path}"]
    assert (
        main(["assessments", *options, *input_args, f"--output={tmp_path}/checked"])
        == 1
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/checked/records"), "Score1Value"
    ) == [("Reading",)]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/checked/report"), "passed"
    ) == [(True,)]
