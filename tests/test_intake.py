"""Test inbox loading and validation against a brute-force reference that parses the same raw files."""

from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from rollbook.errors import InvalidInputError
from rollbook.plans.consolidation.history import HISTORY_DATE_FIELDS
from rollbook.plans.intake import checks, loads
from rollbook.plans.intake.anomalies import (
    abnormal_delivery_detection,
    hold_back_deliveries,
)
from rollbook.plans.intake.mapping import layout_mapping_suggestion, suggest_mappings
from rollbook.plans.steps.selections import archived_demographics
from rollbook.sources.layouts import (
    ASSESSMENTS,
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    INBOX,
    STUDENTS,
    SUPPLEMENT,
    USERS,
)
from rollbook.sources.tables import read_extract, read_table, table_path
from tests.brute_force import (
    InboxFile,
    collect_records,
    read_inbox,
    newest,
    parse_timestamp,
)
from tests.builders import make_csv_bytes, make_feed_file, make_df, collect_sorted
from tests.comparison import assert_has_records


def test_loads_student_files(spark, data_dir):
    assert_has_records(
        loads.student_files_read(spark, data_dir),
        collect_records(read_inbox(data_dir), STUDENTS),
    )


def test_loads_history_files_with_parsed_dates(spark, data_dir):
    expected = collect_records(read_inbox(data_dir), HISTORY)
    for record in expected:
        parsed_dates = {
            name: parse_timestamp(record[name]) for name in HISTORY_DATE_FIELDS
        }
        record.update(
            parsed_dates,
            unreadable_dates=sum(
                record[name] is not None and not parsed_dates[name]
                for name in parsed_dates
            ),
        )
    assert_has_records(loads.history_files_read_dates(spark, data_dir), expected)


def test_strict_load_raises_on_unparseable_date(spark, tmp_path):
    def load_strict(*dates, report_name):
        files_df = make_df(
            spark,
            INBOX,
            "feed file_bytes",
            ("history", make_feed_file(HISTORY, "lep_end_date", *zip(dates))),
        )
        return loads.load_history(files_df, str(tmp_path / report_name), strict=True)

    assert load_strict("5/1/2021", "N/A", report_name="sound").count() == 2
    with pytest.raises(InvalidInputError, match="record 2"):
        load_strict("5/1/2021", "TBD", report_name="unreadable")


def test_loads_roster_archives(spark, data_dir):
    accounts = [
        record
        for record in collect_records(read_inbox(data_dir), USERS)
        if record["user_role"] == "student"
    ]
    assert_has_records(loads.roster_archive_read(spark, data_dir), accounts)
    assert_has_records(
        archived_demographics(spark, data_dir),
        collect_records(read_inbox(data_dir), DEMOGRAPHICS),
    )


def test_loads_latest_episode_files(spark, data_dir):
    assert_has_records(
        loads.latest_episode_file_read(spark, data_dir),
        collect_records(newest(read_inbox(data_dir)).values(), EPISODES),
    )


def test_loads_unprocessed_assessment_files(spark, data_dir):
    unprocessed_files = [
        file
        for file in read_inbox(data_dir)
        if file.file_name.endswith(".csv") and "-processed" not in file.file_name
    ]
    expected = [
        record | {"source_file": record["file_name"]}
        for record in collect_records(unprocessed_files, ASSESSMENTS)
    ]
    assert_has_records(
        loads.unprocessed_assessment_files_read(spark, data_dir), expected
    )


def test_reports_corrupt_files(spark, data_dir, tmp_path):
    loads.load_records(read_table(spark, data_dir, INBOX), USERS, f"{tmp_path}/damaged")
    corrupt_file_ids = sorted(
        (file.file_id,)
        for file in read_inbox(data_dir)
        if file.feed == "roster" and not file.lines
    )
    assert (
        corrupt_file_ids
        and collect_sorted(spark.read.parquet(f"{tmp_path}/damaged"), "file_id")
        == corrupt_file_ids
    )


def screened(file: InboxFile) -> dict:
    if not file.lines:
        verdict = "damaged" if file.layouts else "unknown_feed"
        return vars(file) | {
            "verdict": verdict,
            "record_count": None,
            "short_records": None,
            "missing_headers": None,
        }
    short_record_flags = [
        len(line) < len(header)
        for header, *lines in file.lines.values()
        for line in lines
    ]
    missing_headers = file.missing_headers()
    verdict = (
        "missing_columns"
        if missing_headers
        else "ok" if short_record_flags else "no_records"
    )
    return vars(file) | {
        "verdict": verdict,
        "record_count": len(short_record_flags),
        "short_records": sum(short_record_flags),
        "missing_headers": missing_headers,
    }


def test_delivery_validation_matches_reference(spark, data_dir):
    assert_has_records(
        checks.delivery_validation(spark, data_dir), map(screened, read_inbox(data_dir))
    )


def test_rejected_files_are_quarantined_intact_with_reason(
    spark, awkward_dir, tmp_path
):
    checks.validate_deliveries(read_table(spark, awkward_dir, INBOX), str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_has_records(
        quarantine_df.drop("reason"),
        [
            file
            for file in map(screened, read_inbox(awkward_dir))
            if file["verdict"] != "ok"
        ],
    )
    assert quarantine_df.filter("reason IS NULL").isEmpty()


def test_reports_header_drift(spark, data_dir):
    files = [
        file for file in read_inbox(data_dir) if file.lines and file.feed != "roster"
    ]
    files.sort(
        key=lambda file: (file.district, file.feed, file.modified_at, file.file_id)
    )
    expected = []
    for previous_file, file in pairwise(files):
        headers = [
            delivery.lines[delivery.layouts[0].table][0]
            for delivery in (previous_file, file)
        ]
        for name in {*headers[0], *headers[1]}:
            old_position, new_position = (
                header.index(name) + 1 if name in header else None for header in headers
            )
            if old_position != new_position and (
                previous_file.district,
                previous_file.feed,
            ) == (file.district, file.feed):
                change_type = (
                    "moved"
                    if old_position and new_position
                    else "added" if new_position else "removed"
                )
                expected.append(
                    (
                        file.file_id,
                        name,
                        previous_file.file_id,
                        change_type,
                        old_position,
                        new_position,
                    )
                )
    assert expected and collect_sorted(
        checks.header_drift_report(spark, data_dir)
    ) == sorted(expected)


def test_infers_column_mapping_of_unseen_files_from_values_alone(spark, sample_dir):
    """The files are generated from one district's records, which are held out of the reference data."""
    random, district = Random(1), "tx-velmora"
    held_out_records = pq.read_table(
        table_path(sample_dir, ASSESSMENTS), filters=[("district", "=", district)]
    ).to_pylist()
    files, expected_fields = [], {}
    for file_id in range(1, 11):
        fields = random.sample([*ASSESSMENTS.fields, None], len(ASSESSMENTS.fields) + 1)
        lines = [
            [record.get(name, "Ms Vane") for name in fields]
            for record in random.sample(held_out_records, 60)
        ]
        files.append(
            (
                "assessment",
                make_csv_bytes([f"F{index}" for index in range(len(fields))], lines),
            )
        )
        expected_fields |= {
            (file_id, position): name for position, name in enumerate(fields, 1)
        }

    reference_df = read_extract(spark, sample_dir, ASSESSMENTS).filter(
        f"district <> '{district}'"
    )
    suggestions = collect_sorted(
        suggest_mappings(
            make_df(spark, INBOX, "feed file_bytes", *files), reference_df
        ),
        "file_id position suggested_field",
    )
    assert len(suggestions) == len(expected_fields)
    assert sum(
        expected_fields[file_id, position] == field
        for file_id, position, field in suggestions
    ) >= 0.95 * len(expected_fields)


def test_infers_column_mapping_from_headers_when_file_has_no_records(spark, sample_dir):
    files_df = make_df(
        spark,
        INBOX,
        "feed file_bytes",
        ("assessment", b"STUDENT ID,oral raw score,Oral_Test_Date,Teacher\n"),
    )
    assert collect_sorted(
        suggest_mappings(files_df, read_extract(spark, sample_dir, ASSESSMENTS)),
        "position layout_column",
    ) == [
        (1, "student_local_id"),
        (2, "score4_value"),
        (3, "test_date"),
        (4, None),
    ]


def test_suggested_fields_are_unique_per_file_and_match_known_headers(spark, data_dir):
    suggestions = [
        row
        for row in layout_mapping_suggestion(spark, data_dir).collect()
        if row.suggested_field
    ]
    field_by_header = {header: field for field, header in ASSESSMENTS.headers.items()}
    assert suggestions and len(
        {(row.file_id, row.suggested_field) for row in suggestions}
    ) == len(suggestions)
    assert all(
        field_by_header.get(row.header_name, row.suggested_field) == row.suggested_field
        for row in suggestions
    )


def test_quarantines_only_anomalous_deliveries(spark, tmp_path):
    """The files and their anomalies are synthetic."""
    random = Random(1)

    def make_delivery(
        district, size=200, statuses=("1", "0", None), language="Spanish"
    ):
        lines = [
            (str(student_id), random.choice(statuses), language)
            for student_id in range(size + random.randrange(10))
        ]
        return (
            district,
            "supplement",
            make_feed_file(SUPPLEMENT, "per_id lep_status home_language", *lines),
        )

    files = [
        make_delivery("north", size=40),
        make_delivery("north", language=None),
        make_delivery("north", statuses=["0"]),
    ]
    files += [make_delivery("north") for _ in range(12)]
    files += [make_delivery("small", size=20, statuses=["0"]) for _ in range(6)]
    files += [
        make_delivery("first", size=100),
        make_delivery("new"),
        make_delivery("new", size=2),
    ]
    scores_df = hold_back_deliveries(
        make_df(spark, INBOX, "district feed file_bytes", *files), str(tmp_path)
    )

    reasons = dict(collect_sorted(scores_df.filter("held_back"), "file_id reasons"))
    assert scores_df.count() == len(files) and list(reasons) == [1, 2, 3, len(files)]
    assert scores_df.filter("deviation IS NULL").isEmpty() and reasons[
        len(files)
    ].startswith("records: ")
    assert reasons[1].startswith("records: 4")
    assert reasons[2] == "home_language blank: 100%, usually 0%"
    assert "lep_status = 0: 100%" in reasons[3]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/held_back"), "file_id file_bytes"
    ) == [
        (file_id, file_bytes)
        for file_id, (_, _, file_bytes) in enumerate(files, 1)
        if file_id in reasons
    ]


def test_anomaly_detection_scores_exactly_the_valid_deliveries(spark, data_dir):
    scores_df = abnormal_delivery_detection(spark, data_dir)
    assert collect_sorted(scores_df.filter("deviation >= 0"), "file_id") == sorted(
        (file.file_id,)
        for file in read_inbox(data_dir)
        if screened(file)["verdict"] == "ok"
    )


def test_anomaly_detection_has_low_false_positive_rate(spark, large_dir):
    scores_df = abnormal_delivery_detection(spark, large_dir)
    assert scores_df.filter("held_back").count() <= 0.02 * scores_df.count()
