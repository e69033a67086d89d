"""Tests for assessment imports: exported output, and minimizing shuffled and sorted data. All records are synthetic."""

import re
from dataclasses import replace

import pytest

from rollbook.plans.consolidation import imports
from rollbook.plans.consolidation.assessments import (
    ORAL_TEST_MAPPING,
    STANDARD_LAYOUT,
    UNASSIGNED_IDS,
    ColumnMapping,
    ScoreSlot,
)
from rollbook.plans.consolidation.imports import (
    match_students,
    import_mapped_tests,
    import_records,
)
from rollbook.sources.layouts import ASSESSMENTS, INBOX, STUDENT_MASTER
from tests.builders import make_csv_bytes, read_exported_rows, make_df, collect_sorted
from tests.test_plans import get_query_plan

POINTS = ScoreSlot("Points", "Scale", "Pts.")
FORM = ScoreSlot("Subject", "Level", "Form", {"77": "Reading"})
SCREENER = ColumnMapping(
    "Screener",
    "Oral",
    "Language",
    (POINTS,),
    "Pupil",
    grade=None,
    test_date=None,
    mask="sc*",
    default_date="9/1/2021",
)
STATE_TEST = ColumnMapping(
    "State",
    "Spring",
    "All",
    (FORM, POINTS),
    None,
    "Pupil",
    "Grade",
    "Day",
    "X-",
    mask="st*",
    carried=("Room",),
)
BY_STATE_ID = replace(ORAL_TEST_MAPPING, local_id=None, state_id="state_id")


def make_inbox_df(spark, *files):
    inbox_rows = [
        ("assessment", district, file_name, make_csv_bytes(header.split(), rows))
        for district, file_name, header, rows in files
    ]
    return make_df(spark, INBOX, "feed district file_name file_bytes", *inbox_rows)


def make_standard_layout_row(*scores, **overrides) -> dict[str, str]:
    row = dict.fromkeys(STANDARD_LAYOUT, "") | UNASSIGNED_IDS | overrides
    for slot, score in enumerate(scores, 1):
        row |= {
            f"score{slot}_{suffix}": value
            for suffix, value in zip(("label", "type", "value"), score, strict=True)
        }
    return row


def get_shuffled_columns(plans: list[str]) -> set[str]:
    """Return the input columns of the export's Exchange and Sort nodes."""
    node_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*for_district.*)", "".join(plans)
    )
    return set(re.findall(r"(\w+)#", "".join(node_inputs)))


def test_export_sorts_only_source_columns(spark, tmp_path, written_plans):
    inbox_df = make_inbox_df(
        spark,
        *[
            ("north", file_name, "Pupil Pts.", [["1", "5"]])
            for file_name in ("sc.csv", "other.csv")
        ],
    )
    import_mapped_tests(
        spark,
        inbox_df,
        [SCREENER, replace(SCREENER, test_name="Other", mask="*")],
        str(tmp_path),
    )
    source_columns = {"student_local_id", "score1_value", "source_file"}
    assert get_shuffled_columns(written_plans) == {
        *source_columns,
        "for_district",
        "_mapping_no",
    }


def test_each_record_is_exported_with_names_and_labels_from_its_mapping(
    spark, tmp_path
):
    inbox_df = make_inbox_df(
        spark,
        ("north", "sc.csv", "Pupil Pts.", [["1", "5"], ["1", "5"], ["NULL"]]),
        (
            "north",
            "st.csv",
            "Room Pupil Grade Day Form Pts.",
            [["4, east", "S", "03", "", "77", "9"]],
        ),
        ("south", "sc.csv", "Pts. Pupil", [["", ""]]),
        ("west", "sc.csv", "Pupil Pts.", []),
    )
    import_mapped_tests(spark, inbox_df, [SCREENER, STATE_TEST], str(tmp_path))

    def make_screener_row(student_id, points, db_name):
        name_fields = {
            "test_name": "Screener",
            "test_type_name": "Oral",
            "test_subject_name": "Language",
        }
        source_fields = {
            "district_db_name": db_name,
            "source_file": "sc.csv",
            "Room": "",
        }
        return make_standard_layout_row(
            ("Points", "Scale", points),
            student_local_id=student_id,
            test_date="9/1/2021",
            **name_fields,
            **source_fields,
        )

    state_test_row = make_standard_layout_row(
        ("Subject", "Level", "Reading"),
        ("Points", "Scale", "9"),
        student_state_id="S",
        student_grade_level="03",
        test_grade_level="03",
        test_name="State",
        test_type_name="Spring",
        test_subject_name="All",
        district_db_name="X-NORTH",
        source_file="st.csv",
        Room="4, east",
    )
    expected = {
        "north": [
            make_screener_row("", "", "DB-NORTH"),
            state_test_row,
            make_screener_row("1", "5", "DB-NORTH"),
            make_screener_row("1", "5", "DB-NORTH"),
        ],
        "south": [make_screener_row("", "", "DB-SOUTH")],
    }
    assert len(list(tmp_path.glob("export/*/*.csv"))) == len(expected)
    for district, expected_rows in expected.items():
        exported_rows = read_exported_rows(tmp_path / f"export/for_district={district}")
        assert sorted(list(row.items()) for row in exported_rows) == [
            list(row.items()) for row in expected_rows
        ]


@pytest.fixture
def records_and_master(spark):
    source_rows = [
        ("S", "9/1/2021", "Advanced"),
        ("S", "9/1/2021", "Advanced"),
        ("T", "2021-09-02", None),
    ]
    source_rows += [
        ("S", "TBD", None),
        ("X", "9/1/2021", None),
        (None, "9/1/2021", None),
    ]
    records = make_df(
        spark,
        ASSESSMENTS,
        "local_student_id oral_test_date oral_prof_level",
        *source_rows,
    )
    master = make_df(
        spark,
        STUDENT_MASTER,
        "student_id state_student_id",
        (6, "S"),
        (5, "S"),
        (5, "S"),
        (7, "T"),
        (8, None),
    )
    return records.withColumnRenamed("local_student_id", "state_id"), master


def test_export_shuffles_only_source_columns_of_accepted_records(
    records_and_master, tmp_path, written_plans
):
    import_records(*records_and_master, BY_STATE_ID, str(tmp_path))
    source_columns = {
        "student_state_id",
        "student_grade_level",
        "test_grade_level",
        "test_date",
        "source_file",
    }
    assert get_shuffled_columns(written_plans) == {
        *source_columns,
        *(f"score{slot}_value" for slot in range(1, 8)),
        "for_district",
    }


@pytest.mark.parametrize("resumed", [False, True])
def test_export_matches_records_accepted_by_validation(
    records_and_master, tmp_path, resumed
):
    def fail_export(*_):
        raise RuntimeError("stopped")

    if resumed:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(imports, "_export_once", fail_export)
            import_records(
                *records_and_master,
                replace(BY_STATE_ID, slots=ORAL_TEST_MAPPING.slots[::-1]),
                str(tmp_path),
            )
    validated_df = import_records(*records_and_master, BY_STATE_ID, str(tmp_path))

    assert collect_sorted(
        validated_df, "row_id stored_student_id candidate_count verdict"
    ) == [
        (1, 5, 2, "accepted"),
        (2, 5, 2, "accepted"),
        (3, 7, 1, "accepted"),
        (4, 5, 2, "bad_date"),
        (5, None, 0, "unknown_student"),
        (6, None, 0, "missing_id"),
    ]
    accepted_rows = collect_sorted(
        validated_df.filter("verdict = 'accepted'").select(*STANDARD_LAYOUT).fillna("")
    )
    assert (
        sorted(tuple(row.values()) for row in read_exported_rows(tmp_path / "export"))
        == accepted_rows
    )


def test_student_master_is_aggregated_in_one_shuffle_before_join(
    spark, configure, records_and_master
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    master = make_df(
        spark,
        STUDENT_MASTER,
        "student_id state_student_id",
        *[(i, f"S{i}") for i in range(4000)],
    )
    # The other two exchanges are the two sides of the join, which adaptive query execution needs to split a skewed key.
    assert (
        get_query_plan(
            match_students(records_and_master[0], master, BY_STATE_ID)
        ).count("Exchange")
        == 3
    )
