"""End-to-end tests for the consolidation jobs, using hand-computed expected results."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.errors import MissingColumnsError
from rollbook.plans.consolidation.episodes import (
    EpisodeOptions,
    consolidate_episodes,
    export_episodes,
)
from rollbook.plans.consolidation.history import (
    HistoryOptions,
    consolidate_history,
    export_history,
)
from rollbook.plans.consolidation.roster import consolidate_roster, export_roster
from rollbook.sources.layouts import (
    ASSESSMENTS,
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    STUDENT_MASTER,
    STUDENTS,
    SUPPLEMENT,
    USERS,
)
from tests.builders import read_exported_rows, make_df, collect_sorted


def select_sorted(rows: list[dict], columns: str) -> list[tuple]:
    return sorted(tuple(row[column] for column in columns.split()) for row in rows)


def test_roster_students_are_classified(spark):
    demographics = make_df(spark, DEMOGRAPHICS, "sourced_id", *"12345678")
    supplement = make_df(
        spark,
        SUPPLEMENT,
        "per_id lep_status parent_permission_code home_language student_language date_enrolled_district iep",
        ("1", "1", "A", "Spanish", "Spanish", "2022-02-01", "Yes"),
        ("2", "1", "C", "Spanish", "Spanish", "2022-02-01", "No"),
        ("3", "1", None, "Spanish", "Spanish", "2022-02-01", "No"),
        ("4", None, None, "Spanish", None, "2022-02-22", "No"),
        ("5", None, None, "Spanish", "Spanish", "2/21/2022", "No"),
        ("6", None, None, "English", "Spanish", "2022-02-21", "No"),
        ("8", "2", "A", "Spanish", "Spanish", "2022-02-01", "No"),
        ("8", "1", "A", "Spanish", "Spanish", "2022-02-01", "No"),
    )
    grades = {
        "1": "PK",
        "2": "09",
        "3": "0PK",
        "4": "00",
        "5": "10",
        "6": "01",
        "8": "01",
    }
    user_rows = [
        ("7", "teacher", "05"),
        *((student_id, "student", grade) for student_id, grade in grades.items()),
    ]
    roster = consolidate_roster(
        demographics,
        supplement,
        make_df(spark, USERS, "sourced_id user_role grades", *user_rows),
        AS_OF,
    )
    assert collect_sorted(
        roster, "sourced_id eb_status days_in_district grades early_education"
    ) == [
        ("1", "EB", None, "PK", "Yes"),
        ("2", "Parent Denial", None, "9", None),
        ("3", "EB", None, "PK", "No"),
        ("4", "Never Identified", "Week 1", "", None),
        ("5", "Never Identified", "Week 2", "10", None),
        ("6", "Never Identified", None, "1", None),
        ("7", "Never Identified", "Beyond 4 Weeks", None, None),
        ("8", None, None, "1", None),
    ]


def test_roster_rerun_overwrites_only_its_run_date_partition(spark, tmp_path):
    for student_id, as_of in (
        ("old", AS_OF - timedelta(days=1)),
        ("replaced", AS_OF),
        ("new", AS_OF + timedelta(hours=1)),
    ):
        demographics = make_df(spark, DEMOGRAPHICS, "sourced_id", [student_id])
        export_roster(
            spark,
            demographics,
            make_df(spark, SUPPLEMENT),
            make_df(spark, USERS),
            as_of,
            str(tmp_path),
        )
    for run_date, student_id in (("20220228", "old"), ("20220301", "new")):
        assert select_sorted(
            read_exported_rows(tmp_path / f"for_district=north/run_date={run_date}"),
            "sourced_id",
        ) == [(student_id,)]


HISTORY_EXAMPLE = (
    "local_student_id lep_start_date lep_end_date first_entry_dt years_in_us_schools bil_credit_date lep_status",
    ("a", "2018-08-20", "2019-05-30", "2018-08-20", "9", None, "1"),
    ("a", "2020-08-20", None, "2020-08-20", "10", "2021-01-15", "1"),
    ("b", "8/20/2018", "5/30/2020", "8/20/2018", "3", "2019-01-15", "0"),
    ("c", None, "2020-05-30", "2021-12-31", "1", None, "0"),
    ("d", None, None, "2022-01-01", "1", None, "0"),
    ("d", None, None, None, "Blank - Not Applicable", None, "0"),
)
STUDENTS_EXAMPLE = (
    "local_student_id grade native_language student_status home_lang",
    *((student_id, "5", "01", "A", "stale") for student_id in "aabcd"),
    ("e", "5", "01", "I", "stale"),
    ("f", "5", "98", "A", "stale"),
)


def test_consolidate_history_applies_options(spark):
    inputs = make_df(spark, STUDENTS, *STUDENTS_EXAMPLE), make_df(
        spark, HISTORY, *HISTORY_EXAMPLE
    )
    options = HistoryOptions(
        active_only=True,
        exit_pattern="Exited|TDNQ",
        exit_rule=lambda *_: F.lit("Exited"),
    )
    consolidated_df = consolidate_history(*inputs, AS_OF, options)
    assert collect_sorted(
        consolidated_df, "local_student_id learner_status years_in_us_schools"
    ) == [
        ("a", "ELL", "10"),
        ("b", "Exited", None),
        ("c", "TDNQ", None),
        ("d", "Action Required", "Blank - Not Applicable"),
    ]


EPISODES_EXAMPLE = (
    "local_student_id race start_date end_date elp_designation parent_permission_code",
    ("p", None, "10/1/2020", "5/30/2021", "Y", "A"),
    ("p", "r1", "9/1/2019", "6/1/2020", "Y", "B"),
    ("p", None, "8/1/2018", "5/1/2019", "Y", "D"),
    ("q", None, "8/1/2020", None, "Y", "A"),
    ("q", "r2", "8/1/2019", "5/1/2020", "Y", "C"),
    ("s", None, None, None, "Y", "C"),
    ("t", "r3", None, None, "N", None),
    ("t", "r4", "8/1/2020", "5/1/2021", "Y", "C"),
)


def test_consolidate_episodes_applies_options(spark):
    def get_exit_year(exited_at, _):
        return F.year(exited_at).cast("string")

    options = EpisodeOptions(
        earliest_start=True,
        by_calendar=True,
        own_race_only=True,
        exit_rule=get_exit_year,
    )
    consolidated_df = consolidate_episodes(
        make_df(spark, EPISODES, *EPISODES_EXAMPLE), AS_OF, options
    )
    assert collect_sorted(
        consolidated_df,
        "local_student_id race lep_start_date current_end_date learner_status",
    ) == [
        ("p", None, "8/1/2018", "5/30/2021", "2021"),
        ("q", None, "8/1/2019", None, "EB"),
        ("s", None, None, None, "Non-EB"),
        ("t", "r4", "8/1/2020", "5/1/2021", "Parent Denial"),
    ]


def test_jobs_fail_before_writing_when_column_is_missing(spark, tmp_path):
    output_dir = tmp_path / "out"
    roster_inputs = (
        make_df(spark, DEMOGRAPHICS),
        make_df(spark, SUPPLEMENT).drop("iep"),
        make_df(spark, USERS),
    )
    history_inputs = make_df(spark, STUDENTS).drop("graduation_date"), make_df(
        spark, HISTORY
    )
    episode_inputs = [make_df(spark, EPISODES).drop("race")]
    for job, inputs, missing_column in (
        (export_roster, roster_inputs, "iep"),
        (export_history, history_inputs, "graduation_date"),
        (export_episodes, episode_inputs, "race"),
    ):
        with pytest.raises(MissingColumnsError, match=missing_column):
            job(spark, *inputs, AS_OF, str(output_dir))
    assert not output_dir.exists()
