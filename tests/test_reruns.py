"""Tests for multi-district consolidation jobs: reruns, added columns and bad files. All corruption is synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.plans.consolidation.episodes import export_episodes
from rollbook.plans.consolidation.history import export_history
from rollbook.plans.consolidation.roster import ROSTER_LAYOUTS, export_roster
from rollbook.sources.layouts import EPISODES, HISTORY, STUDENTS
from tests.builders import (
    make_csv_bytes,
    write_input_file,
    read_exported_rows,
    make_df,
    make_zip_bytes,
)

ROOM_HEADER = "Room No., Bldg."

parametrize_jobs = pytest.mark.parametrize(
    ("job", "layouts"),
    [
        (export_roster, ROSTER_LAYOUTS),
        (export_history, (STUDENTS, HISTORY)),
        (export_episodes, (EPISODES,)),
    ],
    ids=["roster", "history", "episodes"],
)


def write_job_inputs(
    district_dir, layouts, student_ids, extra_columns=None, modified=0
):
    """Write a job's input files for one district, with one learner per ID."""
    extra_columns, members = extra_columns or {}, {}
    for layout in layouts:
        values = [
            "student" if name == "user_role" else "1" for name in layout.fields[1:]
        ]
        rows = [
            [student_id, *values, *extra_columns.values()] for student_id in student_ids
        ]
        data = members[layout.member] = make_csv_bytes(
            [*layout.headers.values(), *extra_columns], rows
        )
        if layout.member:
            data = make_zip_bytes(
                {name: content for name, content in members.items() if name}
            )
        write_input_file(
            district_dir / layout.feed / f"SKR{modified}.csv", data, modified
        )


def get_export_path(tmp_path, district):
    [path] = (tmp_path / "out").glob(f"**/for_district={district}/**/*.csv")
    return path


def test_rerun_clears_stale_export_when_district_has_no_learners_left(spark, tmp_path):
    def export(*students):
        students_df = make_df(
            spark, STUDENTS, "district local_student_id native_language", *students
        )
        input_df = (
            students_df.withColumn("room", F.lit("4b"))
            if len(students) > 1
            else students_df
        )
        return export_history(
            spark,
            input_df,
            make_df(spark, HISTORY),
            AS_OF,
            f"{tmp_path}/out",
            headers={"grade": "Grade"},
        )

    export(("north", "1", "01"), ("south", "2", "01"))
    assert export(("south", "2", "98")).collect() == []
    assert [
        (row["district"], row["room"]) for row in read_exported_rows(tmp_path / "out")
    ] == [("north", "4b")]
    assert ",Grade," in get_export_path(tmp_path, "south").read_text()
