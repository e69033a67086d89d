"""Tests that each CLI command runs its job and writes to the requested output path."""

import pytest

from rollbook.cli import TABLE_JOBS, main
from rollbook.sources.layouts import EPISODES, LAYOUTS, STORED_TABLES
from rollbook.sources.tables import table_path
from tests.builders import write_input_file, read_exported_rows, make_feed_file


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "roster --demographics roster_demographics --supplement roster_supplement --users roster_users"
            " --as-of 2022-03-02",
            "for_district=*/run_date=20220302/*.csv",
        ),
        (
            "history --students sis_students --history program_history --active-only --sent-headers",
            "students-processed/*/*.csv",
        ),
        (
            "episodes --episodes learner_episodes --by-calendar --sent-headers",
            "episodes-processed/*/*.csv",
        ),
        (
            "assessments --assessments oral_assessments --student-master student_master",
            "records/*.parquet",
        ),
        (
            "nightly --inbox-files inbox_files --work WORK --as-of 2022-03-01T12:00",
            "20220301T120000/roster/*/*.csv",
        ),
        (
            "reassign --test-results test_results --from-student 1 --to-student 2 --date 2021-05-01"
            " --types 77 79 --editor e",
            "table/*.parquet",
        ),
        (
            "purge --accommodations accommodations --student-master student_master --code 1 --day 2022-02-15",
            "table/*.parquet",
        ),
        (
            "assessment-inbox --inbox-files inbox_files --student-master student_master",
            "export/*/*.csv",
        ),
        (
            "backfill --inbox-files inbox_files --log WORK --first-day 2022-01-01",
            "*/run_date=2022*/*.csv",
        ),
        (
            "stream edit-alerts --arrivals ARRIVALS --student-master student_master",
            "alerts/*/*.parquet",
        ),
        ("run monthly_learner_census --data DATA", "*.parquet"),
    ],
    ids=lambda param: param.split()[0],
)
def test_command_writes_expected_files(spark, sample_dir, tmp_path, command, written):
    paths = {
        table.table: table_path(sample_dir, table)
        for table in (*LAYOUTS, *STORED_TABLES)
    }
    paths |= {
        "DATA": sample_dir,
        "WORK": f"{tmp_path}/work",
        "ARRIVALS": f"{paths['accommodations']}*",
    }
    assert (
        main(
            [
                *(paths.get(arg, arg) for arg in command.split()),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert list((tmp_path / "out").glob(written))


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_writes_outputs_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, name
):
    table_args = [
        f"--{table.table.replace('_', '-')}={table_path(sample_dir, table)}"
        for table in TABLE_JOBS[name][1]
    ]
    assert main([name, *table_args, f"--output={tmp_path}"]) == 0
    assert len({path.parent for path in tmp_path.glob("*/**/*.parquet")}) >= 2
    assert main([name, *table_args, f"--output={tmp_path}"]) == 1


def test_run_applies_as_of_date_to_reports_that_support_it(spark, sample_dir, tmp_path):
    args = [
        "--data",
        sample_dir,
        "--as-of",
        "2020-06-15",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["run", "supplement_conflicts", *args]) == 1
    assert main(["run", "monthly_learner_census", *args]) == 0
    assert (
        str(
            spark.read.parquet(f"{tmp_path}/out")
            .selectExpr("max(census_day)")
            .first()[0]
        )
        == "2020-06-01"
    )


def test_run_applies_as_of_date_to_single_step(spark, sample_dir, tmp_path):
    args = [
        "--data",
        sample_dir,
        "--as-of",
        "2099-01-01",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["run", "monitoring_years", *args]) == 0
    assert {
        row.monitoring_year for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {"Fully_Exited"}


def test_processes_single_district_files_and_fails_when_mask_matches_none(
    spark, tmp_path, capsys
):
    write_input_file(
        tmp_path / "SKR1.csv", make_feed_file(EPISODES, "local_student_id", ["007"])
    )
    args = [
        "episodes",
        "--episodes",
        f"{tmp_path}/*.csv",
        "--district",
        "north",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main([*args, "--mask", "other*"]) == 1
    assert "no episodes file" in capsys.readouterr().err
    assert main(args) == 0
    assert [
        (row["district"], row["local_student_id"])
        for row in read_exported_rows(tmp_path / "out")
    ] == [("north", "007")]


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "continuous spells" in next(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("program_spells")
    )
