"""Tests for finding a student's history in other districts when students and state IDs are many-to-many."""

from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from rollbook.plans.identity.transfers import find_transfers
from tests.builders import collect_sorted


def source_counts(
    spark, state_ids_by_student: dict[tuple[str, str], set[str]]
) -> list[tuple]:
    """Return each student's transfer source count, with every student on the roster and having a history."""
    rows = [
        (*student, state_id)
        for student, state_ids in state_ids_by_student.items()
        for state_id in state_ids
    ]
    master_df = spark.createDataFrame(
        rows, "district string, local_student_id string, state_student_id string"
    )
    students_df = master_df.select("district", "local_student_id").distinct()
    start = F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz")
    span_columns = {
        "first_start": start,
        "last_start": start,
        "exit_date": F.lit(None).cast("string"),
    }
    roster_df = students_df.toDF("district", "sourced_id").withColumn(
        "eb_status", F.lit("EB")
    )
    return collect_sorted(
        find_transfers(roster_df, master_df, students_df.withColumns(span_columns)),
        "district sourced_id source_count",
    )


def test_source_with_multiple_shared_ids_is_counted_once(spark):
    rng = Random(1)
    state_ids_by_student = {
        (rng.choice("abc"), str(local_id)): set(
            rng.sample("stuvwxyz", rng.randint(1, 4))
        )
        for local_id in range(80)
    }
    expected = [
        (
            *student,
            sum(
                other[0] != student[0] and bool(state_ids & other_ids)
                for other, other_ids in state_ids_by_student.items()
            ),
        )
        for student, state_ids in state_ids_by_student.items()
    ]
    assert source_counts(spark, state_ids_by_student) == sorted(expected)


def test_shared_placeholder_id_does_not_cause_join_explosion(spark):
    """A pairwise join of the students sharing the placeholder ID would produce 800 million rows."""
    students = [
        (district, str(local_id)) for district in "ab" for local_id in range(20_000)
    ]
    counts = source_counts(
        spark, {student: {"stand-in", student[1]} for student in students}
    )
    assert counts == sorted((*student, 20_000) for student in students)
