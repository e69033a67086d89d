"""Filter and expand the correction tickets submitted by districts. Tickets may be duplicated or incomplete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.operators.shaping import drop_null_rows

# Identifies one student's test. Used as the join key for reassignments and as the deduplication key for results.
TEST_KEY = ("student_id", "assessment_date", "assessment_type")


def filter_by_kind(tickets: DataFrame, kind: str) -> DataFrame:
    """Return the tickets of the given kind, either `reassign` or `purge`."""
    return tickets.filter(F.col("request_kind") == kind)


def is_valid_reassignment() -> Column:
    """Return a predicate that is true when the source and target student ids are non-null and different."""
    return is_true(F.col("from_student_id") != F.col("to_student_id"))


def filter_valid_reassignments(tickets: DataFrame) -> DataFrame:
    """Return the reassignment tickets that reference two different students."""
    return filter_by_kind(tickets, "reassign").filter(is_valid_reassignment())


def explode_reassignments(tickets: DataFrame) -> DataFrame:
    """Return one row per valid ticket and source `TEST_KEY`, with `to_student_id` and `requested_by`.

    Duplicate tickets and test types produce duplicate rows.
    """
    moves_df = filter_valid_reassignments(tickets).select(
        "request_id",
        F.col("from_student_id").alias("student_id"),
        "assessment_date",
        F.explode("assessment_types").alias("assessment_type"),
        "to_student_id",
        "requested_by",
    )
    return drop_null_rows(moves_df, *TEST_KEY)
