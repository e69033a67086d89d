"""Date handling for episodes and oral tests, shared by reports, streams and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date, parse_timestamp
from rollbook.operators.shaping import drop_null_rows, with_expensive_columns

DAYS_PER_PROGRAM_YEAR = 365


def parse_episode_dates(history: DataFrame) -> DataFrame:
    """Drop history records without a student ID and add `start` and `end` dates, which are null if unparseable."""
    date_cols = {
        "start": parse_date(F.col("lep_start_date")),
        "end": parse_date(F.col("lep_end_date")),
    }
    return with_expensive_columns(
        drop_null_rows(history, "local_student_id"), date_cols
    )


def final_exit_date(start: Column, end: Column) -> Column:
    """Aggregate a student's episodes to the latest end date, or null unless it is after the latest start date."""
    return F.when(F.max(end) > F.max(start), F.max(end))


def parse_test_dates(assessments: DataFrame) -> DataFrame:
    """Add `tested_at` and `test_day`, dropping tests that lack a student ID or a parseable date."""
    parsed = with_expensive_columns(
        assessments, {"tested_at": parse_timestamp(F.col("oral_test_date"))}
    )
    return drop_null_rows(parsed, "local_student_id", "tested_at").withColumn(
        "test_day", F.col("tested_at").cast("date")
    )
