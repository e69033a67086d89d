"""Record-level and student-level transformations of the program history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import is_after
from rollbook.functions.learners import valid_years
from rollbook.functions.logic import count_true
from rollbook.operators.joins import (
    join_group_aggregates,
    salted_join,
    suffix_overlapping_columns,
)
from rollbook.operators.reduce import deduplicate_with_counts, record, invert_sort_order
from rollbook.operators.shaping import columns_except, drop_null_rows
from rollbook.plans.consolidation.history import with_typed_dates
from rollbook.sources.layouts import HISTORY, STUDENT_KEY, STUDENTS
from rollbook.sources.storage import new_temp_path, publish
from rollbook.sources.tables import read_extract

# Fields whose last non-null value still applies when a later record leaves them blank.
CARRY_FORWARD_FIELDS = (
    "home_lang",
    "lep_status",
    "parent_permission_codes",
    "refused_services",
    "years_in_us_schools",
    "bil_credit_date",
)


def join_students_to_history(students: DataFrame, history: DataFrame) -> DataFrame:
    """Left join students to their history records, suffixing overlapping columns with `_x` and `_y`."""
    left, right = suffix_overlapping_columns(
        students.withColumnRenamed("row_id", "student_row_id"),
        history.withColumnRenamed("row_id", "history_row_id"),
        STUDENT_KEY,
    )
    return salted_join(left, right, STUDENT_KEY, "history_row_id", nulls_match=True)


def student_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the student file to the history so that their shared fields can be compared."""
    joined = join_students_to_history(
        read_extract(spark, data_dir, STUDENTS), read_extract(spark, data_dir, HISTORY)
    )
    shared_columns = (
        "home_lang",
        "lep_start_date",
        "lep_end_date",
        "years_in_us_schools",
        "first_entry_dt",
    )
    suffixed_columns = [
        name + suffix for name in shared_columns for suffix in ("_x", "_y")
    ]
    return joined.select(
        "student_row_id",
        "history_row_id",
        *STUDENT_KEY,
        "grade",
        "lep_status",
        *suffixed_columns,
    )


def with_student_dates(history: DataFrame) -> DataFrame:
    """Parse each record's dates and add its student's `first_start`, `last_start`, `last_end` and `exited`."""
    start = F.col("lep_start_date")
    end = F.col("lep_end_date")
    date_aggregates = {
        "first_start": (F.min, start),
        "last_start": (F.max, start),
        "last_end": (F.max, end),
    }
    dated = join_group_aggregates(
        with_typed_dates(history), STUDENT_KEY, date_aggregates
    )
    return dated.withColumn("exited", is_after(F.col("last_end"), F.col("last_start")))


def history_rows_with_student_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every history record with the date range of its student's episodes."""
    dated = with_student_dates(read_extract(spark, data_dir, HISTORY))
    return dated.select(
        "row_id", *STUDENT_KEY, "first_start", "last_start", "last_end", "exited"
    )


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return each student's full record with the latest start date, breaking ties by lowest `row_id`.

    `last_in_file` is false where the history job, which relies on file order, selects a different record.
    """
    sort_key = F.struct("lep_start_date", invert_sort_order("row_id"))
    students = (
        with_typed_dates(history)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.max_by(record(columns_except(history, *STUDENT_KEY)), sort_key).alias(
                "newest"
            ),
            F.max("row_id").alias("last"),
        )
    )
    return students.select(
        *STUDENT_KEY,
        "newest.*",
        (F.col("newest.row_id") == F.col("last")).alias("last_in_file"),
    )


def history_newest_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's most recently started episode."""
    columns = (
        *STUDENT_KEY,
        "row_id",
        "lep_start_date",
        "lep_end_date",
        "lep_status",
        "parent_permission_codes",
    )
    return get_latest_records(read_extract(spark, data_dir, HISTORY).select(*columns))


def history_distinct_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the deduplicated history, and return the occurrence count of each distinct record."""
    output_path = output_path or new_temp_path(spark, "distinct-history")
    deduplicated = publish(
        deduplicate_with_counts(read_extract(spark, data_dir, HISTORY)), output_path
    )
    return deduplicated.select("row_id", *STUDENT_KEY, "last_row_id", "copies")


def coalesce_student_records(history: DataFrame) -> DataFrame:
    """Build one record per student from the last non-null value of each of `CARRY_FORWARD_FIELDS`.

    `recovered_fields` counts the fields that are null in the student's last record but set in an earlier one.
    """
    years = valid_years(F.col("years_in_us_schools"))
    records = drop_null_rows(history, "local_student_id").withColumn(
        "years_in_us_schools", years
    )
    non_null_count = count_true(
        F.col(name).isNotNull() for name in CARRY_FORWARD_FIELDS
    )
    students = records.groupBy(*STUDENT_KEY).agg(
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("row_id"))).alias(name)
            for name in CARRY_FORWARD_FIELDS
        ],
        F.max_by(non_null_count, "row_id").alias("known_in_last"),
        F.count("*").alias("record_count"),
    )
    recovered_count = non_null_count - F.col("known_in_last")
    return students.select(
        *STUDENT_KEY,
        *CARRY_FORWARD_FIELDS,
        recovered_count.alias("recovered_fields"),
        "record_count",
    )


def history_best_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's last non-null history values."""
    return coalesce_student_records(read_extract(spark, data_dir, HISTORY))
