"""Load inbox files into tables of records. Corrupt files are reported and yield no records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import EPISODE_FILE_MASK
from rollbook.errors import InvalidInputError, NoInput
from rollbook.functions.logic import count_true
from rollbook.functions.text import matches_glob
from rollbook.operators.shaping import replace_null_tokens
from rollbook.plans.consolidation.assessments import is_unprocessed
from rollbook.plans.consolidation.history import HISTORY_DATE_FIELDS, with_typed_dates
from rollbook.plans.consolidation.roster import filter_student_accounts
from rollbook.sources.inbox import (
    damaged_files,
    decode_files,
    matches_layout,
    get_latest_files,
    explode_records,
)
from rollbook.sources.layouts import (
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    INBOX,
    STUDENTS,
    USERS,
    Layout,
)
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import read_table

logger = logging.getLogger(__name__)


def load_records(files: DataFrame, layout: Layout, error_report_path: str) -> DataFrame:
    """Load the records from all files in the layout's feed, replacing null tokens with nulls.

    Each row has the file metadata columns, `record_no` and the layout's fields. Files are decoded once, and corrupt
    ones are listed with the reason in a table at `error_report_path`.
    """
    decoded = decode_files(files.filter(F.col("feed") == layout.feed))
    pages = materialize(
        decoded.filter(matches_layout(layout) | F.col("damage").isNotNull())
    )
    publish(damaged_files(pages), error_report_path)
    logger.info("any damaged %s files are listed in %s", layout.feed, error_report_path)
    return replace_null_tokens(
        explode_records(pages, layout.headers), layout.fields, layout.null_tokens
    )


def load_history(
    files: DataFrame, error_report_path: str, strict: bool = False
) -> DataFrame:
    """Load history records with typed dates, counting each record's parse failures in `unreadable_dates`.

    If `strict` is set, an unparseable date raises `InvalidInputError`.
    """
    non_null_date_count = count_true(
        F.col(name).isNotNull() for name in HISTORY_DATE_FIELDS
    )
    records = (
        with_typed_dates(
            load_records(files, HISTORY, error_report_path).withColumn(
                "dates_sent", non_null_date_count
            )
        )
        .withColumn("unreadable_dates", F.col("dates_sent") - non_null_date_count)
        .drop("dates_sent")
    )
    if strict and (
        bad_record := records.filter(F.col("unreadable_dates") > 0)
        .select("file_name", "record_no")
        .first()
    ):
        raise InvalidInputError(
            f"record {bad_record.record_no} of {bad_record.file_name} has an unreadable date"
        )
    return records


def load_latest_episodes(
    files: DataFrame, error_report_path: str, file_pattern: str = EPISODE_FILE_MASK
) -> DataFrame:
    """Load each district's latest episode file, with no fallback to an older file if it is corrupt."""
    candidates = files.filter(
        (F.col("feed") == EPISODES.feed)
        & matches_glob(F.col("file_name"), file_pattern)
    )
    return load_records(get_latest_files(candidates), EPISODES, error_report_path)


def load_unprocessed_assessments(files: DataFrame, error_report_path: str) -> DataFrame:
    """Load all assessment files not marked as processed. Raise `NoInput` if there are none."""
    unprocessed = files.filter(
        (F.col("feed") == ASSESSMENTS.feed) & is_unprocessed(F.col("file_name"))
    )
    if unprocessed.isEmpty():
        raise NoInput("there is no unprocessed assessment file")
    return load_records(unprocessed, ASSESSMENTS, error_report_path)


def student_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all student files as strings, numbered in line order."""
    records = load_records(
        read_table(spark, data_dir, INBOX),
        STUDENTS,
        new_temp_path(spark, "damaged-files"),
    )
    fields = (
        "local_student_id",
        "first_name",
        "last_name",
        "grade",
        "native_language",
        "first_entry_dt",
    )
    return records.select("file_id", "record_no", "district", *fields)


def history_files_read_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all history files, with typed dates and untruncated remarks."""
    records = load_history(
        read_table(spark, data_dir, INBOX), new_temp_path(spark, "damaged-files")
    )
    return records.select(
        "file_id",
        "record_no",
        "local_student_id",
        *HISTORY_DATE_FIELDS,
        "unreadable_dates",
        "remarks",
    )


def roster_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student accounts from all roster archives."""
    users = load_records(
        read_table(spark, data_dir, INBOX), USERS, new_temp_path(spark, "damaged-files")
    )
    fields = ("sourced_id", "school_code", "given_name", "family_name", "grades")
    return filter_student_accounts(users).select(
        "file_id", "record_no", "district", *fields
    )


def latest_episode_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from each district's latest episode file."""
    records = load_latest_episodes(
        read_table(spark, data_dir, INBOX), new_temp_path(spark, "damaged-files")
    )
    fields = (
        "local_student_id",
        "race",
        "start_date",
        "end_date",
        "years_in_us_schools",
    )
    return records.select("district", "record_no", "file_name", *fields)


def unprocessed_assessment_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all unprocessed assessment files, each tagged with its source file name."""
    records = load_unprocessed_assessments(
        read_table(spark, data_dir, INBOX), new_temp_path(spark, "damaged-files")
    )
    return records.select(
        "file_id",
        "record_no",
        "district",
        F.col("file_name").alias("source_file"),
        "local_student_id",
        "grade_assessed",
        "oral_test_date",
        "oral_scaled_score",
        "oral_prof_level",
        "oral_levels_taken",
    )
