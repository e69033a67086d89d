"""Steps that load inbox files as the jobs do. Readable files are loaded and corrupt files are reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import add_global_row_number
from rollbook.plans.consolidation.assessments import conform_assessments
from rollbook.plans.intake.loads import (
    load_history,
    load_latest_episodes,
    load_records,
    load_unprocessed_assessments,
)
from rollbook.sources.layouts import (
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    INBOX,
    STUDENTS,
    SUPPLEMENT,
)
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import read_table


def _new_corrupt_report_path(spark: SparkSession) -> str:
    return new_temp_path(spark, "damaged-files")


def student_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all student files as string columns, applying the standard null tokens."""
    records = load_records(
        read_table(spark, data_dir, INBOX), STUDENTS, _new_corrupt_report_path(spark)
    )
    return records.select("district", *STUDENTS.fields)


def episode_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all episode files, applying the feed-specific null tokens."""
    records = load_records(
        read_table(spark, data_dir, INBOX), EPISODES, _new_corrupt_report_path(spark)
    )
    return records.select("district", "file_name", *EPISODES.fields)


def history_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history files and parse their three date columns."""
    return load_history(
        read_table(spark, data_dir, INBOX), _new_corrupt_report_path(spark)
    ).select("district", *HISTORY.fields)


def unprocessed_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the assessment files that aren't marked as processed."""
    records = load_unprocessed_assessments(
        read_table(spark, data_dir, INBOX), _new_corrupt_report_path(spark)
    )
    return records.select("district", *ASSESSMENTS.fields)


def stamped_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conformed assessment records with their exact source file name."""
    records = load_unprocessed_assessments(
        read_table(spark, data_dir, INBOX), _new_corrupt_report_path(spark)
    )
    extract = records.withColumns(
        {"row_id": F.col("record_no"), "file_path": F.col("file_name")}
    )
    return conform_assessments(extract).select(
        "district_db_name", "source_file", "student_local_id", "test_date"
    )


def newest_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each district's latest episode file. A district has no rows if that file is corrupt."""
    records = load_latest_episodes(
        read_table(spark, data_dir, INBOX), _new_corrupt_report_path(spark)
    )
    return records.select("district", "file_name", *EPISODES.fields)


def ordered_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all supplement files and add a global row number ordered by district, file and record number."""
    records = load_records(
        read_table(spark, data_dir, INBOX), SUPPLEMENT, _new_corrupt_report_path(spark)
    )
    numbered = add_global_row_number(
        records, ["district", "file_id", "record_no"], "place"
    )
    return numbered.select("district", *SUPPLEMENT.fields, "place")
