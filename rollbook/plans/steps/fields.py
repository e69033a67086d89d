"""Column-level transformations used by the jobs, shown alongside the raw input values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF, PROCESSED_MARKER
from rollbook.functions import dates
from rollbook.functions.learners import ASSESSMENT_DEADLINE_DAYS, valid_years
from rollbook.functions.text import (
    contains_pattern,
    upper_with_prefix,
    recode,
    strip_leading_zeros,
)
from rollbook.plans.consolidation.assessments import (
    ORAL_TEST_MAPPING,
    RANKED_LEVELS,
    source_or_default,
)
from rollbook.plans.consolidation.history import EXIT_PATTERN
from rollbook.plans.steps.statuses import history_statuses
from rollbook.sources.layouts import (
    ACCOMMODATIONS,
    ASSESSMENTS,
    EPISODES,
    HISTORY,
    INBOX,
    SUPPLEMENT,
    USERS,
)
from rollbook.sources.tables import read_extract, read_table


def _select_raw_and_derived(
    df: DataFrame, *raw_cols: str, **derived_cols: Column
) -> DataFrame:
    return df.withColumns(derived_cols).select("row_id", *raw_cols, *derived_cols)


def _parse_timestamp_column(col_name: str) -> Column:
    return dates.parse_timestamp(F.col(col_name))


def normalized_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading zeros from each account's grades."""
    return _select_raw_and_derived(
        read_extract(spark, data_dir, USERS),
        "grades",
        stripped=strip_leading_zeros(F.col("grades")),
    )


def processed_file_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag oral tests whose file name or any parent directory contains the processed marker."""
    is_processed = F.col("file_path").contains(PROCESSED_MARKER)
    return _select_raw_and_derived(
        read_extract(spark, data_dir, ASSESSMENTS), "file_path", processed=is_processed
    )


def database_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the name of the target database for each oral test."""
    db_name = upper_with_prefix(ORAL_TEST_MAPPING.database_prefix, F.col("district"))
    return _select_raw_and_derived(
        read_extract(spark, data_dir, ASSESSMENTS), "district", district_db_name=db_name
    )


def ranked_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each oral test's proficiency level to the label the importer expects."""
    ranked_level = recode(F.col("oral_prof_level"), RANKED_LEVELS)
    return _select_raw_and_derived(
        read_extract(spark, data_dir, ASSESSMENTS),
        "oral_prof_level",
        ranked_level=ranked_level,
    )


def mapped_test_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each oral test's date under two mappings: one with a date column and one that defaults to the run date."""
    run_date = as_of.date().isoformat()
    date_cols = {
        "with_column": source_or_default(ORAL_TEST_MAPPING.test_date, run_date),
        "without_column": source_or_default(None, run_date),
    }
    return _select_raw_and_derived(
        read_extract(spark, data_dir, ASSESSMENTS), **date_cols
    )


def episode_date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which episode rows have a start date and which have no end date."""
    flags = {
        "has_start": F.col("start_date").isNotNull(),
        "lacks_end": F.col("end_date").isNull(),
    }
    return _select_raw_and_derived(read_extract(spark, data_dir, EPISODES), **flags)


def cleaned_years_in_us_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history record's years in US schools, with not-applicable values set to null."""
    raw_col = "years_in_us_schools"
    return _select_raw_and_derived(
        read_extract(spark, data_dir, HISTORY),
        raw_col,
        valid_years=valid_years(F.col(raw_col)),
    )


def enrolment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each enrolment date into a timestamp."""
    raw_col = "date_enrolled_district"
    return _select_raw_and_derived(
        read_extract(spark, data_dir, SUPPLEMENT),
        raw_col,
        enrolled_at=_parse_timestamp_column(raw_col),
    )


def days_since_enrolment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the number of whole days since each enrolment."""
    raw_col = "date_enrolled_district"
    days_enrolled = dates.elapsed_days(_parse_timestamp_column(raw_col), as_of)
    return _select_raw_and_derived(
        read_extract(spark, data_dir, SUPPLEMENT), raw_col, days_enrolled=days_enrolled
    )


def files_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag whether each delivered file was last modified at or before the run's fixed as-of timestamp."""
    files = read_table(spark, data_dir, INBOX).select(
        "file_id", "modified_at", dates.timestamp_ntz_literal(as_of).alias("as_of")
    )
    return files.withColumn("arrived", F.col("modified_at") <= F.col("as_of"))


def assessment_deadlines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag history records whose school entry date is before the cutoff, meaning the assessment deadline has passed."""
    cutoff = dates.days_before(as_of, ASSESSMENT_DEADLINE_DAYS)
    deadline_passed = dates.is_after(cutoff, _parse_timestamp_column("first_entry_dt"))
    return _select_raw_and_derived(
        read_extract(spark, data_dir, HISTORY),
        "first_entry_dt",
        cutoff=cutoff,
        deadline_passed=deadline_passed,
    )


def closed_record_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag history records whose end date is after their start date."""
    is_closed = dates.is_after(
        _parse_timestamp_column("lep_end_date"),
        _parse_timestamp_column("lep_start_date"),
    )
    return _select_raw_and_derived(
        read_extract(spark, data_dir, HISTORY),
        "lep_start_date",
        "lep_end_date",
        ends_after_start=is_closed,
    )


def formatted_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each history record's end date in both the export format and the compact directory name format."""
    end_ts = _parse_timestamp_column("lep_end_date")
    formatted_cols = {
        "end_day": dates.format_date(end_ts),
        "end_stamp": dates.format_date(end_ts, separator=""),
    }
    return _select_raw_and_derived(
        read_extract(spark, data_dir, HISTORY), "lep_end_date", **formatted_cols
    )


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accommodations by the date they were last changed, which helps identify bulk edits."""
    date_parts = {
        "change_year": F.year,
        "change_month": F.month,
        "change_day": F.dayofmonth,
    }
    group_cols = [
        part_fn("last_changed").alias(name) for name, part_fn in date_parts.items()
    ]
    return (
        read_table(spark, data_dir, ACCOMMODATIONS)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("record_count"))
    )


def exit_pattern_matches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag student rows whose status matches the program exit pattern."""
    has_exited = contains_pattern(F.col("learner_status"), EXIT_PATTERN)
    return history_statuses(spark, data_dir, as_of).withColumn("exited", has_exited)
