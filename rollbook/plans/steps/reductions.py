"""Deduplication and aggregation steps that reduce a student's rows to a single row or value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import nulls_last, add_global_row_number
from rollbook.operators.reduce import keep_first, keep_last
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.episodes import (
    CLASSIFICATION_FIELDS,
    forward_fill_race,
    latest_episode_order,
    get_latest_delivery,
    aggregate_episodes,
)
from rollbook.plans.consolidation.history import history_student_summary
from rollbook.plans.records.history import history_rows_with_student_dates
from rollbook.sources.layouts import (
    EPISODES,
    HISTORY,
    STUDENT_KEY,
    STUDENTS,
    SUPPLEMENT,
)
from rollbook.sources.tables import read_extract


def _read_latest_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_delivery(read_extract(spark, data_dir, EPISODES))


def distinct_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student rows with exact duplicates removed."""
    return read_extract(spark, data_dir, STUDENTS).drop("row_id").distinct()


def first_supplement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the supplement, keeping the first row per district and ID."""
    return keep_first(read_extract(spark, data_dir, SUPPLEMENT), ["district", "per_id"])


def last_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the last record per student."""
    return keep_last(read_extract(spark, data_dir, HISTORY), STUDENT_KEY)


def max_years_in_us_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's maximum valid value for years in US schools."""
    return history_student_summary(spark, data_dir).select(*STUDENT_KEY, "max_years")


def entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's earliest school entry date."""
    return history_student_summary(spark, data_dir).select(*STUDENT_KEY, "entry_date")


def exit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's exit date and the latest start and end dates it is derived from."""
    return history_student_summary(spark, data_dir).select(
        *STUDENT_KEY, "last_start", "last_end", "exit_date"
    )


def first_start_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student's earliest start date for each history record."""
    return history_rows_with_student_dates(spark, data_dir).select(
        "row_id", "first_start"
    )


def last_dates_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student's latest start and end dates for each history record."""
    return history_rows_with_student_dates(spark, data_dir).select(
        "row_id", "last_start", "last_end"
    )


def exported_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date that the episode job exports for each student."""
    return aggregate_episodes(_read_latest_episodes(spark, data_dir)).select(
        *STUDENT_KEY, "lep_start_date"
    )


def exported_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end date that the episode job exports for each student, or null if any episode is open."""
    return aggregate_episodes(_read_latest_episodes(spark, data_dir)).select(
        *STUDENT_KEY, "current_end_date"
    )


def deciding_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification fields of each student's effective episode."""
    return aggregate_episodes(_read_latest_episodes(spark, data_dir)).select(
        *STUDENT_KEY, *[f"current_{name}" for name in CLASSIFICATION_FIELDS]
    )


def effective_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row of the episode used to classify each student, including its `row_id`."""
    episodes = drop_null_rows(_read_latest_episodes(spark, data_dir), "start_date")
    return keep_last(episodes, STUDENT_KEY, latest_episode_order(F.col("end_date")))


def forward_filled_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled race for each row of the latest episode deliveries."""
    return forward_fill_race(_read_latest_episodes(spark, data_dir)).select(
        "row_id", *STUDENT_KEY, "race"
    )


def episodes_by_end_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all episode rows in the episode job's sort order: by end date as a string, with nulls last."""
    end_dates = read_extract(spark, data_dir, EPISODES).select("row_id", "end_date")
    return add_global_row_number(
        end_dates, [nulls_last(F.col("end_date")), "row_id"], "place"
    )
