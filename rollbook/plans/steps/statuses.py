"""Steps that return the result of each classification rule, including for students the jobs later filter out."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.learners import monitoring_status
from rollbook.functions.logic import first_match
from rollbook.plans.consolidation.episodes import (
    classify_episodes,
    get_latest_delivery,
    aggregate_episodes,
)
from rollbook.plans.consolidation.history import (
    classify_students,
    summarize_history,
    drop_remarks,
)
from rollbook.plans.consolidation.roster import ROSTER_STUDENT_KEY, consolidate_roster
from rollbook.plans.quality.codes import roster_status_rules
from rollbook.sources.layouts import (
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    STUDENT_KEY,
    STUDENTS,
    SUPPLEMENT,
    USERS,
)
from rollbook.sources.tables import read_extract


def _select_roster_columns(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    extracts = [
        read_extract(spark, data_dir, layout)
        for layout in (DEMOGRAPHICS, SUPPLEMENT, USERS)
    ]
    return consolidate_roster(*extracts, as_of).select(*ROSTER_STUDENT_KEY, *columns)


def _select_student_columns(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    students = read_extract(spark, data_dir, STUDENTS)
    history = read_extract(spark, data_dir, HISTORY)
    classified = classify_students(students, drop_remarks(history), as_of)
    return classified.select("row_id", *STUDENT_KEY, *columns)


def _select_episode_columns(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    students = aggregate_episodes(
        get_latest_delivery(read_extract(spark, data_dir, EPISODES))
    )
    return classify_episodes(students, as_of).select(*STUDENT_KEY, *columns)


def matched_status_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of the first matching status rule for each supplement row."""
    rule_no = first_match(
        [(rule, number) for number, rule in enumerate(roster_status_rules(), 1)]
    )
    return read_extract(spark, data_dir, SUPPLEMENT).select(
        "row_id", "district", rule_no.alias("rule_no")
    )


def roster_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each roster student's status and the two codes it is derived from."""
    return _select_roster_columns(
        spark, data_dir, as_of, "lep_status", "parent_permission_code", "eb_status"
    )


def enrolment_weeks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each roster student's week since enrolment, populated only for those awaiting assessment."""
    return _select_roster_columns(
        spark, data_dir, as_of, "date_enrolled_district", "days_in_district"
    )


def early_education_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each roster student's early-education flag."""
    return _select_roster_columns(
        spark, data_dir, as_of, "grades", "iep", "early_education"
    )


def credit_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the bilingual credit flag for each student row, or null if the student has no history."""
    return _select_student_columns(spark, data_dir, as_of, "bilingual_credit")


def history_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the learner status for each student row."""
    return _select_student_columns(spark, data_dir, as_of, "learner_status")


def dyslexia_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dyslexia status for each student row."""
    return _select_student_columns(
        spark, data_dir, as_of, "dyslexia_identified", "dyslexic_status"
    )


def reportable_years(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the years in US schools for each student row, before and after masking by status and grade."""
    return _select_student_columns(
        spark, data_dir, as_of, "max_years", "reported_years"
    )


def service_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the receiving-services flag for each student row."""
    return _select_student_columns(
        spark, data_dir, as_of, "parent_permission_codes", "receiving_services"
    )


def episode_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each student's learner status based on their effective episode."""
    return _select_episode_columns(spark, data_dir, as_of, "learner_status")


def imported_permission_codes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each student's source and imported permission codes."""
    return _select_episode_columns(
        spark,
        data_dir,
        as_of,
        "current_parent_permission_code",
        "final_permission_code",
    )


def monitoring_years(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the monitoring year of every student who has exited."""
    exited = summarize_history(
        drop_remarks(read_extract(spark, data_dir, HISTORY))
    ).filter("exited")
    return exited.select(
        *STUDENT_KEY,
        "exit_date",
        monitoring_status(F.col("last_end"), as_of).alias("monitoring_year")
    )
