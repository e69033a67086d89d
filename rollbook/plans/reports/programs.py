"""Program reports: assessment backlog, upcoming status changes, spells, monthly census and time to exit."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions import learners
from rollbook.functions.dates import (
    elapsed_days,
    month_index_to_date,
    to_month_index,
    parse_timestamp,
)
from rollbook.operators.intervals import merge_intervals
from rollbook.operators.joins import join_first_rows
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.history import classify_students, drop_remarks
from rollbook.plans.consolidation.roster import (
    ROSTER_STUDENT_KEY,
    rename_supplement_key,
    filter_student_accounts,
)
from rollbook.plans.timeline import (
    DAYS_PER_PROGRAM_YEAR,
    parse_episode_dates,
    final_exit_date,
)
from rollbook.sources.layouts import HISTORY, STUDENT_KEY, STUDENTS, SUPPLEMENT, USERS
from rollbook.sources.tables import read_extract

NOTICE_DAYS = 30


def count_backlog(
    supplement: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Count students awaiting assessment per school and week since enrolment, with the longest wait in days."""
    status = learners.derive_roster_status(
        F.col("lep_status"), F.col("parent_permission_code")
    )
    is_waiting = learners.needs_assessment(
        status, F.col("home_language"), F.col("student_language")
    )
    wait_days = elapsed_days(parse_timestamp(F.col("date_enrolled_district")), as_of)
    wait_times = drop_null_rows(rename_supplement_key(supplement), "sourced_id").select(
        "row_id",
        *ROSTER_STUDENT_KEY,
        is_waiting.alias("waiting"),
        F.when(is_waiting, wait_days).alias("wait"),
    )
    student_schools = filter_student_accounts(users).select(
        "row_id", *ROSTER_STUDENT_KEY, "school_code"
    )
    return (
        join_first_rows([wait_times, student_schools], ROSTER_STUDENT_KEY)
        .filter("waiting")
        .groupBy(
            "district",
            "school_code",
            learners.derive_enrolment_week(F.col("wait")).alias("wait_bucket"),
        )
        .agg(F.count("*").alias("student_count"), F.max("wait").alias("longest_wait"))
    )


def identification_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return per-school counts of unassessed students whose language is not recorded as English."""
    return count_backlog(
        read_extract(spark, data_dir, SUPPLEMENT),
        read_extract(spark, data_dir, USERS),
        as_of,
    )


def forecast_status_changes(
    students: DataFrame,
    history: DataFrame,
    as_of: datetime,
    horizon_days: int = NOTICE_DAYS,
) -> DataFrame:
    """Return students the history job will move to `coming_status` within `horizon_days`, assuming no new records."""
    future_status = learners.derive_history_status(as_of + timedelta(days=horizon_days))
    classified = classify_students(students, drop_remarks(history), as_of).withColumn(
        "coming_status", future_status
    )
    status_changes = classified.filter(
        F.col("coming_status") != F.col("learner_status")
    )
    return status_changes.select(
        *STUDENT_KEY, "school_code", "learner_status", "coming_status"
    ).distinct()


def upcoming_status_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return students whose monitoring year or assessment period ends soon, so that schools can act in advance."""
    return forecast_status_changes(
        read_extract(spark, data_dir, STUDENTS),
        read_extract(spark, data_dir, HISTORY),
        as_of,
    )


def _clip_episodes(history: DataFrame, as_of: datetime) -> DataFrame:
    """Cap episode end dates at the as-of date, which also closes open-ended episodes."""
    return parse_episode_dates(history).select(
        *STUDENT_KEY, "start", F.least("end", F.lit(as_of.date())).alias("end")
    )


def merge_spells(history: DataFrame, as_of: datetime) -> DataFrame:
    """Merge each student's overlapping or adjacent episodes into spells, with the gap in days before each spell."""
    episodes = _clip_episodes(history, as_of).filter(F.col("start") <= F.col("end"))
    return merge_intervals(episodes, STUDENT_KEY, gap=F.lit(1)).select(
        *STUDENT_KEY,
        F.col("run_no").alias("spell_no"),
        F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"),
        F.col("weight").alias("episode_count"),
        (F.datediff("start", "previous_end") - 1).alias("gap_days"),
    )


def program_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Every student's continuous spells in the program."""
    return merge_spells(read_extract(spark, data_dir, HISTORY), as_of)


def compute_monthly_census(history: DataFrame, as_of: datetime) -> DataFrame:
    """Count students in the program on the first of each month per district, plus those who joined and left.

    To avoid exploding students into one row per month, each run of consecutive census dates emits one entry event
    and at most one exit event. The counts are running sums over each district's months.
    """
    as_of_month = to_month_index(F.lit(as_of.date()))
    month_ranges = _clip_episodes(history, as_of).withColumns(
        {
            "start": to_month_index(F.date_sub("start", 1)) + 1,
            "end": to_month_index(F.col("end")),
        }
    )
    merged_ranges = merge_intervals(
        month_ranges.filter(F.col("start") <= F.col("end")), STUDENT_KEY, gap=F.lit(1)
    )
    monthly_changes = (
        merged_ranges.select(
            "district",
            F.posexplode(F.array("start", F.col("end") + 1)).alias(
                "departure", "month"
            ),
        )
        .filter(F.col("month") <= as_of_month)
        .groupBy("district", "month")
        .agg(
            F.count_if(F.col("departure") == 0).alias("joined"),
            F.count_if(F.col("departure") == 1).alias("left"),
        )
    )
    district_window = Window.partitionBy("district").orderBy("month")
    running_totals = monthly_changes.withColumns(
        {
            "learner_count": F.sum(F.col("joined") - F.col("left")).over(
                district_window
            ),
            "until": F.coalesce(F.lead("month").over(district_window) - 1, as_of_month),
        }
    )
    is_change_month = F.col("census_month") == F.col("month")
    census = running_totals.withColumn(
        "census_month", F.explode(F.sequence("month", "until"))
    ).select(
        "district",
        month_index_to_date(F.col("census_month")).alias("census_day"),
        "learner_count",
        F.when(is_change_month, F.col("joined")).otherwise(0).alias("joined_count"),
        F.when(is_change_month, F.col("left")).otherwise(0).alias("left_count"),
    )
    return census.filter((F.col("learner_count") > 0) | (F.col("left_count") > 0))


def monthly_learner_census(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each district's learner count on the first day of every month."""
    return compute_monthly_census(read_extract(spark, data_dir, HISTORY), as_of)


def estimate_survival_curve(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of learners remaining after each program year, per home language.

    Students who have not exited are right-censored: they count as at risk for as long as they have been observed.
    """
    as_of_date = F.lit(as_of.date())
    days_observed = F.datediff(F.least("exit_day", as_of_date), "first_start")
    students = (
        parse_episode_dates(history)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.min("start").alias("first_start"),
            final_exit_date(F.col("start"), F.col("end")).alias("exit_day"),
            F.max_by("home_lang", "row_id").alias("home_lang"),
        )
    )
    yearly_counts = (
        students.filter(F.col("first_start") <= as_of_date)
        .groupBy(
            "home_lang",
            (F.floor(days_observed / DAYS_PER_PROGRAM_YEAR) + 1)
            .cast("int")
            .alias("program_year"),
        )
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("exit_day") <= as_of_date).alias("exit_count"),
        )
    )
    language_window = Window.partitionBy("home_lang").orderBy("program_year")
    at_risk = F.sum("students").over(
        language_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival_probability = F.product(1 - F.col("exit_count") / F.col("at_risk")).over(
        language_window
    )
    return yearly_counts.withColumn("at_risk", at_risk).select(
        "home_lang",
        "program_year",
        "at_risk",
        "exit_count",
        survival_probability.alias("remaining_share"),
    )


def time_to_exit_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the survival curve of time to program exit for each home language."""
    return estimate_survival_curve(read_extract(spark, data_dir, HISTORY), as_of)
