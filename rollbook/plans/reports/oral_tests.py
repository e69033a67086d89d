"""Reports on oral proficiency tests: program status at test time and year-over-year level transitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.functions.dates import (
    MIN_PARSEABLE_DATE,
    OPEN_END_DATE,
    school_year,
    school_year_start,
)
from rollbook.functions.logic import first_match, is_true
from rollbook.operators.intervals import find_best_covering_interval
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import drop_null_rows, union_all
from rollbook.plans.consolidation.assessments import RANKED_LEVELS
from rollbook.plans.consolidation.history import ACTIVE_STATUS
from rollbook.plans.timeline import (
    parse_test_dates,
    parse_episode_dates,
    final_exit_date,
)
from rollbook.sources.layouts import ASSESSMENTS, HISTORY, STUDENT_KEY, STUDENTS
from rollbook.sources.storage import materialize
from rollbook.sources.tables import read_extract

HIGHEST_LEVEL = "Advanced"


def _day_number(date_col: Column) -> Column:
    return F.datediff(date_col, F.lit(MIN_PARSEABLE_DATE))


def match_tests_to_episodes(assessments: DataFrame, history: DataFrame) -> DataFrame:
    """Match each test to the latest-starting episode that covers its date, and derive the student's program state.

    `program_state` is `in_program`, `after_exit`, `before_start` or `no_episode`.
    """
    test_day_number = _day_number(F.col("test_day"))
    tests = materialize(
        parse_test_dates(assessments).select(
            "row_id", *STUDENT_KEY, test_day_number.alias("point")
        )
    )
    bounds = {
        "start": _day_number(F.col("start")),
        "end": _day_number(F.coalesce("end", F.lit(OPEN_END_DATE))),
    }
    episodes = materialize(
        parse_episode_dates(history)
        .withColumns(bounds)
        .select("row_id", *STUDENT_KEY, *bounds)
    )
    matches = find_best_covering_interval(
        tests,
        drop_null_rows(episodes, "start"),
        STUDENT_KEY,
        rank=F.struct("start", "row_id"),
    )
    program_state = first_match(
        [
            (F.col("best").isNotNull(), "in_program"),
            (F.col("first_start") <= F.col("point"), "after_exit"),
            (F.col("first_start").isNotNull(), "before_start"),
        ],
        default="no_episode",
    )
    return lookup(tests, matches, [*STUDENT_KEY, "point"]).select(
        "row_id",
        F.col("best.row_id").alias("history_row_id"),
        (F.col("point") - F.col("best.start")).alias("days_since_start"),
        program_state.alias("program_state"),
    )


def program_status_at_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oral test with the program episode that was active on the test date."""
    return match_tests_to_episodes(
        read_extract(spark, data_dir, ASSESSMENTS),
        read_extract(spark, data_dir, HISTORY),
    )


def find_current_learners(
    students: DataFrame, history: DataFrame, assessments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active students with no end date after `last_start`, with their latest test date and level up to `as_of`.

    `tested` indicates whether that test falls in the current school year. The three tables are unioned and grouped
    by student, which takes one shuffle and no join.
    """
    tests = parse_test_dates(assessments).filter(
        F.col("test_day") <= F.lit(as_of.date())
    )
    combined = union_all(
        [
            students.filter(F.col("student_status") == ACTIVE_STATUS).select(
                *STUDENT_KEY, F.lit(True).alias("active")
            ),
            parse_episode_dates(history).select(*STUDENT_KEY, "start", "end"),
            tests.select(
                *STUDENT_KEY,
                "test_day",
                "oral_prof_level",
                F.struct("tested_at", "row_id").alias("test_order")
            ),
        ]
    )
    per_student = combined.groupBy(*STUDENT_KEY).agg(
        F.bool_or("active").alias("active"),
        F.max("start").alias("last_start"),
        final_exit_date(F.col("start"), F.col("end")).alias("exit_day"),
        F.max("test_day").alias("last_test"),
        F.max_by("oral_prof_level", "test_order").alias("last_level"),
    )
    learners = per_student.filter(
        F.col("active") & F.col("last_start").isNotNull() & F.col("exit_day").isNull()
    )
    tested_this_year = is_true(F.col("last_test") >= F.lit(school_year_start(as_of)))
    return learners.select(
        *STUDENT_KEY,
        "last_start",
        "last_test",
        "last_level",
        tested_this_year.alias("tested")
    )


def _load_current_learners(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    extracts = [
        read_extract(spark, data_dir, layout)
        for layout in (STUDENTS, HISTORY, ASSESSMENTS)
    ]
    return find_current_learners(*extracts, as_of)


def untested_learners(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return learners with no oral test yet this school year, with the date of their most recent test."""
    return (
        _load_current_learners(spark, data_dir, as_of)
        .filter(~F.col("tested"))
        .select(*STUDENT_KEY, "last_start", "last_test")
    )


def reclassification_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return learners whose latest test this school year is at the highest level, for exit review by a committee."""
    is_candidate = F.col("tested") & (F.col("last_level") == HIGHEST_LEVEL)
    return (
        _load_current_learners(spark, data_dir, as_of)
        .filter(is_candidate)
        .select(*STUDENT_KEY, "last_start", "last_test")
    )


def count_transitions(assessments: DataFrame) -> DataFrame:
    """Count students per district for each proficiency level transition between consecutive school years.

    A student's level for a year comes from their latest test in that year. `student_share` is the fraction of
    students with the same district, school year and `from_level` who made the transition.
    """
    yearly_levels = (
        parse_test_dates(
            assessments.filter(F.col("oral_prof_level").isin(*RANKED_LEVELS))
        )
        .groupBy(*STUDENT_KEY, school_year(F.col("test_day")).alias("school_year"))
        .agg(
            F.max_by("oral_prof_level", F.struct("tested_at", "row_id")).alias(
                "to_level"
            )
        )
    )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("school_year")
    is_consecutive = (
        F.lag("school_year").over(student_window) == F.col("school_year") - 1
    )
    transitions = drop_null_rows(
        yearly_levels.withColumn(
            "from_level", F.when(is_consecutive, F.lag("to_level").over(student_window))
        ),
        "from_level",
    )
    cohort_key = ("district", "school_year", "from_level")
    counts = transitions.groupBy(*cohort_key, "to_level").agg(
        F.count("*").alias("student_count")
    )
    cohort_size = F.sum("student_count").over(Window.partitionBy(*cohort_key))
    return counts.withColumn("student_share", F.col("student_count") / cohort_size)


def proficiency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year transition counts between oral proficiency levels."""
    return count_transitions(read_extract(spark, data_dir, ASSESSMENTS))
