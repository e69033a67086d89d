"""Compare current and former learners' test scores with those of district peers who were never in the program."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import completed_years
from rollbook.functions.learners import FULLY_EXITED, MONITORING_YEARS
from rollbook.functions.logic import first_match, is_true
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.history import summarize_history, drop_remarks
from rollbook.sources.layouts import HISTORY, STUDENT_MASTER, RESULTS, STUDENT_KEY
from rollbook.sources.storage import materialize
from rollbook.sources.tables import read_extract, read_table

NEVER_SERVED = "Never Served"


def program_stage(
    reference_date: Column, first_start: Column, exit_date: Column
) -> Column:
    """Return a student's program stage on `reference_date`. Inputs are calendar dates, without a time of day."""
    years_since_exit = completed_years(exit_date, reference_date)
    return first_match(
        [
            (first_start.isNull(), NEVER_SERVED),
            (reference_date < first_start, "Before Program"),
            (~is_true(reference_date > exit_date), "Not Exited"),
            *[
                (years_since_exit < year, label)
                for year, label in enumerate(MONITORING_YEARS, 1)
            ],
        ],
        default=FULLY_EXITED,
    )


def compare_outcomes(
    results: DataFrame, master: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute result count, student count and mean score per district, test type, year and program stage.

    `peer_score` is the mean score of never-served students. Results are pre-aggregated per student, test type and
    day before any join, so a catch-all student ID shrinks to a few rows and does not skew the join.
    """
    daily_totals = (
        drop_null_rows(
            results, "student_id", "assessment_type", "assessment_date", "scale_score"
        )
        .groupBy(
            "student_id",
            "assessment_type",
            F.col("assessment_date").cast("date").alias("day"),
        )
        .agg(F.count("*").alias("results"), F.sum("scale_score").alias("points"))
    )
    student_keys = (
        drop_null_rows(master, "local_student_id")
        .groupBy("student_id")
        .agg(F.min(F.struct(*STUDENT_KEY)).alias("owner"))
    )
    reporting_districts = broadcast_if_small(
        materialize(history.select("district").distinct())
    )
    students = lookup(
        student_keys.select("student_id", "owner.*"),
        reporting_districts,
        ["district"],
        "semi",
    )
    date_cols = [F.col(name).cast("date") for name in ("first_start", "exit_date")]
    program_dates = summarize_history(history).select(*STUDENT_KEY, *date_cols)

    peer_group_key = ("district", "assessment_type", "test_year")
    stage = program_stage(F.col("day"), F.col("first_start"), F.col("exit_date"))
    peer_score = F.max(
        F.when(F.col("stage") == NEVER_SERVED, F.col("mean_score"))
    ).over(Window.partitionBy(*peer_group_key))
    return (
        lookup(
            daily_totals,
            lookup(students, program_dates, STUDENT_KEY),
            ["student_id"],
            "inner",
        )
        .withColumns({"test_year": F.year("day"), "stage": stage})
        .groupBy(*peer_group_key, "stage")
        .agg(
            F.sum("results").alias("result_count"),
            F.count_distinct("student_id").alias("student_count"),
            (F.sum("points") / F.sum("results")).alias("mean_score"),
        )
        .withColumn("peer_score", peer_score)
    )


def former_learner_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's test scores by the students' program stage on the test date."""
    results = read_table(spark, data_dir, RESULTS)
    master = read_table(spark, data_dir, STUDENT_MASTER)
    return compare_outcomes(
        results, master, drop_remarks(read_extract(spark, data_dir, HISTORY))
    )
