"""Predict which current learners will exit the program within a year.

The model is trained on the previous year's cohort, using only data available before the prediction date, and is
evaluated against the outcomes of the following year.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.text import parse_lenient_score
from rollbook.models.training import (
    build_feature_vector,
    fit_logistic_regression,
    compute_roc_report,
    save_and_reload_model,
    save_report,
    add_probability,
)
from rollbook.plans.timeline import (
    DAYS_PER_PROGRAM_YEAR,
    parse_test_dates,
    parse_episode_dates,
    final_exit_date,
)
from rollbook.sources.layouts import ASSESSMENTS, HISTORY, STUDENT_KEY
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_extract

PREDICTION_DAY = date(2021, 3, 1)
# Midpoint of both the percentile and normal curve equivalent (NCE) scales. Untested students are imputed as average.
_AVERAGE_SCORE = 50


def _aggregate_tests_before(cutoff_date: Column) -> Column:
    """Aggregate a student's oral tests before `cutoff_date` into a struct of summary statistics."""
    is_before_cutoff = F.col("test_day") < cutoff_date
    centered_score = F.when(is_before_cutoff, F.col("standing"))
    return F.struct(
        F.count_if(is_before_cutoff).alias("count"),
        F.max(F.when(is_before_cutoff, F.col("test_day"))).alias("last_day"),
        F.avg(centered_score).alias("mean_standing"),
        F.max(F.when(centered_score.isNotNull(), F.struct("test_day", "standing")))[
            "standing"
        ].alias("last_standing"),
    )


def _build_cohort(
    students_df: DataFrame, as_of_date: Column, exit_date_col: str, tests_col: str
) -> DataFrame:
    """Return the learners active on `as_of_date`, with point-in-time features and whether they exited within a year."""
    learners_df = students_df.filter(
        (F.col("first_start") < as_of_date)
        & ~is_true(F.col(exit_date_col) < as_of_date)
    )
    return learners_df.select(
        *STUDENT_KEY,
        is_true(F.col(exit_date_col) < F.add_months(as_of_date, 12)).alias("exited"),
        "home_lang",
        (F.datediff(as_of_date, "first_start") / DAYS_PER_PROGRAM_YEAR).alias(
            "years_in_program"
        ),
        (F.datediff(as_of_date, f"{tests_col}.last_day") / DAYS_PER_PROGRAM_YEAR).alias(
            "years_since_test"
        ),
        F.col(tests_col).alias("tests"),
    )


def _build_features() -> Column:
    years = F.col("years_in_program")
    test_stats = F.col("tests")
    numeric_features = [
        F.log1p(years),
        F.least(years, F.lit(1)),
        F.least(years, F.lit(3)),
        test_stats["count"] > 0,
        F.log1p(test_stats["count"]),
        F.log1p("years_since_test"),
        test_stats["mean_standing"],
        test_stats["last_standing"],
    ]
    return build_feature_vector(numeric_features, category=F.col("home_lang"))


def predict_exits(
    history_df: DataFrame,
    assessments_df: DataFrame,
    output_dir: str,
    as_of_date: date = PREDICTION_DAY,
) -> DataFrame:
    """Train and save the model, then return the `exit_probability` and outcome for each learner on `as_of_date`."""
    cutoff = F.lit(as_of_date)
    train_cutoff = F.add_months(cutoff, -12)
    start, end = F.col("start"), F.col("end")
    enrollment_df = (
        parse_episode_dates(history_df)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.min(start).alias("first_start"),
            F.min_by(
                "home_lang", F.when(start.isNotNull(), F.struct("start", "row_id"))
            ).alias("home_lang"),
            final_exit_date(start, end).alias("exit_day"),
            final_exit_date(
                F.when(start < cutoff, start), F.when(end < cutoff, end)
            ).alias("known_exit_day"),
        )
    )
    score = F.coalesce(
        parse_lenient_score(F.col("oral_plac_nce")),
        parse_lenient_score(F.col("oral_percentile")),
    )
    test_stats_df = (
        parse_test_dates(assessments_df)
        .withColumn("standing", score - _AVERAGE_SCORE)
        .groupBy(*STUDENT_KEY)
        .agg(
            _aggregate_tests_before(cutoff).alias("tests_now"),
            _aggregate_tests_before(train_cutoff).alias("tests_then"),
        )
    )
    students_df = materialize(
        enrollment_df.filter(F.col("first_start") < cutoff).join(
            test_stats_df, list(STUDENT_KEY), "left"
        )
    )

    train_df = _build_cohort(students_df, train_cutoff, "known_exit_day", "tests_then")
    model = save_and_reload_model(
        history_df.sparkSession,
        fit_logistic_regression(train_df, _build_features(), "exited"),
        output_dir,
    )
    scored_df = add_probability(
        model,
        _build_cohort(students_df, cutoff, "exit_day", "tests_now"),
        _build_features(),
        "exit_probability",
    )
    save_report(
        history_df.sparkSession,
        compute_roc_report(scored_df, "exited", "exit_probability"),
        output_dir,
    )
    return scored_df.select(*STUDENT_KEY, "exited", "exit_probability")


def exit_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-year exit probability and actual outcome for each learner active on `PREDICTION_DAY`."""
    history_df = read_extract(spark, data_dir, HISTORY)
    assessments_df = read_extract(spark, data_dir, ASSESSMENTS)
    return predict_exits(history_df, assessments_df, new_temp_path(spark, "exit-model"))
