"""Forecast each student's next score to help detect results filed under the wrong student.

A linear regression predicts the change from the latest score. It models yearly growth and regression towards both
the student's mean and the test's mean. It is solved in a single pass over the training data.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.models.training import (
    build_feature_vector,
    save_and_reload_model,
    save_report,
    add_prior_examples,
)
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.reports.scores import with_test_year
from rollbook.sources.layouts import RESULTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_table

FORECAST_YEAR = 2021
SERIES_KEY = ("student_id", "assessment_type")


def build_forecast_examples(results_df: DataFrame, last_year: int) -> DataFrame:
    """Return running statistics, `next_year` and `next_score` per student, test type and year before `last_year`."""
    yearly_df = (
        with_test_year(drop_null_rows(results_df, "student_id", "scale_score"))
        .filter(F.col("test_year") <= last_year)
        .groupBy(*SERIES_KEY, "test_year")
        .agg(F.avg("scale_score").alias("score"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("test_year")
    examples_df = yearly_df.withColumns(
        {
            "years": F.count("*").over(series_window),
            "mean_score": F.avg("score").over(series_window),
            "mean_year": F.avg("test_year").over(series_window),
            "next_year": F.lead("test_year").over(series_window),
            "next_score": F.lead("score").over(series_window),
        }
    )
    return examples_df.filter(F.col("test_year") < last_year)


def _build_features(target_year: Column) -> Column:
    score = F.col("score")
    year = F.col("test_year")
    num_years = F.col("years")
    numeric_features = [
        target_year - year,
        year - F.col("mean_year"),
        F.col("mean_score") - score,
        score,
        1 / num_years,
        score / num_years,
    ]
    return build_feature_vector(numeric_features, category=F.col("assessment_type"))


def forecast_scores(
    results_df: DataFrame, output_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Train on the years before `year`, save the model, and forecast `year` for each student and test type.

    The report compares the forecast's RMSE with that of a naive baseline that repeats the previous score.
    """
    examples_df = materialize(build_forecast_examples(results_df, year))
    is_training_row = is_true(F.col("next_year") < year)
    train_df = add_prior_examples(
        examples_df.filter(is_training_row).withColumn(
            "label", F.col("next_score") - F.col("score")
        ),
        labels=2,
    )
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    fitted_model = regression.fit(
        train_df.withColumn("features", _build_features(F.col("next_year")))
    )
    model = save_and_reload_model(results_df.sparkSession, fitted_model, output_dir)
    forecasts_df = model.transform(
        examples_df.filter(~is_training_row).withColumn(
            "features", _build_features(F.lit(year))
        )
    ).select(
        *SERIES_KEY,
        F.col("score").alias("previous_score"),
        F.col("next_score").alias("actual_score"),
        (F.col("score") + F.col("prediction")).alias("predicted_score"),
    )
    rmse_aggs = [
        F.sqrt(F.avg((F.col(name) - F.col("actual_score")) ** 2)).alias(f"{name}_error")
        for name in ("predicted_score", "previous_score")
    ]
    report_df = forecasts_df.agg(
        F.count("actual_score").alias("compared_rows"), *rmse_aggs
    )
    save_report(results_df.sparkSession, report_df.first().asDict(), output_dir)
    return forecasts_df


def next_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's predicted, previous and actual scores."""
    return forecast_scores(
        read_table(spark, data_dir, RESULTS), new_temp_path(spark, "score-model")
    )
