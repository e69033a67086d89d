"""Test the models for prediction coverage, held-out performance and data leakage."""

import json

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.models import sql
from rollbook.models.duplicates import duplicate_match_model, score_pairs
from rollbook.models.exits import PREDICTION_DAY, exit_likelihood_model, predict_exits
from rollbook.models.forecast import forecast_scores, next_score_forecast
from rollbook.models.proficiency import (
    LEVELS,
    predict_levels,
    proficiency_level_model,
    propose_levels,
)
from rollbook.models.training import compute_roc_report
from rollbook.operators.changes import update_where
from rollbook.sources.layouts import (
    ASSESSMENTS,
    HISTORY,
    STUDENT_MASTER,
    RESULTS,
    CORRECTION_REQUESTS,
)
from rollbook.sources.tables import read_extract, read_table
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql


def read_report(output_dir) -> dict:
    [path] = (output_dir / "report").glob("part-*")
    return json.loads(path.read_text())


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("job", "subjects", "prediction", "valid"),
    [
        (
            proficiency_level_model,
            sql.TESTS_TO_LEVEL,
            "predicted_level",
            f"IN {tuple(LEVELS)}",
        ),
        (
            next_score_forecast,
            sql.SCORES_TO_FORECAST,
            "predicted_score",
            "BETWEEN -1e300 AND 1e300",
        ),
        (
            exit_likelihood_model,
            sql.LEARNERS_TO_FOLLOW,
            "exit_probability",
            "BETWEEN 0 AND 1",
        ),
        (
            duplicate_match_model,
            sql.PAIRS_TO_SCORE,
            "match_probability",
            "BETWEEN 0 AND 1",
        ),
    ],
    ids=["levels", "scores", "exits", "matches"],
)
def test_every_eligible_row_gets_valid_prediction(
    spark, data_dir, job, subjects, prediction, valid
):
    predictions_df = job(spark, data_dir)
    assert_matches_sql(
        predictions_df.where(f"{prediction} {valid}").drop(prediction),
        subjects,
        data_dir,
    )


def test_proficiency_model_is_accurate_and_saved_model_scores_new_data(
    spark, large_dir, tmp_path
):
    predictions = (
        propose_levels(read_extract(spark, large_dir, ASSESSMENTS), str(tmp_path))
        .dropna()
        .toPandas()
    )
    accuracy = (predictions.known_level == predictions.predicted_level).mean()
    assert accuracy >= 0.8
    assert read_report(tmp_path) == {
        "held_out_rows": len(predictions),
        "accuracy": pytest.approx(accuracy),
    }

    new_assessments_df = make_df(
        spark,
        ASSESSMENTS,
        "oral_raw_score oral_percentile",
        ("8", "<1"),
        ("ABS", ">99"),
    )
    levels_df = predict_levels(
        NaiveBayesModel.load(f"{tmp_path}/model"), new_assessments_df
    )
    assert collect_sorted(levels_df, "row_id predicted_level") == [
        (1, "Beginning"),
        (2, "Advanced"),
    ]


def test_proficiency_model_does_not_leak_held_out_labels(spark, sample_dir, tmp_path):
    assessments_df = read_extract(spark, sample_dir, ASSESSMENTS)
    relabelled_df = update_where(
        assessments_df,
        F.right("local_student_id", F.lit(1)).isin("0", "5"),
        {"oral_prof_level": "Beginning"},
    )
    expected = collect_sorted(
        proficiency_level_model(spark, sample_dir), "row_id predicted_level"
    )
    assert (
        collect_sorted(
            propose_levels(relabelled_df.repartition(3), str(tmp_path)),
            "row_id predicted_level",
        )
        == expected
    )


def test_forecast_beats_previous_score_baseline(spark, large_dir, tmp_path):
    forecasts = (
        forecast_scores(read_table(spark, large_dir, RESULTS), str(tmp_path))
        .dropna()
        .toPandas()
    )
    rmse = {
        f"{name}_error": ((forecasts[name] - forecasts.actual_score) ** 2).mean() ** 0.5
        for name in ("predicted_score", "previous_score")
    }
    assert rmse["predicted_score_error"] <= 0.85 * rmse["previous_score_error"]
    assert read_report(tmp_path) == pytest.approx(
        {"compared_rows": len(forecasts), **rmse}
    )
    assert LinearRegressionModel.load(f"{tmp_path}/model").coefficients[0] > 0


def test_forecast_does_not_leak_target_year_data(spark, sample_dir, tmp_path):
    prior_years_df = read_table(spark, sample_dir, RESULTS).where(
        "year(assessment_date) < 2021"
    )
    columns = "student_id assessment_type predicted_score"
    expected = [
        pytest.approx(row)
        for row in collect_sorted(next_score_forecast(spark, sample_dir), columns)
    ]
    assert (
        collect_sorted(forecast_scores(prior_years_df, str(tmp_path)), columns)
        == expected
    )


def test_exit_model_meets_auc_threshold(spark, large_dir, tmp_path):
    inputs = read_extract(spark, large_dir, HISTORY), read_extract(
        spark, large_dir, ASSESSMENTS
    )
    predictions = predict_exits(*inputs, str(tmp_path)).toPandas()
    auc = area_under_roc(predictions.exited, predictions.exit_probability)
    assert auc >= 0.68
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numClasses == 2


def test_exit_model_does_not_leak_future_data(spark, sample_dir, tmp_path):
    def is_on_or_after_cutoff(column_name):
        return parse_date(F.col(column_name)) >= F.lit(PREDICTION_DAY)

    history_df = read_extract(spark, sample_dir, HISTORY)
    assessments_df = read_extract(spark, sample_dir, ASSESSMENTS)
    history_df = update_where(
        history_df,
        is_on_or_after_cutoff("lep_end_date"),
        {"lep_end_date": "2030-01-01"},
    )
    assessments_df = update_where(
        assessments_df,
        is_on_or_after_cutoff("oral_test_date"),
        {"oral_plac_nce": "1", "oral_percentile": "1"},
    )
    columns = "district local_student_id exit_probability"
    expected = [
        pytest.approx(row, abs=1e-6)
        for row in collect_sorted(exit_likelihood_model(spark, sample_dir), columns)
    ]
    assert (
        collect_sorted(
            predict_exits(history_df, assessments_df, str(tmp_path)), columns
        )
        == expected
    )


def test_duplicate_model_meets_auc_threshold(spark, large_dir, tmp_path):
    inputs = read_table(spark, large_dir, STUDENT_MASTER), read_table(
        spark, large_dir, CORRECTION_REQUESTS
    )
    pairs = score_pairs(*inputs, str(tmp_path)).where("held_out").toPandas()
    auc = area_under_roc(pairs.ticketed, pairs.match_probability)
    assert auc >= 0.72
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numClasses == 2


def test_auc_is_exact_for_many_distinct_scores(spark):
    label = (F.col("id") % 2 == 1).alias("outcome")
    scored_df = spark.range(20_000).select(
        label, (F.col("id") / 20_000).alias("chance")
    )
    assert compute_roc_report(scored_df, "outcome", "chance")[
        "area_under_roc"
    ] == pytest.approx(10_001 / 20_000, abs=1e-9)
