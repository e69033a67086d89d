"""Predict the oral proficiency level for records where it is missing or unrecognised.

The model is naive Bayes over binned numeric scores. It is trained in a single counting pass, and a missing or
invalid score contributes no feature.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import (
    contains_pattern,
    parse_lenient_score,
    strip_leading_zeros,
)
from rollbook.models.training import (
    save_and_reload_model,
    save_report,
    add_prior_examples,
)
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.assessments import RANKED_LEVELS
from rollbook.sources.layouts import ASSESSMENTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_extract

LEVELS = list(RANKED_LEVELS)

# Bin width, in points, for each score column.
BAND_WIDTHS = {
    "oral_scaled_score": 10,
    "oral_raw_score": 2,
    "oral_percentile": 3,
    "oral_plac_nce": 2,
}
_NUM_HASH_FEATURES = 2**13


def _add_features(tests_df: DataFrame) -> DataFrame:
    bins = {
        name: F.concat(
            F.lit(f"{name}="), F.floor(parse_lenient_score(F.col(name)) / width)
        )
        for name, width in BAND_WIDTHS.items()
    }
    # Cross with grade, because the same scaled score means a lower level in a higher grade.
    bins["oral_scaled_score"] = F.concat(
        strip_leading_zeros(F.col("grade_assessed")), bins["oral_scaled_score"]
    )
    binned_df = tests_df.withColumn("bands", F.array_compact(F.array(*bins.values())))
    return HashingTF(
        inputCol="bands", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(binned_df)


def fit_level_model(tests_df: DataFrame) -> NaiveBayesModel:
    """Train on the tests that have one of the known levels."""
    level_position = F.array_position(F.lit(LEVELS), F.col("oral_prof_level"))
    train_df = add_prior_examples(
        tests_df.filter(level_position > 0).withColumn("label", level_position - 1),
        len(LEVELS),
    )
    return NaiveBayes(weightCol="weight", smoothing=0.05).fit(_add_features(train_df))


def predict_levels(model: NaiveBayesModel, tests_df: DataFrame) -> DataFrame:
    """Add a `predicted_level` column. Use `NaiveBayesModel.load` to load a saved model."""
    level = F.lit(LEVELS)[F.col("prediction").cast("int")]
    return model.transform(_add_features(tests_df)).select(
        *tests_df.columns, level.alias("predicted_level")
    )


def propose_levels(assessments_df: DataFrame, output_dir: str) -> DataFrame:
    """Train and save the model, then predict levels for the tests that were not used in training.

    Students whose id ends in 0 or 5 are held out to measure accuracy.
    """
    level = F.col("oral_prof_level")
    tests_df = assessments_df.withColumns(
        {
            "held_out": contains_pattern(F.col("local_student_id"), r"[05]\z"),
            "known_level": F.when(level.isin(LEVELS), level),
        }
    )
    model = save_and_reload_model(
        assessments_df.sparkSession,
        fit_level_model(tests_df.filter(~F.col("held_out"))),
        output_dir,
    )
    unseen_df = tests_df.filter(F.col("held_out") | F.col("known_level").isNull())
    predictions_df = materialize(
        predict_levels(model, unseen_df).select(
            "row_id", "held_out", "known_level", "predicted_level"
        )
    )

    is_correct = (F.col("predicted_level") == F.col("known_level")).cast("double")
    report_df = drop_null_rows(predictions_df, "known_level").agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )
    save_report(assessments_df.sparkSession, report_df.first().asDict(), output_dir)
    return predictions_df


def proficiency_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict proficiency levels for the unlabelled and held-out oral tests."""
    return propose_levels(
        read_extract(spark, data_dir, ASSESSMENTS), new_temp_path(spark, "level-model")
    )
