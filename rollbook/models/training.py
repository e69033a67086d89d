"""Shared helpers for training, evaluating and saving models."""

import json
import logging
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.storage import staged

logger = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)

_PRIOR_WEIGHT = 0.01


def build_feature_vector(
    numeric_features: Sequence[Column],
    category: Column | None = None,
    num_buckets: int = 32,
) -> Column:
    """Assemble a vector of numeric features, with nulls as 0, followed by a hashed one-hot encoding of `category`."""
    values = F.array(
        *[
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in numeric_features
        ]
    )
    if category is not None:
        bucket = F.pmod(F.xxhash64(category), F.lit(num_buckets)).cast("int")
        values = F.concat(
            values,
            F.array_insert(
                F.array_repeat(F.lit(0.0), num_buckets - 1), bucket + 1, F.lit(1.0)
            ),
        )
    return array_to_vector(values)


def add_prior_examples(examples_df: DataFrame, labels: int) -> DataFrame:
    """Cast `label` and `weight` (default 1) to double, and append one low-weight, otherwise null row per label.

    This uniform prior lets a model be fitted even when some label has no examples yet.
    """
    prior_df = examples_df.sparkSession.range(labels, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(_PRIOR_WEIGHT).alias("weight")
    )
    weight = F.col("weight") if "weight" in examples_df.columns else F.lit(1)
    weighted_df = examples_df.withColumns(
        {"label": F.col("label").cast("double"), "weight": weight.cast("double")}
    )
    return weighted_df.unionByName(prior_df, allowMissingColumns=True)


def fit_logistic_regression(
    examples_df: DataFrame, features: Column, label_col: str
) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression to predict the boolean column `label_col`."""
    train_df = add_prior_examples(
        examples_df.withColumn("label", F.col(label_col)), labels=2
    ).withColumn("features", features)
    return LogisticRegression(
        weightCol="weight", regParam=0.01, tol=1e-4, maxIter=50
    ).fit(train_df)


def add_probability(
    model: LogisticRegressionModel, df: DataFrame, features: Column, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    scored_df = model.transform(df.withColumn("features", features))
    return scored_df.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def compute_roc_report(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the positive and negative label counts and, if both classes are present, the area under the ROC curve."""
    positives, negatives = scored_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    auc = None
    if positives and negatives:
        labelled_df = scored_df.withColumn("label", F.col(label_col).cast("double"))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, numBins=0
        ).evaluate(labelled_df)
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def save_and_reload_model(
    spark: SparkSession, model: Fitted, output_dir: str
) -> Fitted:
    """Save the model under `output_dir` and return the reloaded copy.

    Scoring uses the saved model. Unlike a freshly fitted one, it has no training summary, which would be serialized
    into every task along with the Spark session it references.
    """
    with staged(spark, f"{output_dir}/model") as staging_path:
        model.save(staging_path)
    return type(model).load(f"{output_dir}/model")


def save_report(
    spark: SparkSession, report: Mapping[str, float | None], output_dir: str
) -> None:
    """Log a model's metrics and save them under `output_dir` as a single line of JSON."""
    report_json = json.dumps(dict(report))
    logger.info("model in %s: %s", output_dir, report_json)
    with staged(spark, f"{output_dir}/report") as staging_path:
        spark.range(1, numPartitions=1).select(F.lit(report_json)).write.text(
            staging_path
        )
