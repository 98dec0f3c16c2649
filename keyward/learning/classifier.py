"""Logistic regression on a `features` column of type `array<double>`."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.measures import round_estimate


def fit_classifier(
    examples_df: DataFrame, n_features: int, penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression with an L2 `penalty` on the `features`, `label` (0 or 1) and `weight` columns.

    If either class is missing, fall back to a model that predicts 0.5 for every row.
    """
    training_df = examples_df.select("features", "label", "weight")
    if tuple(training_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        training_df = examples_df.sparkSession.range(2, numPartitions=1).select(
            F.array_repeat(F.lit(0.0), n_features).alias("features"),
            F.col("id").alias("label"),
            F.lit(1).alias("weight"),
        )
    estimator = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4)
    return estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Replace `features` with `output_col`, the predicted probability of the positive class."""
    scored_df = model.transform(df.withColumn("features", array_to_vector("features")))
    return scored_df.select(
        *df.drop("features").columns,
        round_estimate(vector_to_array("probability")[1]).alias(output_col),
    )
