"""Predict which files will be read in the coming week.

The model is trained on features and labels shifted back one week, where the outcome is already known. Files with
identical features are aggregated into weighted examples, so the training set stays small regardless of store size.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.learning.classifier import fit_classifier, with_probability
from keyward.learning.history import count_history_days, hours_since
from keyward.operators.access import with_rule
from keyward.policy import Policy
from keyward.sources.workspace import materialize

# Maps each week offset from the cutoff to its read count column.
_READ_COLUMNS_BY_WEEK = {
    -3: "reads_3_weeks_before",
    -2: "reads_2_weeks_before",
    -1: "reads_week_before",
    0: "reads_held_out",
}


def weekly_reads(
    objects: DataFrame, allowed_requests: DataFrame, policy: Policy, cutoff: datetime
) -> DataFrame:
    """Return each listed file that matches a rule, with `n_past_reads`, weekly read counts and `n_weeks`.

    The weekly counts cover the weeks around the cutoff. `n_weeks` is the length of the log before the cutoff.
    """

    def is_before(week: int) -> Column:
        return F.col("ts") < times.timestamp_ntz_lit(cutoff + timedelta(weeks=week))

    downloads = allowed_requests.where(
        (F.col("action") == "read") & keys.is_file()
    ).select("object_key", "request_id", "ts")
    downloads = materialize(downloads.distinct().drop("request_id"), "downloads")
    read_counts = downloads.groupBy("object_key").agg(
        F.count_if(is_before(0)).alias("n_past_reads"),
        *(
            F.count_if(is_before(week + 1) & ~is_before(week)).alias(name)
            for week, name in _READ_COLUMNS_BY_WEEK.items()
        ),
    )
    n_days = count_history_days(
        downloads.select(
            hours_since(cutoff, F.col("ts")).alias("hour"), F.lit(1).alias("load")
        )
    )
    files = with_rule(objects.where(keys.is_file()), policy).where(
        F.col("rule_id").isNotNull()
    )
    file_reads = (
        files.select("object_key", "rule_id")
        .join(read_counts, "object_key", "left")
        .fillna(0)
    )
    return file_reads.withColumn("n_weeks", F.lit(n_days / 7))


def _feature_columns(policy: Policy, week: int) -> list[Column]:
    """Build a file's features as of the start of the given week.

    The features are its one-hot encoded rule, its read count in each of the last two weeks, its weekly read rate
    before the last week, and rule-by-reads interactions. Using a rate keeps that feature comparable when the model
    is applied to a longer history.
    """
    lag_1_reads = F.col(_READ_COLUMNS_BY_WEEK[week - 1])
    lag_2_reads = F.col(_READ_COLUMNS_BY_WEEK[week - 2])
    n_earlier_reads = F.col("n_past_reads") - sum(
        F.col(_READ_COLUMNS_BY_WEEK[offset]) for offset in range(week - 1, 0)
    )
    # Rounding keeps the number of distinct feature rows small.
    earlier_rate = F.round(
        n_earlier_reads / F.greatest(F.col("n_weeks") + week - 1, F.lit(1)), 3
    )
    rule_indicators = [
        (F.col("rule_id") == rule.rule_id).cast("double") for rule in policy.rules
    ]
    interactions = (
        indicator * F.log1p(lag_1_reads + earlier_rate) for indicator in rule_indicators
    )
    return [
        F.log1p(lag_1_reads),
        F.log1p(lag_2_reads),
        F.log1p(earlier_rate),
        *rule_indicators,
        *interactions,
    ]


def fit_read_model(files: DataFrame, policy: Policy) -> LogisticRegressionModel:
    """Fit a classifier on `weekly_reads` output, labelling files read in the last week before the cutoff."""
    features = _feature_columns(policy, week=-1)
    examples = files.groupBy(
        F.array(*features).alias("features"),
        (F.col(_READ_COLUMNS_BY_WEEK[-1]) > 0).cast("int").alias("label"),
    ).agg(F.count("*").alias("weight"))
    return fit_classifier(examples, len(features), penalty=0.001)


def predict_reads(
    files: DataFrame, model: LogisticRegressionModel, policy: Policy
) -> DataFrame:
    """Add the `probability` of at least one allowed read in the week starting at the cutoff."""
    return with_probability(
        files.withColumn("features", F.array(*_feature_columns(policy, week=0))),
        model,
        "probability",
    )


def compute_prediction_error(predictions: DataFrame) -> DataFrame:
    """Return the mean squared error on the held-out week for the model and for the best constant baseline."""
    was_read = (F.col(_READ_COLUMNS_BY_WEEK[0]) > 0).cast("double")
    return predictions.agg(
        F.count("*").alias("n_files"),
        F.avg(was_read).alias("share_read"),
        F.avg((F.col("probability") - was_read) ** 2).alias("squared_error"),
        F.var_pop(was_read).alias("constant_squared_error"),
    )
