"""Classify accounts as abusive or benign from their behaviour.

The features cover probing, mass deletion, scraping other users' folders and account takeover. Most are
computed as both a total and a peak, because abuse tends to come in bursts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.learning.classifier import fit_classifier
from keyward.operators.access import flag_granted
from keyward.operators.identities import attribute_auth_events, get_known_identities
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.policy import Policy

_BURST_MINUTES = 10
_COUNT_METRICS = ("requests", "denied", "deletes", "other_owners", "dot_segments")
FEATURES = (
    *(f"{stat}_{name}" for stat in ("n", "peak") for name in _COUNT_METRICS),
    "n_sign_ins",
    "n_failed_sign_ins",
)


def build_identity_features(
    requests_df: DataFrame,
    auth_events_df: DataFrame,
    identities_df: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return each known identity with `created_at`, `abuse_label`, `n_denied` and log-transformed `features`."""
    events_df = flag_granted(requests_df, policy).select(
        "identity_id",
        "request_id",
        times.floor_to_minutes(F.col("ts"), _BURST_MINUTES).alias("period"),
        "granted",
        (F.col("action") == "delete").alias("is_delete"),
        F.when(F.col("owner_id") != F.col("identity_id"), F.col("owner_id")).alias(
            "other_owner"
        ),
        keys.has_dot_segment().alias("has_dot_segment"),
    )
    request_stats_df = (
        events_df.distinct()
        .groupBy("identity_id", "period")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("granted")).alias("denied"),
            F.count_if("is_delete").alias("deletes"),
            F.count_distinct("other_owner").alias("other_owners"),
            F.count_if("has_dot_segment").alias("dot_segments"),
        )
        .groupBy("identity_id")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in _COUNT_METRICS),
            *(F.max(name).alias(f"peak_{name}") for name in _COUNT_METRICS),
        )
    )
    sign_in_stats_df = (
        attribute_auth_events(auth_events_df, identities_df)
        .groupBy("identity_id")
        .agg(
            F.count_if(F.col("kind") == "sign_in").alias("n_sign_ins"),
            F.count_if(F.col("kind") == "sign_in_failed").alias("n_failed_sign_ins"),
        )
    )
    return (
        get_known_identities(identities_df, "created_at", "abuse_label")
        .join(request_stats_df, "identity_id", "left")
        .join(sign_in_stats_df, "identity_id", "left")
        .fillna(0, list(FEATURES))
        .withColumn("features", F.array(*map(F.log1p, FEATURES)))
        .select("identity_id", "created_at", "abuse_label", "n_denied", "features")
    )


def fit_abuse_model(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit the abuse classifier on the labeled identities."""
    labeled_df = features_df.where(F.col("abuse_label").isin(0, 1))
    training_df = labeled_df.select(
        "features", F.col("abuse_label").alias("label"), F.lit(1).alias("weight")
    )
    return fit_classifier(training_df, len(FEATURES), penalty=0.02)


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `score` and of the `n_denied` baseline over the labeled identities.

    The AUC is the fraction of (abusive, benign) pairs that are ranked correctly, with ties counting as
    half. It is null unless both classes are present.
    """
    n_positive = F.col("n_abusive")
    n_negative = F.col("n_fine")
    label_counts_df = (
        scored_df.where(F.col("abuse_label").isin(0, 1))
        .unpivot("abuse_label", ["score", "n_denied"], "ranked_by", "value")
        .groupBy("ranked_by", "value")
        .agg(
            F.sum("abuse_label").alias("n_abusive"),
            F.sum(1 - F.col("abuse_label")).alias("n_fine"),
        )
    )
    ranked_df = (
        build_ordered_groups(label_counts_df, ["ranked_by"], ["value"])
        .scan(fine_below=sum_before(n_negative))
        .rows()
    )
    concordant_pairs = F.sum(n_positive * (F.col("fine_below") + n_negative / 2))
    return ranked_df.groupBy("ranked_by").agg(
        F.sum(n_positive).alias("n_abusive"),
        F.sum(n_negative).alias("n_fine"),
        F.try_divide(
            concordant_pairs, F.sum(n_positive).cast("double") * F.sum(n_negative)
        ).alias("area_under_roc"),
    )
