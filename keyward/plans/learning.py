"""Machine learning jobs that train on the logs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions import times
from keyward.functions.times import TimestampLike
from keyward.learning import abuse, least_privilege, load, reads, roles, unusual
from keyward.learning.classifier import with_probability
from keyward.learning.teams import FOLDER_LEVELS
from keyward.operators.identities import get_known_identities
from keyward.operators.usage import log_end_time
from keyward.plans.inputs import JobInputs
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates, materialize


def learn_abusive_identities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_from: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Train an abuse classifier on the labels of older accounts and score the newer accounts.

    Saves `model` and scores with the saved copy. Publishes `scores` and `quality`, evaluated against the newer
    accounts' labels, which never influence a score.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    auth_events = inputs.table("auth_events")
    is_newer = F.col("created_at") >= times.timestamp_ntz_lit(created_from)
    features = abuse.build_identity_features(
        inputs.requests, auth_events, inputs.identities, inputs.policy
    )
    with intermediates(spark):
        features = materialize(features, "behaviour")
        model = outputs.save_model(
            "model", abuse.fit_abuse_model(features.where(~is_newer))
        )
        scores = outputs.publish(
            "scores", with_probability(features.where(is_newer), model, "score")
        )
    outputs.publish("quality", abuse.compute_roc_auc(scores))
    return scores.select("identity_id", "n_denied", "score")


def predict_object_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = "2025-03-24",
) -> DataFrame:
    """Predict each file's probability of being read in the week starting at `cutoff`, for storage tiering.

    Saves `model` and predicts with the saved copy. Publishes `predictions` and `quality` (the error for that week).
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        weekly_reads = reads.weekly_reads(
            inputs.objects, inputs.allowed, inputs.policy, times.as_datetime(cutoff)
        )
        weekly_reads = materialize(weekly_reads, "weekly-reads")
        model = outputs.save_model(
            "model", reads.fit_read_model(weekly_reads, inputs.policy)
        )
        predictions = outputs.publish(
            "predictions", reads.predict_reads(weekly_reads, model, inputs.policy)
        )
    outputs.publish("quality", reads.compute_prediction_error(predictions))
    return predictions.select("object_key", "n_past_reads", "probability")


def cluster_identity_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_roles: int = 4
) -> DataFrame:
    """Cluster users into usage roles based on their activity on their own keys and on other keys.

    Publishes `members`, and `roles` with each cluster's size and centroid.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        clusters = roles.cluster_roles(
            roles.build_usage_profiles(
                inputs.requests, inputs.identities, inputs.policy
            ),
            n_roles,
        )
        outputs.publish("roles", clusters.centres)
        return outputs.publish("members", clusters.members)


def forecast_request_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = "2025-03-24",
) -> DataFrame:
    """Forecast each area's hourly load for the week starting at `cutoff`, based on the preceding weeks.

    Publishes `forecast` and `quality` (the error for that week).
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        forecast = load.forecast_request_load(
            inputs.requests, inputs.policy, times.as_datetime(cutoff)
        )
        forecast = outputs.publish("forecast", forecast)
    outputs.publish("quality", load.compute_forecast_error(forecast))
    return forecast


def score_unusual_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_levels: int = FOLDER_LEVELS,
) -> DataFrame:
    """Model which folders each user normally accesses and rank the allowed requests by anomaly score.

    Publishes `scores`. Shared folders are distinguished up to a depth of `folder_levels`, including the root.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        return outputs.publish(
            "scores", unusual.score_unusual_access(inputs.allowed, folder_levels)
        )


def propose_least_privilege_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.95,
    held_out_days: int = 7,
    folder_levels: int = FOLDER_LEVELS,
) -> DataFrame:
    """Infer teams and folder grants that cover observed usage with far fewer permissions, and return the grants.

    Publishes `members` and `grants`, fitted on the whole log. To estimate how well they generalize, a trial policy
    is fitted without the last `held_out_days` and published as `trial_members` and `trial_grants`. `quality`
    reports how many holdout requests the trial would allow and how much it reduces access. Shared folders are
    distinguished up to a depth of `folder_levels`, including the root.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    is_held_out = F.col("ts") > log_end_time(inputs.requests) - times.interval_lit(
        timedelta(days=held_out_days)
    )
    allowed = inputs.allowed.withColumn("held_out", is_held_out)
    policy = inputs.policy
    n_users = get_known_identities(inputs.identities).count()

    def fit_and_publish(
        prefix: str, train: DataFrame, holdout: DataFrame | None
    ) -> DataFrame:
        with intermediates(spark):
            proposal = least_privilege.propose_policy(train, folders, coverage)
            if holdout is not None:
                outputs.publish(
                    "quality",
                    least_privilege.evaluate_proposal(
                        proposal, holdout, folders, n_users, policy
                    ),
                )
            outputs.publish(f"{prefix}members", proposal.members)
            return outputs.publish(
                f"{prefix}grants",
                least_privilege.list_grants(proposal, train, folders, n_users),
            )

    with intermediates(spark), ThreadPoolExecutor(1) as executor:
        usage = materialize(
            least_privilege.summarize_usage(allowed, folder_levels, "held_out"), "use"
        )
        folders = materialize(
            least_privilege.summarize_folders(inputs.objects, policy, folder_levels),
            "folders",
        )
        trial_future = executor.submit(
            fit_and_publish,
            "trial_",
            usage.where("NOT held_out"),
            usage.where("held_out"),
        )
        grants = fit_and_publish(
            "",
            materialize(least_privilege.roll_up_usage(usage, "held_out"), "pooled-use"),
            None,
        )
        trial_future.result()
    return grants
