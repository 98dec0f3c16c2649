"""Jobs that apply the live policy to the inventory and the access log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators import access, pseudonyms
from keyward.plans.inputs import DEFAULT_CALLER, JobInputs
from keyward.policy import ACTIONS
from keyward.sources.outputs import JobOutputs

# For demos only: this secret is public, so tokens generated with it are vulnerable to dictionary attacks.
DEMO_SECRET = "review-2025"


def access_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count allowed and denied requests by area, action and reason.

    Publishes `decisions` (one row per request) and `summary`, which is aggregated from it. An invalid policy
    fails the job before anything is written.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    decisions = access.build_decision_table(
        inputs.requests, inputs.identities, inputs.policy
    )
    return outputs.publish(
        "summary", access.summarize_decisions(outputs.publish("decisions", decisions))
    )


def classify_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every object to its rule, and split its key into owner and remaining path."""
    inputs = JobInputs(spark, data_dir)
    return access.classify_keys(inputs.objects.select("object_key"), inputs.policy)


def permitted_objects(
    spark: SparkSession,
    data_dir: str,
    caller: str | None = DEFAULT_CALLER,
    actions: Sequence[str] = ACTIONS,
) -> DataFrame:
    """List the objects a caller may access, with one row per object and permitted action."""
    inputs = JobInputs(spark, data_dir)
    return access.explode_permitted_actions(
        inputs.objects.drop("content_tag"), inputs.policy, caller, actions
    )


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the policy into an access control list for every object."""
    inputs = JobInputs(spark, data_dir)
    return access.effective_grants(inputs.objects, inputs.policy)


def flag_authenticated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request in the log was made by a known identity."""
    inputs = JobInputs(spark, data_dir)
    return access.flag_authenticated(
        inputs.requests.select("request_id", "identity_id"), inputs.identities
    )


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorization decision and reason for every log row, including duplicates."""
    return JobInputs(spark, data_dir).decided.select(
        "request_id", "rule_id", "allowed", "reason"
    )


def sample_decisions_for_review(
    spark: SparkSession, data_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Draw a reproducible, weighted stratified sample for auditors that covers both rare and common outcomes."""
    return access.sample_decisions(JobInputs(spark, data_dir).decided, per_stratum)


def pseudonymize_access_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Tokenize user ids and file names in the log for external auditors, keeping every decision verifiable.

    Pass your own `secret` for a production export. Publishes `masked_requests` and `known_tokens`, then
    re-evaluates every request from those two tables. If all decisions match, publishes the request counts as
    `verified`; otherwise raises RuntimeError.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    masked = pseudonyms.mask_requests(
        inputs.requests, inputs.identities, inputs.policy, secret
    )
    masked = outputs.publish("masked_requests", masked)
    tokens = outputs.publish(
        "known_tokens", pseudonyms.known_tokens(inputs.identities, secret)
    )
    if mismatch := pseudonyms.find_decision_mismatches(
        masked, tokens, inputs.policy
    ).first():
        raise RuntimeError(
            f"the masked log does not reproduce the decision on request {mismatch.request_id}"
        )
    outputs.publish(
        "verified",
        masked.agg(
            F.count("*").alias("n_requests"), F.count_if("allowed").alias("n_allowed")
        ),
    )
    return masked
