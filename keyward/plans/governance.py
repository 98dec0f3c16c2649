"""Jobs that audit the live policy and evaluate draft policies before rollout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import drafts, reach
from keyward.plans.inputs import JobInputs
from keyward.sources.outputs import JobOutputs


def deploy_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the draft policies, publish the valid ones and count the objects matched by each rule.

    Publishes `rules`, partitioned by `draft_name`; each partition has the `access_rules` schema. A draft with
    any validation error is excluded entirely, and the live policy is not modified.
    """
    inputs = JobInputs(spark, data_dir)
    validated = drafts.validate_drafts(inputs.table("draft_rules"))
    JobOutputs(spark, output_dir).publish(
        "rules", drafts.build_valid_rules(validated), partition_by=["draft_name"]
    )
    return drafts.build_deployment_report(validated, inputs.objects)


def draft_grant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much stored data each draft policy would make more or less accessible."""
    inputs = JobInputs(spark, data_dir)
    return drafts.draft_grant_diff(
        inputs.table("draft_rules"), inputs.objects, inputs.policy
    )


def draft_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log under each draft policy to find who would lose or gain access."""
    inputs = JobInputs(spark, data_dir)
    draft_rules = inputs.table("draft_rules")
    return drafts.draft_policy_replay(
        draft_rules, inputs.requests, inputs.identities, inputs.policy
    )


def identity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects and bytes that each user may read, write and delete."""
    inputs = JobInputs(spark, data_dir)
    return reach.identity_reach(inputs.objects, inputs.identities, inputs.policy)


def readable_not_browsable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each user may read outside their browsable locations."""
    inputs = JobInputs(spark, data_dir)
    return reach.readable_not_browsable(
        inputs.objects, inputs.identities, inputs.policy, inputs.locations
    )


def unreachable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored objects that no user can read, and report the cause."""
    inputs = JobInputs(spark, data_dir)
    return reach.unreachable_objects(inputs.objects, inputs.identities, inputs.policy)


def exposed_private_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find private objects with a duplicate that any authenticated user can read."""
    inputs = JobInputs(spark, data_dir)
    return reach.exposed_private_content(inputs.objects, inputs.policy)


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's unused grants as candidates for revocation."""
    inputs = JobInputs(spark, data_dir)
    return reach.unused_grants(inputs.requests, inputs.identities, inputs.policy)
