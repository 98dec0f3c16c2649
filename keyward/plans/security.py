"""Security jobs that detect abuse in the logs, trace its impact and roll it back."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators import (
    collaboration,
    exposure,
    history,
    inventory,
    logins,
    security,
)
from keyward.operators.identities import get_abusive_identities
from keyward.plans.inputs import JobInputs
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates, materialize


def cross_owner_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who else accessed, or tried to access, each owner's personal folders."""
    inputs = JobInputs(spark, data_dir)
    return security.cross_owner_access(
        inputs.requests, inputs.identities, inputs.policy
    )


def path_traversal_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with a `.` or `..` segment in their key and resolve the path each one targeted."""
    inputs = JobInputs(spark, data_dir)
    return security.path_traversal_attempts(
        inputs.requests, inputs.identities, inputs.policy
    )


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each login session's activity and how it ended, for investigating suspicious sign-ins."""
    inputs = JobInputs(spark, data_dir)
    return logins.login_sessions(
        inputs.decided, inputs.table("auth_events"), inputs.identities
    )


def requests_outside_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests made under a user's identity before any sign-in or after a sign-out."""
    inputs = JobInputs(spark, data_dir)
    return logins.requests_outside_session(
        inputs.requests, inputs.table("auth_events"), inputs.identities
    )


def sign_ins_after_failures(
    spark: SparkSession, data_dir: str, min_failures: int = 5
) -> DataFrame:
    """Flag successful sign-ins that follow consecutive failures, which may indicate a brute-force attack."""
    return logins.sign_ins_after_failures(
        JobInputs(spark, data_dir).table("auth_events"), min_failures
    )


def denial_bursts(
    spark: SparkSession, data_dir: str, threshold: int = 10, minutes: int = 5
) -> DataFrame:
    """Find callers with many denied requests in a short window, which suggests probing or a broken client."""
    return security.denial_bursts(
        JobInputs(spark, data_dir).decided, threshold, timedelta(minutes=minutes)
    )


def shared_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that overwrote another user's upload and report whether the later writer had read it."""
    return history.shared_overwrites(JobInputs(spark, data_dir).allowed)


def rollback_abusive_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the repairs that roll back abusive accounts' changes while preserving all other changes.

    Publishes `repairs`, and `inventory` with those repairs applied.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    rolled_back = inventory.undo_changes(
        inputs.objects, inputs.changes, get_abusive_identities(inputs.identities)
    )
    with intermediates(spark):
        clean_states = materialize(rolled_back, "clean-states")
        outputs.publish(
            "inventory", clean_states.where("present").drop("repair", "present")
        )
        return outputs.publish(
            "repairs", clean_states.where(F.col("repair").isNotNull()).drop("present")
        )


def trace_abusive_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find users exposed to abusive accounts' files, directly or transitively through other users' later uploads.

    Publishes `exposed`.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    abusive_identities = get_abusive_identities(inputs.identities)
    with intermediates(spark):
        return outputs.publish(
            "exposed", exposure.trace_exposure(inputs.allowed, abusive_identities)
        )


def collaboration_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group users connected by writes to the same files, as a basis for splitting up the shared areas.

    Publishes `groups`.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        return outputs.publish(
            "groups", collaboration.collaboration_groups(inputs.allowed)
        )
