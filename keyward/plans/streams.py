"""Streaming jobs. Each processes the Parquet files available in `incoming_dir` and returns its output table.

A rerun with the same `output_dir` processes only new files. To run a job continuously, start its class from
`keyward.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.plans.inputs import JobInputs
from keyward.sources.outputs import JobOutputs
from keyward.sources.tables import stream_table
from keyward.streaming.alerts import MassDeleteAlerts
from keyward.streaming.decisions import DecisionAuditLog, HourlyDecisions
from keyward.streaming.first_reads import UploadFirstReads
from keyward.streaming.replicas import LiveInventory, LiveRecords
from keyward.streaming.sessions import ActivitySessions

FILES_PER_BATCH = 1_000


def authorize_stream(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Authorize requests as they arrive and append each decision to an audit table."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    audit_log = DecisionAuditLog(spark, JobOutputs(spark, output_dir).folder)
    decisions = audit_log.start(requests, inputs.identities, inputs.policy).finish()
    return decisions.select("request_id", "rule_id", "allowed", "reason")


def stream_inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert changes from the request stream into the inventory, handling out-of-order events."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    inventory = LiveInventory(spark, JobOutputs(spark, output_dir).folder)
    return inventory.start(
        requests, inputs.objects, inputs.identities, inputs.policy
    ).finish()


def stream_record_changes(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a replica of the to-do table from its change stream and quarantine rejected changes."""
    changes = stream_table(spark, incoming_dir, "record_changes", files_per_batch)
    records = LiveRecords(spark, JobOutputs(spark, output_dir).folder)
    return records.start(changes, JobInputs(spark, data_dir).table("records")).finish()


def stream_hourly_decisions(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly totals of allowed requests, denied requests and uploaded bytes per area."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    hourly_counts = HourlyDecisions(spark, JobOutputs(spark, output_dir).folder)
    return hourly_counts.start(requests, inputs.identities, inputs.policy).finish()


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each user's streamed requests, including arbitrarily late events."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    sessions = ActivitySessions(spark, JobOutputs(spark, output_dir).folder)
    return sessions.start(requests, inputs.identities, inputs.policy).finish()


def stream_mass_delete_alerts(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert when one user deletes many distinct objects within minutes."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    alerts = MassDeleteAlerts(spark, JobOutputs(spark, output_dir).folder)
    return alerts.start(requests, inputs.identities, inputs.policy).finish()


def stream_upload_first_read(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each streamed upload to its first download by another user within one hour."""
    inputs = JobInputs(spark, data_dir)
    requests = stream_table(spark, incoming_dir, "requests", files_per_batch)
    first_reads = UploadFirstReads(spark, JobOutputs(spark, output_dir).folder)
    return first_reads.start(requests, inputs.identities, inputs.policy).finish()
