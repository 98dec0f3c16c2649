"""Ingestion jobs for raw exports and logs. Invalid records are quarantined with the rejection cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators.identities import validate_directory
from keyward.plans.inputs import JobInputs
from keyward.sources import log_files, request_log
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates


def load_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the user directory export and resolve which identity holds each login address.

    Publishes `quarantine` (rejected rows with their cause) and `identities` (the remaining rows, deduplicated).
    """
    outputs = JobOutputs(spark, output_dir)
    directory = validate_directory(JobInputs(spark, data_dir).identities)
    is_rejected = F.col("cause").isNotNull()
    rejected = outputs.publish("quarantine", directory.where(is_rejected))
    accepted = outputs.publish(
        "identities", directory.where(~is_rejected).drop("cause")
    )
    return accepted.unionByName(rejected.drop("cause")).select(
        "identity_id", "address", "status", "holder_id"
    )


def ingest_request_log(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON Lines files under `log_dir` into a typed request table.

    Publishes `quarantine` (invalid and conflicting lines with their source file and cause) and `requests`,
    partitioned by date. A rerun publishes new versions of both, so it does not create duplicates.
    """
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        validated = request_log.validate_lines(
            log_files.read_log_lines(log_files.list_log_files(spark, log_dir))
        )
        outputs.publish("quarantine", validated.quarantined)
        requests = outputs.publish(
            "requests",
            request_log.partition_by_log_date(validated.accepted),
            partition_by=["log_date"],
        )
    return requests.drop("log_date")
