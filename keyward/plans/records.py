"""Jobs for the to-do table, which by default only guests can access."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import records
from keyward.operators.records import GUESTS_ONLY
from keyward.plans.inputs import DEFAULT_CALLER, JobInputs
from keyward.sources.outputs import JobOutputs


def list_records(
    spark: SparkSession,
    data_dir: str,
    callers: Sequence[str | None] = (None, DEFAULT_CALLER),
    granted: Sequence[str] = GUESTS_ONLY,
) -> DataFrame:
    """List the records visible to each caller, where None is a guest. Unauthorized callers get no rows."""
    records_df = JobInputs(spark, data_dir).table("records")
    return reduce(
        DataFrame.unionByName,
        (records.list_records(records_df, caller, granted) for caller in callers),
    )


def apply_record_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    granted: Sequence[str] = GUESTS_ONLY,
) -> DataFrame:
    """Merge the change log of creates, updates and deletes into the table.

    Publishes `refused_changes` (unauthorized or malformed changes with their cause), then `records`.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    changes = inputs.table("record_changes")
    outputs.publish(
        "refused_changes", records.refused_changes(changes, granted).distinct()
    )
    return outputs.publish(
        "records",
        records.apply_record_changes(inputs.table("records"), changes, granted),
    )


def record_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    granted: Sequence[str] = GUESTS_ONLY,
) -> DataFrame:
    """Rebuild the version history of every record, ignoring no-op updates.

    Publishes `record_history`.
    """
    inputs = JobInputs(spark, data_dir)
    versions = records.record_history(
        inputs.table("records"), inputs.table("record_changes"), granted
    )
    return JobOutputs(spark, output_dir).publish("record_history", versions)
