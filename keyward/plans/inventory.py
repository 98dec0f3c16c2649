"""Inventory maintenance jobs. They publish new tables and never modify their inputs or any stored file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions.times import TimestampLike
from keyward.operators import access, account_merge, bulk, history, inventory
from keyward.plans.inputs import DEFAULT_CALLER, JobInputs
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates
from keyward.streaming.daily_merge import DAYS_PER_STEP, DailyInventory


def apply_object_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the next inventory by applying the log's allowed writes and deletes to the initial listing.

    Publishes `refused_changes` (denied writes and deletes with the denial reason), then `inventory`.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    denied = access.filter_write_and_delete_requests(inputs.decided).where(
        ~F.col("allowed")
    )
    outputs.publish(
        "refused_changes",
        denied.select(*access.DECISION_COLUMNS, "size_bytes").distinct(),
    )
    return outputs.publish(
        "inventory", inventory.apply_object_changes(inputs.objects, inputs.changes)
    )


def publish_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory partitioned by access area and return a summary of the output.

    Publishes `inventory`, partitioned by `rule_id` to allow partition pruning. Each area is range-partitioned
    by key, so a large area is written by many tasks and a prefix filter reads few files.
    """
    inputs = JobInputs(spark, data_dir)
    partitioned = (
        access.with_rule(inputs.objects, inputs.policy)
        .repartitionByRange("rule_id", "object_key")
        .sortWithinPartitions("rule_id", "object_key")
    )
    published = JobOutputs(spark, output_dir).publish(
        "inventory", partitioned, partition_by=["rule_id"]
    )
    return inventory.summarize_areas(published)


def daily_inventory_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date = date.max,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Merge each day's incoming requests into the stored inventory and return the ledger of completed days.

    A rerun with the same `output_dir` reads only new request files. It processes pending days and reprocesses
    those that have received more data.
    """
    inputs = JobInputs(spark, data_dir)
    daily_inventory = DailyInventory(spark, JobOutputs(spark, output_dir).folder)
    daily_inventory.catch_up(
        inputs.objects,
        inputs.requests,
        inputs.identities,
        inputs.policy,
        through,
        days_per_step,
    )
    return daily_inventory.ledger()


def copy_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    caller: str | None = DEFAULT_CALLER,
    source: str = "photos/",
    destination: str = "archive/photos/",
) -> DataFrame:
    """Copy a folder in each of the caller's locations. Unlike a move, this does not require delete permission.

    Publishes `inventory` with the copies added. Existing objects are never overwritten.
    """
    inputs = JobInputs(spark, data_dir)
    result = bulk.copy_folders(
        inputs.objects, inputs.policy, inputs.locations, caller, source, destination
    )
    JobOutputs(spark, output_dir).publish("inventory", result.inventory)
    return result.outcomes


def move_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    caller: str | None = DEFAULT_CALLER,
    source: str = "photos/",
    destination: str = "archive/photos/",
) -> DataFrame:
    """Move a folder in each of the caller's locations, checking permissions on both source and destination.

    Publishes `inventory` with the moved objects under their new keys. Existing objects are never overwritten.
    """
    inputs = JobInputs(spark, data_dir)
    result = bulk.move_folders(
        inputs.objects, inputs.policy, inputs.locations, caller, source, destination
    )
    JobOutputs(spark, output_dir).publish("inventory", result.inventory)
    return result.outcomes


def delete_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the log's folder deletions recursively and report which request removed each object.

    Publishes `removed`, and `inventory` without those objects.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    with intermediates(spark):
        removed = outputs.publish(
            "removed",
            bulk.find_objects_in_deleted_folders(inputs.objects, inputs.allowed),
        )
    outputs.publish("inventory", bulk.exclude_keys(inputs.objects, removed))
    return removed


def purge_unknown_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge the personal folders of users who are no longer in the directory and return a summary per user.

    Publishes `purged_keys` and `receipts` (the summaries), plus `objects` and `object_bodies` without those keys.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    orphaned_keys = bulk.find_orphaned_keys(
        inputs.objects, inputs.bodies, inputs.identities, inputs.policy
    )
    receipts = outputs.publish(
        "receipts",
        bulk.summarize_purged_keys(outputs.publish("purged_keys", orphaned_keys)),
    )
    for table_name in ("objects", "object_bodies"):
        outputs.publish(
            table_name,
            bulk.exclude_owners(inputs.table(table_name), receipts, inputs.policy),
        )
    return receipts


def merge_superseded_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transfer files from superseded identities to the user who re-registered the address, without overwriting.

    Publishes `transfers` (the outcome for each affected key), plus `objects` and `object_bodies` with the new keys.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    stored_keys = inputs.objects.select("object_key").union(
        inputs.bodies.select("object_key")
    )
    with intermediates(spark):
        transfer_plan = account_merge.plan_transfers(
            stored_keys, inputs.identities, inputs.policy
        )
        transfers = outputs.publish("transfers", transfer_plan)
        for table_name in ("objects", "object_bodies"):
            outputs.publish(
                table_name,
                account_merge.apply_transfers(
                    inputs.table(table_name), transfers, inputs.policy
                ),
            )
    return transfers


def inventory_as_of(
    spark: SparkSession, data_dir: str, moment: TimestampLike = "2025-03-12 12:00"
) -> DataFrame:
    """Return a point-in-time snapshot of the inventory, flagging objects that changed afterwards."""
    inputs = JobInputs(spark, data_dir)
    return inventory.inventory_as_of(inputs.objects, inputs.changes, moment)


def object_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the version history of every object, with each version's writer and validity interval.

    Publishes `object_history`.
    """
    inputs = JobInputs(spark, data_dir)
    versions = history.object_history(inputs.objects, inputs.changes)
    return JobOutputs(spark, output_dir).publish("object_history", versions)


def versions_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each allowed download to the version it read, or report that the object did not exist."""
    inputs = JobInputs(spark, data_dir)
    return history.versions_read(inputs.objects, inputs.allowed)


def diff_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what was added, removed, changed or moved between `objects` and `objects_relisted`."""
    inputs = JobInputs(spark, data_dir)
    return inventory.diff_listings(inputs.objects, inputs.table("objects_relisted"))


def reconcile_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relisted_at: TimestampLike = "2025-03-17",
) -> DataFrame:
    """Reconcile the store's later listing with the log to detect lost and unlogged changes.

    Publishes `findings`.
    """
    inputs = JobInputs(spark, data_dir)
    relisted = inputs.table("objects_relisted")
    findings = inventory.reconcile_inventory(
        inputs.objects, inputs.changes, relisted, relisted_at
    )
    return JobOutputs(spark, output_dir).publish("findings", findings)
