"""The nightly pipeline, from raw log files to an updated inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions.measures import count_and_size_aggs, total
from keyward.operators import access, inventory
from keyward.operators.keyed import latest_per_key
from keyward.plans.inputs import JobInputs
from keyward.policy import Policy
from keyward.sources import log_files, request_log
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates
from keyward.streaming.replicas import inventory_entries


def nightly_store_run(
    spark: SparkSession,
    data_dir: str,
    log_dir: str,
    output_dir: str | None = None,
    night: int | None = None,
) -> DataFrame:
    """Ingest one night's log files, authorize the new requests, update the inventory and report on each area.

    `output_dir` persists between runs. The next night's batch consists of the unprocessed files in `log_dir`,
    identified by path, size and timestamp; if there are none, the latest report is returned. Each stage appends a
    part with the night's number to its table: `log_files`, `quarantine`, `requests`, `decisions`, `inventory` and
    `report`. Committed parts are never rewritten, and an interrupted night is resumed first.

    A scheduler may pass the expected `night` (1-based); ValueError is raised if a different night is due.
    Only the first night copies the requests already loaded in `data_dir` and applies them to the listing.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    policy = inputs.policy
    manifest = outputs.parted("log_files")
    with intermediates(spark):
        files = log_files.list_log_files(spark, log_dir)
        new_files = (
            files.join(manifest.read(), files.columns, "left_anti")
            if manifest.numbers
            else files
        )
        last_night = len(manifest.numbers) + (
            not manifest.numbers or not new_files.isEmpty()
        )
        first_night = min(last_night, len(outputs.parted("report").numbers) + 1)
        if night not in (None, first_night):
            raise ValueError(
                f"with these log files night {first_night} is the one to run, not night {night}"
            )
        for night_number in range(first_night, (night or last_night) + 1):
            report = _run_night(
                inputs,
                outputs,
                policy,
                night_number,
                manifest.add(night_number, new_files),
            )
    return report


def _run_night(
    inputs: JobInputs, outputs: JobOutputs, policy: Policy, night: int, files: DataFrame
) -> DataFrame:
    """Run the pending stages of one night and return its report."""
    spark = files.sparkSession
    requests = outputs.parted("requests")
    entries = inventory_entries(spark, outputs.path("inventory_entries"))

    def get_latest_changes(changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, "object_key", inventory.CHANGE_ORDER)

    requests.add(
        0,
        request_log.partition_by_log_date(inputs.requests.distinct()),
        partition_by=["log_date"],
    )
    entries.upsert(
        0, get_latest_changes(inventory.entries(inputs.objects, inputs.changes))
    )

    if night not in requests.numbers:
        validated = request_log.validate_lines(log_files.read_log_lines(files))
        outputs.parted("quarantine").add(night, validated.quarantined)
        new_requests = _filter_new_requests(validated.accepted, requests.read())
        requests.add(
            night,
            request_log.partition_by_log_date(new_requests),
            partition_by=["log_date"],
        )

    decided = access.authorize_requests(
        requests.read([night]), inputs.identities, policy
    )
    decisions = outputs.parted("decisions").add(
        night, decided.select(*access.DECISION_COLUMNS, "size_bytes")
    )
    entries.upsert(
        night,
        get_latest_changes(
            inventory.changes_to_entries(
                access.filter_write_and_delete_requests(decisions.where("allowed"))
            )
        ),
    )
    snapshot = outputs.parted("inventory").add(
        night, inventory.entries_to_inventory(entries.read(through=night))
    )
    return outputs.parted("report").add(
        night, _build_area_report(decisions, snapshot, policy)
    )


def _filter_new_requests(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return accepted requests with an id not yet loaded. Logs have no arrival time, so `received_at` is `ts`."""
    # Ids roughly increase over time, so a range filter lets the scan skip most of the loaded history.
    min_id, max_id = accepted.agg(F.min("request_id"), F.max("request_id")).first()
    candidates = existing.where(F.col("request_id").between(min_id, max_id))
    return (
        accepted.join(candidates, "request_id", "left_anti")
        .drop("n_lines")
        .withColumn("received_at", F.col("ts"))
    )


def _build_area_report(
    decisions: DataFrame, objects: DataFrame, policy: Policy
) -> DataFrame:
    """Count new requests, new denials, objects and bytes per rule, with one row for keys that match no rule."""
    areas = objects.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array_append(policy.rule_ids(), F.lit(None))).alias("rule_id")
    )
    request_counts = decisions.groupBy("rule_id").agg(
        F.count("*").alias("n_new"), F.count_if(~F.col("allowed")).alias("n_new_denied")
    )
    storage_totals = (
        access.with_rule(objects, policy).groupBy("rule_id").agg(*count_and_size_aggs())
    )
    metrics = ("n_new", "n_new_denied", "n_objects", "size_bytes")
    return (
        areas.unionByName(request_counts, allowMissingColumns=True)
        .unionByName(storage_totals, allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(*(total(metric).alias(metric) for metric in metrics))
    )
