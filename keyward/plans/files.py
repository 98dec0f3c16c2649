"""Jobs that list, fetch, upload, export and verify stored files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyward.functions import keys
from keyward.functions.times import TimestampLike
from keyward.operators import access, transfers
from keyward.operators.identities import get_known_identities
from keyward.plans.inputs import DEFAULT_CALLER, JobInputs
from keyward.sources import archives, object_store
from keyward.sources.folder_store import FolderStore
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates


def scan_objects(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an inventory by recursively listing a store, without reading file contents.

    Publishes `inventory`.
    """
    with intermediates(spark):
        listing = object_store.scan_objects(spark, FolderStore.at(spark, store_dir))
        return JobOutputs(spark, output_dir).publish("inventory", listing)


def read_objects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    output_dir: str | None = None,
    caller: str | None = DEFAULT_CALLER,
    chunk_bytes: int = object_store.CHUNK_BYTES,
) -> DataFrame:
    """Fetch every file in a store that a caller may read, and report each file's length and checksum.

    Publishes `bodies`, which holds each file's key and content in numbered chunks. Folders the caller cannot read
    are never listed, and denied files are never opened.
    """
    policy = JobInputs(spark, data_dir).policy
    store = FolderStore.at(spark, store_dir)
    with intermediates(spark):
        listing = object_store.scan_objects(
            spark, store, policy.prefixes(caller, "read")
        )
        permitted = access.filter_permitted_objects(listing, policy, caller, "read")
        chunks = JobOutputs(spark, output_dir).publish(
            "bodies", object_store.fetch_bodies(permitted, store, chunk_bytes)
        )
    return chunks.select("object_key", "size_bytes", "body_sha256").dropna()


def serve_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authorize every download request and match it to the stored object body.

    Publishes `receipts`.
    """
    inputs = JobInputs(spark, data_dir)
    receipts = transfers.serve_downloads(
        inputs.requests, inputs.bodies, inputs.identities, inputs.policy
    )
    return JobOutputs(spark, output_dir).publish("receipts", receipts)


def upload_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    caller: str | None = DEFAULT_CALLER,
    uploaded_at: TimestampLike | None = None,
) -> DataFrame:
    """Upload `object_bodies` as a caller, keeping only the objects the policy allows them to write.

    Publishes `object_bodies`, `outcomes` and finally `inventory`, so no object is listed before it is stored.
    Bodies are written to a table because a directory tree cannot hold a file and a folder with the same name.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    bodies = inputs.bodies
    objects = inputs.objects
    upload_ts = uploaded_at or datetime.now(timezone.utc)
    outputs.publish(
        "object_bodies",
        access.filter_permitted_objects(bodies, inputs.policy, caller, "write"),
    )
    outcomes = outputs.publish(
        "outcomes",
        transfers.compute_upload_outcomes(bodies, objects, inputs.policy, caller),
    )
    outputs.publish("inventory", transfers.upsert_uploads(objects, outcomes, upload_ts))
    return outcomes


def export_owner_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    volume_bytes: int = archives.VOLUME_BYTES,
) -> DataFrame:
    """Export each known user's files as a ZIP archive with a checksum manifest.

    Writes one directory per owner under `archives`, containing ZIP volumes and their index, and publishes
    `receipts`. Reruns on the same `output_dir` are incremental and write only missing or stale output.
    """
    inputs = JobInputs(spark, data_dir)
    outputs = JobOutputs(spark, output_dir)
    files = access.with_rule(inputs.bodies.where(keys.is_file()), inputs.policy)
    recipients = get_known_identities(inputs.identities).toDF("owner_id")
    store = FolderStore.at(spark, outputs.path("archives"))
    with intermediates(spark):
        return outputs.publish(
            "receipts", archives.write_archives(files, recipients, store, volume_bytes)
        )


def verify_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate object bodies against the inventory, and record a checksum for each body.

    Publishes `manifest`.
    """
    inputs = JobInputs(spark, data_dir)
    return JobOutputs(spark, output_dir).publish(
        "manifest", transfers.verify_bodies(inputs.bodies, inputs.objects)
    )
