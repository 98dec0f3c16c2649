"""Downloads, uploads and integrity checks for object bodies.

`bodies` is a table of `(object_key, body)`. Each body is reduced to a length and a checksum in the scan
stage, so the raw bytes are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.operators.access import authorize_requests
from keyward.operators.keyed import lookup_join
from keyward.policy import Policy


def checksums(bodies: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each key with `extra_cols`, the body length (`body_bytes`) and its lowercase hex `body_sha256`."""
    return bodies.select(
        "object_key",
        *extra_cols,
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def _select_listed_sizes(objects: DataFrame) -> DataFrame:
    return objects.select(
        "object_key",
        F.col("size_bytes").alias("listed_bytes"),
        F.lit(True).alias("listed"),
    )


def verify_bodies(bodies: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute each body's checksum and validate its size against the inventory.

    `status` is `unlisted`, `size_unknown`, `size_differs` or `ok`.
    """
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("listed_bytes").isNull(), "size_unknown")
        .when(F.col("listed_bytes") != F.col("body_bytes"), "size_differs")
        .otherwise("ok")
    )
    return lookup_join(
        checksums(bodies), _select_listed_sizes(objects), "object_key"
    ).select(
        "object_key",
        status.alias("status"),
        "body_bytes",
        "listed_bytes",
        "body_sha256",
    )


def serve_downloads(
    requests: DataFrame, bodies: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return a receipt for each download request: `denied`, `no_body`, or `served` with length and checksum.

    Each body is hashed once, regardless of how many times it is requested.
    """
    read_requests = requests.where(
        (F.col("action") == "read") & (F.col("object_key").isNull() | keys.is_file())
    )
    downloads = authorize_requests(read_requests, identities, policy).select(
        "request_id", "object_key", "allowed"
    )
    is_allowed = F.col("allowed")
    outcome = (
        F.when(~is_allowed, "denied")
        .when(F.col("body_bytes").isNull(), "no_body")
        .otherwise("served")
    )
    return lookup_join(downloads.distinct(), checksums(bodies), "object_key").select(
        "request_id",
        outcome.alias("outcome"),
        F.when(is_allowed, F.col("body_bytes")).alias("n_bytes"),
        F.when(is_allowed, F.col("body_sha256")).alias("body_sha256"),
    )


def compute_upload_outcomes(
    bodies: DataFrame, objects: DataFrame, policy: Policy, caller: str | None
) -> DataFrame:
    """Classify each upload by `caller` as `denied`, `replaced` or `created`, with the new and previous sizes."""
    can_write = policy.permits_caller(caller, "write", F.col("object_key"))
    accepted = lookup_join(
        checksums(bodies.where(can_write)), _select_listed_sizes(objects), "object_key"
    ).select(
        "object_key",
        F.when(F.col("listed"), "replaced").otherwise("created").alias("outcome"),
        F.col("body_bytes").alias("size_bytes"),
        F.col("listed_bytes").alias("previous_size_bytes"),
    )
    denied = bodies.where(~can_write).select(
        "object_key", F.lit("denied").alias("outcome")
    )
    return accepted.unionByName(denied, allowMissingColumns=True)


def upsert_uploads(
    objects: DataFrame, outcomes: DataFrame, uploaded_at: times.TimestampLike
) -> DataFrame:
    """Upsert accepted uploads into the inventory. Their content tag is null until the store lists them."""
    uploads = outcomes.where(F.col("outcome") != "denied").select(
        "object_key",
        "size_bytes",
        times.timestamp_ntz_lit(uploaded_at).alias("modified_at"),
    )
    return lookup_join(objects, uploads, "object_key", "left_anti").unionByName(
        uploads, allowMissingColumns=True
    )
