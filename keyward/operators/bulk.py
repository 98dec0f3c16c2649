"""Bulk folder operations on an inventory: copy, move, delete and purge. Stored files are never modified."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.measures import total
from keyward.locations import Locations
from keyward.operators.access import with_rule
from keyward.operators.browsing import require_folder
from keyward.operators.folders import explode_parent_folders
from keyward.operators.identities import flag_known_owner
from keyward.operators.keyed import aggregate_by, flag_members, lookup_join
from keyward.policy import Policy
from keyward.sources.workspace import materialize

_OUTCOME_COLUMNS = ("object_key", "target_key", "outcome", "size_bytes")


class RelocationResult(NamedTuple):
    """The outcome for each object in the source folders, and the full updated inventory."""

    outcomes: DataFrame
    inventory: DataFrame


def copy_folders(
    objects: DataFrame,
    policy: Policy,
    locations: Locations,
    caller: str | None,
    source: str,
    destination: str,
) -> RelocationResult:
    """Copy the folder `source` to `destination` within each of the caller's locations.

    An object is `denied` unless the caller may read it and write its `target_key`, `blocked` if that key
    already exists, and `copied` otherwise. Copies keep the original size, modification time and content tag.
    """
    outcomes = _resolve_target_outcomes(
        objects, policy, locations, caller, source, destination, ["read"], "copied"
    )
    copies = outcomes.where(F.col("outcome") == "copied").withColumn(
        "object_key", F.col("target_key")
    )
    return RelocationResult(
        outcomes.select(*_OUTCOME_COLUMNS),
        objects.unionByName(copies.select(objects.columns)),
    )


def move_folders(
    objects: DataFrame,
    policy: Policy,
    locations: Locations,
    caller: str | None,
    source: str,
    destination: str,
) -> RelocationResult:
    """Move the folder `source` to `destination` within each of the caller's locations.

    An object is `denied` unless the caller may read and delete it and write its `target_key`, `blocked` if
    that key already exists, and `moved` otherwise. Objects outside the two folders are not shuffled.
    """
    outcomes = _resolve_target_outcomes(
        objects,
        policy,
        locations,
        caller,
        source,
        destination,
        ["read", "delete"],
        "moved",
    )
    final_key = F.when(F.col("outcome") == "moved", F.col("target_key")).otherwise(
        F.col("object_key")
    )
    rekeyed = outcomes.withColumn("object_key", final_key).select(objects.columns)
    unaffected = objects.where(~_is_in_folder(source, locations, caller))
    return RelocationResult(
        outcomes.select(*_OUTCOME_COLUMNS), unaffected.unionByName(rekeyed)
    )


def _is_in_folder(folder: str, locations: Locations, caller: str | None) -> Column:
    return keys.starts_with_any(
        prefix + require_folder(folder) for prefix in locations.prefixes(caller)
    )


def _resolve_target_outcomes(
    objects: DataFrame,
    policy: Policy,
    locations: Locations,
    caller: str | None,
    source: str,
    destination: str,
    source_actions: Sequence[str],
    success_outcome: str,
) -> DataFrame:
    """Return the objects in the source folders with their `target_key` and `outcome`."""
    is_personal = keys.starts_with_any(locations.root_folders(per_identity=True))
    location_prefix = keys.folder_at_level(F.when(is_personal, 2).otherwise(1))
    target_key = F.concat(
        location_prefix,
        F.lit(destination),
        keys.strip_folder_prefix(F.concat(location_prefix, F.lit(source))),
    )
    candidates = objects.where(_is_in_folder(source, locations, caller)).withColumn(
        "target_key", target_key
    )
    existing_keys = objects.where(_is_in_folder(destination, locations, caller)).select(
        F.col("object_key").alias("target_key")
    )
    is_permitted = policy.permits_caller(caller, "write", F.col("target_key"))
    for action in source_actions:
        is_permitted &= policy.permits_caller(caller, action, F.col("object_key"))
    outcome = (
        F.when(~is_permitted, "denied")
        .when(F.col("is_taken"), "blocked")
        .otherwise(success_outcome)
    )
    return flag_members(candidates, existing_keys, "is_taken").withColumn(
        "outcome", outcome
    )


def find_objects_in_deleted_folders(
    objects: DataFrame, allowed_requests: DataFrame
) -> DataFrame:
    """Return each object at any depth under a folder deleted by an allowed request, with the earliest such request."""
    deletions = allowed_requests.where(
        (F.col("action") == "delete") & keys.is_folder_marker()
    )
    first_deletions = aggregate_by(
        deletions.withColumnRenamed("object_key", "folder"),
        "folder",
        F.min(F.struct("ts", "request_id", "identity_id", "folder")).alias("deletion"),
    )
    candidates = explode_parent_folders(objects.where(~keys.has_dot_segment()))
    deleted_objects = aggregate_by(
        lookup_join(
            candidates,
            materialize(first_deletions, "deleted-folders"),
            "folder",
            "inner",
        ),
        ["object_key", "size_bytes"],
        F.min("deletion").alias("deletion"),
    )
    return deleted_objects.select(
        "object_key",
        "deletion.request_id",
        "deletion.identity_id",
        "deletion.folder",
        "size_bytes",
    )


def exclude_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `object_key` is not in `excluded_keys`."""
    return lookup_join(
        df, excluded_keys.select("object_key"), "object_key", "left_anti"
    )


def find_orphaned_keys(
    objects: DataFrame, bodies: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return the inventory objects and stored bodies whose owner is unknown, with their size and an `is_body` flag."""
    inventory_keys = objects.select(
        "object_key", F.lit(False).alias("is_body"), "size_bytes"
    )
    body_keys = bodies.select(
        "object_key",
        F.lit(True).alias("is_body"),
        F.octet_length("body").alias("size_bytes"),
    )
    owned_keys = with_rule(inventory_keys.unionByName(body_keys), policy).where(
        F.col("owner_id").isNotNull()
    )
    return (
        flag_known_owner(owned_keys, identities)
        .where(~F.col("owner_known"))
        .select("owner_id", "object_key", "is_body", "size_bytes")
    )


def summarize_purged_keys(purged_keys: DataFrame) -> DataFrame:
    """Aggregate the output of `find_orphaned_keys` into counts and sizes per owner."""
    is_body = F.col("is_body")
    size = F.col("size_bytes")
    return purged_keys.groupBy("owner_id").agg(
        F.count_if(~is_body).alias("n_objects"),
        total(F.when(~is_body, size)).alias("size_bytes"),
        F.count_if(is_body).alias("n_bodies"),
        total(F.when(is_body, size)).alias("body_bytes"),
    )


def exclude_owners(df: DataFrame, owners: DataFrame, policy: Policy) -> DataFrame:
    """Drop the rows whose key belongs to any of `owners`, a DataFrame with one row per `owner_id`."""
    filtered = lookup_join(
        with_rule(df, policy), owners.select("owner_id"), "owner_id", "left_anti"
    )
    return filtered.select(df.columns)
