"""Operators for the to-do table, which holds one `content` string per `record_id`.

Access is granted per audience. A caller with a null identity is a `guest`; any other caller, including one
with an empty id, is `authenticated`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.operators.keyed import latest_per_key
from keyward.operators.ordered import (
    first_after,
    last_before,
    build_ordered_groups,
    sum_before,
)

AUDIENCES = ("guest", "authenticated")
GUESTS_ONLY = ("guest",)
OPERATIONS = ("create", "update", "delete")
CHANGE_ORDER = ("ts", "change_id")


def _audience(identity_id: Column) -> Column:
    return F.when(identity_id.isNull(), "guest").otherwise("authenticated")


def _is_granted(identity_id: Column, granted_audiences: Collection[str]) -> Column:
    if not set(granted_audiences).issubset(AUDIENCES):
        raise ValueError(
            f"the granted audiences must be among {', '.join(AUDIENCES)}: {granted_audiences!r}"
        )
    return _audience(identity_id).isin(list(granted_audiences))


def list_records(
    records: DataFrame,
    caller: str | None,
    granted_audiences: Collection[str] = GUESTS_ONLY,
) -> DataFrame:
    """Return all records with the caller's `audience`, or no rows if that audience has no access."""
    visible_records = records.where(_is_granted(F.lit(caller), granted_audiences))
    return visible_records.select(
        _audience(F.lit(caller)).alias("audience"), "record_id", "content"
    )


def _rejection_cause(granted_audiences: Collection[str]) -> Column:
    op = F.col("op")
    return (
        F.when(
            ~_is_granted(F.col("identity_id"), granted_audiences),
            "audience_not_granted",
        )
        .when(op.isNull() | ~op.isin(*OPERATIONS), "unknown_op")
        .when(F.col("record_id").isNull(), "no_record_id")
    )


def refused_changes(
    changes: DataFrame, granted_audiences: Collection[str] = GUESTS_ONLY
) -> DataFrame:
    """Return the rejected changes, with the reason in `cause`."""
    return changes.withColumn("cause", _rejection_cause(granted_audiences)).where(
        F.col("cause").isNotNull()
    )


def records_to_entries(records: DataFrame) -> DataFrame:
    """Convert stored records to changelog entries, whose null `ts` and `change_id` sort before every change."""
    return records.select(
        "record_id",
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("create").alias("op"),
        "content",
    )


def change_entries(
    changes: DataFrame, granted_audiences: Collection[str] = GUESTS_ONLY
) -> DataFrame:
    """Convert valid changes from authorized callers to changelog entries."""
    return changes.where(_rejection_cause(granted_audiences).isNull()).select(
        "record_id", *CHANGE_ORDER, "op", "content"
    )


def entries_to_records(latest_entries: DataFrame) -> DataFrame:
    """Build the table from each record's latest entry, dropping deletes and adding `last_change_id`."""
    return latest_entries.where(F.col("op") != "delete").select(
        "record_id", "content", F.col("change_id").alias("last_change_id")
    )


def apply_record_changes(
    records: DataFrame,
    changes: DataFrame,
    granted_audiences: Collection[str] = GUESTS_ONLY,
) -> DataFrame:
    """Apply the changelog with last-write-wins semantics. Creates and updates are both full-row upserts."""
    entries = records_to_entries(records).unionByName(
        change_entries(changes, granted_audiences)
    )
    return entries_to_records(latest_per_key(entries, "record_id", CHANGE_ORDER)).drop(
        "last_change_id"
    )


def record_history(
    records: DataFrame,
    changes: DataFrame,
    granted_audiences: Collection[str] = GUESTS_ONLY,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and its validity interval.

    No-op changes (saving unchanged content or deleting a missing record) are skipped.
    """
    entries = records_to_entries(records).unionByName(
        change_entries(changes, granted_audiences).distinct()
    )
    is_upsert = F.col("op") != "delete"
    # Hash the content so that the state carried between slices has a fixed size.
    state = F.when(
        is_upsert, F.coalesce(F.sha2("content", 256), F.lit("null"))
    ).otherwise("absent")
    version_end = F.struct(F.col("ts").alias("valid_to"), F.col("op").alias("ended_by"))
    timeline = (
        build_ordered_groups(entries, ["record_id"], CHANGE_ORDER)
        .scan(state_before=last_before(state))
        .where(state != F.coalesce("state_before", F.lit("absent")))
        .scan(
            n_older=sum_before(is_upsert.cast("int")), ending=first_after(version_end)
        )
    )
    return (
        timeline.rows()
        .where(is_upsert)
        .select(
            "record_id",
            (F.col("n_older") + 1).alias("version_no"),
            "content",
            "change_id",
            F.col("ts").alias("valid_from"),
            "ending.*",
        )
    )
