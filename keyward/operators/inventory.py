"""Apply logged changes to a listing, and compare listings.

`changes` must contain only allowed writes and deletes. Filter out denied requests before selecting the latest
change per key, or a denied delete would mask an earlier write. The log is treated as newer than the listing,
changes apply in `(ts, request_id)` order, and deletes are not recursive. Stored files are never modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.functions.measures import total
from keyward.operators.keyed import (
    aggregate_by,
    flag_members,
    latest_per_key,
    lookup_join,
)

CHANGE_ORDER = ("ts", "request_id")


def listing_to_entries(objects: DataFrame) -> DataFrame:
    """Convert listed objects to entries with null `ts` and `request_id`, so they sort before every change."""
    return objects.select(
        "object_key",
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(True).alias("present"),
        "size_bytes",
        "modified_at",
    )


def changes_to_entries(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert changes to entries that hold the key's state after each change, plus `extra_cols`."""
    is_write = F.col("action") == "write"
    return changes.select(
        "object_key",
        *CHANGE_ORDER,
        is_write.alias("present"),
        F.when(is_write, F.col("size_bytes")).alias("size_bytes"),
        F.when(is_write, F.col("ts")).alias("modified_at"),
        *extra_cols,
    )


def entries(objects: DataFrame, changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Union the listing and the changes, so that merging them takes one shuffle and no join."""
    return listing_to_entries(objects).unionByName(
        changes_to_entries(changes, *extra_cols), allowMissingColumns=True
    )


def entries_to_inventory(latest_entries: DataFrame) -> DataFrame:
    """Build the inventory from each key's latest entry, including the `last_request_id` that wrote the object."""
    return latest_entries.where("present").select(
        "object_key",
        "size_bytes",
        "modified_at",
        F.col("request_id").alias("last_request_id"),
    )


def _latest_entry(condition: Column) -> Column:
    return F.max(
        F.when(
            condition, F.struct(*CHANGE_ORDER, "present", "size_bytes", "modified_at")
        )
    )


def _is_present(entry_col: str) -> Column:
    return F.coalesce(F.col(f"{entry_col}.present"), F.lit(False))


def apply_object_changes(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the inventory after applying all changes. Duplicate and out-of-order rows do not affect the result."""
    latest = latest_per_key(entries(objects, changes), "object_key", CHANGE_ORDER)
    return entries_to_inventory(latest).drop("last_request_id")


def inventory_as_of(
    objects: DataFrame, changes: DataFrame, as_of: times.TimestampLike
) -> DataFrame:
    """Return the point-in-time inventory at `as_of` (inclusive), flagging the keys that were `changed_later`."""
    is_later = F.coalesce(F.col("ts") > times.timestamp_ntz_lit(as_of), F.lit(False))
    states = aggregate_by(
        entries(objects, changes),
        "object_key",
        _latest_entry(~is_later).alias("past"),
        F.bool_or(is_later).alias("changed_later"),
    )
    return states.where(_is_present("past")).select(
        "object_key", "past.size_bytes", "past.modified_at", "changed_later"
    )


def undo_changes(
    objects: DataFrame, changes: DataFrame, excluded_identities: DataFrame
) -> DataFrame:
    """Return each key's state without the changes made by `excluded_identities`, a table of distinct `identity_id`.

    `present`, `size_bytes` and `modified_at` describe that clean state. `repair` is the action needed to reach it
    from the actual state: `restore`, `remove`, `revert`, or null if the two match.
    """
    flagged_changes = flag_members(changes, excluded_identities, "by_culprit")
    states = aggregate_by(
        entries(objects, flagged_changes, "by_culprit"),
        "object_key",
        _latest_entry(F.lit(True)).alias("actual"),
        _latest_entry(~F.col("by_culprit").eqNullSafe(True)).alias("clean"),
    )
    in_clean = _is_present("clean")
    in_actual = _is_present("actual")
    clean_values = F.struct("clean.size_bytes", "clean.modified_at")
    actual_values = F.struct("actual.size_bytes", "actual.modified_at")
    repair = (
        F.when(in_clean & ~in_actual, "restore")
        .when(in_actual & ~in_clean, "remove")
        .when(clean_values != actual_values, "revert")
    )
    return states.select(
        "object_key",
        repair.alias("repair"),
        in_clean.alias("present"),
        "clean.size_bytes",
        "clean.modified_at",
    )


def reconcile_inventory(
    objects: DataFrame,
    changes: DataFrame,
    new_listing: DataFrame,
    listed_at: times.TimestampLike,
) -> DataFrame:
    """Return the keys where `new_listing`, taken at `listed_at`, differs from the state expected from earlier changes.

    The `finding` is `missing` (expected but not listed), `unexpected` (listed but not expected) or `size_differs`.
    """
    expected = entries(
        objects, changes.where(F.col("ts") < times.timestamp_ntz_lit(listed_at))
    )
    actual = new_listing.select(
        "object_key",
        F.lit(True).alias("listed"),
        F.col("size_bytes").alias("listed_bytes"),
    )
    comparison = aggregate_by(
        expected.withColumn("listed", F.lit(False)).unionByName(
            actual, allowMissingColumns=True
        ),
        "object_key",
        _latest_entry(~F.col("listed")).alias("expected"),
        F.bool_or("listed").alias("listed"),
        F.max("listed_bytes").alias("listed_bytes"),
    )
    finding = (
        F.when(_is_present("expected") & ~F.col("listed"), "missing")
        .when(F.col("listed") & ~_is_present("expected"), "unexpected")
        .when(F.col("expected.size_bytes") != F.col("listed_bytes"), "size_differs")
    )
    return comparison.select(
        "object_key",
        finding.alias("finding"),
        F.col("expected.size_bytes").alias("expected_bytes"),
        "listed_bytes",
        F.col("expected.request_id").alias("last_request_id"),
    ).where(F.col("finding").isNotNull())


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys that were `added`, `removed` or `changed` between two listings.

    If exactly one added key and one removed key share a content tag and a size above 0, each is the other's
    `moved_key`. If more keys share them, the match is ambiguous and no move is reported.
    """

    def pack_metadata(listing: DataFrame, alias: str) -> DataFrame:
        return listing.select(
            "object_key",
            F.struct("size_bytes", "modified_at", "content_tag").alias(alias),
        )

    before, after = F.col("old"), F.col("new")
    is_added = before.isNull()
    is_removed = after.isNull()
    unmatched_side = F.when(is_added, after).when(is_removed, before)
    differences = (
        lookup_join(
            pack_metadata(old, "old"), pack_metadata(new, "new"), "object_key", "full"
        )
        .where(~before.eqNullSafe(after))
        .withColumns(
            {
                "content_tag": unmatched_side["content_tag"],
                "size_bytes": unmatched_side["size_bytes"],
            }
        )
    )
    moves = (
        differences.where(F.col("size_bytes") > 0)
        .groupBy("content_tag", "size_bytes")
        .agg(
            ((F.count_if(is_added) == 1) & (F.count_if(is_removed) == 1)).alias(
                "is_move"
            ),
            F.max(F.when(is_added, F.col("object_key"))).alias("new_key"),
            F.max(F.when(is_removed, F.col("object_key"))).alias("old_key"),
        )
        .where("is_move")
    )
    return lookup_join(differences, moves, ["content_tag", "size_bytes"]).select(
        "object_key",
        F.when(is_added, "added")
        .when(is_removed, "removed")
        .otherwise("changed")
        .alias("difference"),
        before["size_bytes"].alias("old_size_bytes"),
        after["size_bytes"].alias("new_size_bytes"),
        F.when(is_added, F.col("old_key"))
        .otherwise(F.col("new_key"))
        .alias("moved_key"),
    )


def summarize_areas(classified_objects: DataFrame) -> DataFrame:
    """Aggregate counts, size and latest modification time per rule. Requires `rule_id` and `owner_id` columns."""
    root = F.when(F.col("rule_id").isNotNull(), keys.root())
    return classified_objects.groupBy("rule_id", root.alias("root")).agg(
        F.count("*").alias("n_objects"),
        F.count_distinct("owner_id").alias("n_owners"),
        total("size_bytes").alias("size_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("n_unsized"),
        F.max("modified_at").alias("modified_at"),
    )
