"""The folder tree that the slashes in a listing's keys imply.

"Everything below a folder" is never a prefix join here. Each key is expanded to the folders it lies in,
which turns it into a grouping or an equi-join whose cost follows the total length of the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.folding import folded, is_ascii
from keyward.functions.measures import count_size_and_time_aggs, total
from keyward.operators.access import with_rule
from keyward.operators.identities import flag_known_owner
from keyward.operators.keyed import lookup_join
from keyward.operators.ordered import first_after, build_ordered_groups, sum_before
from keyward.policy import Policy
from keyward.sources.workspace import materialize


def explode_parent_folders(rows: DataFrame, key: str = "object_key") -> DataFrame:
    """Repeat each row for every `folder` that its key starts with, and add its `name` in that folder's listing.

    The name ends in a slash if it is a subfolder's. A marker also lies in itself, under an empty name.
    """
    level = F.col("_level")
    segment = F.col("_segment")
    name = F.when(level < F.col("_depth"), F.concat(segment, F.lit("/"))).otherwise(
        segment
    )
    return (
        rows.withColumn("_depth", keys.depth(key))
        .select("*", F.posexplode(F.split(key, "/")).alias("_level", "_segment"))
        .where(level > 0)
        .select(
            *rows.columns,
            keys.folder_at_level(level, key).alias("folder"),
            name.alias("name"),
        )
    )


def folder_index(objects: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Every folder with its parent, its depth, totals over all below it and counts of its direct children.

    `only` may name the folders that are wanted, as distinct values of `folder`.
    """
    name = F.col("name")
    placed = explode_parent_folders(objects)
    entries = (
        (placed if only is None else lookup_join(placed, only, "folder", "left_semi"))
        .groupBy(
            "folder",
            F.when(keys.is_folder_marker(name), name).alias("subfolder"),
            (name != "").alias("inside"),
        )
        .agg(*count_size_and_time_aggs())
    )
    inside = F.col("inside")
    depth = keys.depth("folder")
    folders = entries.groupBy("folder").agg(
        total(F.when(inside, F.col("n_objects"))).alias("n_objects"),
        total(F.when(inside, F.col("size_bytes"))).alias("size_bytes"),
        F.max(F.when(inside, F.col("modified_at"))).alias("modified_at"),
        total(F.when(inside & F.col("subfolder").isNull(), F.col("n_objects"))).alias(
            "n_files"
        ),
        F.count("subfolder").alias("n_folders"),
    )
    parent = F.when(depth > 1, keys.folder_at_level(depth - 1, "folder"))
    return folders.select(
        "folder", parent.alias("parent"), depth.alias("depth"), *folders.columns[1:]
    )


def folder_growth(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each folder whose count or size, over all that lies below it, differs between two listings."""
    listings = {"old": old, "new": new}
    both = reduce(
        DataFrame.unionByName,
        (rows.withColumn("listing", F.lit(name)) for name, rows in listings.items()),
    )
    counts = (
        F.count_if(F.col("listing") == name).alias(f"{name}_objects")
        for name in listings
    )
    sizes = (
        total(F.when(F.col("listing") == name, F.col("size_bytes"))).alias(
            f"{name}_bytes"
        )
        for name in listings
    )
    return (
        explode_parent_folders(both)
        .where(F.col("name") != "")
        .groupBy("folder")
        .agg(*counts, *sizes)
        .where(
            (F.col("old_objects") != F.col("new_objects"))
            | (F.col("old_bytes") != F.col("new_bytes"))
        )
    )


def listing_pages(objects: DataFrame, page_size: int) -> DataFrame:
    """Every folder's children in byte order, cut into pages: each page's first and last name and size."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one entry: {page_size}")
    children = (
        explode_parent_folders(objects)
        .select("folder", "name")
        .where(F.col("name") != "")
        .distinct()
    )
    in_order = build_ordered_groups(children, ["folder"], ["name"]).scan(
        n_before=sum_before(F.lit(1)), next_name=first_after(F.col("name"))
    )
    page_no = F.floor(F.col("n_before") / page_size) + 1
    return (
        in_order.rows()
        .groupBy("folder", page_no.alias("page_no"))
        .agg(
            F.min("name").alias("first_name"),
            F.max("name").alias("last_name"),
            F.count("*").cast("int").alias("n_entries"),
            F.bool_or(F.col("next_name").isNull()).alias("is_last"),
        )
    )


def empty_folders(
    objects: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Markers with no file at any depth below them, and whether some known user may delete each."""
    is_own_marker = F.col("object_key") == F.col("folder")
    empty = (
        explode_parent_folders(objects)
        .groupBy("folder")
        .agg(
            (F.bool_or(is_own_marker) & F.bool_and(keys.is_folder_marker())).alias(
                "is_empty_marker"
            ),
            F.count_if(~is_own_marker).alias("n_markers_below"),
        )
        .where("is_empty_marker")
        .withColumnRenamed("folder", "object_key")
    )
    deletable = policy.grants_everyone("delete") | (
        policy.grants_owner("delete") & F.col("owner_known")
    )
    return flag_known_owner(with_rule(empty, policy), identities).select(
        "object_key", "n_markers_below", deletable.alias("deletable")
    )


def name_collisions(objects: DataFrame) -> DataFrame:
    """Files that would clash on a disk that ignores case and Unicode form.

    `n_twins` counts the other files with the same `folded_key`. `shadows_folder` says that a folder needs
    that name too.
    """
    key = F.col("object_key")
    # Only the few keys beyond ASCII need Python, and storing them spares them a second trip.
    beyond_ascii = materialize(
        objects.where(~is_ascii(key)).select(key, folded(key).alias("folded_key")),
        "folded",
    )
    names = beyond_ascii.union(objects.where(is_ascii(key)).select(key, F.lower(key)))
    level, depth = F.col("level"), F.col("depth")
    path_to_level = F.call_function("substring_index", "folded_key", F.lit("/"), level)
    clashes = (
        names.withColumn("depth", keys.depth("folded_key"))
        .withColumn(
            "level", F.explode(F.sequence(F.lit(1), depth + keys.is_file().cast("int")))
        )
        .groupBy(path_to_level.alias("folded_key"))
        .agg(
            (F.count_if(level > depth) - 1).alias("n_twins"),
            F.bool_or(level <= depth).alias("shadows_folder"),
        )
        .where(F.col("n_twins") + F.col("shadows_folder").cast("int") > 0)
    )
    # Once written, the few clashes are known to be few, and the files need no shuffle to be matched to them.
    return lookup_join(
        names.where(keys.is_file()),
        materialize(clashes, "clashes"),
        "folded_key",
        "inner",
    )
