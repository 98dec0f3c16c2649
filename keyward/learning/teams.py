"""Detect teams by label propagation on the bipartite graph of users and folder groups.

A folder group (the `place` column) contains the shared folders at the working level that have the same name, unless
low user overlap shows them to be unrelated. Each group starts with its own team label. Users and groups then
alternately adopt the label with the highest weighted vote until convergence. Votes for large teams are discounted;
otherwise folders that everyone accesses would merge all users into one team. Each step is a join and an aggregation
over user-group edges; users are never compared pairwise.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.operators.keyed import flag_members, shuffle_lookup_join
from keyward.sources.workspace import materialize

# Default depth, including the root, at which paths outside personal folders are truncated.
FOLDER_LEVELS = 3

# A day with an upload is a stronger signal of where a user works than a day with only downloads.
WRITE_WEIGHT = 4
# Team membership requires an upload, or visits on three days.
_MIN_EDGE_WEIGHT = 3
_SIZE_DISCOUNT = 0.25
# Folders with the same name are unrelated if a regular user of one uses another with less than this probability.
_MIN_CROSSOVER = 0.05
# Label propagation has converged once at most this fraction of users changes team in an iteration.
_CONVERGENCE_THRESHOLD = 0.01


class TeamAssignments(NamedTuple):
    """`members` as `(identity_id, team)`, `homes` as `(place, team)`, and each `name` that unrelated folders share."""

    members: DataFrame
    homes: DataFrame
    generic_names: DataFrame


def working_folder_level(levels: int) -> Column:
    """Return the depth at which to truncate a key, based on `owner_id`. Personal folders are not subdivided."""
    if levels < 2:
        raise ValueError(
            f"there must be at least one level of folders below the root: {levels}"
        )
    return F.when(F.col("owner_id").isNull(), levels).otherwise(2)


def working_folder(levels: int) -> Column:
    """Return the key's folder, truncated to its working level."""
    return keys.folder_at_level(F.least(keys.depth(), working_folder_level(levels)))


def working_folder_name(levels: int) -> Column:
    """Return the last segment of the working folder if it is unowned and at full depth, otherwise null."""
    is_shared = F.col("owner_id").isNull() & (keys.depth() >= levels)
    return F.when(is_shared, F.split_part("object_key", F.lit("/"), F.lit(levels)))


def is_own_key() -> Column:
    """Return whether the caller owns the requested key."""
    return F.col("owner_id").eqNullSafe(F.col("identity_id"))


def with_folder_group(df: DataFrame, generic_names: DataFrame) -> DataFrame:
    """Add `place`, the numeric group id of each `folder`, and set `name` to null where it is generic."""
    flagged = flag_members(df, generic_names, "is_generic")
    masked = flagged.withColumn("name", F.when(~F.col("is_generic"), F.col("name")))
    return masked.withColumn("place", F.xxhash64(F.coalesce("name", "folder"))).drop(
        "is_generic"
    )


def detect_teams(activity: DataFrame) -> TeamAssignments:
    """Detect teams from rows of `identity_id`, `folder`, `name` and `weight`. Team ids are arbitrary numbers.

    Every team has at least two members. A user in a singleton team is reassigned to the next best team, if any.
    """
    shared_activity = activity.dropna(subset="name")
    generic_names = materialize(_find_generic_names(shared_activity), "generic-names")
    edge_weights = (
        with_folder_group(shared_activity, generic_names)
        .groupBy("identity_id", "place")
        .agg(F.sum("weight").alias("weight"))
    )
    edges = materialize(edge_weights, "ties")

    user_labels = materialize(
        _assign_best_team(edges.withColumn("team", F.col("place")), "identity_id"),
        "teams",
    )
    prev_n_changed = None
    while True:
        group_labels = materialize(
            _assign_best_team(
                shuffle_lookup_join(edges, user_labels, "identity_id", "inner"), "place"
            ),
            "homes",
        )
        new_labels = _assign_best_team(
            shuffle_lookup_join(edges, group_labels, "place", "inner"), "identity_id"
        )
        comparison = materialize(
            shuffle_lookup_join(
                new_labels, user_labels.toDF("identity_id", "before"), "identity_id"
            ),
            "teams",
        )
        user_labels = comparison.drop("before")
        n_users, n_changed = comparison.agg(
            F.count("*"), F.count_if(~F.equal_null("team", "before"))
        ).first()
        # If the number of changes stops decreasing, the remaining labels are oscillating.
        if n_changed <= _CONVERGENCE_THRESHOLD * n_users or n_changed >= (
            prev_n_changed or n_users + 1
        ):
            break
        prev_n_changed = n_changed

    valid_teams = user_labels.groupBy("team").count().where("count > 1")
    group_labels = shuffle_lookup_join(group_labels, valid_teams, "team", "left_semi")
    members = _assign_best_team(
        shuffle_lookup_join(edges, group_labels, "place", "inner"), "identity_id"
    )
    return TeamAssignments(materialize(members, "members"), group_labels, generic_names)


def _find_generic_names(activity: DataFrame) -> DataFrame:
    """Return the names, such as `docs`, whose folders have little user overlap."""
    by_folder = activity.groupBy(
        "identity_id", F.xxhash64("folder").alias("folder"), "name"
    )
    strong_edges = by_folder.agg(F.sum("weight").alias("weight")).where(
        F.col("weight") >= _MIN_EDGE_WEIGHT
    )
    n_edges = F.count("*")
    n_users = F.count_distinct("identity_id")
    n_folders = F.count_distinct("folder")
    crossover = (n_edges - n_users + 1) / (n_users * (n_folders - 1.0) + 1)
    return (
        strong_edges.groupBy("name")
        .agg(crossover.alias("share"))
        .where(F.col("share") < _MIN_CROSSOVER)
        .select("name")
    )


def _assign_best_team(edges: DataFrame, node_column: str) -> DataFrame:
    # Filter nulls up front. The join below would add this filter to one side only, preventing shuffle reuse.
    labelled_edges = edges.where(F.col("team").isNotNull())
    votes = labelled_edges.groupBy(node_column, "team").agg(
        F.sum("weight").alias("votes")
    )
    team_sizes = votes.groupBy("team").agg(F.sum("votes").alias("size"))
    score = F.col("votes") / F.col("size") ** _SIZE_DISCOUNT
    candidates = shuffle_lookup_join(
        votes.where(F.col("votes") >= _MIN_EDGE_WEIGHT), team_sizes, "team"
    )
    return candidates.groupBy(node_column).agg(
        F.max_by("team", F.struct(score, "team")).alias("team")
    )
