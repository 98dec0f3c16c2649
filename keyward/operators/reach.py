"""Access coverage reports, computed for all identities at once.

Identities are never cross joined with objects. Objects granted to everyone are aggregated once, owner-only
objects are aggregated per owner, and the two aggregates are combined into per-identity totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.measures import count_and_size_aggs, total
from keyward.locations import Locations
from keyward.operators.access import flag_granted, with_rule
from keyward.operators.identities import (
    flag_known_owner,
    get_known_identities,
    filter_known_identities,
)
from keyward.operators.keyed import lookup_join
from keyward.policy import ACTIONS, Policy


def _sum_struct_field(field_name: str, *struct_cols: str) -> Column:
    """Sum one field across several struct columns, treating nulls as zero."""
    return sum(
        F.coalesce(f"{struct_col}.{field_name}", F.lit(0)) for struct_col in struct_cols
    ).alias(field_name)


def identity_reach(
    objects: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Count the objects and bytes that each known identity may read, write and delete."""
    exploded_actions = F.explode(F.lit(list(ACTIONS)))
    folder_totals = (
        with_rule(objects, policy)
        .groupBy("rule_id", "owner_id")
        .agg(*count_and_size_aggs())
        .withColumn("action", exploded_actions)
    )
    totals_struct = F.struct(
        F.sum("n_objects").alias("n_objects"), F.sum("size_bytes").alias("size_bytes")
    )
    is_shared = policy.grants_everyone(F.col("action"))
    shared_totals = (
        folder_totals.where(is_shared)
        .groupBy("action")
        .agg(totals_struct.alias("common"))
    )
    owner_totals = (
        folder_totals.where(policy.grants_owner(F.col("action")) & ~is_shared)
        .groupBy(F.col("owner_id").alias("identity_id"), "action")
        .agg(totals_struct.alias("own"))
    )
    return (
        get_known_identities(identities)
        .withColumn("action", exploded_actions)
        .join(owner_totals, ["identity_id", "action"], "left")
        .join(
            F.broadcast(shared_totals), "action", "left"
        )  # Safe to broadcast: at most one row per action.
        .select(
            "identity_id",
            "action",
            *(
                _sum_struct_field(name, "common", "own")
                for name in ("n_objects", "size_bytes")
            ),
        )
    )


def readable_not_browsable(
    objects: DataFrame, identities: DataFrame, policy: Policy, locations: Locations
) -> DataFrame:
    """Count the objects, bytes and distinct owners that each known identity may read outside its own locations."""
    is_shared = F.col("is_open")
    in_identity_location = F.col("offered_to_namesake")
    candidates = (
        with_rule(objects, policy)
        .where(~keys.starts_with_any(locations.root_folders(per_identity=False)))
        .withColumn("is_open", policy.grants_everyone("read"))
        .withColumn(
            "offered_to_namesake",
            keys.starts_with_any(locations.root_folders(per_identity=True)),
        )
        .where(is_shared | policy.grants_owner("read"))
    )
    shared_totals = candidates.where(is_shared).agg(
        F.struct(*count_and_size_aggs(), F.count_distinct("owner_id").alias("n_owners"))
    )
    # An object changes the shared totals only for the identity in its key's owner segment: subtract a shared
    # object inside that identity's locations, and add an owner-only object outside them.
    sign = (
        F.when(is_shared & in_identity_location, -1)
        .when(~is_shared & ~in_identity_location, 1)
        .otherwise(0)
    )
    has_owner = F.col("owner_id").isNotNull()
    owner_in_own_total = F.bool_or(has_owner & ~in_identity_location).cast("int")
    owner_in_shared_total = F.bool_or(has_owner & is_shared).cast("int")
    corrections = candidates.groupBy(keys.owner_segment().alias("identity_id")).agg(
        F.struct(
            F.sum(sign).alias("n_objects"),
            total(sign * F.col("size_bytes")).alias("size_bytes"),
            (owner_in_own_total - owner_in_shared_total).alias("n_owners"),
        ).alias("correction")
    )
    metric_cols = (
        _sum_struct_field(name, "common", "correction")
        for name in ("n_objects", "size_bytes", "n_owners")
    )
    return (
        get_known_identities(identities)
        .join(corrections, "identity_id", "left")
        .withColumn("common", shared_totals.scalar())
        .select("identity_id", *metric_cols)
    )


def unreachable_objects(
    objects: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return objects that no identity can read, with a `cause` of `no_rule`, `no_read_grant` or `unknown_owner`."""
    restricted_objects = with_rule(objects, policy).where(
        ~policy.grants_everyone("read")
    )
    cause = (
        F.when(F.col("rule_id").isNull(), "no_rule")
        .when(~policy.grants_owner("read"), "no_read_grant")
        .when(~F.col("owner_known"), "unknown_owner")
    )
    return (
        flag_known_owner(restricted_objects, identities)
        .select(
            "object_key", cause.alias("cause"), "owner_id", "size_bytes", "modified_at"
        )
        .where(F.col("cause").isNotNull())
    )


def exposed_private_content(objects: DataFrame, policy: Policy) -> DataFrame:
    """Return private objects with a duplicate, by content tag and size, that any authenticated user may read.

    Shared copies are aggregated per content tag and size before the join, so duplicates cause no fan-out.
    """
    join_keys = ["content_tag", "size_bytes"]
    candidates = with_rule(
        objects.where(F.col("content_tag").isNotNull() & (F.col("size_bytes") > 0)),
        policy,
    )
    is_shared = policy.grants_everyone("read")
    shared_copies = (
        candidates.where(is_shared)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_open_copies"),
            F.min("object_key").alias("first_open_key"),
        )
    )
    private_objects = candidates.where(F.col("owner_id").isNotNull() & ~is_shared)
    return lookup_join(private_objects, shared_copies, join_keys, "inner").select(
        "object_key", "owner_id", "n_open_copies", "first_open_key"
    )


def unused_grants(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return each known identity's unused (rule, action) grants, with the number of identities that used each."""
    grant_keys = ["rule_id", "action"]
    grants = [
        F.struct(F.lit(rule.rule_id), F.lit(action))
        for rule in policy.rules
        for action in sorted(rule.actions)
    ]
    identity_grants = get_known_identities(identities).select(
        "identity_id",
        F.inline(
            F.array(*grants).cast("array<struct<rule_id: bigint, action: string>>")
        ),
    )
    requested_grants = (
        flag_granted(requests, policy)
        .where("granted")
        .select("identity_id", *grant_keys)
        .distinct()
    )
    used_grants = filter_known_identities(requested_grants, identities)
    user_counts = used_grants.groupBy(*grant_keys).agg(F.count("*").alias("n_users"))
    return (
        identity_grants.join(used_grants, ["identity_id", *grant_keys], "left_anti")
        .join(
            F.broadcast(user_counts), grant_keys, "left"
        )  # Safe to broadcast: at most one row per grant.
        .select(
            "identity_id", *grant_keys, F.coalesce("n_users", F.lit(0)).alias("n_users")
        )
    )
