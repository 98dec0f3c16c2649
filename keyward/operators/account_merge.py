"""Transfer the personal files of superseded identities to the current holder of their login address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.operators.identities import validate_directory
from keyward.operators.keyed import aggregate_by, flag_members, lookup_join
from keyward.policy import Policy
from keyward.sources.workspace import materialize


def plan_transfers(
    stored_keys: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return `(object_key, owner_id, holder_id, target_key, outcome)` for each distinct key of a superseded owner.

    The target is the same relative key in the holder's folder. The outcome is `blocked` if the target already exists
    in `stored_keys` or matches no rule, `outranked` if a newer superseded identity has a key with the same target,
    and `transferred` otherwise. Ties on creation time are broken in favour of the greatest id.
    """
    superseded = validate_directory(identities).where(F.col("status") == "superseded")
    owners = materialize(
        superseded.select(
            F.col("identity_id").alias("owner_id"), "holder_id", "created_at"
        ),
        "owners",
    )
    owned_keys = _with_owner_id(stored_keys.select("object_key"), policy).where(
        F.col("owner_id").isNotNull()
    )

    target_key = F.concat(
        keys.folder_at_level(1),
        "holder_id",
        F.lit("/"),
        keys.strip_folder_prefix(keys.folder_at_level(2)),
    )
    source_keys = (
        lookup_join(owned_keys, owners, "owner_id", "inner")
        .distinct()
        .withColumn("target_key", target_key)
    )
    holder_keys = lookup_join(
        owned_keys,
        owners.select(F.col("holder_id").alias("owner_id")).distinct(),
        "owner_id",
        "left_semi",
    )
    existing_keys = holder_keys.select(
        F.col("object_key").alias("target_key")
    ).distinct()
    candidates = materialize(
        flag_members(source_keys, existing_keys, "is_taken"), "claims"
    )

    rank = F.struct("created_at", "owner_id")
    outcome = (
        F.when(
            F.col("is_taken") | policy.rule_id(F.col("target_key")).isNull(), "blocked"
        )
        .when(rank < F.col("best_rank"), "outranked")
        .otherwise("transferred")
    )
    ranked = lookup_join(
        candidates,
        aggregate_by(candidates, "target_key", F.max(rank).alias("best_rank")),
        "target_key",
    )
    return ranked.select(
        "object_key", "owner_id", "holder_id", "target_key", outcome.alias("outcome")
    )


def apply_transfers(df: DataFrame, transfers: DataFrame, policy: Policy) -> DataFrame:
    """Return all rows, replacing each key that `plan_transfers` marked `transferred` with its target key.

    Rows are split by owner first, because the affected owners can still be broadcast when the keys are far too many.
    While they can, unaffected owners' rows, which may contain whole files, are not shuffled.
    """
    transferred = transfers.where(F.col("outcome") == "transferred")
    affected_owners = materialize(transferred.select("owner_id").distinct(), "affected")
    flagged = flag_members(_with_owner_id(df, policy), affected_owners, "is_affected")
    affected = lookup_join(
        flagged.where("is_affected"),
        transferred.select("object_key", "target_key"),
        "object_key",
    )
    rekeyed = affected.withColumn("object_key", F.coalesce("target_key", "object_key"))
    return (
        flagged.where("NOT is_affected")
        .select(df.columns)
        .union(rekeyed.select(df.columns))
    )


def _with_owner_id(df: DataFrame, policy: Policy) -> DataFrame:
    return df.withColumn("owner_id", policy.owner_id(F.col("object_key")))
