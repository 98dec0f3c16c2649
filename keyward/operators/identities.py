"""User directory lookups: known identities and the mapping from login address to identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.accounts import address, is_usable_id
from keyward.operators.keyed import flag_members, latest_per_key, lookup_join


def get_known_identities(identities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct known `identity_id` values with `extra_cols`.

    An identity is known if it is in the directory and its id is valid in an object key.
    """
    return (
        identities.where(is_usable_id(F.col("identity_id")))
        .select("identity_id", *extra_cols)
        .distinct()
    )


def get_abusive_identities(identities: DataFrame) -> DataFrame:
    """Return the known `identity_id` values that are labeled abusive."""
    return get_known_identities(identities.where(F.col("abuse_label") == 1))


def filter_known_identities(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep the rows whose `identity_id` is known."""
    return lookup_join(df, get_known_identities(identities), "identity_id", "left_semi")


def flag_known_owner(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Add an `owner_known` flag, which is false if `owner_id` is null or unknown."""
    return flag_members(
        df, get_known_identities(identities).toDF("owner_id"), "owner_known"
    )


def resolve_address_holders(identities: DataFrame) -> DataFrame:
    """Return `(address, identity_id)` pairs, resolving duplicate addresses to the newest known identity."""
    registrations = (
        identities.where(is_usable_id(F.col("identity_id")))
        .select(address(F.col("email")).alias("address"), "created_at", "identity_id")
        .where(F.col("address").isNotNull())
    )
    return latest_per_key(registrations, "address", ["created_at", "identity_id"]).drop(
        "created_at"
    )


def attribute_auth_events(auth_events: DataFrame, identities: DataFrame) -> DataFrame:
    """Deduplicate login events and add the `identity_id` that holds each event's address, or null if unmatched."""
    events = auth_events.select(
        "auth_id", "ts", "kind", address(F.col("email")).alias("address")
    ).distinct()
    return lookup_join(events, resolve_address_holders(identities), "address")


def validate_directory(identities: DataFrame) -> DataFrame:
    """Deduplicate identities and add each one's `address`, its `status` and the `holder_id` of that address.

    The status is `rejected` (invalid id), `no_address`, `superseded` (a newer identity holds the address)
    or `holder`. `cause` gives the reason an id was rejected.
    """
    identity_id = F.col("identity_id")
    is_valid_id = F.coalesce(is_usable_id(identity_id), F.lit(False))
    entries = identities.distinct().withColumn("address", address(F.col("email")))
    holders = resolve_address_holders(identities).withColumnRenamed(
        "identity_id", "holder_id"
    )
    status = (
        F.when(~is_valid_id, "rejected")
        .when(F.col("address").isNull(), "no_address")
        .when(F.col("holder_id") != identity_id, "superseded")
        .otherwise("holder")
    )
    cause = F.when(identity_id.contains("/"), "slash_in_id").when(
        ~is_valid_id, "empty_id"
    )
    return lookup_join(entries, holders, "address").withColumns(
        {
            "status": status,
            "cause": cause,
            "holder_id": F.when(is_valid_id, F.col("holder_id")),
        }
    )
