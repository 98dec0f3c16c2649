"""What a file browser shows: start pages, folder listings and search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.functions.measures import count_size_and_time_aggs
from keyward.locations import Locations
from keyward.operators.access import (
    authorize_requests,
    filter_permitted_objects,
    with_rule,
)
from keyward.operators.folders import folder_index
from keyward.operators.identities import attribute_auth_events, get_known_identities
from keyward.operators.keyed import lookup_join
from keyward.operators.ordered import with_row_number
from keyward.policy import Policy
from keyward.sources.workspace import materialize


def require_folder(prefix: str) -> str:
    """Return the prefix, or raise ValueError if it lacks the slash that keeps `id-1` apart from `id-10`."""
    if not prefix.endswith("/"):
        raise ValueError(f"a folder must end in a slash: {prefix!r}")
    return prefix


def resolve_locations(identities: DataFrame, locations: Locations) -> DataFrame:
    """One `(identity_id, location_no, prefix)` row per known identity and location."""
    return get_known_identities(identities).select(
        "identity_id", F.inline(locations.offered_to(F.col("identity_id")))
    )


def sign_in_locations(
    auth_events: DataFrame, identities: DataFrame, locations: Locations
) -> DataFrame:
    """Each successful sign-in with its identity and ordered `prefixes`, none if the address is unknown."""
    identity_id = F.col("identity_id")
    sign_ins = attribute_auth_events(
        auth_events.where(F.col("kind") == "sign_in"), identities
    )
    prefixes = F.when(identity_id.isNull(), F.array()).otherwise(
        locations.offered_to(identity_id)["prefix"]
    )
    return sign_ins.select("auth_id", "ts", "identity_id", prefixes.alias("prefixes"))


def browse_home(
    objects: DataFrame, identities: DataFrame, policy: Policy, locations: Locations
) -> DataFrame:
    """Every known identity's locations, with the count, size and latest time of what it may read there.

    An object shows either on everyone's page or on the page of the one identity that its key names. So
    objects are totalled once, and never paired with identities.
    """
    in_personal = keys.starts_with_any(locations.root_folders(per_identity=True))
    in_shared = keys.starts_with_any(locations.root_folders(per_identity=False))
    is_location_itself = F.col("object_key") == keys.folder_at_level(
        F.when(in_shared, 1).otherwise(2)
    )
    shown = (
        with_rule(objects, policy)
        .where(
            (in_shared | (in_personal & keys.has_owner_segment())) & ~is_location_itself
        )
        .where(policy.grants_everyone("read") | policy.grants_owner("read"))
        .withColumn("location_no", locations.location_no(F.col("object_key")))
    )
    to_everyone = in_shared & policy.grants_everyone("read")
    figures = F.struct(*count_size_and_time_aggs())
    common = (
        shown.where(to_everyone).groupBy("location_no").agg(figures.alias("common"))
    )
    personal = (
        shown.where(~to_everyone)
        .groupBy(keys.owner_segment().alias("identity_id"), "location_no")
        .agg(figures.alias("personal"))
    )
    return (
        resolve_locations(identities, locations)
        .join(personal, ["identity_id", "location_no"], "left")
        .join(
            F.broadcast(common), "location_no", "left"
        )  # At most one row per location.
        .withColumn("figures", F.coalesce("personal", "common"))
        .select("identity_id", "location_no", "prefix", "figures.*")
        .fillna(0, ["n_objects", "size_bytes"])
    )


def list_location(
    objects: DataFrame,
    policy: Policy,
    caller: str | None,
    prefixes: str | Sequence[str],
) -> DataFrame:
    """The direct children that the caller may read in each folder of `prefixes`, in one scan.

    A subfolder's name ends in a slash, and its figures cover everything below it.
    """
    folders = sorted(
        map(require_folder, {prefixes} if isinstance(prefixes, str) else set(prefixes))
    )
    key, prefix = F.col("object_key"), F.col("prefix")
    return (
        filter_permitted_objects(
            objects.where(keys.starts_with_any(folders)), policy, caller, "read"
        )
        .withColumn("prefix", F.explode(F.lit(folders).cast("array<string>")))
        .where(key.startswith(prefix) & (key != prefix))
        .withColumn("name", keys.child_name(prefix))
        .groupBy("prefix", "name", keys.is_folder_marker("name").alias("is_folder"))
        .agg(*count_size_and_time_aggs())
    )


def answer_listing_requests(
    requests: DataFrame, objects: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Each request to list a folder, with the folder's child counts and size, or nulls if it is denied.

    Only the folders asked for are summarized, and each of them once.
    """
    asked = requests.where((F.col("action") == "read") & keys.is_folder_marker())
    listings = (
        authorize_requests(asked, identities, policy)
        .select("request_id", F.col("object_key").alias("prefix"), "allowed")
        .distinct()
    )
    figures = ["n_folders", "n_files", "size_bytes"]
    # Once written, the folders asked for are known to be few, and the listing needs no shuffle to be matched to them.
    wanted = materialize(
        asked.select(F.col("object_key").alias("folder")).distinct(), "asked-folders"
    )
    folders = folder_index(
        objects.where(~keys.has_dot_segment()), wanted
    ).withColumnRenamed("folder", "prefix")
    return lookup_join(
        listings, folders.select("prefix", *figures), "prefix"
    ).withColumns(
        {name: F.when(F.col("allowed"), F.coalesce(name, F.lit(0))) for name in figures}
    )


def search_objects(
    objects: DataFrame,
    policy: Policy,
    locations: Locations,
    caller: str | None,
    term: str,
) -> DataFrame:
    """Readable objects in the caller's locations whose file name holds `term`, whatever its ASCII case.

    `result_no` numbers them newest first, those without a time last, and then by key.
    """
    offered = objects.where(keys.starts_with_any(locations.prefixes(caller)))
    modified_at = F.col("modified_at")
    found = (
        filter_permitted_objects(offered, policy, caller, "read")
        .withColumn("file_name", keys.file_name())
        .where(keys.lower_ascii("file_name").contains(keys.lower_ascii(F.lit(term))))
        .withColumns(
            {"undated": modified_at.isNull(), "age": -times.epoch_micros(modified_at)}
        )
    )
    return (
        with_row_number(found, ["undated", "age", "object_key"], "result_no")
        .withColumn("location_no", locations.location_no(F.col("object_key")))
        .select(
            "object_key",
            "result_no",
            "location_no",
            "file_name",
            "size_bytes",
            "modified_at",
        )
    )
