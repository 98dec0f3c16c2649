"""Derive a least-privilege policy from observed usage.

Owners keep their permissions on their own folders. Other permissions are granted in this order:

1. Everyone gets access to folders that are widely used across several teams.
2. Teammates get access to each other's personal folders, in areas where several teams already work that way.
3. Each team, or user without a team, gets the actions it performs often enough in each folder group.
4. Until the target coverage of past requests is reached, read access is granted on the parents of uncovered
   folders, in descending order of users per object. Uncovered non-read actions have the lowest priority.

The proposal never exceeds the live policy. A `recursive` grant covers everything under its folder; a
non-recursive grant covers only the listing and the files directly in it. A grant with a `name` covers only folders
with that name at the working level, so one row covers `shared/photos/apollo/` and `shared/reports/apollo/`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.measures import total
from keyward.learning import teams
from keyward.operators.access import with_rule
from keyward.operators.keyed import flag_members, lookup_join, shuffle_lookup_join
from keyward.policy import ACTIONS, Policy
from keyward.sources.workspace import materialize

# Minimum fraction of active users, and number of teams, that must perform an action for a folder to be widely used.
_WIDE_USE_MIN_FRACTION = 0.01
_WIDE_USE_MIN_TEAMS = 3
# Member-days of activity required to grant an action outside a team's home folders. Inside them, one is enough.
_DAYS_TO_READ, _DAYS_TO_CHANGE = 4, 2
# Parent folders are bucketed into log-scale tiers of users per object, with this many tiers per doubling.
_TIERS_PER_DOUBLING = 8
_LAST_TIER = -(2**31)

_FOLDER_COLUMNS = ("rule_id", "folder", "name", "recursive")
# `holder` is the team id, or a hashed id for a user without a team. It is null for the other audiences.
_PERMISSION_FIELDS = ("audience", "holder", *_FOLDER_COLUMNS, "action")


class PolicyProposal(NamedTuple):
    """A proposed policy. `members` has `(identity_id, team)`; `rights` has one row per audience, folder and action."""

    members: DataFrame
    rights: DataFrame


def summarize_usage(allowed_df: DataFrame, levels: int, *group_cols: str) -> DataFrame:
    """Deduplicate allowed requests and count them by caller, working folder, action and `group_cols`."""
    # Replace each key with its working folder's key. Columns derived from it are added after the aggregation.
    folder_requests_df = allowed_df.withColumn(
        "object_key", teams.working_folder(levels)
    )
    usage_cols = (
        "identity_id",
        "rule_id",
        "owner_id",
        "object_key",
        "action",
        *group_cols,
    )
    return (
        folder_requests_df.select(
            "request_id", F.col("ts").cast("date").alias("day"), *usage_cols
        )
        .distinct()
        .groupBy(*usage_cols)
        .agg(F.count("*").alias("n_requests"), F.count_distinct("day").alias("n_days"))
        .withColumn("is_own", teams.is_own_key())
        .select(
            "identity_id",
            *_working_folder_columns(levels),
            "action",
            "is_own",
            *group_cols,
            "n_requests",
            "n_days",
        )
    )


def roll_up_usage(usage_df: DataFrame, *drop_cols: str) -> DataFrame:
    """Re-aggregate a usage summary without the `drop_cols` dimensions."""
    count_cols = ("n_requests", "n_days")
    return usage_df.groupBy(*usage_df.drop(*drop_cols, *count_cols).columns).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def summarize_folders(objects_df: DataFrame, policy: Policy, levels: int) -> DataFrame:
    """Compute `n_objects` for each working folder that matches a policy rule."""
    matched_df = with_rule(objects_df, policy).where(F.col("rule_id").isNotNull())
    return matched_df.groupBy(*_working_folder_columns(levels)).agg(
        F.count("*").alias("n_objects")
    )


def propose_policy(
    usage_df: DataFrame, folders_df: DataFrame, coverage: float
) -> PolicyProposal:
    """Propose teams and permissions that allow at least the fraction `coverage` of the summarized requests."""
    if not 0 <= coverage <= 1:
        raise ValueError(f"the coverage must lie between 0 and 1: {coverage}")
    n_requests, n_users = usage_df.agg(
        total("n_requests"), F.count_distinct("identity_id")
    ).first()
    shared_usage_df = usage_df.where(~F.col("is_own"))
    weight = F.col("n_days") * F.when(
        F.col("action") == "write", teams.WRITE_WEIGHT
    ).otherwise(1)
    assignments = teams.detect_teams(shared_usage_df.withColumn("weight", weight))
    shared_usage_df = materialize(
        _with_teams(shared_usage_df, assignments.members), "shared-use"
    )

    base_permissions_df = (
        _find_widely_used_permissions(shared_usage_df, n_users)
        .union(_find_teammate_permissions(shared_usage_df))
        .union(_find_team_and_user_permissions(shared_usage_df, assignments))
    )
    base_permissions_df = materialize(base_permissions_df, "earned-rights")
    permissions_df = base_permissions_df.union(
        _select_additional_permissions(
            _filter_uncovered_usage(shared_usage_df, base_permissions_df),
            folders_df,
            (1 - coverage) * n_requests,
        )
    ).distinct()
    return PolicyProposal(
        assignments.members,
        materialize(
            _drop_redundant_permissions(permissions_df, shared_usage_df), "rights"
        ),
    )


def list_grants(
    proposal: PolicyProposal,
    usage_df: DataFrame,
    folders_df: DataFrame,
    n_identities: int,
) -> DataFrame:
    """Return one grant per audience and folder, with its `actions` and the `n_members` and `n_objects` it covers.

    The `audience` is `everyone`, the `teammates` of a folder's owner, a `team`, or a `user` with an `identity_id`.
    """
    actions = F.array_intersect(F.lit(list(ACTIONS)), F.collect_set("action")).alias(
        "actions"
    )
    grants_df = _with_exposure_metrics(
        proposal.rights.groupBy(*_PERMISSION_FIELDS[:-1]).agg(actions),
        proposal.members,
        folders_df,
        n_identities,
    )
    users_df = usage_df.select(
        _individual_holder().alias("holder"), "identity_id"
    ).distinct()
    team = F.when(F.col("audience") == "team", F.col("holder")).alias("team")
    return shuffle_lookup_join(grants_df, users_df, "holder").select(
        "audience",
        team,
        "identity_id",
        *_FOLDER_COLUMNS,
        "actions",
        "n_members",
        "n_objects",
    )


def evaluate_proposal(
    proposal: PolicyProposal,
    usage_df: DataFrame,
    folders_df: DataFrame,
    n_identities: int,
    policy: Policy,
) -> DataFrame:
    """Report, per action, how many summarized requests are still allowed and the exposure before and after.

    Exposure is the number of granted (identity, object) pairs, excluding owners' access to their own objects.
    `n_teams` and `n_grants` are totals for the whole proposal.
    """
    uncovered_df = _filter_uncovered_usage(
        _with_teams(usage_df.where(~F.col("is_own")), proposal.members), proposal.rights
    )
    exposure_before_df = (
        folders_df.withColumn("action", F.explode(F.lit(list(ACTIONS))))
        .where(policy.grants_everyone(F.col("action")))
        .select(
            "action", (F.col("n_objects") * float(n_identities)).alias("pairs_before")
        )
    )
    exposure_after_df = _with_exposure_metrics(
        proposal.rights, proposal.members, folders_df, n_identities
    ).select("action", "pairs_after")
    metric_cols = ("n_requests", "n_kept", "pairs_before", "pairs_after")
    dfs_to_count = {
        "n_teams": proposal.members.select("team"),
        "n_grants": proposal.rights.drop("action"),
    }
    return (
        usage_df.select("action", "n_requests", F.col("n_requests").alias("n_kept"))
        .unionByName(
            uncovered_df.select("action", (-F.col("n_requests")).alias("n_kept")),
            allowMissingColumns=True,
        )
        .unionByName(exposure_before_df, allowMissingColumns=True)
        .unionByName(exposure_after_df, allowMissingColumns=True)
        .groupBy("action")
        .agg(*(total(metric).alias(metric) for metric in metric_cols))
        .withColumns(
            {
                name: df.distinct().agg(F.count("*")).scalar()
                for name, df in dfs_to_count.items()
            }
        )
    )


def _working_folder_columns(levels: int) -> list[Column]:
    """Return a key's `_FOLDER_COLUMNS`, its `owner_id`, and the `parent` that its folder can be rolled up into."""
    level = teams.working_folder_level(levels)
    columns = {
        "folder": teams.working_folder(levels),
        "name": teams.working_folder_name(levels),
        "recursive": keys.depth() >= level,
        "parent": F.when(keys.depth() >= level - 1, keys.folder_at_level(level - 1)),
    }
    return [
        F.col("rule_id"),
        F.col("owner_id"),
        *(column.alias(name) for name, column in columns.items()),
    ]


def _scope_struct(
    folder: Column, name: Column | None = None, recursive: Column | bool = True
) -> Column:
    values = F.col("rule_id"), folder, F.lit(name).cast("string"), F.lit(recursive)
    return F.struct(
        *(value.alias(field) for value, field in zip(values, _FOLDER_COLUMNS))
    )


def _candidate_scopes() -> dict[str, Column]:
    """Return the permission scopes that can cover a working folder. Scopes that do not apply are null."""
    root_folder = keys.folder_at_level(1, "folder")
    name = F.col("name")
    parent = F.col("parent")
    return {
        "folder": _scope_struct(F.col("folder"), recursive=F.col("recursive")),
        "namesakes": F.when(name.isNotNull(), _scope_struct(root_folder, name)),
        "parent": F.when(parent.isNotNull(), _scope_struct(parent)),
    }


def _permission_struct(audience: Column | str, scope: Column) -> Column:
    """Build a permission on the row's `action` for `everyone`, `teammates` or, given a Column, the row's `holder`."""
    holder = (
        F.lit(None).cast("bigint") if isinstance(audience, str) else F.col("holder")
    )
    values = (
        F.lit(audience),
        holder,
        *(scope[field] for field in _FOLDER_COLUMNS),
        F.col("action"),
    )
    return F.struct(
        *(value.alias(field) for value, field in zip(values, _PERMISSION_FIELDS))
    ).alias("right")


def _individual_holder() -> Column:
    """Return the `holder` id for a user's own grants, distinct from the team id of a folder named after the user."""
    return F.xxhash64(F.lit("user"), "identity_id")


def _with_teams(usage_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add the caller's `audience` and `holder`, and flag folders owned by a teammate as `is_teammates`."""
    has_owner = F.col("owner_id").isNotNull()
    owned_df = shuffle_lookup_join(
        usage_df.where(has_owner),
        members_df.toDF("owner_id", "owners_team"),
        "owner_id",
    )
    joined_df = shuffle_lookup_join(
        owned_df.unionByName(usage_df.where(~has_owner), allowMissingColumns=True),
        members_df,
        "identity_id",
    )
    team = F.col("team")
    return joined_df.select(
        *usage_df.columns,
        F.when(team.isNull(), "user").otherwise("team").alias("audience"),
        F.coalesce(team, _individual_holder()).alias("holder"),
        (team == F.col("owners_team")).eqNullSafe(True).alias("is_teammates"),
    )


def _find_widely_used_permissions(
    shared_usage_df: DataFrame, n_users: int
) -> DataFrame:
    usage_counts_df = shared_usage_df.groupBy(
        _permission_struct("everyone", _candidate_scopes()["folder"])
    ).agg(F.count("*").alias("n_users"), F.count_distinct("holder").alias("n_teams"))
    is_widely_used = (F.col("n_users") >= _WIDE_USE_MIN_FRACTION * n_users) & (
        F.col("n_teams") >= _WIDE_USE_MIN_TEAMS
    )
    return usage_counts_df.where(is_widely_used).select("right.*")


def _find_teammate_permissions(shared_usage_df: DataFrame) -> DataFrame:
    grouped_usage = shared_usage_df.where("is_teammates").groupBy(
        _permission_struct("teammates", _candidate_scopes()["parent"])
    )
    n_teams = F.count_distinct("holder").alias("n_teams")
    return (
        grouped_usage.agg(n_teams)
        .where(F.col("n_teams") >= _WIDE_USE_MIN_TEAMS)
        .select("right.*")
    )


def _find_team_and_user_permissions(
    shared_usage_df: DataFrame, assignments: teams.TeamAssignments
) -> DataFrame:
    """Find team and user permissions that meet the activity thresholds. Write implies read under rules with reads."""
    flagged_df = flag_members(
        teams.with_folder_group(shared_usage_df, assignments.generic_names),
        assignments.homes.toDF("place", "holder"),
        "is_home",
    )
    permission = _permission_struct(
        F.col("audience"),
        F.coalesce(_candidate_scopes()["namesakes"], _candidate_scopes()["folder"]),
    )
    activity_df = flagged_df.groupBy(permission, "is_home").agg(
        F.sum("n_days").alias("n_days")
    )
    min_days = (
        F.when(F.col("is_home"), 1)
        .when(F.col("right.action") == "read", _DAYS_TO_READ)
        .otherwise(_DAYS_TO_CHANGE)
    )
    permissions_df = activity_df.where(F.col("n_days") >= min_days).select("right.*")
    readable_rules_df = (
        shared_usage_df.where(F.col("action") == "read").select("rule_id").distinct()
    )
    write_permissions_df = lookup_join(
        permissions_df.where(F.col("action") == "write"),
        readable_rules_df,
        "rule_id",
        "left_semi",
    )
    return permissions_df.union(
        write_permissions_df.withColumn("action", F.lit("read"))
    ).distinct()


def _common_permissions() -> list[Column]:
    """Return the permissions without a holder that would cover a row. Inapplicable ones have a null folder."""
    scopes = _candidate_scopes()
    return [
        _permission_struct("everyone", scopes["folder"]),
        _permission_struct("everyone", scopes["parent"]),
        F.when(
            F.col("is_teammates"), _permission_struct("teammates", scopes["parent"])
        ),
    ]


def _holder_permissions() -> list[Column]:
    """Return the permissions for a row's `holder` that would cover it. Inapplicable ones have a null folder."""
    return [
        _permission_struct(F.col("audience"), _candidate_scopes()[scope])
        for scope in ("namesakes", "folder")
    ]


def _explode_sufficient_permissions(usage_df: DataFrame) -> DataFrame:
    """Explode each usage row into one row per permission (`right`) that would cover it."""
    sufficient_permissions = F.array(*_common_permissions(), *_holder_permissions())
    return usage_df.withColumn("right", F.explode(sufficient_permissions)).where(
        F.col("right.folder").isNotNull()
    )


def _filter_uncovered_usage(
    usage_df: DataFrame, permissions_df: DataFrame
) -> DataFrame:
    """Return the usage rows that no permission covers.

    The few permissions without a holder are anti-joined first, so only the remaining rows need a shuffle.
    """
    is_common = F.col("holder").isNull()
    common_keys_df, holder_keys_df = (
        permissions_df.where(condition).select(_null_safe_join_key(*_PERMISSION_FIELDS))
        for condition in (is_common, ~is_common)
    )
    for permission in _common_permissions():
        usage_df = lookup_join(
            usage_df.withColumn("key", _null_safe_join_key(permission)),
            common_keys_df,
            "key",
            "left_anti",
        )
    for permission in _holder_permissions():
        usage_df = shuffle_lookup_join(
            usage_df.withColumn("key", _null_safe_join_key(permission)),
            holder_keys_df,
            "key",
            "left_anti",
        )
    return usage_df.drop("key")


def _select_additional_permissions(
    uncovered_df: DataFrame, folders_df: DataFrame, denial_budget: float
) -> DataFrame:
    """Select permissions that leave at most `denial_budget` requests uncovered while exposing few objects."""
    scopes = _candidate_scopes()
    is_read = F.col("action") == "read"
    everyone_permission = _permission_struct(
        "everyone", F.coalesce(scopes["parent"], scopes["folder"])
    )
    permission = (
        F.when(is_read, everyone_permission)
        .otherwise(_permission_struct(F.col("audience"), scopes["folder"]))
        .alias("right")
    )
    usage_counts_df = uncovered_df.groupBy(permission).agg(
        F.count("*").alias("n_uses"), F.sum("n_requests").alias("n_requests")
    )
    permission_stats_df = _with_object_counts(
        usage_counts_df.select("right.*", "n_uses", "n_requests"), folders_df
    )
    tier = F.floor(
        F.log2(F.col("n_uses") / (F.col("n_objects") + 1)) * _TIERS_PER_DOUBLING
    )
    candidates_df = materialize(
        permission_stats_df.withColumn(
            "tier", F.when(is_read, tier).otherwise(_LAST_TIER)
        ),
        "tiers",
    )
    # Safe to collect: tiers are logarithmic, so there are at most a few hundred.
    for tier, n_requests in sorted(
        candidates_df.groupBy("tier").agg(F.sum("n_requests")).collect()
    ):
        denial_budget -= n_requests
        if denial_budget < 0:
            return candidates_df.where(F.col("tier") >= tier).select(
                *_PERMISSION_FIELDS
            )
    return candidates_df.limit(0).select(*_PERMISSION_FIELDS)


def _drop_redundant_permissions(
    permissions_df: DataFrame, shared_usage_df: DataFrame
) -> DataFrame:
    """Drop permissions whose usage is already covered by an `everyone` grant on the folder or its parent."""
    scopes = _candidate_scopes()
    everyone_keys_df = permissions_df.where(F.col("audience") == "everyone").select(
        _null_safe_join_key(*_PERMISSION_FIELDS)
    )
    flagged_df = shared_usage_df
    for scope in ("parent", "folder"):
        keyed_usage_df = flagged_df.withColumn(
            "key", _null_safe_join_key(_permission_struct("everyone", scopes[scope]))
        )
        flagged_df = flag_members(keyed_usage_df, everyone_keys_df, f"by_{scope}").drop(
            "key"
        )
    is_everyone = F.col("right.audience") == "everyone"
    is_everyone_on_parent = (
        is_everyone
        & F.col("right.folder").eqNullSafe(F.col("parent"))
        & F.col("right.recursive")
    )
    is_redundant = (F.col("by_parent") & ~is_everyone_on_parent) | (
        F.col("by_folder") & ~is_everyone
    )
    redundancy_df = (
        _explode_sufficient_permissions(flagged_df)
        .groupBy(_null_safe_join_key("right"))
        .agg(F.bool_and(is_redundant).alias("is_needless"))
    )
    keyed_permissions_df = permissions_df.withColumn(
        "key", _null_safe_join_key(*_PERMISSION_FIELDS)
    )
    return shuffle_lookup_join(
        keyed_permissions_df, redundancy_df.where("is_needless"), "key", "left_anti"
    ).drop("key")


def _null_safe_join_key(*cols: Column | str) -> Column:
    """Hash the columns into a non-null join `key`. A struct and its individual fields hash to the same value."""
    return F.xxhash64(*cols).alias("key")


def _with_object_counts(permissions_df: DataFrame, folders_df: DataFrame) -> DataFrame:
    """Add `n_objects`, the number of objects that each permission covers."""
    scopes_df = folders_df.withColumn(
        "scope", F.explode(F.array_compact(F.array(*_candidate_scopes().values())))
    )
    object_counts_df = scopes_df.groupBy(_null_safe_join_key("scope")).agg(
        F.sum("n_objects").alias("n_objects")
    )
    return (
        shuffle_lookup_join(
            permissions_df.withColumn("key", _null_safe_join_key(*_FOLDER_COLUMNS)),
            object_counts_df,
            "key",
        )
        .drop("key")
        .fillna(0, "n_objects")
    )


def _with_exposure_metrics(
    permissions_df: DataFrame,
    members_df: DataFrame,
    folders_df: DataFrame,
    n_identities: int,
) -> DataFrame:
    """Add `n_objects`, `n_members` and `pairs_after`, the number of (identity, object) pairs a permission grants."""
    team_sizes_df = members_df.groupBy(F.col("team").alias("holder")).agg(
        F.count("*").alias("team_size")
    )
    owners_df = shuffle_lookup_join(
        members_df.toDF("owner_id", "holder"), team_sizes_df, "holder"
    )
    teammate_exposure_df = (
        shuffle_lookup_join(folders_df, owners_df, "owner_id", "inner")
        .groupBy("rule_id")
        .agg(
            F.sum(F.col("n_objects") * (F.col("team_size") - 1.0)).alias("mate_pairs"),
            F.count("*").alias("n_mates"),
        )
    )
    is_teammates = F.col("audience") == "teammates"
    is_everyone = F.col("audience") == "everyone"
    n_members = (
        F.when(is_everyone, n_identities)
        .when(is_teammates, F.col("n_mates"))
        .otherwise(F.col("team_size"))
    )
    n_pairs = F.when(is_teammates, F.col("mate_pairs")).otherwise(
        F.col("n_members") * F.col("n_objects").cast("double")
    )
    joined_df = lookup_join(
        shuffle_lookup_join(
            _with_object_counts(permissions_df, folders_df), team_sizes_df, "holder"
        ),
        teammate_exposure_df,
        "rule_id",
    )
    filled_df = joined_df.fillna({"team_size": 1, "n_mates": 0})
    return filled_df.withColumn("n_members", n_members).withColumn(
        "pairs_after", n_pairs
    )
