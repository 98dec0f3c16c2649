"""Validate draft policies and measure the impact of deploying them.

A draft is the set of `draft_rules` rows that share a `draft_name`. Deploying it replaces the entire live policy.

Under any policy, access to a key depends only on the key's shape: its `root` and `has_owner` (whether its
second path segment is a folder name). Drafts are compared with the live policy per shape, so the inventory and
the request log are scanned once regardless of the number of drafts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.measures import count_and_size_aggs, total
from keyward.operators.access import with_rule
from keyward.operators.identities import filter_known_identities
from keyward.operators.keyed import lookup_join
from keyward.policy import ACTIONS, Policy

# Matches the two supported path patterns: ROOT/* and ROOT/{entity_id}/*.
_PATH_PATTERN = r"\A(?!\.\.?/)([^/*{}]+)/(\{entity_id\}/)?\*\z"
_KEY_SHAPE_COLUMNS = ("root", "has_owner")


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _is_valid_grant(grant: Column) -> Column:
    audience = grant["audience"]
    actions = grant["actions"]
    return _null_as_false(
        (
            (audience == "authenticated")
            | ((audience == "owner") & F.col("owner_scoped"))
        )
        & (F.size(actions) > 0)
        & F.forall(actions, lambda action: action.isin(*ACTIONS))
    )


def validate_drafts(draft_rules: DataFrame) -> DataFrame:
    """Add each entry's `root`, `owner_scoped`, `problem` (first validation error) and `is_sound` (draft is valid).

    `problem` is `bad_pattern`, `bad_grant`, `duplicate_root` or null. Any error invalidates the whole draft.
    """
    pattern = F.col("path_pattern")
    grants = F.col("grant_list")
    parsed = draft_rules.withColumns(
        {
            "root": F.when(pattern.rlike(_PATH_PATTERN), keys.root(pattern)),
            "owner_scoped": F.regexp_extract(pattern, _PATH_PATTERN, 2) != "",
        }
    )
    validation_error = (
        F.when(F.col("root").isNull(), "bad_pattern")
        .when(
            ~_null_as_false((F.size(grants) > 0) & F.forall(grants, _is_valid_grant)),
            "bad_grant",
        )
        .when(
            F.count("*").over(Window.partitionBy("draft_name", "root")) > 1,
            "duplicate_root",
        )
    )
    return (
        parsed.repartition("draft_name")
        .withColumn("problem", validation_error)
        .withColumn(
            "is_sound", F.count("problem").over(Window.partitionBy("draft_name")) == 0
        )
    )


def build_valid_rules(validated_drafts: DataFrame) -> DataFrame:
    """Convert the valid drafts to the `access_rules` schema plus `draft_name`, merging grants by audience."""

    def get_granted_actions(audience: str) -> Column:
        grants = F.filter("grant_list", lambda grant: grant["audience"] == audience)
        return F.array_intersect(F.lit(list(ACTIONS)), F.flatten(grants["actions"]))

    return validated_drafts.where("is_sound").select(
        "draft_name",
        F.col("entry_id").alias("rule_id"),
        "root",
        "owner_scoped",
        get_granted_actions("authenticated").alias("authenticated_actions"),
        get_granted_actions("owner").alias("owner_actions"),
    )


def _with_key_shape(df: DataFrame) -> DataFrame:
    """Filter to the rows whose key could match a rule, and add the key shape columns."""
    matchable = df.where(F.col("object_key").contains("/") & ~keys.has_dot_segment())
    return matchable.withColumns(
        {"root": keys.root(), "has_owner": keys.has_owner_segment()}
    )


def _rule_matches_shape() -> Column:
    return F.col("has_owner") | ~F.col("owner_scoped")


def _aggregate_objects_by_shape(objects: DataFrame) -> DataFrame:
    return (
        _with_key_shape(objects)
        .groupBy(*_KEY_SHAPE_COLUMNS)
        .agg(*count_and_size_aggs())
    )


def build_deployment_report(
    validated_drafts: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each entry with its `problem`, its `deployed` flag and, if deployed, the number of objects it matches."""
    n_objects = F.when(
        F.col("deployed"), total(F.when(_rule_matches_shape(), F.col("n_objects")))
    )
    return (
        validated_drafts.withColumnRenamed("is_sound", "deployed")
        .join(_aggregate_objects_by_shape(objects), "root", "left")
        .groupBy("entry_id", "draft_name", "problem", "deployed")
        .agg(n_objects.alias("n_objects"))
    )


def _access_level(grants_everyone: Column, grants_owner: Column) -> Column:
    return (
        F.when(grants_everyone, "everyone")
        .when(grants_owner, "owner")
        .otherwise("nobody")
    )


def diff_access_levels(draft_rules: DataFrame, live_policy: Policy) -> DataFrame:
    """Return each valid draft, key shape and action whose access level (`everyone`, `owner` or `nobody`) changes."""
    rules = build_valid_rules(validate_drafts(draft_rules))
    live_roots = F.lit([rule.root for rule in live_policy.rules]).cast("array<string>")
    rule_struct = F.struct("owner_scoped", "authenticated_actions", "owner_actions")
    # Live roots that are missing from the draft also get a row, with a null rule.
    rule_per_root = (
        rules.withColumn(
            "any_root", F.explode(F.array_append(live_roots, F.col("root")))
        )
        .groupBy("draft_name", "any_root")
        .agg(
            F.max(F.when(F.col("root") == F.col("any_root"), rule_struct)).alias("rule")
        )
        .select("draft_name", F.col("any_root").alias("root"), "rule.*")
    )
    example_key = F.concat("root", F.when(F.col("has_owner"), "/owner/").otherwise("/"))
    combinations = (
        rule_per_root.withColumn("has_owner", F.explode(F.lit([False, True])))
        .withColumn("action", F.explode(F.lit(list(ACTIONS))))
        .withColumn("object_key", example_key)
    )
    action = F.col("action")
    live_level = _access_level(
        live_policy.grants_everyone(action), live_policy.grants_owner(action)
    )
    draft_level = _access_level(
        _rule_matches_shape() & F.array_contains("authenticated_actions", action),
        _rule_matches_shape() & F.array_contains("owner_actions", action),
    )
    return (
        with_rule(combinations, live_policy)
        .select(
            "draft_name",
            *_KEY_SHAPE_COLUMNS,
            "action",
            live_level.alias("reach_before"),
            draft_level.alias("reach_after"),
        )
        .where(F.col("reach_before") != F.col("reach_after"))
    )


def draft_grant_diff(
    draft_rules: DataFrame, objects: DataFrame, live_policy: Policy
) -> DataFrame:
    """Count the objects and bytes whose access level each valid draft changes, by root and action."""
    return (
        _aggregate_objects_by_shape(objects)
        .join(diff_access_levels(draft_rules, live_policy), list(_KEY_SHAPE_COLUMNS))
        .groupBy("draft_name", "root", "action", "reach_before", "reach_after")
        .agg(
            F.sum("n_objects").alias("n_objects"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def draft_policy_replay(
    draft_rules: DataFrame,
    requests: DataFrame,
    identities: DataFrame,
    live_policy: Policy,
) -> DataFrame:
    """Count the logged requests that each valid draft would newly deny or newly allow, by identity and action."""

    def is_allowed(level_col: str) -> Column:
        return (F.col(level_col) == "everyone") | (
            (F.col(level_col) == "owner") & F.col("by_owner")
        )

    requests_with_shape = _with_key_shape(requests).withColumn(
        "by_owner", _null_as_false(keys.owner_segment() == F.col("identity_id"))
    )
    gained = F.col("gained")
    changed_decisions = (
        lookup_join(
            requests_with_shape,
            diff_access_levels(draft_rules, live_policy),
            [*_KEY_SHAPE_COLUMNS, "action"],
            "inner",
        )
        .withColumn("gained", is_allowed("reach_after"))
        .where(gained != is_allowed("reach_before"))
        .select(
            "draft_name",
            "identity_id",
            "action",
            "object_key",
            "request_id",
            "ts",
            "gained",
        )
        .distinct()
    )
    caller_stats = changed_decisions.groupBy("draft_name", "identity_id", "action").agg(
        F.count_if(~gained).alias("n_lost"),
        F.count_if(gained).alias("n_gained"),
        F.count_distinct("object_key").alias("n_keys"),
        F.min("ts").alias("first_ts"),
    )
    return filter_known_identities(caller_stats, identities)
