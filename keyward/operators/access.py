"""Evaluate the access policy on object keys and requests. Row-level operators also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.operators.identities import get_known_identities, filter_known_identities
from keyward.operators.keyed import flag_members
from keyward.policy import ACTIONS, Policy

DECISION_COLUMNS = (
    "request_id",
    "ts",
    "identity_id",
    "action",
    "object_key",
    "rule_id",
    "allowed",
    "reason",
)


def with_rule(df: DataFrame, policy: Policy, key_col: str = "object_key") -> DataFrame:
    """Add the `rule_id` and `owner_id` for each row's key. Each is null if the key has none."""
    return df.withColumns(
        {
            "rule_id": policy.rule_id(F.col(key_col)),
            "owner_id": policy.owner_id(F.col(key_col)),
        }
    )


def classify_keys(df: DataFrame, policy: Policy) -> DataFrame:
    """Add `rule_id`, `owner_id` and `relative_key` (the key without its root and owner prefix)."""
    rule_prefix = keys.folder_at_level(
        F.when(F.col("owner_id").isNull(), 1).otherwise(2)
    )
    relative_key = F.when(
        F.col("rule_id").isNotNull(), keys.strip_folder_prefix(rule_prefix)
    )
    return with_rule(df, policy).withColumn("relative_key", relative_key)


def filter_permitted_objects(
    objects: DataFrame, policy: Policy, caller: str | None, action: str
) -> DataFrame:
    """Return the objects on which the caller may perform the action.

    The caller is assumed to be authenticated. The result is empty for a guest (None).
    """
    return objects.where(policy.permits_caller(caller, action, F.col("object_key")))


def explode_permitted_actions(
    objects: DataFrame, policy: Policy, caller: str | None, actions: Sequence[str]
) -> DataFrame:
    """Return one row per object and permitted `action`: a multi-action `filter_permitted_objects` in one scan."""
    key = F.col("object_key")
    prefixes = {
        prefix for action in actions for prefix in policy.prefixes(caller, action)
    }
    permitted = (
        F.when(policy.permits_caller(caller, action, key), action)
        for action in dict.fromkeys(actions)
    )
    return (
        objects.where(keys.may_start_with(prefixes))
        .select(F.explode(F.array(*permitted)).alias("action"), "*")
        .where(F.col("action").isNotNull())
    )


def effective_grants(objects: DataFrame, policy: Policy) -> DataFrame:
    """Return one `(object_key, audience, grantee_id, action)` row per grant on each object.

    The authenticated audience is not expanded into users, so an object has at most six rows at any user count.
    """
    audience_predicates = {
        "authenticated": policy.grants_everyone,
        "owner": policy.grants_owner,
    }
    candidates = [
        F.when(
            is_granted(action),
            F.struct(F.lit(audience).alias("audience"), F.lit(action).alias("action")),
        )
        for audience, is_granted in audience_predicates.items()
        for action in ACTIONS
    ]
    grantee_id = F.when(F.col("audience") == "owner", F.col("owner_id"))
    return (
        with_rule(objects, policy)
        .select("object_key", "owner_id", F.inline(F.array(*candidates)))
        .where(F.col("audience").isNotNull())
        .select("object_key", "audience", grantee_id.alias("grantee_id"), "action")
    )


def flag_authenticated(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Add `is_authenticated`, which is true if the caller is a known identity. Credentials are not checked."""
    return flag_members(requests, get_known_identities(identities), "is_authenticated")


def flag_granted(requests: DataFrame, policy: Policy) -> DataFrame:
    """Add `rule_id`, `owner_id` and `granted`, which is true if the request is allowed assuming a known caller.

    Per-identity reports aggregate this result before joining the identity directory, so the join sees far fewer rows.
    """
    granted = policy.permits(F.col("identity_id"), F.col("action"), F.col("object_key"))
    return with_rule(requests, policy).withColumn("granted", granted)


def authorize_requests(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Authorize each request, adding `is_authenticated`, `rule_id`, `owner_id`, `allowed` and `reason`.

    The reason is the first match among `unauthenticated`, `no_rule`, `granted_authenticated`,
    `granted_owner`, `not_owner` and `action_not_granted`. Object existence is not checked.
    """
    reason = (
        F.when(~F.col("is_authenticated"), "unauthenticated")
        .when(F.col("rule_id").isNull(), "no_rule")
        .when(policy.grants_everyone(F.col("action")), "granted_authenticated")
        .when(F.col("granted"), "granted_owner")
        .when(policy.grants_owner(F.col("action")), "not_owner")
        .otherwise("action_not_granted")
    )
    return (
        flag_granted(flag_authenticated(requests, identities), policy)
        .withColumns(
            {"allowed": F.col("is_authenticated") & F.col("granted"), "reason": reason}
        )
        .drop("granted")
    )


def filter_allowed_requests(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return the allowed requests with `rule_id` and `owner_id` added. Duplicates are preserved."""
    return filter_known_identities(
        flag_granted(requests, policy).where("granted").drop("granted"), identities
    )


def filter_write_and_delete_requests(requests: DataFrame) -> DataFrame:
    """Return only the write and delete requests."""
    return requests.where(F.col("action").isin("write", "delete"))


def build_decision_table(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Deduplicate the requests and return each with its authorization decision."""
    deduplicated = requests.select(
        "request_id", "ts", "identity_id", "action", "object_key"
    ).distinct()
    return authorize_requests(deduplicated, identities, policy).select(
        *DECISION_COLUMNS
    )


def summarize_decisions(decisions: DataFrame) -> DataFrame:
    """Count the requests and distinct callers in a decision table by rule, action and reason."""
    return decisions.groupBy("rule_id", "action", "reason", "allowed").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("identity_id").alias("n_callers"),
    )


def sample_decisions(decisions: DataFrame, max_per_stratum: int) -> DataFrame:
    """Return a deterministic stratified sample of up to `max_per_stratum` requests per rule and reason.

    Selects the requests whose ids have the smallest SHA-256 hashes. `weight` is the number of requests each sampled
    row represents. Spark applies the limit in every task before the shuffle, so large strata are not shuffled in full.
    """
    requests = decisions.select("request_id", "rule_id", "reason").distinct()
    stratum = F.struct("rule_id", "reason").alias("stratum")
    stratum_sizes = requests.groupBy("rule_id", "reason").agg(
        F.count("*").alias("n_in_stratum")
    )
    window = Window.partitionBy("rule_id", "reason").orderBy(
        F.sha2(F.col("request_id").cast("string"), 256)
    )
    sampled = requests.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= max_per_stratum
    )
    weight = F.col("n_in_stratum") / F.least("n_in_stratum", F.lit(max_per_stratum))
    return (
        sampled.select("request_id", stratum)
        .join(stratum_sizes.select(stratum, "n_in_stratum"), "stratum")
        .select("request_id", "stratum.*", "n_in_stratum", weight.alias("weight"))
    )
