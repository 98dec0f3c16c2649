"""Detect suspicious activity in the access log. All reports deduplicate log rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.operators.access import authorize_requests, flag_granted
from keyward.operators.identities import filter_known_identities
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.policy import Policy


def cross_owner_access(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize allowed and denied requests to each owner's folders by other known identities."""
    cross_owner_requests = (
        flag_granted(requests, policy)
        .where(F.col("owner_id") != F.col("identity_id"))
        .select("owner_id", "identity_id", "request_id", "ts", "object_key", "granted")
        .distinct()
    )
    access_stats = cross_owner_requests.groupBy("owner_id", "identity_id").agg(
        F.count_if("granted").alias("n_allowed"),
        F.count_if(~F.col("granted")).alias("n_denied"),
        F.count_distinct("object_key").alias("n_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return filter_known_identities(access_stats, identities)


def path_traversal_attempts(
    requests: DataFrame, identities: DataFrame, policy: Policy
) -> DataFrame:
    """Return requests whose key has a dot segment, with the resolved key and whether it would be allowed."""
    attempts = (
        requests.where(keys.has_dot_segment())
        .select(
            "request_id",
            "identity_id",
            "action",
            keys.resolve_dots().alias("object_key"),
        )
        .distinct()
    )
    return authorize_requests(attempts, identities, policy).select(
        "request_id",
        "identity_id",
        F.col("object_key").alias("resolved_key"),
        F.col("object_key").isNull().alias("escapes"),
        F.col("rule_id").alias("target_rule_id"),
        F.col("owner_id").alias("target_owner_id"),
        F.col("allowed").alias("would_allow"),
    )


def denial_bursts(
    decisions: DataFrame, threshold: int, window_duration: timedelta
) -> DataFrame:
    """Find callers, known or unknown, with at least `threshold` denials in a sliding window (bounds inclusive).

    Each denial emits a +1 event at its timestamp and a -1 event just after `window_duration` has elapsed. The
    window count is then a running sum, whose cost does not depend on the number of denials per window.
    """
    ts = F.col("ts")
    is_expiry = F.col("expires")
    window_count = F.col("level")
    events = (
        decisions.where(~F.col("allowed") & F.col("identity_id").isNotNull())
        .select("identity_id", "ts", "request_id")
        .distinct()
        .withColumn("expires", F.explode(F.lit([False, True])))
        .withColumn(
            "ts",
            F.when(is_expiry, ts + times.interval_lit(window_duration)).otherwise(ts),
        )
    )
    running_counts = build_ordered_groups(
        events, ["identity_id"], ["ts", "expires", "request_id"]
    ).scan(level_before=sum_before(F.when(is_expiry, -1).otherwise(1)))
    return (
        running_counts.rows()
        .where(~is_expiry)
        .withColumn("level", F.col("level_before") + 1)
        .groupBy("identity_id")
        .agg(
            F.max(window_count).alias("peak_denials"),
            F.min_by(ts, F.struct(-window_count, ts)).alias("peak_at"),
            F.min(F.when(window_count >= threshold, ts)).alias("first_alert_at"),
            F.count("*").alias("n_denied"),
        )
        .where(F.col("peak_denials") >= threshold)
    )
