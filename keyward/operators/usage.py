"""Storage and usage metrics: exact reports and sketch-based estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.functions.measures import count_and_size_aggs, total
from keyward.operators.access import filter_allowed_requests, flag_granted, with_rule
from keyward.operators.identities import get_known_identities
from keyward.policy import Policy
from keyward.settings import SHUFFLE_PARTITIONS

# HyperLogLog sketches with 2^15 registers take at most 32 KB and have a standard error near 0.6 percent.
_SKETCH_PRECISION = 15
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def log_end_time(requests: DataFrame) -> Column:
    """Return the latest request timestamp as a scalar subquery."""
    return requests.agg(F.max("ts")).scalar()


def build_rule_calendar(requests: DataFrame, policy: Policy) -> DataFrame:
    """Build a `(rule_id, log_date)` date spine over the log's date range, including dates with no requests."""
    date_range = requests.agg(
        F.sequence(F.min("ts").cast("date"), F.max("ts").cast("date")).alias("dates")
    )
    date_spine = date_range.select(F.explode("dates").alias("log_date"))
    return date_spine.select(F.explode(policy.rule_ids()).alias("rule_id"), "log_date")


def usage_by_file_type(objects: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate file counts and bytes over a cube of rule and extension. `grain` identifies the grouping set."""
    base_totals = (
        with_rule(objects.where(keys.is_file()), policy)
        .groupBy("rule_id", keys.extension().alias("extension"))
        .agg(*count_and_size_aggs(), F.max("size_bytes").alias("max_size_bytes"))
    )
    # A cube over empty input has no grand total row, so always add a zero-count placeholder.
    placeholder_row = objects.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n_objects")
    )
    grain = F.lit(["rule_and_type", "rule", "type", "all"])[F.grouping_id()]
    return (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("rule_id", "extension")
        .agg(
            grain.alias("grain"),
            total("n_objects").alias("n_files"),
            total("size_bytes").alias("size_bytes"),
            F.max("max_size_bytes").alias("max_size_bytes"),
        )
        .where((F.col("n_files") > 0) | (F.col("grain") == "all"))
        .select(
            "grain", "rule_id", "extension", "n_files", "size_bytes", "max_size_bytes"
        )
    )


def duplicate_content(objects: DataFrame, policy: Policy) -> DataFrame:
    """Find groups of non-empty files with the same content tag and size, and report their redundant bytes."""
    candidates = objects.where(
        keys.is_file() & F.col("content_tag").isNotNull() & (F.col("size_bytes") > 0)
    )
    return (
        with_rule(candidates, policy)
        .groupBy("content_tag", "size_bytes")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("owner_id").alias("n_owners"),
            F.min("object_key").alias("first_key"),
        )
        .where(F.col("n_copies") > 1)
        .withColumn("redundant_bytes", (F.col("n_copies") - 1) * F.col("size_bytes"))
    )


def top_downloads(allowed_requests: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` files per rule and week (starting Monday), ranked by distinct readers, then reads."""
    request_date = F.col("ts").cast("date")
    weekly_downloads = (
        allowed_requests.where((F.col("action") == "read") & keys.is_file())
        .groupBy(
            F.date_sub(request_date, F.weekday(request_date)).alias("week_start"),
            "rule_id",
            "object_key",
            "identity_id",
        )
        .agg(F.count_distinct("request_id").alias("n_reads"))
        .groupBy("week_start", "rule_id", "object_key")
        .agg(F.count("*").alias("n_readers"), F.sum("n_reads").alias("n_reads"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task has to receive a full week of rows.
    rank_window = Window.partitionBy("week_start", "rule_id").orderBy(
        F.desc("n_readers"), F.desc("n_reads"), "object_key"
    )
    return (
        weekly_downloads.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("week_start", "rule_id", "place", "object_key", "n_readers", "n_reads")
    )


def cold_objects(
    objects: DataFrame,
    requests: DataFrame,
    identities: DataFrame,
    policy: Policy,
    min_age_days: int,
) -> DataFrame:
    """Return files that have no allowed requests and are at least `min_age_days` old at the end of the log."""
    age = F.col("now") - F.col("modified_at")
    old_files = (
        objects.where(keys.is_file())
        .withColumn("now", log_end_time(requests))
        .where(age >= times.interval_lit(timedelta(days=min_age_days)))
        .select(
            "object_key", "size_bytes", F.extract(F.lit("DAY"), age).alias("age_days")
        )
    )
    accessed_keys = (
        filter_allowed_requests(requests, identities, policy)
        .select("object_key")
        .distinct()
    )
    cold_files = with_rule(
        old_files.join(accessed_keys, "object_key", "left_anti"), policy
    )
    return cold_files.select(
        "object_key", "rule_id", "owner_id", "size_bytes", "age_days"
    )


def dormant_identities(
    requests: DataFrame,
    identities: DataFrame,
    objects: DataFrame,
    policy: Policy,
    idle_days: int,
) -> DataFrame:
    """Return known identities with no allowed request in the log's last `idle_days`, with their storage totals."""
    is_granted, ts = F.col("granted"), F.col("ts")
    activity = (
        flag_granted(requests, policy)
        .withColumn(
            "is_recent",
            ts > log_end_time(requests) - times.interval_lit(timedelta(days=idle_days)),
        )
        .groupBy("identity_id")
        .agg(
            F.bool_or(is_granted & F.col("is_recent")).alias("is_active"),
            F.max(F.when(is_granted, ts)).alias("last_allowed_at"),
            F.count_distinct(
                F.when(~is_granted & F.col("is_recent"), F.col("request_id"))
            ).alias("n_denied_since"),
        )
    )
    owner_totals = objects.groupBy(
        policy.owner_id(F.col("object_key")).alias("identity_id")
    ).agg(*count_and_size_aggs())
    return (
        get_known_identities(identities)
        .join(activity, "identity_id", "left")
        .where(~F.col("is_active").eqNullSafe(True))
        .join(owner_totals, "identity_id", "left")
        .drop("is_active")
        .fillna(0)
    )


def daily_sketches(allowed_requests: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of distinct callers and keys per rule and date."""
    return allowed_requests.groupBy(
        "rule_id", F.col("ts").cast("date").alias("log_date")
    ).agg(
        F.hll_sketch_agg("identity_id", _SKETCH_PRECISION).alias("identities"),
        F.hll_sketch_agg("object_key", _SKETCH_PRECISION).alias("keys"),
    )


def estimate_trailing_distinct_counts(
    sketches: DataFrame, calendar: DataFrame, days: int
) -> DataFrame:
    """Estimate distinct callers and keys per rule over the trailing `days` ending on each `calendar` date."""
    if days < 1:
        raise ValueError(f"the period must last at least one day: {days}")
    estimates = (
        sketches.withColumn(
            "log_date",
            F.explode(F.sequence("log_date", F.date_add("log_date", days - 1))),
        )
        .groupBy("rule_id", "log_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("identities")).alias(
                "approx_identities"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        )
    )
    return calendar.join(estimates, ["rule_id", "log_date"], "left").fillna(0)


def approx_size_percentiles(
    objects: DataFrame, policy: Policy, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate file size percentiles per rule. Each estimate is an observed size, with no interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_rule(
            objects.where(keys.is_file() & F.col("size_bytes").isNotNull()), policy
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("n_files"),
            F.percentile_approx("size_bytes", quantiles, _PERCENTILE_ACCURACY).alias(
                "approx_size_bytes"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "rule_id", "n_files", F.inline(F.arrays_zip("pct", "approx_size_bytes"))
        )
        .select("rule_id", "pct", "n_files", "approx_size_bytes")
    )


def approx_hot_keys(requests: DataFrame, min_share: float) -> DataFrame:
    """Find hot keys in one scan: every key with at least `min_share` of the rows, and none below half of that.

    Each task builds a fixed-size frequent-items sketch whose count error is less than a quarter of
    `min_share`. The sketches are merged in two stages, so the raw keys are never shuffled.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1: {min_share}")
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    n_merge_groups = math.isqrt(SHUFFLE_PARTITIONS.of(requests.sparkSession))
    partial_top_k = (
        requests.where(F.col("object_key").isNotNull())
        .select("object_key", (F.spark_partition_id() % n_merge_groups).alias("merger"))
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k", "object_key", max_items_tracked, max_items_tracked
            ).alias("frequent"),
            F.count("*").alias("n_rows"),
        )
    )
    # The collected list is bounded by the number of merge groups times the sketch size.
    return (
        partial_top_k.agg(
            F.flatten(F.collect_list("frequent")).alias("frequent"),
            F.sum("n_rows").alias("total_rows"),
        )
        .select(F.inline("frequent").alias("object_key", "n_rows"), "total_rows")
        .groupBy("object_key")
        .agg(
            F.sum("n_rows").alias("approx_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .where(F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share))
    )
