"""Reports on storage and traffic, for billing and capacity planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyward.functions.times import TimestampLike
from keyward.operators import folders, history, usage
from keyward.plans.inputs import JobInputs
from keyward.sources.outputs import JobOutputs


def usage_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored files and bytes by area and file type, with subtotals and a grand total."""
    inputs = JobInputs(spark, data_dir)
    return usage.usage_by_file_type(inputs.objects, inputs.policy)


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content and the bytes that deduplication would reclaim."""
    inputs = JobInputs(spark, data_dir)
    return usage.duplicate_content(inputs.objects, inputs.policy)


def folder_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which folders, at every depth, grew or shrank between `objects` and `objects_relisted`."""
    inputs = JobInputs(spark, data_dir)
    return folders.folder_growth(inputs.objects, inputs.table("objects_relisted"))


def top_downloads(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the files with the most readers in each area and week."""
    return usage.top_downloads(JobInputs(spark, data_dir).allowed, places)


def cold_objects(
    spark: SparkSession, data_dir: str, min_age_days: int = 90
) -> DataFrame:
    """List old files that were not accessed during the log period, as candidates for cold storage."""
    inputs = JobInputs(spark, data_dir)
    return usage.cold_objects(
        inputs.objects, inputs.requests, inputs.identities, inputs.policy, min_age_days
    )


def dormant_identities(
    spark: SparkSession, data_dir: str, idle_days: int = 14
) -> DataFrame:
    """List accounts with no recent allowed activity, and the data they still own."""
    inputs = JobInputs(spark, data_dir)
    return usage.dormant_identities(
        inputs.requests, inputs.identities, inputs.objects, inputs.policy, idle_days
    )


def daily_storage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects created, replaced and deleted per area and day, with the end-of-day storage balance."""
    inputs = JobInputs(spark, data_dir)
    return history.daily_storage_balance(
        inputs.objects, inputs.changes, inputs.requests, inputs.policy
    )


def owner_storage_metering(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-03-03",
    end: TimestampLike = "2025-03-31",
) -> DataFrame:
    """Meter each owner's personal storage over a billing period, using the listing as the initial state."""
    inputs = JobInputs(spark, data_dir)
    return history.owner_storage_metering(
        inputs.objects, inputs.changes, inputs.policy, start, end
    )


def approx_active_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate distinct users and keys per area and day over a trailing window of `days` days.

    Publishes `daily_sketches`, which can be merged to estimate any other date range without rescanning the log.
    """
    inputs = JobInputs(spark, data_dir)
    sketches = JobOutputs(spark, output_dir).publish(
        "daily_sketches", usage.daily_sketches(inputs.allowed)
    )
    return usage.estimate_trailing_distinct_counts(
        sketches, usage.build_rule_calendar(inputs.requests, inputs.policy), days
    )


def approx_size_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the median and the upper percentiles of file size in each area."""
    inputs = JobInputs(spark, data_dir)
    return usage.approx_size_percentiles(inputs.objects, inputs.policy, percents)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find hot keys that receive a large share of all traffic, for caching and throttling."""
    return usage.approx_hot_keys(JobInputs(spark, data_dir).requests, share)
