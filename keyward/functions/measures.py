"""Metric expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_estimate(estimate: Column) -> Column:
    """Round an estimate to nine decimal places. Further digits vary with task completion order."""
    return F.round(estimate, 9)


def count_and_size_aggs() -> list[Column]:
    """Return the `n_objects` and `size_bytes` aggregations for a group of objects."""
    return [F.count("*").alias("n_objects"), total("size_bytes").alias("size_bytes")]


def count_size_and_time_aggs() -> list[Column]:
    """Return the `n_objects`, `size_bytes` and latest `modified_at` aggregations for a group of objects."""
    return [*count_and_size_aggs(), F.max("modified_at").alias("modified_at")]


def bytes_written() -> Column:
    """Sum the sizes of allowed writes as `bytes_written`, over a group of requests with access decisions."""
    is_upload = F.col("allowed") & (F.col("action") == "write")
    return total(F.when(is_upload, F.col("size_bytes"))).alias("bytes_written")
