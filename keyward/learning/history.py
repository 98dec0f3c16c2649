"""Estimate how much history a log covers."""

from __future__ import annotations

from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions import times

# History extends past low-traffic days if they and the earlier days average this fraction of a typical day's load.
_MIN_TYPICAL_DAY_FRACTION = 0.02


def hours_since(cutoff: datetime, ts: Column) -> Column:
    """Return the hour offset of `ts`: 0 for the hour starting at the cutoff, -1 for the previous hour."""
    return F.floor(
        (ts - times.timestamp_ntz_lit(cutoff)).cast("decimal(18,6)") / 3600
    ).cast("bigint")


def count_history_days(hourly_df: DataFrame) -> int:
    """Return the number of days covered before the cutoff (at least 1), given `hour` and `load` columns.

    Outlier timestamps from a misconfigured clock are ignored, as they would otherwise add years of empty history.
    """
    load_by_age = dict(
        hourly_df.where("hour < 0")
        .groupBy(-F.floor(F.col("hour") / 24))
        .agg(F.sum("load"))
        .collect()
    )
    sorted_loads = sorted(load_by_age.values())
    ages = sorted(load_by_age)
    half_total = sum(sorted_loads) / 2
    weighted_median = next(
        (
            load
            for load, cumsum in zip(sorted_loads, accumulate(sorted_loads))
            if cumsum >= half_total
        ),
        0,
    )
    cumulative_load = dict(zip(ages, accumulate(map(load_by_age.get, ages))))
    n_days = max(
        ages,
        key=lambda age: cumulative_load[age]
        - age * _MIN_TYPICAL_DAY_FRACTION * weighted_median,
        default=1,
    )
    while n_days + 1 in load_by_age:
        n_days += 1
    return n_days
