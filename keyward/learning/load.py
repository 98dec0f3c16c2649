"""Forecast hourly request load per policy rule, one week ahead.

The forecast is the rule's weekly volume, extrapolated with a damped trend, times the hour's share of weekly
traffic. A few weeks of history give only a few noisy samples per hour, so the observed share is shrunk toward
a smoothed estimate: the day's share times the hour's share on similar days. The observed share gets more
weight the more the difference between the two exceeds the week-to-week noise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import times
from keyward.functions.measures import round_estimate, total
from keyward.learning.history import count_history_days, hours_since
from keyward.operators.access import with_rule
from keyward.policy import Policy
from keyward.sources.workspace import materialize

_HOURS_PER_WEEK = 168
_TREND_DAMPING = 0.5


def forecast_request_load(
    requests_df: DataFrame, policy: Policy, cutoff: datetime
) -> DataFrame:
    """Return the `actual`, `week_before` and `forecast` load per rule and hour for the week starting at `cutoff`.

    The forecast uses all history before the cutoff, including partial weeks, and no data after it.
    """
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"the cutoff must be on the hour: {cutoff}")
    hourly_df = materialize(
        _aggregate_hourly_loads(requests_df, policy, cutoff), "hourly-loads"
    )
    hour_start = times.timestamp_ntz_lit(cutoff) + F.make_dt_interval(
        F.lit(0), "hour_no"
    )
    return (
        _aggregate_by_hour_of_week(hourly_df, policy, count_history_days(hourly_df))
        .withColumn("hour_start", hour_start)
        .repartition("rule_id")
        .withColumn(
            "mean",
            F.coalesce(
                "mean",
                F.avg("mean").over(Window.partitionBy("rule_id", F.hour("hour_start"))),
            ),
        )
        .withColumn("smooth", _smooth_load())
        .withColumn("forecast", round_estimate(_blended_load() * _trend_factor()))
        .select("rule_id", "hour_start", "actual", "week_before", "forecast")
    )


def compute_forecast_error(forecast_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and of the previous-week baseline, per rule and overall."""
    return forecast_df.rollup("rule_id").agg(
        F.sum("actual").alias("n_requests"),
        F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("squared_error"),
        F.avg((F.col("week_before") - F.col("actual")) ** 2).alias(
            "week_before_squared_error"
        ),
    )


def _aggregate_hourly_loads(
    requests_df: DataFrame, policy: Policy, cutoff: datetime
) -> DataFrame:
    """Count distinct requests as `load` per rule and `hour` offset from the cutoff."""
    return (
        with_rule(requests_df, policy)
        .where(F.col("rule_id").isNotNull())
        .groupBy("rule_id", times.floor_to_minutes(F.col("ts"), 60).alias("hour_start"))
        .agg(F.count_distinct("request_id").alias("load"))
        .select(
            "rule_id", hours_since(cutoff, F.col("hour_start")).alias("hour"), "load"
        )
    )


def _aggregate_by_hour_of_week(
    hourly_df: DataFrame, policy: Policy, n_days: int
) -> DataFrame:
    """Return one row per rule and `hour_no` (0 to 167), with the load around the cutoff and historical statistics.

    `n_weeks` is the number of times that hour of the week occurs in the history. If it is 0, `mean` is null.
    """
    hour = F.col("hour")
    load = F.col("load")
    n_weeks = F.col("n_weeks")
    hour_spine_df = hourly_df.sparkSession.range(
        _HOURS_PER_WEEK, numPartitions=1
    ).select(F.explode(policy.rule_ids()).alias("rule_id"), F.col("id").alias("hour"))
    week = F.floor(hour / _HOURS_PER_WEEK)
    past_load = F.when(week.between(-n_weeks, -1), load.cast("double"))
    return (
        hourly_df.unionByName(hour_spine_df, allowMissingColumns=True)
        .withColumn("hour_no", F.pmod(hour, _HOURS_PER_WEEK).cast("int"))
        .withColumn(
            "n_weeks", F.floor((24 * n_days + F.col("hour_no")) / _HOURS_PER_WEEK)
        )
        .groupBy("rule_id", "hour_no", "n_weeks")
        .agg(
            total(F.when(week == 0, load)).alias("actual"),
            total(F.when(week == -1, load)).alias("week_before"),
            F.try_divide(total(past_load), n_weeks).alias("mean"),
            F.try_divide(total(past_load**2), n_weeks).alias("mean_square"),
            total(past_load * (week + (n_weeks + 1) / 2)).alias("tilt"),
        )
    )


def _sum_over_rule(value: Column | str, *partition_cols: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("rule_id", *partition_cols))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _smooth_load() -> Column:
    """Distribute the day's mean load across its hours using the weekday or weekend hourly profile."""
    weekday = F.weekday(F.col("hour_start").cast("date"))
    hour = F.hour("hour_start")
    is_weekend = weekday >= 5
    return _sum_over_rule("mean", weekday) * _safe_divide(
        _sum_over_rule("mean", is_weekend, hour), _sum_over_rule("mean", is_weekend)
    )


def _blended_load() -> Column:
    smoothed = F.col("smooth")
    mean = F.col("mean")
    n_weeks = F.col("n_weeks")
    noise_variance = _sum_over_rule(
        F.when(n_weeks > 1, (F.col("mean_square") - mean**2) / (n_weeks - 1))
    )
    squared_deviation = _sum_over_rule(F.when(n_weeks > 1, (mean - smoothed) ** 2))
    observed_weight = F.greatest(
        _safe_divide(squared_deviation - noise_variance, squared_deviation), F.lit(0.0)
    )
    return F.greatest(smoothed + observed_weight * (mean - smoothed), F.lit(0.0))


def _trend_factor() -> Column:
    """Return next week's load relative to the hour's mean, using a least-squares growth rate across all hours."""
    n_weeks = F.col("n_weeks")
    weekly_growth = _safe_divide(
        _sum_over_rule("tilt"),
        _sum_over_rule(F.col("mean") * n_weeks * (n_weeks**2 - 1) / 12),
    )
    return F.greatest(
        1 + weekly_growth * ((n_weeks - 1) / 2 + _TREND_DAMPING), F.lit(0.0)
    )
