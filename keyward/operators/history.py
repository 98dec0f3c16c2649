"""Replay each key's requests in order to derive version history, the versions read and storage over time.

Every replay uses `build_ordered_groups`, so a hot key, such as a frequently overwritten file or an account that
owns a third of the store, is spread over many tasks. Duplicate rows are counted once throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.functions.measures import total
from keyward.operators.access import with_rule
from keyward.operators.inventory import (
    CHANGE_ORDER,
    changes_to_entries,
    listing_to_entries,
)
from keyward.operators.ordered import (
    first_after,
    last_before,
    build_ordered_groups,
    sum_before,
)
from keyward.operators.usage import build_rule_calendar
from keyward.policy import Policy

_MICROS_PER_HOUR = 3_600_000_000


def _build_distinct_entries(
    objects: DataFrame, changes: DataFrame, *extra_cols: str
) -> DataFrame:
    change_entries = changes_to_entries(changes, *extra_cols).distinct()
    return listing_to_entries(objects).unionByName(
        change_entries, allowMissingColumns=True
    )


def object_history(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per version of each key (the listed version, then one per write) with its validity interval."""
    present = F.col("present")
    version_end = F.struct(
        F.col("ts").alias("valid_to"), F.col("action").alias("ended_by")
    )
    entries = _build_distinct_entries(objects, changes, "identity_id", "action")
    timeline = build_ordered_groups(entries, ["object_key"], CHANGE_ORDER).scan(
        n_older=sum_before(present.cast("int")), ending=first_after(version_end)
    )
    return (
        timeline.rows()
        .where(present)
        .select(
            "object_key",
            (F.col("n_older") + 1).alias("version_no"),
            "request_id",
            "identity_id",
            "size_bytes",
            F.col("modified_at").alias("valid_from"),
            "ending.*",
        )
    )


def with_previous_change(
    allowed_requests: DataFrame, objects: DataFrame | None = None
) -> DataFrame:
    """Deduplicate allowed requests and add a `previous` struct with the key's preceding write or delete, if any.

    If `objects` is given, each listed key is seeded with an initial change whose action is `list`.
    """
    fields = [*CHANGE_ORDER, "identity_id", "action", "size_bytes"]
    events = allowed_requests.select("object_key", *fields).distinct()
    if objects is not None:
        listing_events = objects.select(
            "object_key", F.lit("list").alias("action"), "size_bytes"
        )
        events = events.unionByName(listing_events, allowMissingColumns=True)
    change = F.when(F.col("action") != "read", F.struct(*fields))
    timeline = build_ordered_groups(events, ["object_key"], CHANGE_ORDER).scan(
        previous=last_before(change)
    )
    return timeline.rows().where(F.col("action") != "list")


def versions_read(objects: DataFrame, allowed_requests: DataFrame) -> DataFrame:
    """Resolve each allowed download to a `written` or `listed` version, or mark it `deleted` or `not_found`."""
    previous_action = F.col("previous.action")
    origin = (
        F.when(previous_action == "write", "written")
        .when(previous_action == "delete", "deleted")
        .when(previous_action == "list", "listed")
        .otherwise("not_found")
    )
    return (
        with_previous_change(
            allowed_requests.where(keys.is_file()), objects.where(keys.is_file())
        )
        .where(F.col("action") == "read")
        .select(
            "request_id",
            "object_key",
            origin.alias("origin"),
            F.col("previous.request_id").alias("change_request_id"),
            F.col("previous.identity_id").alias("changed_by"),
            F.when(previous_action != "delete", F.col("previous.size_bytes")).alias(
                "size_bytes"
            ),
        )
    )


def find_cross_user_accesses(allowed_requests: DataFrame) -> DataFrame:
    """Return the rows of `with_previous_change` that accessed a version written by another user."""
    return with_previous_change(allowed_requests).where(
        (F.col("previous.action") == "write")
        & (F.col("previous.identity_id") != F.col("identity_id"))
    )


def shared_overwrites(allowed_requests: DataFrame) -> DataFrame:
    """Return writes that overwrote another user's upload, flagging whether the writer had read that upload first."""
    is_write = F.col("action") == "write"
    gap_micros = times.micros_between(F.col("previous.ts"), F.col("ts"))
    return (
        find_cross_user_accesses(allowed_requests)
        .groupBy(
            "object_key",
            "identity_id",
            F.col("previous.request_id").alias("previous_request_id"),
            F.col("previous.identity_id").alias("previous_identity_id"),
        )
        .agg(
            F.max(F.when(is_write, F.col("request_id"))).alias("request_id"),
            F.max(F.when(is_write, gap_micros)).alias("gap_micros"),
            F.bool_or(F.col("action") == "read").alias("read_first"),
        )
        .where(F.col("request_id").isNotNull())
        .select(
            "request_id",
            "object_key",
            "identity_id",
            "previous_request_id",
            "previous_identity_id",
            "gap_micros",
            "read_first",
        )
    )


def _with_size_delta(entries: DataFrame) -> DataFrame:
    """Add `was_present` (whether the key existed just before the entry) and `growth` (the size delta in bytes)."""
    size = F.coalesce("size_bytes", F.lit(0))
    state = F.struct("present", size.alias("size_bytes"))
    timeline = build_ordered_groups(entries, ["object_key"], CHANGE_ORDER).scan(
        before=last_before(state)
    )
    return timeline.rows().withColumns(
        {
            "was_present": F.coalesce("before.present", F.lit(False)),
            "growth": size - F.coalesce("before.size_bytes", F.lit(0)),
        }
    )


def daily_storage_balance(
    objects: DataFrame, changes: DataFrame, requests: DataFrame, policy: Policy
) -> DataFrame:
    """Return created, replaced and deleted counts and running storage totals per rule and day of the `requests` log."""
    present = F.col("present")
    was_present = F.col("was_present")
    deltas = with_rule(
        _with_size_delta(_build_distinct_entries(objects, changes)), policy
    ).select(
        "rule_id",
        F.col("ts").cast("date").alias("log_date"),
        "present",
        "was_present",
        "growth",
    )
    # Listed objects have a null date, so they sort first within each rule and seed the running totals.
    daily_stats = (
        deltas.unionByName(
            build_rule_calendar(requests, policy), allowMissingColumns=True
        )
        .groupBy("rule_id", "log_date")
        .agg(
            F.count_if(present & ~was_present).alias("n_created"),
            F.count_if(present & was_present).alias("n_replaced"),
            F.count_if(~present & was_present).alias("n_deleted"),
            total("growth").alias("growth"),
        )
    )
    cumulative_window = Window.partitionBy("rule_id").orderBy("log_date")
    running_totals = {
        "n_objects": F.sum(F.col("n_created") - F.col("n_deleted")).over(
            cumulative_window
        ),
        "size_bytes": F.sum("growth").over(cumulative_window),
    }
    return (
        daily_stats.withColumns(running_totals)
        .drop("growth")
        .dropna(subset=["rule_id", "log_date"])
    )


def owner_storage_metering(
    objects: DataFrame,
    changes: DataFrame,
    policy: Policy,
    start: times.TimestampLike,
    end: times.TimestampLike,
) -> DataFrame:
    """Return each owner's opening, closing, peak and time-weighted bytes over the interval `[start, end)`.

    `objects` is the listing at `start`. Byte-hours are summed as exact integers and divided once.
    """
    ts, size_delta = F.col("ts"), F.col("growth")
    start_ts = times.timestamp_ntz_lit(start)
    end_ts = times.timestamp_ntz_lit(end)
    entries = (
        _build_distinct_entries(
            objects, changes.where((ts >= start_ts) & (ts < end_ts))
        )
        .withColumn("owner_id", policy.owner_id(F.col("object_key")))
        .where(F.col("owner_id").isNotNull())
    )
    running_balances = build_ordered_groups(
        _with_size_delta(entries),
        ["owner_id"],
        [*CHANGE_ORDER, "object_key"],
        sample_from=entries,
    ).scan(balance_before=sum_before(size_delta))
    opening_bytes = total(F.when(ts.isNull(), size_delta))
    peak_after_change = F.max(
        F.when(ts.isNotNull(), F.col("balance_before") + size_delta)
    )
    remaining_micros = times.micros_between(F.coalesce(ts, start_ts), end_ts)
    byte_micros = F.sum(
        size_delta.cast("decimal(19,0)") * remaining_micros.cast("decimal(18,0)")
    )
    return (
        running_balances.rows()
        .groupBy("owner_id")
        .agg(
            opening_bytes.alias("opening_bytes"),
            F.sum(size_delta).alias("closing_bytes"),
            F.greatest(opening_bytes, peak_after_change).alias("peak_bytes"),
            (byte_micros.cast("double") / _MICROS_PER_HOUR).alias("byte_hours"),
        )
    )
