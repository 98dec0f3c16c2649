"""Incremental daily merge of requests into the inventory, with a ledger of completed days."""

from __future__ import annotations

from datetime import date
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyward.functions.measures import count_and_size_aggs, total
from keyward.operators.access import (
    filter_allowed_requests,
    filter_write_and_delete_requests,
)
from keyward.operators.inventory import (
    CHANGE_ORDER,
    changes_to_entries,
    listing_to_entries,
    entries_to_inventory,
)
from keyward.operators.keyed import latest_per_key, lookup_join
from keyward.policy import Policy
from keyward.sources.outputs import MultipartTable
from keyward.streaming.replicas import INVENTORY_ENTRY_SCHEMA, inventory_entries

DAYS_PER_STEP = 14

_LEDGER_SCHEMA = "batch_date DATE, n_changes BIGINT, n_stale BIGINT, n_objects BIGINT, size_bytes BIGINT, step INT, intake INT"


class DailyInventory:
    """An incrementally merged inventory stored in `folder`. A batch is all requests with the same `received_at` date.

    Each run ingests only new or modified request files, under a new `intake` number, and stages their changes
    partitioned by date. The affected days are then merged in steps. A day that was already merged is
    reprocessed, along with all later days, whose running totals depend on it.

    A step writes its ledger rows first and then its changes, under the same step number. Ledger rows become
    visible only once their changes are committed, so a step interrupted between the two writes is resumed for
    the same dates. Step 0 stores the initial listing and a ledger row with its totals and a null date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = MultipartTable(
            spark, f"{folder}/request_files", "file BIGINT, batch_date DATE, intake INT"
        )
        self._arrivals = MultipartTable(
            spark, f"{folder}/arrivals", f"{INVENTORY_ENTRY_SCHEMA}, batch_date DATE"
        )
        self._entries = inventory_entries(spark, f"{folder}/inventory")
        self._ledger = MultipartTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return the inventory as of the last committed batch."""
        return entries_to_inventory(self._entries.read())

    def ledger(self) -> DataFrame:
        """Return one row per committed batch with its change count, stale change count and running totals."""
        daily_rows = self._ledger.read(self._entries.batches).where(
            F.col("batch_date").isNotNull()
        )
        return latest_per_key(daily_rows, "batch_date", ["step"]).drop("step", "intake")

    def catch_up(
        self,
        objects: DataFrame,
        requests: DataFrame,
        identities: DataFrame,
        policy: Policy,
        through: date = date.max,
        days_per_step: int = DAYS_PER_STEP,
    ) -> None:
        """Merge all pending changes received on or before the date `through`.

        An interruption loses at most one step of `days_per_step` days. `requests` must be read directly from files.
        `objects` is the initial listing and is read only on the first run.
        """
        if days_per_step < 1:
            raise ValueError(f"a step must cover at least one day: {days_per_step}")
        self._ledger.add(0, objects.agg(*count_and_size_aggs()))
        self._entries.upsert(0, listing_to_entries(objects))
        self._take_in(requests, identities, policy)
        ledger_rows = (
            self._ledger.read()
            .select("step", "intake", "batch_date")
            .dropna()
            .collect()
        )
        days_by_step = {step: [] for step in self._ledger.numbers}
        for row in ledger_rows:
            days_by_step[row.step].append(row.batch_date)
        self._store_changes(max(days_by_step), days_by_step[max(days_by_step)])

        pending_days = [
            day
            for day in self._outdated_days(
                {day: intake for _, intake, day in sorted(ledger_rows)}
            )
            if day <= through
        ]
        for offset in range(0, len(pending_days), days_per_step):
            step, days = (
                len(days_by_step),
                pending_days[offset : offset + days_per_step],
            )
            self._write_ledger(step, days, self._entries_before(days[0], days_by_step))
            self._store_changes(step, days)
            days_by_step[step] = days

    def _take_in(
        self, requests: DataFrame, identities: DataFrame, policy: Policy
    ) -> None:
        """Register new files and the dates they contain, then stage their changes partitioned by date."""
        # Filters on these metadata columns prune Spark's file listing, so non-matching files are never opened.
        fingerprint_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
        batch_date = F.col("received_at").cast("date").alias("batch_date")

        def build_file_filter(files: DataFrame) -> str:
            fingerprints = ", ".join(
                f"{row.file}L" for row in files.select("file").distinct().collect()
            )
            return (
                f"{fingerprint_expr} IN ({fingerprints})" if fingerprints else "false"
            )

        new_requests = requests.where(f"NOT {build_file_filter(self._files.read())}")
        intake = len(self._files.numbers) + 1
        if not new_requests.isEmpty():
            file_dates = new_requests.select(
                F.expr(fingerprint_expr).alias("file"),
                batch_date,
                F.lit(intake).alias("intake"),
            )
            self._files.add(intake, file_dates.distinct())
        for pending_intake in sorted(
            set(self._files.numbers) - set(self._arrivals.numbers)
        ):
            intake_requests = requests.where(
                build_file_filter(self._files.read([pending_intake]))
            ).select("*", batch_date)
            changes = changes_to_entries(
                filter_allowed_requests(
                    filter_write_and_delete_requests(intake_requests),
                    identities,
                    policy,
                ),
                "batch_date",
            )
            self._arrivals.add(
                pending_intake,
                changes.hint("rebalance", "batch_date"),
                partition_by=["batch_date"],
            )

    def _outdated_days(self, merged_intake_by_day: dict[date, int]) -> list[date]:
        """Return the days not merged since the latest intake that added rows for them or for an earlier day."""
        latest_intakes = sorted(
            self._files.read().groupBy("batch_date").agg(F.max("intake")).collect()
        )
        required_intakes = accumulate((intake for _, intake in latest_intakes), max)
        return [
            day
            for (day, _), intake in zip(latest_intakes, required_intakes)
            if merged_intake_by_day.get(day, 0) < intake
        ]

    def _changes_of(self, days: list[date]) -> DataFrame:
        return self._arrivals.read().where(F.col("batch_date").isin(days))

    def _entries_before(
        self, day: date, days_by_step: dict[int, list[date]]
    ) -> DataFrame:
        """Return entries reflecting exactly the changes received before `day`. A key may have multiple rows."""
        base_step = max(
            takewhile(
                lambda step: all(merged_day < day for merged_day in days_by_step[step]),
                sorted(days_by_step),
            )
        )
        replay_days = {
            merged_day
            for step, days in days_by_step.items()
            if step > base_step
            for merged_day in days
            if merged_day < day
        }
        replayed_entries = latest_per_key(
            self._changes_of(sorted(replay_days)).drop("batch_date"),
            "object_key",
            CHANGE_ORDER,
        )
        return (
            self._entries.read(through=base_step).unionByName(replayed_entries)
            if replay_days
            else self._entries.read(through=base_step)
        )

    def _write_ledger(
        self, step: int, days: list[date], existing_entries: DataFrame
    ) -> None:
        prior_rows = self._ledger.read().where(
            F.col("batch_date").isNull() | (F.col("batch_date") < days[0])
        )
        initial_totals = (
            prior_rows.orderBy(F.desc("batch_date"), F.desc("step"))
            .limit(1)
            .select("n_objects", "size_bytes")
        )
        ledger_rows = _build_ledger_rows(
            existing_entries, initial_totals, self._changes_of(days).distinct(), days
        )
        self._ledger.add(
            step,
            ledger_rows.withColumns(
                {"step": F.lit(step), "intake": F.lit(self._files.numbers[-1])}
            ),
        )

    def _store_changes(self, step: int, days: list[date]) -> None:
        if step not in self._entries.batches:
            changes = self._changes_of(days).drop("batch_date")
            self._entries.upsert(
                step, latest_per_key(changes, "object_key", CHANGE_ORDER)
            )


def _build_ledger_rows(
    existing_entries: DataFrame,
    initial_totals: DataFrame,
    changes: DataFrame,
    days: list[date],
) -> DataFrame:
    """Compute the ledger rows for merging `changes` into `existing_entries` day by day, starting from `initial_totals`.

    A change is stale if an earlier batch already contained a newer change for the same key.
    """
    state = F.struct(
        *CHANGE_ORDER, "present", F.coalesce("size_bytes", F.lit(0)).alias("size_bytes")
    )
    # Reduce to one row per key and day before the window function, however often a key changed.
    latest_daily_changes = latest_per_key(
        changes, ["object_key", "batch_date"], CHANGE_ORDER
    )
    affected_entries = lookup_join(
        existing_entries,
        changes.select("object_key").distinct(),
        "object_key",
        "left_semi",
    )
    prior_days_window = (
        Window.partitionBy("object_key")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_key_states = (
        latest_daily_changes.unionByName(affected_entries, allowMissingColumns=True)
        .withColumn("before", F.max(state).over(prior_days_window))
        .select(
            "object_key",
            "batch_date",
            "before",
            F.col("request_id").alias("last_request_id"),
        )
    )
    is_stale = F.coalesce(state < F.col("before"), F.lit(False))
    is_applied = (F.col("request_id") == F.col("last_request_id")) & ~is_stale
    object_count_delta = F.col("present").cast("int") - F.col(
        "before.present"
    ).eqNullSafe(True).cast("int")
    size_delta = state["size_bytes"] - F.coalesce("before.size_bytes", F.lit(0))
    daily_deltas = (
        lookup_join(changes, daily_key_states, ["object_key", "batch_date"])
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(is_stale).alias("n_stale"),
            F.sum(F.when(is_applied, object_count_delta)).alias("n_objects"),
            F.sum(F.when(is_applied, size_delta)).alias("size_bytes"),
        )
    )
    return _compute_running_totals(
        daily_deltas.unionByName(initial_totals, allowMissingColumns=True), days
    )


def _compute_running_totals(deltas: DataFrame, days: list[date]) -> DataFrame:
    """Return one row per day with its change counts and the cumulative sum of deltas, including null-dated ones."""
    day = F.col("day")
    delta_date = F.col("batch_date")
    return (
        deltas.withColumn("day", F.explode(F.lit(days)))
        .where(delta_date.isNull() | (delta_date <= day))
        .groupBy(day)
        .agg(
            *(
                total(F.when(delta_date == day, F.col(metric))).alias(metric)
                for metric in ("n_changes", "n_stale")
            ),
            *(total(metric).alias(metric) for metric in ("n_objects", "size_bytes")),
        )
        .withColumnRenamed("day", "batch_date")
    )
