"""Streaming request authorization: the decision audit log and its hourly aggregates."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import times
from keyward.functions.measures import total
from keyward.operators.access import (
    DECISION_COLUMNS,
    authorize_requests,
    flag_authenticated,
    flag_granted,
)
from keyward.policy import Policy
from keyward.sources.upserts import UpsertTable
from keyward.streaming.journal import Journal
from keyward.streaming.live import LiveTable, OnTimeTable

_METRIC_COLUMNS = ("n_allowed", "n_denied", "n_guests", "bytes_written")


class DecisionAuditLog(LiveTable):
    """Every input row with its authorization decision. The query is stateless, so late and duplicate rows are kept."""

    _SCHEMA = (
        "request_id BIGINT, ts TIMESTAMP_NTZ, identity_id STRING, action STRING, object_key STRING, "
        "rule_id BIGINT, allowed BOOLEAN, reason STRING"
    )

    def start(self, requests: DataFrame, identities: DataFrame, policy: Policy) -> Self:
        """Start the streaming query that consumes `requests`."""
        self._append(
            "decisions",
            authorize_requests(requests, identities, policy).select(*DECISION_COLUMNS),
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/decisions")


class HourlyDecisions(OnTimeTable):
    """Counts of allowed, denied and guest requests, and bytes uploaded, per clock hour and rule.

    Each micro-batch stores partial aggregates for the requests not seen before, and `read` sums them, so an
    hour is visible before it is complete. There is no watermark, and files may arrive in any order.
    """

    def start(self, requests: DataFrame, identities: DataFrame, policy: Policy) -> Self:
        """Start the streaming queries that consume `requests`."""
        table = self._table()
        # Duplicates share the same `received_at`, so it narrows the journal lookup for deduplication.
        journal = Journal(self.spark, f"{self.folder}/journal", "received_at")

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            with journal.recording(
                batch_no, flag_granted(batch_df, policy).drop("object_key", "owner_id")
            ) as journal_batch:
                if journal_batch:
                    counts = _compute_hourly_counts(
                        journal_batch.first_deliveries(), identities
                    )
                    table.upsert(
                        batch_no,
                        counts.withColumn("counted_in", F.lit(batch_no).cast("bigint")),
                    )

        self._each_batch(self._divert_late(requests), process_batch)
        return self

    def read(self) -> DataFrame:
        totals = (F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS)
        return self._table().read().groupBy("hour_start", "rule_id").agg(*totals)

    def _table(self) -> UpsertTable:
        metrics_ddl = ", ".join(f"{metric} BIGINT" for metric in _METRIC_COLUMNS)
        schema = f"hour_start TIMESTAMP_NTZ, rule_id BIGINT, {metrics_ddl}, counted_in BIGINT"
        return UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            schema,
            ["hour_start", "rule_id", "counted_in"],
        )


def _compute_hourly_counts(
    flagged_requests: DataFrame, identities: DataFrame
) -> DataFrame:
    """Aggregate deduplicated requests, already flagged by `flag_granted`, per hour and rule.

    Requests are pre-aggregated per caller to reduce the number of rows joined with `identities`.
    """
    granted = F.col("granted")
    n_requests = F.col("n_requests")
    hour_start = times.floor_to_minutes(F.col("ts"), 60).alias("hour_start")
    caller_totals = flagged_requests.groupBy(
        hour_start, "rule_id", "identity_id", granted
    ).agg(
        F.count("*").alias("n_requests"),
        F.sum(F.when(F.col("action") == "write", F.col("size_bytes"))).alias("n_bytes"),
    )
    allowed = F.col("is_authenticated") & granted
    return (
        flag_authenticated(caller_totals, identities)
        .groupBy("hour_start", "rule_id")
        .agg(
            total(F.when(allowed, n_requests)).alias("n_allowed"),
            total(F.when(~allowed, n_requests)).alias("n_denied"),
            total(F.when(F.col("identity_id").isNull(), n_requests)).alias("n_guests"),
            total(F.when(allowed, F.col("n_bytes"))).alias("bytes_written"),
        )
    )
