"""Streaming alerts for accounts that delete many distinct objects within minutes."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.operators.access import filter_allowed_requests
from keyward.policy import Policy
from keyward.sources.upserts import UpsertTable
from keyward.streaming.journal import Journal
from keyward.streaming.live import OnTimeTable

WINDOW = timedelta(minutes=10)
SLIDE = timedelta(minutes=5)

_DELETE_COLUMNS = ("request_id", "ts", "identity_id", "object_key")


class MassDeleteAlerts(OnTimeTable):
    """One alert per identity and sliding window with allowed deletes of at least `min_keys` distinct keys.

    An alert is emitted by the micro-batch that crosses the threshold, without waiting for the window to close.
    Later batches update its metrics.
    """

    def start(
        self,
        requests: DataFrame,
        identities: DataFrame,
        policy: Policy,
        min_keys: int = 20,
    ) -> Self:
        """Start the streaming queries that consume `requests`."""
        table = self._table()
        journal = Journal(self.spark, f"{self.folder}/journal", "ts")

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            deletes = filter_allowed_requests(batch_df, identities, policy).select(
                *_DELETE_COLUMNS
            )
            with journal.recording(batch_no, deletes) as journal_batch:
                if journal_batch:
                    alerts = detect_mass_deletes(
                        journal_batch.with_neighbours("identity_id", WINDOW), min_keys
                    )
                    table.upsert(batch_no, alerts.where(F.col("batch_no") == batch_no))

        self._each_batch(
            self._divert_late(requests).where(F.col("action") == "delete"),
            process_batch,
        )
        return self

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = (
            "identity_id STRING, window_start TIMESTAMP_NTZ, n_keys BIGINT, n_deletes BIGINT, "
            "first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", schema, ["identity_id", "window_start"]
        )


def detect_mass_deletes(deletes: DataFrame, min_keys: int) -> DataFrame:
    """Deduplicate journalled deletes and return the alerts, each with the latest `batch_no` that contributed to it."""
    window = F.window("ts", f"{WINDOW.seconds} seconds", f"{SLIDE.seconds} seconds")
    return (
        deletes.groupBy(*_DELETE_COLUMNS)
        .agg(F.min("batch_no").alias("batch_no"))
        .withColumn("window", window)
        .groupBy("identity_id", F.col("window.start").alias("window_start"))
        .agg(
            F.count_distinct("object_key").alias("n_keys"),
            F.count("*").alias("n_deletes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("batch_no").alias("batch_no"),
        )
        .where(F.col("n_keys") >= min_keys)
    )
