"""Streaming sessionization that stays exact no matter how late a request arrives."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions import times
from keyward.functions.measures import bytes_written
from keyward.operators.access import authorize_requests
from keyward.operators.keyed import lookup_join
from keyward.policy import Policy
from keyward.sources.upserts import UpsertTable
from keyward.streaming.journal import Journal, JournalledBatch, TimeRanges
from keyward.streaming.live import LiveTable

_METRIC_COLUMNS = ("n_requests", "n_denied", "bytes_written")
# Session start and end times are also stored as epoch microseconds to enable data skipping.
_MICROS_TO_TIMESTAMP_COLUMNS = {
    "started_micros": "started_at",
    "ended_micros": "ended_at",
}


class ActivitySessions(LiveTable):
    """Sessions per authenticated identity, including open ones. Inactivity longer than `gap` starts a new session.

    Spark's `session_window` closes a session at the watermark and drops late data. Here each micro-batch is
    merged into the stored sessions of its identities, so a late row can still extend or merge them.
    """

    def start(
        self,
        requests: DataFrame,
        identities: DataFrame,
        policy: Policy,
        gap: timedelta = timedelta(minutes=30),
    ) -> Self:
        """Start the streaming query that consumes `requests`."""
        table = self._table()
        # Duplicates share the same `received_at`, so it narrows the journal lookup for deduplication.
        journal = Journal(self.spark, f"{self.folder}/journal", "received_at")

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            decisions = authorize_requests(batch_df, identities, policy).where(
                "is_authenticated"
            )
            columns = [
                "request_id",
                "ts",
                "received_at",
                "identity_id",
                "action",
                "allowed",
                "size_bytes",
            ]
            with journal.recording(
                batch_no, decisions.select(columns)
            ) as journal_batch:
                if journal_batch:
                    stored_sessions = _read_candidate_sessions(
                        table, journal_batch, gap
                    )
                    merged_sessions = merge_sessions(
                        stored_sessions,
                        build_session_fragments(journal_batch.first_deliveries(), gap),
                        gap,
                    )
                    micros_columns = {
                        name: times.epoch_micros(F.col(ts_column))
                        for name, ts_column in _MICROS_TO_TIMESTAMP_COLUMNS.items()
                    }
                    table.upsert(batch_no, merged_sessions.withColumns(micros_columns))

        self._each_batch(requests, process_batch)
        return self

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .where("is_current")
            .drop("is_current", *_MICROS_TO_TIMESTAMP_COLUMNS)
        )

    def _table(self) -> UpsertTable:
        schema = (
            "identity_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_requests BIGINT, "
            "n_denied BIGINT, bytes_written BIGINT, is_current BOOLEAN, started_micros BIGINT, ended_micros BIGINT"
        )
        keys = ["identity_id", "started_at"]
        return UpsertTable(
            self.spark,
            f"{self.folder}/sessions",
            schema,
            keys,
            stored_by="ended_micros",
        )


def _read_candidate_sessions(
    table: UpsertTable, batch: JournalledBatch, gap: timedelta
) -> DataFrame:
    """Read the stored sessions that the batch may extend. A late row adds only its own time range to the scan."""
    overlap_filter = (
        TimeRanges.of(batch.events, "ts")
        .widened(gap)
        .may_overlap(*_MICROS_TO_TIMESTAMP_COLUMNS)
    )
    stored_sessions = (
        table.read(through=batch.number - 1, where=overlap_filter)
        .where("is_current")
        .drop("is_current", *_MICROS_TO_TIMESTAMP_COLUMNS)
    )
    return lookup_join(
        stored_sessions,
        batch.events.select("identity_id").distinct(),
        "identity_id",
        "left_semi",
    )


def build_session_fragments(decisions: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate deduplicated requests per identity and time bucket of length `gap`.

    A bucket cannot span two sessions, and even a very active identity yields only one row per bucket.
    """
    time_bucket = F.call_function(
        "div", times.epoch_micros(F.col("ts")), F.lit(gap // timedelta(microseconds=1))
    )
    fragments = decisions.groupBy("identity_id", time_bucket.alias("slot")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("allowed")).alias("n_denied"),
        bytes_written(),
    )
    return fragments.drop("slot")


def merge_sessions(
    stored_sessions: DataFrame, fragments: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that the fragments create or update, plus the stored sessions that these supersede.

    A superseded session keeps its `started_at` and has `is_current` set to false.
    """
    intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        fragments.withColumn("is_new", F.lit(True))
    )
    identity_window = Window.partitionBy("identity_id").orderBy("started_at", "is_new")
    prev_session_expiry = F.max("ended_at").over(
        identity_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + times.interval_lit(gap)
    session_window = Window.partitionBy("identity_id", "session_no")
    return (
        intervals.withColumn(
            "is_current",
            F.coalesce(F.col("started_at") > prev_session_expiry, F.lit(True)),
        )
        .withColumn("session_no", F.count_if("is_current").over(identity_window))
        .select(
            "identity_id",
            "started_at",
            F.max("ended_at").over(session_window).alias("ended_at"),
            *(
                F.sum(metric).over(session_window).alias(metric)
                for metric in _METRIC_COLUMNS
            ),
            "is_current",
            (
                F.bool_or("is_new").over(session_window)
                & (F.col("is_current") | ~F.col("is_new"))
            ).alias("is_changed"),
        )
        .where("is_changed")
        .drop("is_changed")
    )
