"""Match each upload to the first subsequent read of the file by a different identity."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions import keys, times
from keyward.operators.access import filter_allowed_requests
from keyward.operators.ordered import first_after, build_ordered_groups
from keyward.policy import Policy
from keyward.sources.upserts import UpsertTable
from keyward.streaming.journal import Journal
from keyward.streaming.live import OnTimeTable


class UploadFirstReads(OnTimeTable):
    """Every allowed upload with its first read by another identity within `horizon`, or nulls if there is none.

    An upload is emitted on arrival and matched once both events have arrived, in either order. A stream-stream
    join would pair every write of a hot key with every read in the next hour; this approach scales linearly.
    """

    def start(
        self,
        requests: DataFrame,
        identities: DataFrame,
        policy: Policy,
        horizon: timedelta = timedelta(hours=1),
    ) -> Self:
        """Start the streaming queries that consume `requests`."""
        table = self._table()
        journal = Journal(self.spark, f"{self.folder}/journal", "ts")

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            transfers = filter_allowed_requests(batch_df, identities, policy)
            columns = ["request_id", "ts", "identity_id", "action", "object_key"]
            with journal.recording(
                batch_no, transfers.select(columns)
            ) as journal_batch:
                if journal_batch:
                    matches = _match_first_reads(
                        journal_batch.with_neighbours("object_key", horizon), horizon
                    )
                    table.upsert(batch_no, matches.where(F.col("batch_no") == batch_no))

        is_transfer = F.col("action").isin("read", "write") & keys.is_file()
        self._each_batch(self._divert_late(requests).where(is_transfer), process_batch)
        return self

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> UpsertTable:
        schema = "request_id BIGINT, object_key STRING, read_request_id BIGINT, reader_id STRING, delay_micros BIGINT"
        return UpsertTable(
            self.spark, f"{self.folder}/first_reads", schema, ["request_id"]
        )


def _match_first_reads(transfers: DataFrame, horizon: timedelta) -> DataFrame:
    """Match each journalled write to its first read by another identity, keeping the greater `batch_no` of the two.

    The match is the key's next read, unless that read is by the writer. In that case it is the first read whose
    identity differs from the previous read's, which marks the end of the writer's consecutive reads.
    """
    is_read = F.col("is_read")
    next_reader_differs = F.col("next_read.identity_id") != F.col("identity_id")
    events = transfers.groupBy(
        "object_key",
        "ts",
        (F.col("action") == "read").alias("is_read"),
        "request_id",
        "identity_id",
    ).agg(F.min("batch_no").alias("batch_no"))
    ordered_events = (
        build_ordered_groups(events, ["object_key"], ["ts", "is_read", "request_id"])
        .scan(
            next_read=first_after(
                F.when(is_read, F.struct("ts", "request_id", "identity_id", "batch_no"))
            )
        )
        .scan(
            next_new_reader=first_after(
                F.when(is_read & next_reader_differs, F.col("next_read"))
            )
        )
    )
    candidate = F.when(next_reader_differs, F.col("next_read")).otherwise(
        F.col("next_new_reader")
    )
    return (
        ordered_events.rows()
        .where(~is_read)
        .withColumn(
            "match",
            F.when(
                candidate["ts"] <= F.col("ts") + times.interval_lit(horizon), candidate
            ),
        )
        .select(
            "request_id",
            "object_key",
            F.col("match.request_id").alias("read_request_id"),
            F.col("match.identity_id").alias("reader_id"),
            times.micros_between(F.col("ts"), F.col("match.ts")).alias("delay_micros"),
            F.greatest("batch_no", "match.batch_no").alias("batch_no"),
        )
    )
