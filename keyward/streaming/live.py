"""Base classes for live tables: storage location, checkpointing and streaming query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyward.functions import times
from keyward.sources.tables import SCHEMAS

# A request is late if the collector receives it more than this long after its event time.
MAX_DELAY = timedelta(hours=1)


class LiveTable(ABC):
    """A table stored in `folder` and kept up to date by streaming queries.

    Checkpoints are stored in the same folder, so a restart resumes where the last run stopped. With a trigger
    `interval`, such as "1 minute", the queries run until stopped. Without one they process all available data
    and terminate.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of its last committed batch. Safe to call from any session, even while queries run."""

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. An interrupted batch is replayed on the next start."""
        for query in self.queries:
            query.stop()

    def _append(self, name: str, stream_df: DataFrame) -> None:
        """Append a stream to the named Parquet table. Spark's file sink guarantees exactly-once output."""
        self._start(
            name,
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            ),
        )

    def _each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `batch_handler` with each micro-batch and its 1-based number. A restart may replay the last batch."""
        writer = stream_df.writeStream.outputMode(mode)
        self._start(
            "batches",
            writer.foreachBatch(
                lambda batch_df, batch_id: batch_handler(batch_df, batch_id + 1)
            ),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        self.queries.append(writer.trigger(**self._trigger).start())


class OnTimeTable(LiveTable):
    """A live table built from on-time requests only. Late requests are routed to a side table."""

    def late_requests(self) -> DataFrame:
        """Return the raw requests that were excluded for arriving late."""
        return self.spark.read.schema(SCHEMAS["requests"]).parquet(
            f"{self.folder}/late_requests"
        )

    def _divert_late(self, requests: DataFrame) -> DataFrame:
        """Start writing late requests to the side table and return the stream of on-time requests."""
        is_late = F.col("received_at") > F.col("ts") + times.interval_lit(MAX_DELAY)
        self._append("late_requests", requests.where(is_late))
        return requests.where(~is_late)
