"""A journal of events from earlier micro-batches, for live tables whose rows depend on events nearby in time.

Keyed streaming state would send all events for a hot file or account to a single task, and would need a
watermark that drops late data. The journal stores events as Parquet instead, so each micro-batch can run the
batch operators on the time ranges it affects, regardless of arrival order.

Times are represented as epoch microseconds. Spark can push down Parquet filters on integers but not on
TIMESTAMP_NTZ, and integers can represent even extreme timestamps from badly skewed clocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions import times
from keyward.operators.keyed import lookup_join
from keyward.sources.paths import resolve_hadoop_path

_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_HOUR = timedelta(hours=1) // _MICROSECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_MAX_RANGES_IN_FILTER = 32


class TimeRanges:
    """Sorted, non-overlapping time ranges, each an inclusive (start, end) pair of epoch microseconds."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.spans: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if self.spans and start <= self.spans[-1][1]:
                start = self.spans[-1][0]
                end = max(end, self.spans.pop()[1])
            self.spans.append((start, end))

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> TimeRanges:
        """Build one range per clock hour present in `df`, from its minimum to its maximum timestamp."""
        micros_df = df.select(
            times.epoch_micros(F.col(time_column)).alias("micros")
        ).dropna()
        hourly_bounds = micros_df.groupBy(F.expr(f"micros DIV {_MICROS_PER_HOUR}")).agg(
            F.min("micros"), F.max("micros")
        )
        return cls((start, end) for _, start, end in hourly_bounds.collect())

    def widened(self, margin: timedelta) -> TimeRanges:
        """Return the ranges extended by `margin` on both sides."""
        return TimeRanges(
            (start - margin // _MICROSECOND, end + margin // _MICROSECOND)
            for start, end in self.spans
        )

    def days(self) -> list[int]:
        """Return the epoch days that the ranges overlap."""
        return sorted(
            {
                day
                for start, end in self.spans
                for day in range(start // _MICROS_PER_DAY, end // _MICROS_PER_DAY + 1)
            }
        )

    def may_overlap(self, start_column: str, end_column: str) -> Column:
        """Build a pushdown predicate that matches at least every row whose interval overlaps a range.

        Only the longest gaps between ranges are excluded, which bounds the size of the predicate.
        """
        gaps = [
            (prev_span[1], next_span[0])
            for prev_span, next_span in pairwise(self.spans)
        ]
        longest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES_IN_FILTER - 1]
        )
        bounds = [
            self.spans[0][0],
            *(bound for gap in longest_gaps for bound in gap),
            self.spans[-1][1],
        ]
        ranges = zip(bounds[::2], bounds[1::2])
        return F.expr(
            " OR ".join(
                f"{end_column} >= {start}L AND {start_column} <= {end}L"
                for start, end in ranges
            )
        )


class Journal:
    """A Parquet table of events with their `batch_no`, partitioned by day and sorted by time.

    A lookup lists only the partitions it needs, so its cost does not grow with the history, even after a
    restart. A replayed batch is appended again, which is safe because readers deduplicate.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        self._spark = spark
        self._path = path
        self._time_column = time_column

    @contextmanager
    def recording(
        self, batch_no: int, events: DataFrame
    ) -> Iterator[JournalledBatch | None]:
        """Append a batch's events and yield them, cached for the `with` block. Yield None if the batch is empty."""
        events = events.withColumn("batch_no", F.lit(batch_no).cast("bigint")).persist()
        try:
            time_ranges = TimeRanges.of(events, self._time_column)
            if time_ranges.spans:
                self._append(events)
            yield (
                JournalledBatch(self, batch_no, events, time_ranges)
                if time_ranges.spans
                else None
            )
        finally:
            events.unpersist()

    def earlier_events(
        self, batch: JournalledBatch, time_ranges: TimeRanges
    ) -> DataFrame:
        """Return all events from earlier batches within `time_ranges`, and possibly some from the gaps between them."""
        file_system, _ = resolve_hadoop_path(self._spark, self._path)
        partition_paths = (f"{self._path}/day={day}" for day in time_ranges.days())
        existing_paths = [
            path
            for path in partition_paths
            if file_system.exists(resolve_hadoop_path(self._spark, path)[1])
        ]
        stored_events = self._spark.read.schema(
            f"{batch.events.schema.toNullable().toDDL()}, micros BIGINT"
        ).parquet(*existing_paths)
        return stored_events.where(
            time_ranges.may_overlap("micros", "micros")
            & (F.col("batch_no") < batch.number)
        ).drop("micros")

    def _append(self, events: DataFrame) -> None:
        with_micros = events.withColumn(
            "micros", times.epoch_micros(F.col(self._time_column))
        )
        with_day = with_micros.withColumn(
            "day",
            F.expr(f"(micros - pmod(micros, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"),
        )
        with_day.sortWithinPartitions("day", "micros").write.mode("append").partitionBy(
            "day"
        ).parquet(self._path)


class JournalledBatch:
    """A micro-batch written to the journal: its `number`, its `events` and the time ranges they cover (`touched`)."""

    def __init__(
        self, journal: Journal, number: int, events: DataFrame, time_ranges: TimeRanges
    ):
        self._journal = journal
        self.number = number
        self.events = events
        self.touched = time_ranges

    def first_deliveries(self) -> DataFrame:
        """Return the distinct events whose `request_id` is in no earlier batch. Assumes duplicates share a timestamp."""
        earlier_events = self._journal.earlier_events(self, self.touched)
        return self.events.distinct().join(
            earlier_events.select("request_id").distinct(), "request_id", "left_anti"
        )

    def with_neighbours(self, key: str, margin: timedelta) -> DataFrame:
        """Return this batch's events plus at least all earlier-batch events within `margin` of one with the same `key`."""
        earlier_events = self._journal.earlier_events(
            self, self.touched.widened(margin)
        )
        return self.events.unionByName(
            lookup_join(
                earlier_events, self.events.select(key).distinct(), key, "left_semi"
            )
        )
