"""A merge-on-read table whose upsert cost scales with the batch size rather than the table size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators.keyed import latest_per_key
from keyward.settings import PARTS_PER_COMPACTION
from keyward.sources.outputs import MultipartTable

# One tier of individual batches, plus three tiers of compacted parts.
_COMPACTION_TIERS = 4


class UpsertTable:
    """A table of numbered batches that resolves each key to its latest row by `order`, then by batch number.

    Batches are appended and merged on read. Once a tier accumulates enough parts, they are compacted into a
    single part in the next tier. This keeps the number of folders per read small and limits write amplification
    to a few rewrites per row.

    Deletes are tombstones: ordinary rows flagged by a caller-defined column. They must be retained so that a
    late-arriving older row cannot restore a deleted key. Compacted parts are sorted by the `stored_by` column
    to enable data skipping for reads that filter on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        stored_by: str | None = None,
    ):
        self._tiers = [
            MultipartTable(
                spark, f"{path}/tier-{tier_no}", f"{schema}, batch_no BIGINT"
            )
            for tier_no in range(_COMPACTION_TIERS)
        ]
        self._keys = keys
        self._order = [*order, "batch_no"]
        self._stored_by = stored_by
        self._parts_per_compaction = PARTS_PER_COMPACTION.of(spark)

    @property
    def batches(self) -> list[int]:
        """The committed batch numbers, in ascending order."""
        return self._tiers[0].numbers

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert a batch atomically. Batch numbers must increase; replaying a committed batch is idempotent."""
        if batch_no not in self.batches and batch_no < max(self.batches, default=0):
            raise ValueError(f"batch {batch_no} comes after batch {self.batches[-1]}")
        self._tiers[0].add(
            batch_no, df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        )
        latest_batch_no = self.batches[-1]
        for tier, next_tier in itertools.pairwise(self._tiers):
            part_numbers = self._parts_through(latest_batch_no)[tier]
            if len(part_numbers) >= self._parts_per_compaction:
                compacted_df = latest_per_key(
                    tier.read(part_numbers), self._keys, self._order
                )
                next_tier.add(
                    part_numbers[-1],
                    (
                        compacted_df.sortWithinPartitions(self._stored_by)
                        if self._stored_by
                        else compacted_df
                    ),
                )

    def read(
        self, through: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key as of batch `through`, which defaults to the latest batch.

        `where` is applied before merging, so once it matches a row it must also match all later rows for that key.
        """
        parts_by_tier = self._parts_through(
            max(self.batches, default=0) if through is None else through
        )
        tier_dfs = [
            tier.read(part_numbers)
            for tier, part_numbers in parts_by_tier.items()
            if part_numbers
        ] or [self._tiers[0].read([])]
        combined_df = reduce(DataFrame.unionByName, tier_dfs)
        return latest_per_key(
            combined_df if where is None else combined_df.where(where),
            self._keys,
            self._order,
        ).drop("batch_no")

    def _parts_through(self, max_batch_no: int) -> dict[MultipartTable, list[int]]:
        """Return the fewest parts covering batches up to `max_batch_no`. A compacted part has its last batch's number."""
        parts_by_tier, covered_through = {}, -1
        for tier in reversed(self._tiers):
            parts_by_tier[tier] = [
                part_no
                for part_no in tier.numbers
                if covered_through < part_no <= max_batch_no
            ]
            covered_through = max(parts_by_tier[tier], default=covered_through)
        return parts_by_tier
