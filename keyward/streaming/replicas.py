"""Streaming replicas of the inventory and the to-do table. Changes may be out of order or duplicated."""

from __future__ import annotations

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import inventory, records
from keyward.operators.access import (
    filter_allowed_requests,
    filter_write_and_delete_requests,
)
from keyward.operators.keyed import latest_per_key
from keyward.policy import Policy
from keyward.sources.outputs import MultipartTable
from keyward.sources.tables import SCHEMAS
from keyward.sources.upserts import UpsertTable
from keyward.streaming.live import LiveTable

INVENTORY_ENTRY_SCHEMA = (
    "object_key STRING, ts TIMESTAMP_NTZ, request_id BIGINT, present BOOLEAN, "
    "size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
)


def inventory_entries(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table of inventory entries at `path`. Batch 0 is the initial listing."""
    return UpsertTable(
        spark, path, INVENTORY_ENTRY_SCHEMA, ["object_key"], inventory.CHANGE_ORDER
    )


class LiveInventory(LiveTable):
    """A replica of the inventory, with the `last_request_id` that wrote each object."""

    def start(
        self,
        requests: DataFrame,
        objects: DataFrame,
        identities: DataFrame,
        policy: Policy,
    ) -> Self:
        """Start applying the `requests` stream to the initial listing `objects`, which is read only on the first run."""
        table = self._table()
        table.upsert(0, inventory.listing_to_entries(objects))

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            entries = inventory.changes_to_entries(
                filter_allowed_requests(
                    filter_write_and_delete_requests(batch_df), identities, policy
                )
            )
            table.upsert(
                batch_no, latest_per_key(entries, "object_key", inventory.CHANGE_ORDER)
            )

        self._each_batch(requests, process_batch)
        return self

    def read(self) -> DataFrame:
        return inventory.entries_to_inventory(self._table().read())

    def _table(self) -> UpsertTable:
        return inventory_entries(self.spark, f"{self.folder}/inventory")


class LiveRecords(LiveTable):
    """A replica of the to-do table, with the `last_change_id` that wrote each record."""

    def start(
        self,
        changes: DataFrame,
        initial_records: DataFrame,
        granted: Collection[str] = records.GUESTS_ONLY,
    ) -> Self:
        """Start applying the `changes` stream to `initial_records`, which is read only on the first run."""
        table = self._table()
        refused_table = self._refused()
        table.upsert(0, records.records_to_entries(initial_records))

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            refused_table.add(batch_no, records.refused_changes(batch_df, granted))
            entries = records.change_entries(batch_df, granted)
            table.upsert(
                batch_no, latest_per_key(entries, "record_id", records.CHANGE_ORDER)
            )

        self._each_batch(changes, process_batch)
        return self

    def read(self) -> DataFrame:
        return records.entries_to_records(self._table().read())

    def refused_changes(self) -> DataFrame:
        """Return the rejected input rows with their `cause`."""
        return self._refused().read()

    def _table(self) -> UpsertTable:
        schema = "record_id STRING, ts TIMESTAMP_NTZ, change_id BIGINT, op STRING, content STRING"
        return UpsertTable(
            self.spark,
            f"{self.folder}/records",
            schema,
            ["record_id"],
            records.CHANGE_ORDER,
        )

    def _refused(self) -> MultipartTable:
        schema = f"{SCHEMAS['record_changes']}, cause STRING"
        return MultipartTable(self.spark, f"{self.folder}/refused_changes", schema)
