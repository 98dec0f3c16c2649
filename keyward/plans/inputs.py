"""Accessors for a job's input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keyward.locations import Locations
from keyward.operators.access import (
    filter_allowed_requests,
    filter_write_and_delete_requests,
    authorize_requests,
)
from keyward.policy import Policy
from keyward.sources.tables import load_locations, load_policy, read_table

# Default identity for jobs that run on behalf of a single user.
DEFAULT_CALLER = "id-1"


class JobInputs:
    """The input tables in `data_dir`, plus commonly used views of the access log."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def policy(self) -> Policy:
        """The live policy. Raises PolicyError if it is invalid."""
        return load_policy(self.table("access_rules"))

    @cached_property
    def locations(self) -> Locations:
        """The folders available to users in the file browser."""
        return load_locations(self.table("location_templates"))

    @property
    def identities(self) -> DataFrame:
        """The user directory."""
        return self.table("identities")

    @property
    def objects(self) -> DataFrame:
        """The inventory snapshot at the start of the log."""
        return self.table("objects")

    @property
    def bodies(self) -> DataFrame:
        """The object contents, by key."""
        return self.table("object_bodies")

    @property
    def requests(self) -> DataFrame:
        """The raw access log."""
        return self.table("requests")

    @property
    def decided(self) -> DataFrame:
        """Every log row with its authorization decision."""
        return authorize_requests(self.requests, self.identities, self.policy)

    @property
    def allowed(self) -> DataFrame:
        """The access log filtered to allowed requests."""
        return filter_allowed_requests(self.requests, self.identities, self.policy)

    @property
    def changes(self) -> DataFrame:
        """The allowed write and delete requests."""
        return filter_write_and_delete_requests(self.allowed)
