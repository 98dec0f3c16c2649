"""Publish results atomically, so that interrupted or repeated runs are safe.

Every write goes to its own folder and is committed only once Spark has written the `_SUCCESS` marker there.
Nothing is overwritten or deleted, so readers never see partial writes and a job cannot corrupt its input.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyward.sources.paths import resolve_hadoop_path
from keyward.sources.workspace import new_folder_path

Model = TypeVar("Model")

_PART_FOLDER_PATTERN = re.compile(r"part=(\d+)-[0-9a-f]+")


class MultipartTable:
    """A Parquet table of numbered parts: a snapshot taken when opened, plus parts added through this instance.

    `schema` is required only to read a table that may have no files yet.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folders = self._finished_folders()

    @property
    def numbers(self) -> list[int]:
        """The committed part numbers, in ascending order."""
        return sorted(self._folders)

    def add(
        self, part_no: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write part `part_no` unless it is already committed, and return its stored rows."""
        self._schema = self._schema or df.schema
        if part_no not in self._folders:
            folder = f"{self._path}/part={part_no:08d}-{uuid.uuid4().hex[:12]}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy(*partition_by).parquet(folder)
            self._folders[part_no] = folder
        return self.read([part_no]).select(df.columns)

    def read(self, part_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        folders = [
            self._folders[part_no]
            for part_no in (self.numbers if part_numbers is None else part_numbers)
        ]
        if not folders and self._schema:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        reader = self._spark.read.option("basePath", self._path)
        return (
            (reader.schema(self._schema) if self._schema else reader)
            .parquet(*folders)
            .drop("part")
        )

    def _finished_folders(self) -> dict[int, str]:
        file_system, marker_glob = resolve_hadoop_path(
            self._spark, f"{self._path}/part=*/_SUCCESS"
        )
        folder_names = sorted(
            status.getPath().getParent().getName()
            for status in file_system.globStatus(marker_glob) or ()
        )
        return {
            int(match[1]): f"{self._path}/{match[0]}"
            for match in map(_PART_FOLDER_PATTERN.fullmatch, folder_names)
            if match
        }


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the next version of the table at `path`, and return the stored rows."""
    table = MultipartTable(df.sparkSession, path)
    return table.add(max(table.numbers, default=0) + 1, df, partition_by)


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed version of a table written by `publish`."""
    table = MultipartTable(spark, path, schema)
    return table.read(table.numbers[-1:])


class JobOutputs:
    """A job's output folder: `output_dir` if given, otherwise a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self.folder = output_dir or new_folder_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named table, model or checkpoint."""
        return f"{self.folder}/{name}"

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish `df` as the named table, and return the stored rows."""
        return publish(df, self.path(name), partition_by)

    def save_model(self, name: str, model: Model) -> Model:
        """Save an MLlib model to a new timestamped folder under `name`, and return the reloaded model."""
        path = f"{self.path(name)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        model.save(path)
        return type(model).load(path)

    def parted(self, name: str) -> MultipartTable:
        """Open the named multipart table, for jobs that assign their own part numbers."""
        return MultipartTable(self._spark, self.path(name))
