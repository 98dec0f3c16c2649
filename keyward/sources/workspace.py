"""Scratch space on storage shared by all executors, so that intermediate data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keyward.sources.paths import resolve_hadoop_path

_INTERMEDIATES: ContextVar[list[str]] = ContextVar("intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="keyward-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/keyward/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate folders created within this block.

    Publish any data needed later before exiting. Intermediates created outside such a block are not cleaned up.
    """
    created_folders: list[str] = []
    token = _INTERMEDIATES.set(created_folders)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        for folder in created_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def new_intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder path, registered for cleanup when the enclosing `intermediates` block exits."""
    folder = new_folder_path(spark, prefix)
    _INTERMEDIATES.get([]).append(folder)
    return folder


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to an intermediate folder and read it back.

    This truncates lineage like `checkpoint()`, but computes the rows only once, allows downstream column pruning
    and gives the optimizer accurate size statistics. `compression` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = new_intermediate_folder(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
