"""Read the lines of every file in a log folder, regardless of file name.

Spark's text source skips names that start with `_` or a dot, but an audit trail must not lose any lines. The folder
is therefore listed as an object store and its files are read on the executors, large ones in multiple splits.
"""

from __future__ import annotations

import codecs
import io
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.sources.folder_store import FolderStore
from keyward.sources.object_store import scan_objects, repartition_by_read_size
from keyward.sources.paths import qualify_path

# Non-data files created by Hadoop writers: success markers, checksums and in-progress files.
_IGNORED_FILE_PATTERN = r"(\A|/)(_SUCCESS\z|\.[^/]*\.crc\z|_temporary/)|\._COPYING_\z"
# Maps file extensions to Arrow compression codecs.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}
_BLOCK_BYTES = 8 << 20


def list_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """List log files recursively as `(object_key, size_bytes, modified_at, log_dir)` rows."""
    listing_df = scan_objects(spark, FolderStore.at(spark, log_dir, follow_links=True))
    return listing_df.where(
        ~F.col("object_key").rlike(_IGNORED_FILE_PATTERN)
    ).withColumn("log_dir", F.lit(qualify_path(spark, log_dir)))


def read_log_lines(files_df: DataFrame, part_bytes: int = 64 << 20) -> DataFrame:
    """Return `(file, raw_line)` for every line of the listed files, which must share the same `log_dir`."""
    spark = files_df.sparkSession
    size = F.col("size_bytes")
    log_dir = files_df.agg(F.first("log_dir")).first()[0]
    store = FolderStore.at(spark, log_dir) if log_dir else None
    is_compressed = F.substring_index("object_key", ".", -1).isin(
        list(_CODECS)
    ) & F.col("object_key").contains(".")
    split_offsets = F.sequence(
        F.lit(0), F.when(is_compressed, 0).otherwise(size - 1), F.lit(part_bytes)
    )
    splits_df = files_df.where(size > 0).withColumn("start", F.explode(split_offsets))
    repartitioned_df = repartition_by_read_size(
        splits_df,
        F.least(size - F.col("start"), F.lit(part_bytes)),
        ["object_key", "start"],
    )
    lines_df = repartitioned_df.mapInArrow(
        partial(_read_splits, store, part_bytes), "object_key STRING, raw_line BINARY"
    )
    return lines_df.select(
        F.concat(F.lit(f"{log_dir}/"), "object_key").alias("file"),
        F.col("raw_line").cast("string"),
    )


def _read_splits(
    store: FolderStore, part_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, start in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        codec = _CODECS.get(key.rpartition(".")[2]) if "." in key else None
        with store.open(key) as file:
            file.seek(max(start - 1, 0))
            stream = io.BufferedReader(
                pa.CompressedInputStream(file, codec) if codec else file
            )
            for lines in _read_lines_in_range(
                stream, start, sys.maxsize if codec else start + part_bytes
            ):
                yield pa.record_batch(
                    {"object_key": pa.repeat(key, len(lines)), "raw_line": lines}
                )


def _read_lines_in_range(
    stream: io.BufferedReader, start: int, end: int
) -> Iterator[list[bytes]]:
    """Yield blocks of complete lines that begin in `[start, end)`. The stream must be at `max(start - 1, 0)`."""
    position = start - 1 + len(stream.readline()) if start else 0
    while position < end and (block := stream.read(min(end - position, _BLOCK_BYTES))):
        if not block.endswith(b"\n"):
            block += stream.readline()
        yield block.removeprefix(b"" if position else codecs.BOM_UTF8).removesuffix(
            b"\n"
        ).split(b"\n")
        position += len(block)
