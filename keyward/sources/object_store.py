"""List an object store and fetch its files in parallel on the executors."""

from __future__ import annotations

import hashlib
import itertools
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.sources.folder_store import StoreEntry, FolderStore
from keyward.sources.workspace import materialize

_LISTING_SCHEMA = "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_CHUNK_SCHEMA = "object_key STRING, chunk_no BIGINT, chunk BINARY, size_bytes BIGINT, body_sha256 STRING"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "chunk_no": pa.int64(),
        "chunk": pa.binary(),
        "size_bytes": pa.int64(),
        "body_sha256": pa.string(),
    }
)

CHUNK_BYTES = 1 << 20

_FIRST_PASS_LOOKUPS = 256
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_BATCH = 16 << 20


def scan_objects(
    spark: SparkSession,
    store: FolderStore,
    folders: Sequence[str] = ("",),
    lookups_per_task: int = 20_000,
) -> DataFrame:
    """List the key, size and modification time of every file under the given disjoint folders, without opening any.

    Each task traverses up to a fixed number of discovered entries and defers the rest, which are repartitioned
    evenly for the next pass. This prevents task skew from a deep tree or a single huge folder. The first pass
    has a smaller lookup limit because it only needs to find enough entries to parallelize.
    """
    if not store.exists():
        raise FileNotFoundError("the root of the store is not a folder")
    start_keys = F.explode(F.lit(list(folders)).cast("array<string>")).alias(
        "object_key"
    )
    pending_df = spark.range(1, numPartitions=1).select(start_keys)
    lookups = min(_FIRST_PASS_LOOKUPS, lookups_per_task)
    listing_dfs = []
    while True:
        entries_df = materialize(
            pending_df.mapInArrow(
                partial(_list_batches, store, lookups), _LISTING_SCHEMA
            ),
            "listing",
        )
        listing_dfs.append(entries_df.where(F.col("size_bytes").isNotNull()))
        deferred_df = entries_df.where(F.col("size_bytes").isNull()).select(
            "object_key"
        )
        n_pending = deferred_df.count()
        if not n_pending:
            return reduce(DataFrame.unionByName, listing_dfs)
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_pending // lookups_per_task
        )
        pending_df = deferred_df.repartition(min(n_tasks, n_pending), "object_key")
        lookups = lookups_per_task


def fetch_bodies(
    objects_df: DataFrame, store: FolderStore, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each listed file as `(object_key, chunk_no, chunk)` rows, numbered from 0, in constant memory.

    A file's last row also has its `size_bytes` and `body_sha256`. An empty file produces one empty chunk, and a
    file that no longer exists produces one row with only `object_key` set.
    """
    if chunk_bytes < 1:
        raise ValueError(f"a chunk must hold at least one byte: {chunk_bytes}")
    files_df = repartition_by_read_size(
        objects_df.where(keys.is_file()), F.col("size_bytes"), ["object_key"]
    )
    return files_df.mapInArrow(
        partial(_fetch_batches, store, chunk_bytes), _CHUNK_SCHEMA
    )


def repartition_by_read_size(
    df: DataFrame, n_bytes: Column, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` and repartition by them, scaling the partition count with the total bytes to read."""
    total_cost = F.sum(F.coalesce(n_bytes, F.lit(0)) + _FILE_OPEN_COST_BYTES)
    n_tasks = (df.agg(total_cost).first()[0] or 0) // _BYTES_PER_TASK
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.select(*columns).repartition(max(n_cores, n_tasks), *columns)


def _list_batches(
    store: FolderStore, lookups: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = _walk_entries(store, _keys(batches), lookups)
    return _to_arrow_batches(
        entries, _LISTING_ARROW_SCHEMA, lambda entry: len(entry.object_key)
    )


def _walk_entries(
    store: FolderStore, start_keys: Iterable[str], lookups: int
) -> Iterator[StoreEntry]:
    """Visit every file and folder in `start_keys`, plus up to `lookups` of their descendants, breadth-first."""
    for start_key in start_keys:
        queue = deque([start_key])
        while queue:
            key = queue.popleft()
            is_folder = not key or key.endswith("/")
            for entry in (
                store.list(key) if is_folder else filter(None, [store.describe(key)])
            ):
                if entry.size_bytes is None and lookups:
                    lookups -= 1
                    queue.append(entry.object_key)
                else:
                    yield entry


def _fetch_batches(
    store: FolderStore, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for key in _keys(batches)
        for row in _read_file_chunks(store, key, chunk_bytes)
    )
    return _to_arrow_batches(
        chunks, _CHUNK_ARROW_SCHEMA, lambda row: len(row[0]) + len(row[2] or b"")
    )


def _read_file_chunks(
    store: FolderStore, key: str, chunk_bytes: int
) -> Iterator[tuple]:
    if (file := store.open_if_present(key)) is None:
        yield key, None, None, None, None
        return
    with file:
        digest, chunk = hashlib.sha256(), file.read(chunk_bytes)
        for chunk_no in itertools.count():
            digest.update(chunk)
            if not (next_chunk := file.read(chunk_bytes)):
                yield key, chunk_no, chunk, file.tell(), digest.hexdigest()
                return
            yield key, chunk_no, chunk, None, None
            chunk = next_chunk


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch.column("object_key").to_pylist()


def _to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_of: Callable[..., int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by byte size, since row count is a poor proxy for memory use."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += size_of(row)
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
