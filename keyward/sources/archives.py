"""Write one archive per owner, with a manifest to verify its completeness.

An archive of any size is a folder containing ZIP volumes and an index. Each volume holds a range of the owner's
keys and a manifest for that range: one line per file, sorted by key in byte order, with the body's SHA-256, a space
and the key. Concatenating the volume manifests gives the owner's manifest. Large archives are written by many tasks.

Volumes are stored in a subfolder named after their edition, a fingerprint of all the owner's files. The index is
written last and lists the current volumes; any others are stale output from earlier exports.
"""

from __future__ import annotations

import hashlib
import itertools
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.operators.keyed import lookup_join
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.operators.transfers import checksums
from keyward.sources.folder_store import FolderStore
from keyward.sources.workspace import materialize

INDEX_NAME = "INDEX.txt"
MANIFEST_NAME = "MANIFEST.txt"
VOLUME_BYTES = 256 << 20

# Fixed per-file cost added to each file's size when assigning volumes. This also caps the file count per volume.
_FILE_OVERHEAD_BYTES = 16 << 10
_ARCHIVES_PER_READ_TASK = 5_000
_RECEIPT_SCHEMA = (
    "owner_id STRING, n_files BIGINT, n_bytes BIGINT, manifest_sha256 STRING"
)

# Item kinds, in the sort order the volume writer requires.
_EDITION, _FILE, _MANIFEST_LINE = range(3)


class _VolumeItem(NamedTuple):
    """An input record for the volume writer: an edition, a file or a manifest line."""

    owner_id: str
    volume_no: int
    kind: int
    object_key: str
    content: bytes


def archive_folder(owner_id: str) -> str:
    """Return an owner's archive folder, safe on any file system and distinct for IDs that differ only in case.

    Archives are sharded across 4,096 folders because file systems limit or slow down on very large directories.
    """
    digest = hashlib.sha256(owner_id.encode()).hexdigest()
    return f"{digest[:3]}/owner-{quote(owner_id, safe='')[:100]}-{digest[:24]}"


def write_archives(
    files_df: DataFrame,
    recipients_df: DataFrame,
    store: FolderStore,
    volume_bytes: int = VOLUME_BYTES,
) -> DataFrame:
    """Archive the `(owner_id, object_key, body)` rows of each `owner_id` in `recipients_df`.

    Returns each archive's file count, total bytes, and the SHA-256 of its manifest as read back from storage.
    An existing volume is not rewritten if its trailing ZIP comment matches the current edition.
    """
    owned_df = files_df.where(F.col("owner_id").isNotNull())
    assignments_df = materialize(
        _assign_volumes(
            materialize(checksums(owned_df, "owner_id"), "checksums"), volume_bytes
        ),
        "placed",
    )
    archives_df = materialize(
        lookup_join(
            _summarize_archives(assignments_df), recipients_df, "owner_id", "left_semi"
        ),
        "owners",
    )
    store.make_root()
    items_df = (
        _build_edition_items(archives_df)
        .union(_build_file_items(owned_df, assignments_df))
        .union(_build_manifest_items(assignments_df))
    )
    volumes_df = (
        items_df.repartition("owner_id", "volume_no")
        .sortWithinPartitions("owner_id", "volume_no", "kind", "object_key")
        .mapInArrow(partial(_write_volumes, store), "name STRING")
    )
    n_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        volumes_df.count() // _ARCHIVES_PER_READ_TASK,
    )
    return archives_df.repartition(n_tasks, "owner_id").mapInArrow(
        partial(_finalize_archives, store), _RECEIPT_SCHEMA
    )


def _volume_name(edition: str, volume_no: int) -> str:
    return f"{edition}/volume-{volume_no:06d}.zip"


def _assign_volumes(checksums_df: DataFrame, volume_bytes: int) -> DataFrame:
    """Add each file's `volume_no`. File weights are capped at `volume_bytes`, so volume numbers are contiguous."""
    weight = F.least(F.col("body_bytes") + _FILE_OVERHEAD_BYTES, F.lit(volume_bytes))
    offsets_df = (
        build_ordered_groups(checksums_df, ["owner_id"], ["object_key"])
        .scan(before=sum_before(weight))
        .rows()
    )
    return offsets_df.withColumn(
        "volume_no", F.expr(f"before DIV {volume_bytes} + 1")
    ).drop("before")


def _summarize_archives(assignments_df: DataFrame) -> DataFrame:
    """Aggregate the file count, total bytes, volume count and `edition` per owner."""
    return assignments_df.groupBy("owner_id").agg(
        F.count("*").alias("n_files"),
        F.sum("body_bytes").alias("n_bytes"),
        F.max("volume_no").alias("n_volumes"),
        F.format_string(
            "%016x", F.bit_xor(F.xxhash64("object_key", "body_sha256", "volume_no"))
        ).alias("edition"),
    )


def _to_volume_items(df: DataFrame, kind: int, content: Column) -> DataFrame:
    return df.withColumns(
        {"kind": F.lit(kind), "content": content.cast("binary")}
    ).select(*_VolumeItem._fields)


def _build_edition_items(archives_df: DataFrame) -> DataFrame:
    volumes_df = archives_df.withColumn(
        "volume_no", F.explode(F.sequence(F.lit(1), "n_volumes"))
    )
    return _to_volume_items(
        volumes_df.withColumn("object_key", F.lit("")), _EDITION, F.col("edition")
    )


def _build_file_items(files_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    # Look up only files beyond the first volume. If Spark can broadcast that lookup, bodies are shuffled only once.
    overflow_df = materialize(
        assignments_df.where(F.col("volume_no") > 1).select("object_key", "volume_no"),
        "later-volumes",
    )
    return _to_volume_items(
        lookup_join(files_df, overflow_df, "object_key").fillna({"volume_no": 1}),
        _FILE,
        F.col("body"),
    )


def _build_manifest_items(assignments_df: DataFrame) -> DataFrame:
    return _to_volume_items(
        assignments_df,
        _MANIFEST_LINE,
        F.concat("body_sha256", F.lit(" "), "object_key", F.lit("\n")),
    )


def _write_volumes(
    store: FolderStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Ensure each volume with an edition item is written, and yield their names. Only recipients' volumes have one."""
    items = (_VolumeItem(**row) for batch in batches for row in batch.to_pylist())
    volume_names = []
    for (owner_id, volume_no), volume_items in itertools.groupby(
        items, lambda item: (item.owner_id, item.volume_no)
    ):
        first_item = next(volume_items)
        if first_item.kind == _EDITION:
            volume_names.append(
                f"{archive_folder(owner_id)}/{_volume_name(first_item.content.decode(), volume_no)}"
            )
            comment = b"%s %d" % (first_item.content, volume_no)
            if store.read(volume_names[-1], last=len(comment)) != comment:
                _write_zip(store, volume_names[-1], volume_items, comment)
    yield pa.record_batch({"name": pa.array(volume_names, pa.string())})


def _write_zip(
    store: FolderStore, name: str, items: Iterable[_VolumeItem], comment: bytes
) -> None:
    with (
        store.create(name) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive,
    ):
        archive.comment = comment
        for kind, group in itertools.groupby(items, lambda item: item.kind):
            if kind == _FILE:
                for file in group:
                    # Escape NULs, since ZIP readers truncate a name at the first one. The manifest has the exact key.
                    archive.writestr(file.object_key.replace("\0", "%00"), file.content)
            else:
                with archive.open(MANIFEST_NAME, "w", force_zip64=True) as manifest:
                    manifest.writelines(line.content for line in group)


def _finalize_archives(
    store: FolderStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [
            _finalize_archive(store, **row)
            for row in batch.select(["owner_id", "edition", "n_volumes"]).to_pylist()
        ]
        totals = batch.select(["owner_id", "n_files", "n_bytes"])
        yield totals.append_column("manifest_sha256", pa.array(digests, pa.string()))


def _finalize_archive(
    store: FolderStore, owner_id: str, edition: str, n_volumes: int
) -> str:
    """Read the manifest back from all volumes, write the index, and return the manifest's digest.

    SHA-256 must be computed sequentially, so the volume manifests are streamed in order, in constant memory.
    """
    folder = archive_folder(owner_id)
    digest = hashlib.sha256()
    volume_names = [
        _volume_name(edition, volume_no) for volume_no in range(1, n_volumes + 1)
    ]
    for name in volume_names:
        with (
            store.open(f"{folder}/{name}") as file,
            zipfile.ZipFile(file) as archive,
            archive.open(MANIFEST_NAME) as manifest,
        ):
            while chunk := manifest.read(1 << 20):
                digest.update(chunk)
    index = "".join(f"{name}\n" for name in volume_names).encode()
    if store.read(f"{folder}/{INDEX_NAME}") != index:
        with store.create(f"{folder}/{INDEX_NAME}") as stream:
            stream.write(index)
    return digest.hexdigest()
