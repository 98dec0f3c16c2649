"""Round-trip tests for listing, fetching and archiving files on a real file system."""

import hashlib
import os
import zipfile
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import TaskContext

from keyward.plans import files
from keyward.sources import archives, object_store
from keyward.sources.folder_store import FolderStore
from keyward.sources.paging import S3Paginator
from tests import awkward, brute_force
from tests.helpers import (
    to_multiset,
    make_identities,
    make_df,
    read_output,
    write_tables,
)

BODIES = {
    "top": b"no folder",
    "open/empty": b"",
    "open/_work/.hidden": b"\x00\xff\xfe",
    "open/_SUCCESS": b"a name that Spark gives a meaning",
    "open/100%20 a:b*[c]{d}?.txt": b"wildcards",
    "open/plain.gz": b"not compressed",
    "open/é": b"composed",
    "open/e\u0301": b"decomposed",
    "open/new\nline": b"line feed",
    "open/" + "deep/" * 45 + "file": b"deep",
    "priv/id-1/mine": b"mine" * 50_000,
    "priv/id-10/theirs": b"look-alike",
    "pub/no-owner": b"under no rule",
    "drop/write-only": b"unreadable",
    **{f"view/wide/{number}": str(number).encode() for number in range(300)},
}
UNREADABLE_KEYS = {"top", "priv/id-10/theirs", "pub/no-owner", "drop/write-only"}
SIZES = [(key, len(body)) for key, body in BODIES.items()]


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("store") / "a root with 100% spaces"
    for key, body in BODIES.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
        os.utime(root / key, ns=(0, 1_741_487_400_123_456_000))
    (root / "open" / "empty folder").mkdir()
    (root / "open" / "link").symlink_to(root / "priv")
    return str(root)


def reassemble_chunks(chunks_df):
    """Concatenate each file's chunks in order and return `(key, body)` pairs."""
    chunks_by_key = brute_force.group_by(
        sorted(chunks_df.collect()), lambda row: row.object_key
    )
    assert all(
        [row.chunk_no for row in rows] == list(range(len(rows)))
        for rows in chunks_by_key.values()
    )
    return [
        (key, b"".join(row.chunk for row in rows))
        for key, rows in chunks_by_key.items()
    ]


def test_scan_lists_all_files_without_following_symlinks(spark, store_dir, output_dir):
    expected = to_multiset(
        (*row, datetime(2025, 3, 9, 2, 30, 0, 123456)) for row in SIZES
    )
    assert to_multiset(files.scan_objects(spark, store_dir, output_dir)) == expected
    assert to_multiset(read_output(spark, output_dir, "inventory")) == expected


def test_scan_lists_each_file_once_when_tasks_hit_lookup_limit(spark, store_dir):
    listing_df = object_store.scan_objects(
        spark, FolderStore.at(spark, f"file://{store_dir}"), lookups_per_task=12
    )
    assert to_multiset(listing_df.drop("modified_at")) == to_multiset(SIZES)


def test_store_supports_any_arrow_filesystem(spark, store_dir):
    store = FolderStore(
        fs.SubTreeFileSystem(str(Path(store_dir).parent), fs.LocalFileSystem()),
        Path(store_dir).name,
    )
    listing_df = object_store.scan_objects(spark, store, ["priv/", "view/", "missing/"])
    assert to_multiset(
        reassemble_chunks(object_store.fetch_bodies(listing_df, store))
    ) == to_multiset(
        row for row in BODIES.items() if row[0].startswith(("priv/", "view/"))
    )


def test_s3_listing_paginates_lazily(spark, store_dir):
    class FakeS3Client:
        """Simulate an S3 prefix containing a subfolder, its own directory marker and 25 files."""

        n_calls = 0

        def list_objects_v2(
            self, Bucket, Prefix, Delimiter, MaxKeys, ContinuationToken="0"
        ):
            self.n_calls += 1
            names = {"wide/": ["", *map(str, range(25))], "wide/sub/": ["inner"]}[
                Prefix
            ]
            start = int(ContinuationToken)
            modified_at = datetime(2025, 3, 9, tzinfo=timezone.utc)
            return {
                "Contents": [
                    {"Key": Prefix + n, "Size": 7, "LastModified": modified_at}
                    for n in names[start:][:MaxKeys]
                ],
                "CommonPrefixes": [{"Prefix": "wide/sub/"}] * (start == 20),
                "IsTruncated": start + MaxKeys < len(names),
                "NextContinuationToken": str(start + MaxKeys),
            }

    client = FakeS3Client()
    store = FolderStore(
        fs.SubTreeFileSystem(store_dir, fs.LocalFileSystem()),
        "view/wide",
        S3Paginator(lambda: client, 10),
    )
    assert (next(store.list("")).object_key, client.n_calls) == ("0", 1)
    expected = [
        (key, 7, datetime(2025, 3, 9)) for key in (*map(str, range(25)), "sub/inner")
    ]
    assert to_multiset(object_store.scan_objects(spark, store)) == to_multiset(expected)


def test_scan_distinguishes_missing_path_from_empty_store(spark, tmp_path):
    assert files.scan_objects(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        files.scan_objects(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("chunk_bytes", [object_store.CHUNK_BYTES, 8])
def test_read_objects_returns_only_readable_files(
    spark, awkward_dir, store_dir, output_dir, chunk_bytes
):
    readable = [
        (key, body) for key, body in BODIES.items() if key not in UNREADABLE_KEYS
    ]
    report_df = files.read_objects(
        spark, awkward_dir, store_dir, output_dir, chunk_bytes=chunk_bytes
    )
    assert to_multiset(report_df) == to_multiset(
        (key, len(body), hashlib.sha256(body).hexdigest()) for key, body in readable
    )
    assert to_multiset(
        reassemble_chunks(read_output(spark, output_dir, "bodies"))
    ) == to_multiset(readable)
    assert (
        read_output(spark, output_dir, "bodies")
        .where(f"length(chunk) > {chunk_bytes}")
        .isEmpty()
    )
    assert files.read_objects(spark, awkward_dir, store_dir, caller=None).isEmpty()


def test_read_objects_never_opens_denied_files(
    spark, awkward_dir, store_dir, monkeypatch
):
    class RestrictedStore(FolderStore):
        def open(self, key):
            if key in UNREADABLE_KEYS:
                raise PermissionError(key)
            return super().open(key)

    monkeypatch.setattr(files, "FolderStore", RestrictedStore)
    assert files.read_objects(spark, awkward_dir, store_dir).count() == len(
        BODIES
    ) - len(UNREADABLE_KEYS)


def test_fetch_returns_null_body_for_missing_file(spark, store_dir):
    listing_df = make_df(
        spark,
        "objects",
        [("open/gone", 5), ("top/below-a-file",), ("view/wide",), ("open/", 0)],
    )
    fetched_df = object_store.fetch_bodies(listing_df, FolderStore.at(spark, store_dir))
    assert to_multiset(fetched_df) == to_multiset(
        (key, *[None] * 4) for key in ("open/gone", "top/below-a-file", "view/wide")
    )


def test_store_rejects_path_traversal(spark, store_dir):
    with pytest.raises(ValueError):
        FolderStore.at(spark, f"{store_dir}/open").read("../top")


def test_store_writes_are_atomic_and_preserve_bytes(spark, tmp_path):
    store = FolderStore.at(spark, str(tmp_path))
    with store.create("whole.gz") as file:
        file.write(b"as it is")
    with pytest.raises(KeyboardInterrupt), store.create("half") as file:
        file.write(b"ha")
        raise KeyboardInterrupt
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "whole.gz": b"as it is"
    }


def build_manifest(bodies):
    return "".join(
        f"{hashlib.sha256(body).hexdigest()} {key}\n" for key, body in bodies
    ).encode()


def read_archive(output_dir, owner_id):
    """Return the `(key, body)` pairs and concatenated manifests of the volumes in an owner's index, in order."""
    folder = Path(output_dir, "archives", archives.archive_folder(owner_id))
    bodies = []
    manifest = b""
    for volume_name in (folder / archives.INDEX_NAME).read_text().splitlines():
        with zipfile.ZipFile(folder / volume_name) as volume:
            entries = [
                (name, volume.read(name))
                for name in volume.namelist()
                if name != archives.MANIFEST_NAME
            ]
            assert volume.read(archives.MANIFEST_NAME) == build_manifest(entries)
        bodies = bodies + entries
        manifest = manifest + build_manifest(entries)
    return bodies, manifest


def assert_archive_contents(tables, report_rows, output_dir):
    bodies = brute_force.filter_file_rows(tables["object_bodies"])
    bodies_by_owner = brute_force.group_by(
        bodies,
        lambda row: brute_force.resolve_rule_and_owner(tables, row.object_key)[1],
    )
    assert {
        row.owner_id for row in report_rows
    } == bodies_by_owner.keys() & brute_force.known(tables).keys()
    for row in report_rows:
        owner_bodies = sorted(bodies_by_owner[row.owner_id])
        manifest = build_manifest(owner_bodies)
        assert read_archive(output_dir, row.owner_id) == (owner_bodies, manifest)
        assert row.manifest_sha256 == hashlib.sha256(manifest).hexdigest()


@pytest.mark.parametrize(
    ("volume_bytes", "is_split"),
    [(archives.VOLUME_BYTES, False), (200_000, True), (20_000, True), (1, True)],
)
def test_archives_contain_owner_files_and_manifest(
    spark, awkward_dir, awkward_tables, output_dir, volume_bytes, is_split
):
    report_rows = files.export_owner_files(
        spark, awkward_dir, output_dir, volume_bytes
    ).collect()
    assert_archive_contents(awkward_tables, report_rows, output_dir)
    assert (
        len(list(Path(output_dir, "archives").rglob("*.zip"))) > len(report_rows)
    ) == is_split


def test_archives_are_complete_after_task_retry(
    spark, awkward_dir, awkward_tables, output_dir, monkeypatch
):
    class FlakyStore(FolderStore):
        n_created = 0

        @contextmanager
        def create(self, key):
            with super().create(key) as file:
                yield file
                self.n_created += 1
                if self.n_created == 2 and TaskContext.get().attemptNumber() == 0:
                    Path(output_dir, "a task died").touch()
                    raise ConnectionError

    monkeypatch.setattr(files, "FolderStore", FlakyStore)
    assert_archive_contents(
        awkward_tables,
        files.export_owner_files(spark, awkward_dir, output_dir).collect(),
        output_dir,
    )
    assert Path(output_dir, "a task died").exists()


def test_rerun_writes_only_missing_and_stale_archives(
    spark, awkward_dir, awkward_tables, output_dir
):
    files.export_owner_files(spark, awkward_dir, output_dir)
    missing_path, stale_path, *intact_paths = sorted(
        Path(output_dir, "archives").rglob("*.zip")
    )
    missing_path.unlink()
    stale_path.write_bytes(intact_paths[0].read_bytes())
    original_mtimes = [path.stat().st_mtime_ns for path in intact_paths]
    assert_archive_contents(
        awkward_tables,
        files.export_owner_files(spark, awkward_dir, output_dir).collect(),
        output_dir,
    )
    assert [path.stat().st_mtime_ns for path in intact_paths] == original_mtimes


def test_archive_layout_is_consistent_across_sizes_and_index_excludes_stale_volumes(
    spark, tmp_path, output_dir
):
    def export_and_count_files(n_large):
        file_counts = {"small": 10, "large": n_large}
        bodies = [
            (f"priv/{owner}/{i}", b"x")
            for owner, n_files in file_counts.items()
            for i in range(n_files)
        ]
        tables = {
            "access_rules": awkward.RULES,
            "identities": make_identities("small", "large"),
            "object_bodies": bodies,
        }
        files.export_owner_files(
            spark, write_tables(tmp_path / str(n_large), **tables), output_dir
        )
        return [len(read_archive(output_dir, owner)[0]) for owner in ("small", "large")]

    def list_archive_files(owner):
        folder = Path(output_dir, "archives", archives.archive_folder(owner))
        return sorted(path.name for path in folder.rglob("*.*"))

    assert export_and_count_files(17_000) == [10, 17_000]
    assert list_archive_files("small") == ["INDEX.txt", "volume-000001.zip"]
    assert list_archive_files("large") == [
        "INDEX.txt",
        "volume-000001.zip",
        "volume-000002.zip",
    ]
    assert export_and_count_files(3) == [10, 3]
