"""Key-based access to a directory tree from Spark tasks.

Spark's built-in `binaryFile` source is unsuitable for an object store: it skips empty files and names that start
with `_` or a dot, and treats some path characters as glob wildcards.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from keyward.sources.paging import Paginator, get_paginator
from keyward.sources.paths import qualify_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoreEntry(NamedTuple):
    """A file, or a folder if the key ends in a slash. A size of None means the entry has not been inspected yet."""

    object_key: str
    size_bytes: int | None = None
    modified_micros: int | None = None


class FolderStore:
    """The files under a root path on a mounted disk, HDFS or cloud storage.

    Arrow loads a whole folder listing at once. If `pages` is given, non-local stores use that paginator instead.
    Symbolic links are skipped unless `follow_links` is set.
    """

    def __init__(
        self,
        file_system: fs.FileSystem,
        root: str,
        pages: Paginator | None = None,
        follow_links: bool = False,
    ):
        self.file_system = file_system
        self._root = root.rstrip("/")
        self._pages = pages
        self._follow_links = follow_links

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, follow_links: bool = False
    ) -> FolderStore:
        """Create a store for a path or URI, resolved the same way Spark resolves it."""
        scheme, location = qualify_path(spark, path).split(":", 1)
        if scheme == "file":
            return cls(fs.LocalFileSystem(), location, follow_links=follow_links)
        scheme = _ARROW_SCHEMES.get(scheme, scheme)
        return cls(
            *fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}"),
            pages=get_paginator(scheme),
        )

    def exists(self) -> bool:
        """Return whether the root exists and is a folder."""
        return self.file_system.get_file_info(self._root).type == fs.FileType.Directory

    def make_root(self) -> None:
        """Create the root if it is missing, so that an empty store can be distinguished from an incorrect path."""
        self.file_system.create_dir(self._root)

    def list(self, folder: str) -> Iterator[StoreEntry]:
        """Yield a folder's direct children, or nothing if it is missing. `folder` must be "" or end in a slash.

        Local listings are streamed and paginated ones are read page by page, so any folder size fits in memory.
        """
        path = self.path(folder)
        if isinstance(self.file_system, fs.LocalFileSystem):
            with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
                path
            ) as children:
                for child in children:
                    if self._follow_links or not child.is_symlink():
                        yield StoreEntry(
                            folder + child.name + ("/" if child.is_dir() else "")
                        )
            return
        selector = fs.FileSelector(path, allow_not_found=True)
        for page in (
            self._pages(path)
            if self._pages
            else [self.file_system.get_file_info(selector)]
        ):
            for info in page:
                key = folder + info.base_name
                yield _file_entry(key, info) if info.is_file else StoreEntry(f"{key}/")

    def describe(self, key: str) -> StoreEntry | None:
        """Return a file's size and modification time, or None if the file does not exist."""
        info = self.file_system.get_file_info(self.path(key))
        return _file_entry(key, info) if info.is_file else None

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.file_system.open_input_file(self.path(key))

    def open_if_present(self, key: str) -> pa.NativeFile | None:
        """Like `open`, but return None if the file does not exist."""
        try:
            return self.open(key)
        except OSError:
            if self.describe(key) is None:
                return None
            raise

    def read(self, key: str, last: int | None = None) -> bytes | None:
        """Read a small file in full, or the final `last` bytes of any file. Return None if it does not exist."""
        if (file := self.open_if_present(key)) is None:
            return None
        with file:
            file.seek(0 if last is None else max(0, file.size() - last))
            return file.read()

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically via a temporary file, so that failed or duplicate task attempts are safe."""
        path = self.path(key)
        folder = path.rpartition("/")[0]
        self.file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        try:
            with self.file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                yield stream
            self.file_system.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                self.file_system.delete_file(temp_path)
            raise

    def path(self, key: str) -> str:
        """Return the file system path for a key."""
        if ".." in key.split("/"):
            raise ValueError(f"a key with a .. segment cannot be a path: {key!r}")
        return f"{self._root}/{key}"


def _file_entry(key: str, info: fs.FileInfo) -> StoreEntry:
    return StoreEntry(key, info.size, info.mtime_ns // 1000)
