"""Paginated cloud storage listings, so that a task never loads a very large folder listing into memory at once."""

from __future__ import annotations

import importlib.util
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import Any

from pyarrow import fs

# Takes a folder path with a trailing slash and returns pages of its direct children.
Paginator = Callable[[str], Iterable[list[fs.FileInfo]]]


class S3Paginator:
    """Paginator for S3 ListObjectsV2. `client_factory` creates the client lazily, once per listing task."""

    def __init__(self, client_factory: Callable[[], Any], page_size: int = 1_000):
        self._connect = client_factory
        self._page_size = page_size

    @cached_property
    def _client(self) -> Any:
        return self._connect()

    def __call__(self, path: str) -> Iterator[list[fs.FileInfo]]:
        bucket, prefix = path.split("/", 1)
        request = {
            "Bucket": bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "MaxKeys": self._page_size,
        }
        while True:
            page = self._client.list_objects_v2(**request)
            yield [
                fs.FileInfo(f"{bucket}/{folder['Prefix'][:-1]}", fs.FileType.Directory)
                for folder in page.get("CommonPrefixes", ())
            ] + [
                fs.FileInfo(
                    f"{bucket}/{file['Key']}",
                    fs.FileType.File,
                    size=file["Size"],
                    mtime=file["LastModified"],
                )
                for file in page.get("Contents", ())
                if file["Key"] != prefix
            ]
            if not page.get("IsTruncated"):
                return
            request["ContinuationToken"] = page["NextContinuationToken"]


def get_paginator(scheme: str) -> Paginator | None:
    """Return a paginator for the URI scheme, or None if it is unsupported or its client library is not installed."""
    if scheme == "s3" and importlib.util.find_spec("boto3"):
        return S3Paginator(partial(importlib.import_module("boto3").client, "s3"))
    return None
