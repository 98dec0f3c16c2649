"""Column expressions for object keys.

A key is a slash-separated path. It is never trimmed, decoded or normalized, and its segments may be
empty. A key that ends in a slash is a folder marker; any other key is a file.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MAX_PUSHDOWN_PREFIXES = 16


def _to_column(text: ColumnOrName) -> Column:
    return F.col(text) if isinstance(text, str) else text


def is_folder_marker(key: ColumnOrName = "object_key") -> Column:
    """Check whether the key is a folder marker."""
    return _to_column(key).endswith("/")


def is_file(key: ColumnOrName = "object_key") -> Column:
    """Check whether the key refers to a file."""
    return ~is_folder_marker(key)


def has_dot_segment(key: ColumnOrName = "object_key") -> Column:
    """Check whether any segment is exactly `.` or `..`."""
    key_col = _to_column(key)
    # The cheap string checks short-circuit the regex for nearly all keys.
    return (key_col.contains("/.") | key_col.startswith(".")) & key_col.rlike(
        r"(\A|/)\.\.?(/|\z)"
    )


def starts_with_any(
    prefixes: Iterable[str], key: ColumnOrName = "object_key"
) -> Column:
    """Check whether the key starts with any of the prefixes. Supports Parquet predicate pushdown."""
    return reduce(
        operator.or_,
        (_to_column(key).startswith(prefix) for prefix in prefixes),
        F.lit(False),
    )


def may_start_with(prefixes: Iterable[str], key: ColumnOrName = "object_key") -> Column:
    """Like `starts_with_any`, but truncate the prefixes to limit their number. May give false positives."""
    truncated_prefixes = set(prefixes)
    while len(truncated_prefixes) > _MAX_PUSHDOWN_PREFIXES:
        max_length = max(map(len, truncated_prefixes)) - 1
        truncated_prefixes = {prefix[:max_length] for prefix in truncated_prefixes}
    return starts_with_any(sorted(truncated_prefixes), key)


def root(key: ColumnOrName = "object_key") -> Column:
    """Return the first segment of the key."""
    return F.substring_index(key, "/", 1)


def has_owner_segment(key: ColumnOrName = "object_key") -> Column:
    """Check whether the key matches `root/name/...` with a non-empty name."""
    prefix = F.substring_index(key, "/", 2)
    return (F.octet_length(prefix) < F.octet_length(key)) & ~prefix.endswith("/")


def owner_segment(key: ColumnOrName = "object_key") -> Column:
    """Extract `name` from a key that matches `root/name/...`. Return null for other keys."""
    return F.when(
        has_owner_segment(key),
        F.substring_index(F.substring_index(key, "/", 2), "/", -1),
    )


def depth(key: ColumnOrName = "object_key") -> Column:
    """Return the key's folder depth, which is its number of slashes."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/"), F.lit("")))


def folder_at_level(level: Column | int, key: ColumnOrName = "object_key") -> Column:
    """Return the folder prefix at `level`, with its trailing slash. `level` must be between 1 and the key's depth."""
    return F.concat(
        F.call_function("substring_index", key, F.lit("/"), F.lit(level)), F.lit("/")
    )


def strip_folder_prefix(
    folder: ColumnOrName, key: ColumnOrName = "object_key"
) -> Column:
    """Return the key relative to `folder`. The key must start with `folder`."""
    return F.substr(key, F.length(folder) + 1)


def child_name(folder: ColumnOrName, key: ColumnOrName = "object_key") -> Column:
    """Return the key's entry in a listing of `folder`: `name` for a file directly in it, otherwise `name/`."""
    relative_key = strip_folder_prefix(folder, key)
    return F.when(
        relative_key.contains("/"), folder_at_level(1, relative_key)
    ).otherwise(relative_key)


def file_name(key: ColumnOrName = "object_key") -> Column:
    """Return the last segment of the key, which is empty for a folder marker."""
    return F.substring_index(key, "/", -1)


def extension(key: ColumnOrName = "object_key") -> Column:
    """Return the lowercased text after the file name's last dot. Empty for names like `notes` and `.profile`."""
    name = file_name(key)
    return F.when(F.locate(".", name, 2) == 0, "").otherwise(
        F.lower(F.substring_index(name, ".", -1))
    )


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def resolve_dots(key: ColumnOrName = "object_key") -> Column:
    """Resolve `.` and `..` segments as a file system would. Return null if the path escapes the store's root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1))
        child_path = F.concat(acc, F.array(segment))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent_path)
            .otherwise(child_path)
        )

    return F.array_join(
        F.aggregate(F.split(key, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )
