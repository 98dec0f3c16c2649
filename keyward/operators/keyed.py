"""Skew-tolerant joins and aggregations, for data where a single key can account for a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_COLUMN = "_key_hash"


def _as_column_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _resolve_join_keys(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> list[str]:
    keys = _as_column_list(on)
    for key in keys:
        if df.schema[key].dataType != lookup_df.schema[key].dataType:
            raise TypeError(
                f"{key} must have the same type on both sides to hash alike"
            )
    return keys


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to `lookup_df`, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough; otherwise AQE splits the skewed partition at
    runtime. AQE can do so only if the join has its own shuffle on both sides and no downstream operator relies
    on that partitioning. Adding the key's hash to the join keys guarantees both.
    """
    keys = _resolve_join_keys(df, lookup_df, on)
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn(_HASH_COLUMN, key_hash).join(
        lookup_df.withColumn(_HASH_COLUMN, key_hash), [_HASH_COLUMN, *keys], how
    )
    return joined.select(*df.columns, *joined.columns[len(df.columns) + 1 :])


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Like `lookup_join`, but never broadcast the lookup table. With `match_nulls`, the join is null-safe.

    A broadcast first collects the whole table on the driver, which adds up in a job that joins many tables
    that grow with its input. The key's hash appears only in the join condition, so it is not shuffled.
    """
    key_aliases = {
        key: f"_table_{key}" for key in _resolve_join_keys(df, lookup_df, on)
    }
    key_pairs = [(F.col(left), F.col(right)) for left, right in key_aliases.items()]
    key_conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint("merge"),
        [hash_condition, *key_conditions],
        how,
    )
    return joined.drop(*key_aliases.values())


def flag_members(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null boolean `flag_col` that is true if the row's key is in `members`, a table of distinct keys."""
    flagged = lookup_join(
        df, members.withColumn(flag_col, F.lit(True)), members.columns
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def aggregate_by(
    df: DataFrame, keys: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimized for struct or string aggregates, which use sort-based aggregation.

    Spark's sorter is fast when keys differ in their eight-byte prefix, which is rare for paths.
    Grouping by a hash first gives the sorter a prefix that does differ.
    """
    key_cols = _as_column_list(keys)
    return (
        df.groupBy(F.xxhash64(*key_cols).alias(_HASH_COLUMN), *key_cols)
        .agg(*aggregates)
        .drop(_HASH_COLUMN)
    )


def latest_per_key(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the `order` columns, with nulls sorting first.

    Map-side partial aggregation means that a hot key shuffles only one row per task.
    """
    key_cols = _as_column_list(keys)
    value_cols = [column for column in df.columns if column not in (*key_cols, *order)]
    latest = aggregate_by(
        df, key_cols, F.max(F.struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*").select(df.columns)
