"""Shuffle a corpus into shards with a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass uses a seeded hash to distribute the records uniformly across buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. Concatenating the buckets gives a uniform permutation of the
corpus, and each shard is a contiguous range of it. The texts are sent over the network only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from keyward.llm.scatter import assign_random_buckets
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.sources.workspace import materialize

_SHARD_COLUMNS = ("shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Shuffle the rows, write them as Parquet to `<path>/shard=<n>`, and read them back with `shard` and `slot`.

    Shard sizes differ by at most one row, and `slot` is the zero-based position within a shard. `path` must not
    exist yet. The output is deterministic for the same rows and seed, regardless of input order or partitioning.
    All rows are written, including duplicates and rows with nulls; rows with the same id and text may swap
    positions. Existing `shard` and `slot` columns are replaced, and only the first of any columns with duplicate
    names is kept. Empty input writes no shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    records, column_names = _to_parquet_compatible(docs)
    bucketed = assign_random_buckets(records, bucket_bytes, seed)
    random_key_col = bucketed.draw
    bucket_col = bucketed.bucket
    bucket_counts = materialize(bucketed.counts, "buckets")
    bucket_offsets = (
        build_ordered_groups(bucket_counts, [], ["bucket"])
        .scan(start=sum_before(F.col("n_rows")))
        .rows()
    )

    def shuffle_bucket(rows: pa.Table, summary: pa.Table) -> pa.Table:
        if summary["n_rows"].to_pylist() != [len(rows)]:
            raise RuntimeError("the input changed between counting and shuffling it")
        (bucket_info,) = summary.to_pylist()
        permutation = fisher_yates(
            len(rows), np.random.default_rng([seed % 2**64, bucket_info["bucket"]])
        )
        shuffled = rows.drop_columns([random_key_col, bucket_col]).take(
            pc.sort_indices(rows[random_key_col]).take(permutation)
        )
        return shuffled.append_column(
            "slot", pa.array(bucket_info["start"] + np.arange(len(rows)))
        )

    cogrouped = bucketed.rows.groupBy(bucket_col).cogroup(
        bucket_offsets.groupBy("bucket")
    )
    shuffled = cogrouped.applyInArrow(
        shuffle_bucket, StructType(records.schema.fields[:]).add("slot", "long")
    )
    sharded = _assign_shards(shuffled, bucketed.n_rows, n_shards).toDF(
        *column_names, "slot", "shard"
    )
    sharded.sortWithinPartitions(*_SHARD_COLUMNS).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of 0 to n - 1."""
    permutation = list(range(n))
    for i, j in enumerate(rng.integers(np.arange(n), n).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_shards(shuffled: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Convert the global row index in `slot` to a `shard` and an index within that shard."""
    sharded = shuffled.withColumn(
        "shard", F.expr(f"int(slot * {n_shards} DIV {max(n_rows, 1)})")
    )
    return sharded.withColumn(
        "slot", F.expr(f"slot - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}")
    )


def _to_parquet_compatible(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the output columns with Parquet-compatible types, along with their original names.

    Columns other than `doc_id` and `text` use positional aliases until they are written.
    """
    aliased = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    columns, names = [], []
    for name, field in zip(docs.columns, aliased.schema):
        if name.lower() not in (*map(str.lower, names), *_SHARD_COLUMNS):
            column = (
                F.col(field.name).cast("string")
                if field.dataType == NullType()
                else F.col(field.name)
            )
            columns.append(
                column.alias(name if name.lower() in ("doc_id", "text") else field.name)
            )
            names.append(name)
    return aliased.select(columns), names
