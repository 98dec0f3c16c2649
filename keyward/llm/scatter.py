"""Partition documents by a seeded hash into buckets that fit in a task's memory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.rows import left_join_lookup, unique_column_name
from keyward.llm.tables import document_id, document_text
from keyward.llm.words import ROW_BYTES
from keyward.sources.workspace import materialize


@dataclass(frozen=True)
class BucketedDocuments:
    """Documents with their bucket assignments.

    `draw` and `bucket` name the hash and bucket columns added to `rows`. `counts` holds `(bucket, n_rows)`.
    """

    rows: DataFrame
    draw: str
    bucket: str
    counts: DataFrame
    n_rows: int


def assign_random_buckets(
    docs: DataFrame, bucket_bytes: int, seed: int
) -> BucketedDocuments:
    """Assign each document a uniform hash and a bucket, using enough buckets that each holds about `bucket_bytes`.

    The hash covers the seed, id and text, so rows with duplicate texts or null ids are distributed like any others,
    and the result does not depend on input order or partitioning. Rows are salted with their position only if the
    same id and text repeat often enough to skew a bucket. The salted hashes are then materialized so that task
    retries see the same values.
    """
    hash_col = unique_column_name(docs, "draw")
    bucket_col = unique_column_name(docs, "bucket")
    hashed = docs.withColumn(
        hash_col,
        F.xxhash64(F.lit(seed), document_id(), document_text(), F.col("text").isNull()),
    )
    size_stats = _compute_size_stats(hashed, hash_col)
    is_skewed = (F.col("n_rows") > 1) & (F.col("n_bytes") > bucket_bytes // 4)
    n_rows, n_bytes, has_skew = size_stats.agg(
        F.sum("n_rows"), F.sum("n_bytes"), F.bool_or(is_skewed)
    ).first()
    if has_skew:
        skew_flag_col = unique_column_name(hashed, "in_crowd")
        flagged = left_join_lookup(
            hashed,
            F.col(hash_col),
            size_stats.where(is_skewed).select("draw", F.lit(True)),
            skew_flag_col,
        )
        salted_hash = F.when(
            F.col(skew_flag_col), F.xxhash64(hash_col, F.monotonically_increasing_id())
        ).otherwise(F.col(hash_col))
        hashed = materialize(
            flagged.withColumn(hash_col, salted_hash).drop(skew_flag_col), "drawn"
        )
        size_stats = _compute_size_stats(hashed, hash_col)

    n_buckets = (n_bytes or 0) // bucket_bytes + 1
    counts = size_stats.groupBy(F.pmod("draw", n_buckets).alias("bucket")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return BucketedDocuments(
        hashed.withColumn(bucket_col, F.pmod(hash_col, n_buckets)),
        hash_col,
        bucket_col,
        counts,
        n_rows or 0,
    )


def _compute_size_stats(docs: DataFrame, hash_col: str) -> DataFrame:
    """Materialize the row count and byte size for each hash value as `(draw, n_rows, n_bytes)`."""
    sizes = docs.select(
        F.col(hash_col).alias("draw"),
        (F.octet_length(document_text()) + ROW_BYTES).alias("size"),
    )
    return materialize(
        sizes.groupBy("draw").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
        ),
        "draws",
    )
