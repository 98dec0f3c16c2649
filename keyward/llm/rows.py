"""Helpers for adding result columns to documents and sampling them, regardless of their other columns."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.llm.tables import document_id, document_text
from keyward.settings import Setting
from keyward.sources.workspace import materialize

# Lookup tables up to this size, measured as JSON, are broadcast to avoid shuffling the document texts.
BROADCAST_BYTES = Setting("spark.keyward.broadcastBytes", 32 << 20)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing columns of the same name."""
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    return with_struct.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def left_join_lookup(
    docs: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup` on `key` and add its value as the new column `output_col`, null for unmatched rows.

    `lookup` is a materialized table with two columns: a unique key and a value. It is broadcast if its measured
    size is within `BROADCAST_BYTES`. Otherwise this is a shuffle join, in which Spark can split skewed keys.
    """
    lookup_key_col = unique_column_name(docs, "found_key")
    lookup = lookup.toDF(lookup_key_col, output_col)
    row_json = F.to_json(
        F.struct(F.col(lookup_key_col).alias("k"), F.col(output_col).alias("v"))
    )
    n_bytes = lookup.agg(F.sum(F.octet_length(row_json))).first()[0]
    if n_bytes is None:
        return docs.withColumn(
            output_col, F.lit(None).cast(lookup.schema[output_col].dataType)
        )
    if n_bytes <= BROADCAST_BYTES.of(docs.sparkSession):
        lookup = F.broadcast(lookup)
    return docs.join(lookup, key == F.col(lookup_key_col), "left").drop(lookup_key_col)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic `(doc_id, text, label)` sample of at most `max_docs` documents and `max_bytes` of text.

    Rows with a null id or label are dropped. Rows are deduplicated by id, keeping the maximum label and maximum text.
    """
    id_hash = F.xxhash64("doc_id")
    texts = docs.select(document_id().alias("doc_id"), document_text().alias("text"))
    valid_labels = labels.select(
        document_id().alias("doc_id"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    candidates = materialize(
        matched_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
    )
    # Downsample first so the input to the final sort stays close to the sample size.
    downsample_factor = max(1, candidates.count() // (2 * max_docs))
    sampled_labels = (
        candidates.where(id_hash % downsample_factor == 0)
        .orderBy(id_hash)
        .limit(max_docs)
    )
    joined = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = materialize(joined.select("doc_id", "text", "label"), "sample")

    sizes = sorted(sample.select(id_hash, F.octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    cutoff_hash = next(
        (
            hash_value
            for (hash_value, _), total in zip(sizes, cumulative_bytes)
            if total > max_bytes
        ),
        None,
    )
    return sample if cutoff_hash is None else sample.where(id_hash < cutoff_hash)
