"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def document_id() -> Column:
    """Return `doc_id` cast to long, so that its hash does not depend on the stored integer width."""
    return F.col("doc_id").cast("long")


def document_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the document is in `fold`, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (F.crc32(document_id().cast("string")) % n_folds).eqNullSafe(fold)
