"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Every stage accepts an empty DataFrame and extra columns with any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm import (
    decontamination,
    jobs,
    language_id,
    packing,
    personal_data,
    simhash,
)
from keyward.llm.rows import unique_column_name
from keyward.llm.tables import read_corpus_table, resolve_tokenizer_path
from keyward.sources.workspace import new_folder_path, intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a language labeled in `lang`.

    A row's own `lang` is not used to classify it and may be null. Duplicate rows are kept or dropped together.
    """
    vocabulary = language_id.read_pieces(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    return language_id.filter_identified_languages(
        docs, language_id.train_language_models(docs, vocabulary)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash cluster. Exact duplicates are kept once."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the `benchmark` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. Rows without PII, including null texts, are unchanged."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = personal_data.redact_personal_data(
        docs.withColumn(original_length_col, F.length("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.length("text") != F.col(original_length_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions. A null or empty text yields only the EOS token."""
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    chunks_df = packing.pack_documents(
        docs, tokenizer_path, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is written to the shared workspace as Parquet and read back by the next stage. Its
    intermediate tables are deleted once the output is written.
    """
    staging_dir = new_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
