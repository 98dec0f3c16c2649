"""Corpus jobs. Each runs one operator with its production settings on all documents in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm import (
    decontamination,
    interpolation,
    language_id,
    ordinal_quality,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    toxicity,
)
from keyward.llm.tables import in_fold, read_corpus_table, resolve_tokenizer_path
from keyward.sources.outputs import JobOutputs

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train language ID models on four of five folds and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    pieces = language_id.read_pieces(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    models = language_id.train_language_models(docs.where(~held_out), pieces)
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark as `kept` the documents that pass the count-based rules and resemble those labelled high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    positive_labels = read_corpus_table(spark, data_dir, "labels").where(
        F.col("quality") == 1
    )
    scored_docs = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(docs, positive_labels)
    )
    return scored_docs.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum of its token IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity model on the labels from three of four folds and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Write the documents to shuffled shards balanced by row count, and return each document's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        docs, JobOutputs(spark, output_dir).path("shards"), n_shards, seed
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str, min_grade: int = 1) -> DataFrame:
    """Grade documents (0 = poor, 1 = good but toxic, 2 = good) and mark those likely to meet `min_grade` as `kept`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = ordinal_quality.ratings_from_labels(
        read_corpus_table(spark, data_dir, "labels")
    )
    graded_docs = ordinal_quality.grade_documents(
        docs, ordinal_quality.train_ordinal_model(docs, ratings), min_grade
    )
    return graded_docs.select("doc_id", "kept", "tail_probability", "expected_grade")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds and an add-one unigram baseline."""
    scores, mixture = interpolation.score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    held_out = (~F.col("trained_on")).alias("held_out")
    train_tokens = F.lit(mixture.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and format each leak as item:start:end:edits."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_leaks"),
        _format_struct_array("leaks", "item_id", "start", "end", "edits").alias(
            "leaks"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's rule-based PII matches by kind, and list both rule-based and context-based spans."""

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter("rule_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_rule_spans, personal_data.PII_KINDS),
        F.sha2(_format_struct_array("rule_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array("spans", "kind", "start", "end").alias("spans"),
    )


def _format_struct_array(array_col: str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return F.array_join(
        F.transform(
            array_col, lambda x: F.concat_ws(":", *(x[field] for field in fields))
        ),
        ",",
    )
