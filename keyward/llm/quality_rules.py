"""Quality filtering with count-based heuristics and a hashed n-gram likelihood ratio (Xie et al., 2023).

Unigrams (words and runs of punctuation) and bigrams are hashed into buckets. One multinomial over the buckets is
fitted on the trusted documents and another on the whole corpus. A text's score is the mean log-likelihood ratio of
its n-grams: near 0 if it resembles the trusted documents, and strongly negative if its n-grams are common in the
corpus but absent from the trusted set.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.rows import left_join_lookup, with_struct_fields
from keyward.llm.tables import document_id, document_text
from keyward.llm.tasks import to_struct_array, sum_arrays, batched_text_udf
from keyward.llm.words import (
    WHITE_SPACE,
    WORD_PUNCTUATION_BYTE_CLASSES,
    as_bytes,
    blocks,
    combine_hashes,
    split_words,
)
from keyward.sources.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 4.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the trusted documents to that in the whole corpus.

    A document is trusted if its id is in `trusted`. Every document is counted. `smoothing` is added to each trusted
    count, and proportionally to each corpus count, so rare n-grams carry little weight. If the trusted documents
    contain no words, all ratios are 0.
    """
    trusted_ids = materialize(
        trusted.select(document_id().alias("doc_id")).dropna().distinct(), "trusted"
    )
    texts = docs.select(document_id().alias("doc_id"), document_text().alias("text"))
    labelled = left_join_lookup(
        texts, F.col("doc_id"), trusted_ids.withColumn("trusted", F.lit(1)), "trusted"
    ).fillna(0, "trusted")

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch["text"]):
            text_idx, buckets = hash_ngrams(batch["text"][block], n_buckets)
            bucket_offsets = batch["trusted"][block].to_numpy() * n_buckets
            yield np.bincount(
                bucket_offsets[text_idx] + buckets, minlength=2 * n_buckets
            )

    untrusted_counts, trusted_counts = sum_arrays(
        labelled.select("text", "trusted"), count_ngrams, (2, n_buckets)
    )
    corpus_counts = untrusted_counts + trusted_counts
    return np.log(trusted_counts + smoothing) - np.log(
        corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1) + smoothing
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `log_ratio` and `kept` to every row.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the `SYMBOLS`,
    `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in five-word
    windows that occur more than once. `base_failed` flags rows with too few words or too many repeated words.
    `kept` is true if a row passes those rules and its `log_ratio` is at least `min_log_ratio`. Thresholds are
    inclusive. A null or blank text has all-zero metrics and fails. Identical texts get identical results.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_text_counts(text) for text in as_bytes(texts)], np.int64
        )
        text_idx, buckets = hash_ngrams(texts, len(log_ratios))
        n_ngrams = np.bincount(text_idx, minlength=len(texts))
        log_ratio = np.bincount(text_idx, log_ratios[buckets], len(texts)) / np.maximum(
            n_ngrams, 1
        )
        return to_struct_array(
            **dict(zip(COUNT_COLUMNS, counts.T)), log_ratio=log_ratio
        )

    schema = ", ".join(
        [*(f"{name} BIGINT" for name in COUNT_COLUMNS), "log_ratio DOUBLE"]
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    flag_columns = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return with_struct_fields(
        docs, batched_text_udf(compute_metrics, schema)
    ).withColumns(flag_columns)


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram in a block of texts."""
    words = split_words(texts, WORD_PUNCTUATION_BYTE_CLASSES)
    text_idx = words.text_numbers()
    unigrams = words.distinct_hashes()[words.ids]
    is_same_text = text_idx[:-1] == text_idx[1:]
    bigrams = combine_hashes(unigrams[:-1], unigrams[1:])[is_same_text]
    buckets = np.concatenate([unigrams, bigrams]) % np.uint64(n_buckets)
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), buckets.view(
        np.int64
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    occurrences = Counter(windows)
    if len(occurrences) == len(windows):
        return 0
    starts = [start for start, window in enumerate(windows) if occurrences[window] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
