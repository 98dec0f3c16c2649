"""Language identification with one unigram model per language over a fixed subword vocabulary.

A text's likelihood is summed over all segmentations into pieces rather than taken from a single tokenization.
Pieces do not cross word boundaries, so the sum factorizes over words and is computed once per distinct word. Piece
probabilities are learned by expectation-maximisation (EM) over the same segmentations (Kudo, 2018).

Only letters are scored: texts are lowercased, and ASCII digits and punctuation act as word separators. Runs of
more than 256 letters are split into multiple words to bound the lattice size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.lattice import Lattice, PieceTrie
from keyward.llm.rows import with_struct_fields
from keyward.llm.tables import document_id, document_text
from keyward.llm.tasks import (
    cache_per_worker,
    to_struct_array,
    sum_arrays,
    batched_text_udf,
)
from keyward.llm.words import LETTER_BYTE_CLASSES, WordCache, blocks, split_words
from keyward.sources.workspace import materialize

UNDETERMINED = "und"

# Bounds the model size. A column with more distinct labels than this is assumed not to contain languages.
MAX_LANGUAGES = 500

# Weight of the uniform distribution used to smooth each language model, so that no piece has zero probability.
_UNIFORM_PRIOR_WEIGHT = 0.01
# Uniform probability mass of the background model for all other languages. It wins when nearly all pieces are unseen.
_OTHER_LANGUAGE_WEIGHT = 0.03
_MAX_WORD_CHARS = 256
_WORD_REGEX = rf"[^\x00-\x40\x5B-\x60\x7B-\x7F]{{1,{_MAX_WORD_CHARS}}}+"
_LATTICE_BLOCK_BYTES = 512 << 10
_SCORING_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModels:
    """The log probability of each piece (column) in each language (row)."""

    languages: Sequence[str]
    pieces: Sequence[bytes]
    log_probabilities: np.ndarray


def read_pieces(model_path: str) -> list[bytes]:
    """Load the SentencePiece pieces that can occur in lowercase words, plus all 256 single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocab = (
        model.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(model.vocab_size())
    )
    word_pieces = {
        piece.encode()
        for piece in vocab
        if piece == piece.lower() and re.fullmatch(r" ?[^\W\d_]+", piece)
    }
    return sorted(word_pieces | {bytes([byte]) for byte in range(256)})


def train_language_models(
    docs: DataFrame,
    pieces: Sequence[bytes],
    docs_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModels:
    """Train on `text` and `lang`, using a hash-based sample of up to about `docs_per_language` documents per language.

    Rows with a null `lang` are ignored, and languages whose texts contain no words are skipped.
    """
    languages, word_counts = _count_training_words(docs, docs_per_language)
    trie = cache_per_worker(docs.sparkSession, PieceTrie, pieces)
    log_probabilities = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
    for _ in range(iterations if languages else 0):
        e_step = partial(
            _compute_expected_counts, trie=trie, log_probabilities=log_probabilities
        )
        expected_counts = sum_arrays(word_counts, e_step, log_probabilities.shape)
        piece_probs = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        log_probabilities = np.log(
            (1 - _UNIFORM_PRIOR_WEIGHT) * piece_probs
            + _UNIFORM_PRIOR_WEIGHT / len(pieces)
        )
    return LanguageModels(languages, pieces, log_probabilities)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, the most likely language, and `score`, its posterior probability under a uniform prior.

    The score is also low for out-of-distribution text, such as text in an unseen script. Ties resolve to the first
    language in sorted order. Texts that are null or have no letters get `und` with score 0, as do all texts if no
    language was trained. The result depends only on `text`, so duplicate rows get the same prediction.
    """
    get_scorer = cache_per_worker(docs.sparkSession, _LanguageScorer, models)
    prediction = batched_text_udf(
        lambda texts: get_scorer().identify(texts),
        "lang_pred STRING, score DOUBLE",
        _SCORING_BLOCK_BYTES,
    )
    fallback = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    return with_struct_fields(docs, prediction if models.languages else fallback)


def filter_identified_languages(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose language score is at least `min_score`, leaving the schema unchanged.

    Texts that are null or have no letters are dropped. If no language was trained, the rest cannot be scored and stay.
    """
    if not models.languages:
        return docs.where(document_text().rlike(r"\p{L}"))
    get_scorer = cache_per_worker(docs.sparkSession, _LanguageScorer, models)

    def is_identified(texts: pa.Array) -> pa.Array:
        scores = get_scorer().identify(texts).field("score").to_numpy()
        return pa.array((scores > 0) & (scores >= min_score))

    return docs.where(batched_text_udf(is_identified, "BOOLEAN", _SCORING_BLOCK_BYTES))


def _count_training_words(
    docs: DataFrame, docs_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and `(language index, word, count)` rows for the training sample."""
    labelled_docs = docs.select(
        document_id().alias("doc_id"),
        F.col("lang").cast("string"),
        document_text().alias("text"),
    )
    doc_counts = (
        labelled_docs.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang may have at most {MAX_LANGUAGES} distinct values")
    n_docs = F.create_map(*(F.lit(value) for row in doc_counts for value in row)).cast(
        "MAP<STRING, BIGINT>"
    )[F.col("lang")]
    sample = labelled_docs.where(
        F.pmod(F.xxhash64("doc_id", "text"), n_docs) < docs_per_language
    )
    words = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_WORD_REGEX), 0)).alias("word"),
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    word_counts = materialize(
        words.groupBy("lang", "word").count().repartition(n_partitions), "words"
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    language_idx = (
        F.array_position(F.lit(languages).cast("ARRAY<STRING>"), F.col("lang")) - 1
    )
    return languages, word_counts.select(
        language_idx.alias("language"), "word", "count"
    )


def _build_lattice(trie: PieceTrie, words: pa.Array) -> Lattice:
    """Build the lattice of the lowercased words, each prefixed with a space, the vocabulary's word-start marker."""
    return Lattice(trie, pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " "))


def _compute_expected_counts(
    batch: pa.RecordBatch, trie: Callable[[], PieceTrie], log_probabilities: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the expected count of each piece in each language over all segmentations of the words (the E-step)."""
    for block in blocks(batch["word"], _LATTICE_BLOCK_BYTES):
        words = batch[block]
        lattice = _build_lattice(trie(), words["word"])
        flat_idx = (
            words["language"].to_numpy()[lattice.words] * log_probabilities.shape[1]
            + lattice.pieces
        )
        edge_counts = (
            lattice.posteriors(log_probabilities.take(flat_idx))
            * words["count"].to_numpy()[lattice.words]
        )
        yield np.bincount(flat_idx, edge_counts, log_probabilities.size)


class _LanguageScorer:
    """Predicts languages for batches of texts, caching per-word log-likelihoods."""

    def __init__(self, models: LanguageModels):
        background_log_probs = np.full(
            len(models.pieces), np.log(_OTHER_LANGUAGE_WEIGHT / len(models.pieces))
        )
        self._languages = models.languages
        self._log_probabilities = np.vstack(
            [models.log_probabilities, background_log_probs]
        )
        self._trie = PieceTrie(models.pieces)
        self._cache = WordCache(pa.list_(pa.float32(), len(self._log_probabilities)))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        languages = self._languages
        words = split_words(texts, LETTER_BYTE_CLASSES, lower_ascii=True)
        log_likelihoods = self._cache.values_of(words.distinct, self._word_likelihoods)
        word_scores = (
            log_likelihoods.flatten()
            .to_numpy()
            .reshape(-1, len(languages) + 1)
            .T.copy()
        )
        text_idx = words.text_numbers()
        text_scores = np.array(
            [np.bincount(text_idx, row[words.ids], len(texts)) for row in word_scores],
            float,
        )
        posterior = np.exp(
            text_scores[:-1].max(axis=0) - np.logaddexp.reduce(text_scores)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, text_scores[:-1].argmax(axis=0), len(languages))
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(best_idx),
            score=posterior * has_letter,
        )

    def _word_likelihoods(self, words: pa.Array) -> pa.Array:
        delimited = pc.replace_substring_regex(words, f".{{{_MAX_WORD_CHARS}}}", r"\0 ")
        chunks_by_word = pc.split_pattern(pc.ascii_rtrim(delimited, " "), " ")
        chunks = chunks_by_word.flatten()
        chunk_scores = np.empty((len(chunks), len(self._log_probabilities)), np.float32)
        for block in blocks(chunks, _LATTICE_BLOCK_BYTES):
            chunk_scores[block] = (
                _build_lattice(self._trie, chunks[block])
                .log_likelihoods(self._log_probabilities)
                .T
            )
        log_likelihoods = np.add.reduceat(
            chunk_scores, chunks_by_word.offsets.to_numpy()[:-1]
        )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(log_likelihoods.ravel()), log_likelihoods.shape[1]
        )
