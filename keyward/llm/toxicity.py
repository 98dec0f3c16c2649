"""Toxicity scoring by compression distance: toxic text compresses better with a dictionary of toxic examples.

One Zstandard dictionary is trained on toxic text and one on non-toxic ("ordinary") text. Each window of a few words
is compressed with both, and its gain is the number of extra bytes the toxic dictionary saves. A document's score is
based on how many of its windows reach each gain threshold, with weights calibrated on held-out documents.

Zstandard's built-in trainer keeps the most frequent strings, which both classes share, and their noise outweighs the
few informative words. Instead, the toxic dictionary holds discriminative words and stems, and the ordinary dictionary
holds the substrings of non-toxic text that would also match them. Benign partial matches therefore have no gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.optimize import minimize, sigmoid
from keyward.llm.rows import sample_labelled_docs
from keyward.llm.tables import document_id, document_text
from keyward.llm.tasks import to_struct_array, batched_text_udf
from keyward.llm.words import (
    LETTER_BYTE_CLASSES,
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

WINDOW_WORDS = 5
GAIN_THRESHOLDS = (1, 2, 3, 4, 5)

_N_FOLDS = 5
_N_FEATURES = 2 * len(GAIN_THRESHOLDS) + 2
_CALIBRATION_PENALTY = 0.1
_MAX_WORD_BYTES = 48
_MIN_MATCH_LENGTH = 6
_STEM_LENGTHS = range(4, 9)
# Cap each word's contribution to its stem's document count, so that a stem needs several distinct words to qualify.
_MAX_DOCS_PER_STEM_WORD = 3
# Texts are near-duplicates if their MinHash signatures match on a full band and on this fraction of all hashes.
_N_BANDS = 16
_BAND_HASHES = 4
_NEAR_COPY_SHARE = 0.7

# Pad with two spaces, so that a whole-word match is clearly longer than a match inside a longer word.
_PADDING = b"  "
# Zstandard stores incompressible blocks raw and does not search the last bytes of a block for matches. Wrapping each
# window in a compressible prefix and a non-matching suffix makes every byte saved show up in the compressed size.
_DICTIONARY_PREFIX = b"\0" * 24 + _PADDING
_DICTIONARY_SUFFIX = _PADDING + bytes(range(2, 18))
_BASELINE_DICTIONARY = (
    _DICTIONARY_PREFIX + bytes(range(ord("A"), ord("Z"))) + _DICTIONARY_SUFFIX
)
_SEPARATOR = b"\1"


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the ordinary one for each window, clipped at 0."""
        savings = _compute_compression_savings(windows, self.toxic)
        gains = np.zeros(len(windows), np.int64)
        # Most windows match nothing in the toxic dictionary and cannot have a gain, so skip their second compression.
        matched = np.flatnonzero(
            savings > _compute_compression_savings([_BASELINE_DICTIONARY], self.toxic)
        )
        gains[matched] = savings[matched] - _compute_compression_savings(
            windows[matched], self.ordinary
        )
        return gains.clip(0)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression weights that map window gains to a probability."""

    dictionaries: CompressionDictionaries
    calibration: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a model on `labels.toxic`, sampling at most `max_docs` distinct texts and `max_bytes` of text.

    The toxic dictionary contains every discriminative word and stem in the sample. Null labels are ignored, and a
    document with conflicting labels is treated as toxic. Duplicate texts count once, as toxic if at least half of the
    labelled duplicates are. If there are no toxic examples, the model scores every text 0.
    """
    sample = sample_labelled_docs(
        *_key_by_text_digest(docs, labels), "toxic", max_docs, max_bytes
    )
    tokenized = sample.select(
        "doc_id",
        "label",
        batched_text_udf(
            _extract_fold_and_words, "fold INT, words ARRAY<STRING>"
        ).alias("own"),
    )
    examples = _TrainingExamples(
        tokenized.select("doc_id", "label", "own.*").toArrow().sort_by("doc_id")
    )
    if not examples.is_toxic.any():
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            np.array([-np.inf] + [0] * (_N_FEATURES - 1)),
        )
    fold_dictionaries = [
        examples.train(examples.folds != fold) for fold in range(_N_FOLDS)
    ]

    def extract_out_of_fold_features(texts: pa.Array) -> pa.Array:
        folds = _assign_folds(texts)
        features = np.empty((len(texts), _N_FEATURES))
        for fold in np.unique(folds):
            features[folds == fold] = _extract_features(
                texts.filter(folds == fold), fold_dictionaries[fold]
            )
        return pa.array(list(features))

    feature_table = sample.select(
        "doc_id",
        batched_text_udf(extract_out_of_fold_features, "ARRAY<DOUBLE>").alias(
            "features"
        ),
    ).toArrow()
    features = np.stack(feature_table.sort_by("doc_id")["features"].to_numpy())
    return ToxicityModel(
        examples.train(examples.folds >= 0), _fit_calibration(features, examples)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that each text is toxic.

    All windows of a text are scored. Null or empty text has no windows and gets the intercept-only score. Only
    `text` is read, so identical texts get identical scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (_extract_features(texts, model.dictionaries) * model.calibration).sum(
                    axis=1
                )
            )
        )

    return docs.withColumn("score", batched_text_udf(score, "DOUBLE"))


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping windows of lowercased words, padded for compression, and the window count per text."""
    words = split_words(texts, LETTER_BYTE_CLASSES, lower_ascii=True)
    n_windows = -(-words.lengths // WINDOW_WORDS)
    text_starts = np.repeat(lengths_to_offsets(words.lengths)[:-1], n_windows)
    window_starts = (
        text_starts + concat_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_WORDS
    )
    word_bytes = pc.utf8_lower(words.distinct).cast(pa.binary()).take(words.ids)
    windows = pa.ListArray.from_arrays(
        np.append(window_starts, len(word_bytes)).astype(np.int32), word_bytes
    )
    return (
        as_bytes(
            pc.binary_join_element_wise(
                _DICTIONARY_PREFIX,
                pc.binary_join(windows, _PADDING),
                _DICTIONARY_SUFFIX,
                b"",
            )
        ),
        n_windows,
    )


def _key_by_text_digest(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Re-key documents and labels with the text hash as `doc_id`. If an id has several texts, only one is labelled."""
    digest = F.xxhash64(document_text())
    digests = docs.groupBy(document_id().alias("doc_id")).agg(
        F.max(digest).alias("digest")
    )
    doc_labels = labels.groupBy(document_id().alias("doc_id")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labels_by_digest = digests.join(doc_labels.dropna(), "doc_id").groupBy(
        F.col("digest").alias("doc_id")
    )
    return docs.select(digest.alias("doc_id"), "text"), labels_by_digest.agg(
        (F.avg("toxic") >= 0.5).alias("toxic")
    )


def _compute_compression_savings(
    windows: Sequence[bytes], dictionary_content: bytes
) -> np.ndarray:
    """Return the bytes saved by compressing each window with the given dictionary content."""
    padded = _SEPARATOR * 8 + dictionary_content + _SEPARATOR * 8
    # Scale the window and match tables with the dictionary, or Zstandard would miss its earliest entries.
    bits = max(16, len(padded).bit_length())
    size_params = {
        "window_log": bits + 1,
        "hash_log": bits,
        "chain_log": bits,
        "search_log": 4,
    }
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=_MIN_MATCH_LENGTH, **size_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(map(len, windows), np.int64) - np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64
    )


def _extract_features(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> np.ndarray:
    """Return per-text features: intercept, length, and the count and fraction of windows reaching each threshold."""
    windows, n_windows = split_into_windows(texts)
    gains = dictionaries.gains(windows)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    counts = np.array(
        [
            np.bincount(text_indices[gains >= threshold], minlength=len(texts))
            for threshold in GAIN_THRESHOLDS
        ]
    )
    # Scale all features to a similar range, so that a single L2 penalty suits them.
    scaled_fractions = 4 * np.sqrt(counts / np.maximum(n_windows, 1))
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(n_windows) / 4,
            *np.log1p(counts),
            *scaled_fractions,
        ]
    )


def _fit_calibration(features: np.ndarray, examples: _TrainingExamples) -> np.ndarray:
    is_toxic = examples.is_toxic
    sample_weights = examples.shares

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _CALIBRATION_PENALTY * (weights**2).sum() / 2
        )
        return (
            loss,
            (sample_weights * (sigmoid(logits) - is_toxic)) @ features
            + _CALIBRATION_PENALTY * weights,
        )

    return minimize(loss_and_gradient, np.zeros(_N_FEATURES))


def _assign_folds(texts: pa.Array) -> np.ndarray:
    """Assign cross-validation folds by text hash, so that duplicates share a fold."""
    return np.array([zlib.crc32(text) % _N_FOLDS for text in as_bytes(texts)], np.int32)


def _extract_fold_and_words(texts: pa.Array) -> pa.Array:
    """Return each text's fold and its distinct lowercased words."""
    words = split_words(pc.utf8_lower(texts), LETTER_BYTE_CLASSES)
    pairs = np.sort((words.text_numbers() << 32) + words.ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    word_strings = words.distinct.cast(pa.string()).take(pairs & 0xFFFFFFFF)
    return to_struct_array(
        fold=_assign_folds(texts), words=pa.ListArray.from_arrays(offsets, word_strings)
    )


def _group_near_duplicates(
    doc_indices: np.ndarray, word_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Map each document to its first near-duplicate with the same label, using MinHash LSH.

    The `(doc_indices, word_ids)` pairs must be sorted by document.
    """
    rng = np.random.default_rng(0)
    doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    signatures = np.zeros((len(is_toxic), _N_BANDS * _BAND_HASHES), np.uint32)
    for column in signatures.T:
        hashes = rng.integers(
            1 << 32, size=word_ids.max(initial=0) + 1, dtype=np.uint32
        )
        column[doc_indices[doc_starts]] = np.minimum.reduceat(
            hashes[word_ids], doc_starts
        )
    groups = np.arange(len(is_toxic))
    for band in np.hsplit(signatures, _N_BANDS):
        _, first_indices, bucket_ids = np.unique(
            np.column_stack([is_toxic, band]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        candidates = first_indices[bucket_ids.ravel()]
        is_near_duplicate = (signatures == signatures[candidates]).mean(
            axis=1
        ) >= _NEAR_COPY_SHARE
        groups = np.where(is_near_duplicate, np.minimum(groups, candidates), groups)
    while (groups != groups[groups]).any():
        groups = groups[groups]
    return groups


class _TrainingExamples:
    """Document-word occurrences for the labelled training sample.

    `shares` holds sample weights, which split a weight of 1 evenly across each near-duplicate group. A word found in
    most of a group counts once, so that benign words in a heavily duplicated toxic text do not appear discriminative.
    """

    def __init__(self, tokenized: pa.Table):
        self.is_toxic = tokenized["label"].to_numpy() == 1
        self.folds = tokenized["fold"].to_numpy()
        words_by_doc = tokenized["words"].combine_chunks()
        encoded = words_by_doc.flatten().dictionary_encode()
        self._spellings = encoded.dictionary
        doc_indices = pc.list_parent_indices(words_by_doc).to_numpy()
        word_ids = encoded.indices.to_numpy()
        groups = _group_near_duplicates(doc_indices, word_ids, self.is_toxic)
        group_sizes = np.bincount(groups)[groups]
        _, first_indices, pair_ids, pair_counts = np.unique_all(
            (groups[doc_indices] << 32) + word_ids
        )
        keep_mask = 2 * pair_counts[pair_ids] <= group_sizes[doc_indices]
        keep_mask[first_indices] = True
        self.shares = 1 / group_sizes
        self._docs = doc_indices[keep_mask]
        self._words = word_ids[keep_mask]
        self._stems = [
            pc.utf8_slice_codeunits(self._spellings, 0, n).dictionary_encode()
            for n in _STEM_LENGTHS
        ]

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Build the dictionaries from the documents selected by `train_mask`."""
        in_toxic = (train_mask & self.is_toxic)[self._docs]
        in_ordinary = (train_mask & ~self.is_toxic)[self._docs]
        n_toxic = np.bincount(self._words[in_toxic], minlength=len(self._spellings))
        n_ordinary = np.bincount(
            self._words[in_ordinary], minlength=len(self._spellings)
        )
        toxic_prior = (n_toxic.sum() + 1) / (n_toxic.sum() + n_ordinary.sum() + 2)
        toxic_word_ids = self._telling_words(n_toxic, n_ordinary, toxic_prior)
        n_toxic[toxic_word_ids] = n_ordinary[toxic_word_ids] = 0
        stems = tuple(
            _PADDING + stem
            for stem in self._telling_stems(n_toxic, n_ordinary, toxic_prior)
        )
        entries = [
            *stems,
            *(
                _PADDING + word + _PADDING
                for word in as_bytes(self._spellings.take(toxic_word_ids))
            ),
        ]

        ordinary_text = (
            _PADDING
            + (2 * _PADDING).join(as_bytes(self._spellings.filter(n_ordinary > 1)))
            + _PADDING
        )
        common_substrings = set(_find_common_substrings(entries, ordinary_text))
        benign_matches = sorted(
            substring
            for substring in common_substrings
            if not substring.startswith(stems)
        )
        return CompressionDictionaries(
            _SEPARATOR.join(entries), _SEPARATOR.join(benign_matches)
        )

    def _telling_words(
        self, n_toxic: np.ndarray, n_ordinary: np.ndarray, toxic_prior: float
    ) -> np.ndarray:
        """Return the ids of discriminative toxic words, with the strongest last, where matches are cheapest to encode.

        A word qualifies if it occurs mostly in toxic documents and its log-likelihood ratio exceeds the maximum
        expected by chance among this many candidates.
        """
        llr = _log_likelihood_ratio(n_toxic, n_ordinary, toxic_prior)
        is_short = pc.binary_length(self._spellings).to_numpy() <= _MAX_WORD_BYTES
        is_significant = llr > np.log1p(np.count_nonzero(n_toxic))
        selected = np.flatnonzero(
            (n_toxic >= np.maximum(2, 2 * n_ordinary)) & is_short & is_significant
        )
        return selected[np.argsort(llr[selected], kind="stable")]

    def _telling_stems(
        self, n_toxic: np.ndarray, n_ordinary: np.ndarray, toxic_prior: float
    ) -> Iterator[bytes]:
        """Yield the shortest discriminative prefixes shared by toxic words that are too rare to qualify individually."""
        n_toxic = np.minimum(n_toxic, _MAX_DOCS_PER_STEM_WORD)
        for stems in self._stems:
            stem_ids = stems.indices.to_numpy()
            toxic_counts = np.bincount(stem_ids, n_toxic)
            ordinary_counts = np.bincount(stem_ids, n_ordinary)
            is_significant = _log_likelihood_ratio(
                toxic_counts, ordinary_counts, toxic_prior
            ) > np.log1p(len(toxic_counts) * len(_STEM_LENGTHS))
            is_discriminative = (toxic_counts >= 2 * ordinary_counts) & is_significant
            n_toxic[is_discriminative[stem_ids]] = 0
            yield from as_bytes(stems.dictionary.filter(is_discriminative))


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_ordinary: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the counts against the null hypothesis that they follow the class prior."""
    n_total = np.maximum(n_toxic + n_ordinary, 1)
    classes = (n_toxic, toxic_prior), (n_ordinary, 1 - toxic_prior)
    return sum(n * np.log(np.maximum(n, 1) / (n_total * prior)) for n, prior in classes)


def _find_common_substrings(entries: Sequence[bytes], text: bytes) -> Iterator[bytes]:
    """Yield the maximal substrings of each entry that occur in `text` and meet Zstandard's minimum match length."""
    text_bytes = np.frombuffer(text + bytes(_MIN_MATCH_LENGTH), np.uint8)
    keys = sum(
        text_bytes[i : i + len(text)].astype(np.int64) << 8 * i
        for i in range(_MIN_MATCH_LENGTH)
    )
    order = np.argsort(keys)
    keys = keys[order]
    for entry in entries:
        max_end = 0
        for start, end in enumerate(range(_MIN_MATCH_LENGTH, len(entry) + 1)):
            key = int.from_bytes(entry[start:end], "little")
            lo, hi = np.searchsorted(keys, [key, key + 1])
            offsets = order[lo:hi] - start
            while end < len(entry) and len(
                offsets := offsets[text_bytes[offsets + end] == entry[end]]
            ):
                end += 1
            if lo < hi and end > max_end:
                max_end = end
                yield entry[start:end]
