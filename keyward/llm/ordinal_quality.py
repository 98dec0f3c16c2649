"""Document quality grading with a cumulative-link model (McCullagh, 1980) over hashed text features.

All grades share one weight per feature and differ only in their ordered thresholds: the probability of exceeding
the k-th grade is `sigmoid(weights . features - thresholds[k])`. This gives a full distribution over grades, which
provides an expected grade for ranking and a tail probability for filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.optimize import minimize, sigmoid
from keyward.llm.rows import sample_labelled_docs, with_struct_fields
from keyward.llm.tasks import to_struct_array, batched_text_udf
from keyward.llm.words import (
    WORD_PUNCTUATION_BYTE_CLASSES,
    lengths_to_offsets,
    split_words,
)

# Lookback window for repetition features: which preceding tokens a token repeats. Unigram counts alone miss this.
_MAX_REPEAT_DISTANCE = 4


@dataclass(frozen=True)
class OrdinalModel:
    """Sorted `grades`, ascending thresholds between adjacent grades, and one weight per feature bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets] * self.values, self.n_rows)


def train_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_docs: int = 5_000,
    max_bytes: int = 24 << 20,
    n_buckets: int = 1 << 16,
    l2_penalty: float = 0.01,
) -> OrdinalModel:
    """Fit to the integer `grade` of `ratings`, on a sample of at most `max_docs` documents and `max_bytes` of text.

    Null grades are ignored, and documents with multiple ratings use their highest grade. `l2_penalty` is the
    regularisation strength on the weights, relative to the summed log-likelihood.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        batch_features = _extract_features(texts, n_buckets)
        offsets = lengths_to_offsets(
            np.bincount(batch_features.rows, minlength=len(texts))
        ).astype(np.int32)
        entries = to_struct_array(
            bucket=batch_features.buckets.astype(np.int32),
            value=batch_features.values.astype(np.float32),
        )
        return pa.ListArray.from_arrays(offsets, entries)

    sample = sample_labelled_docs(docs, ratings, "grade", max_docs, max_bytes)
    entries = batched_text_udf(featurize, "ARRAY<STRUCT<bucket: INT, value: FLOAT>>")
    table = (
        sample.select("doc_id", "label", entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(n_buckets))
    entries_by_text = table["entries"].combine_chunks()
    buckets, values = (
        field.to_numpy() for field in entries_by_text.flatten().flatten()
    )
    features = _SparseFeatures(
        len(table),
        pc.list_parent_indices(entries_by_text).to_numpy(),
        buckets.astype(np.intp),
        values,
    )
    return OrdinalModel(
        grades, *_fit_ordinal_regression(features, levels, n_buckets, l2_penalty)
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept` to every row.

    `kept` is true if the tail probability is at least `min_probability`. Null or blank texts get the lowest grade
    with probability 1 and are never kept. A model trained without ratings returns null scores and keeps all other
    texts. Identical texts get identical results.
    """

    def grade_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, len(model.weights))
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        if not len(model.grades):
            null_scores = pa.nulls(len(texts), pa.float64())
            return to_struct_array(
                expected_grade=null_scores, tail_probability=null_scores, kept=has_words
            )
        exceedance_probs = (
            sigmoid(features.times(model.weights)[:, None] - model.thresholds)
            * has_words[:, None]
        )
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        tail_prob = grade_probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        expected_grade = (grade_probs * model.grades).sum(axis=1)
        keep_mask = has_words & (tail_prob >= min_probability)
        return to_struct_array(
            expected_grade=expected_grade, tail_probability=tail_prob, kept=keep_mask
        )

    return with_struct_fields(
        docs,
        batched_text_udf(
            grade_batch, "expected_grade DOUBLE, tail_probability DOUBLE, kept BOOLEAN"
        ),
    )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map labels to `(doc_id, grade)`: 0 for poor text, 1 for good but toxic, 2 for other good, null if unrated."""
    quality = F.col("quality").cast("int")
    toxic = F.col("toxic").cast("int")
    grade = F.when(quality == 0, 0).when(
        quality == 1, F.when(toxic == 1, 1).otherwise(2)
    )
    return labels.select("doc_id", grade.alias("grade"))


def _extract_features(texts: pa.Array, n_buckets: int) -> _SparseFeatures:
    """Compute log counts of hashed tokens and repetition patterns, L2-normalised per text."""
    words = split_words(texts, WORD_PUNCTUATION_BYTE_CLASSES)
    text_idx = words.text_numbers()
    repeat_masks = np.zeros(len(words.ids), np.uint8)
    for distance in range(1, _MAX_REPEAT_DISTANCE + 1):
        is_repeat = (words.ids[distance:] == words.ids[:-distance]) & (
            text_idx[distance:] == text_idx[:-distance]
        )
        repeat_masks[distance:] |= is_repeat.view(np.uint8) << (distance - 1)
    word_buckets = (words.distinct_hashes() % np.uint64(n_buckets)).view(np.int64)[
        words.ids
    ]
    row_offsets = text_idx * n_buckets
    repeat_positions = np.flatnonzero(repeat_masks)
    repeat_flat_idx = (
        row_offsets[repeat_positions]
        + repeat_masks[repeat_positions].astype(np.int64) % n_buckets
    )
    flat_idx, counts = np.unique(
        np.concatenate([row_offsets + word_buckets, repeat_flat_idx]),
        return_counts=True,
    )
    rows, buckets = np.divmod(flat_idx, n_buckets)
    values = np.log1p(counts)
    return _SparseFeatures(
        len(texts), rows, buckets, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )


def _fit_ordinal_regression(
    features: _SparseFeatures, levels: np.ndarray, n_buckets: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. `levels` holds zero-based grade indices."""
    n_thresholds = levels.max()

    def to_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
        """Map unconstrained parameters to thresholds. The first is used as is; softplus gaps keep the rest ordered."""
        return np.cumsum([raw_thresholds[0], *np.logaddexp(0, raw_thresholds[1:])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds, weights = np.split(params, [n_thresholds])
        cutpoints = np.array([-np.inf, *to_thresholds(raw_thresholds), np.inf])
        scores = features.times(weights)
        upper = cutpoints[levels + 1] - scores
        lower = cutpoints[levels] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms for numerical stability in the tails.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-100)
        nll = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)
        grad_cutpoints = np.bincount(
            levels + 1, grad_upper, len(cutpoints)
        ) + np.bincount(levels, grad_lower, len(cutpoints))
        grad_raw = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.array(
            [1, *sigmoid(raw_thresholds[1:])]
        )
        grad_weights = np.bincount(
            features.buckets,
            -(grad_upper + grad_lower)[features.rows] * features.values,
            n_buckets,
        )
        return nll + l2_penalty * (weights**2).sum() / 2, np.concatenate(
            [grad_raw, grad_weights + l2_penalty * weights]
        )

    raw_thresholds, weights = np.split(
        minimize(loss_and_gradient, np.zeros(n_thresholds + n_buckets), tolerance=1e-4),
        [n_thresholds],
    )
    return to_thresholds(raw_thresholds), weights
