"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower-order model, down to a uniform
distribution over the vocabulary and one unknown word. The weight depends on the context count, bucketed by powers
of two. To fit the weights, some training documents are held out ("deleted") from the counts, and
expectation-maximisation (EM) maximises their likelihood given the retained counts. The final model then uses the
counts of all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    DocumentRole,
    pack_ints,
    unpack,
)
from keyward.llm.tables import document_id, document_text
from keyward.llm.tasks import sum_arrays
from keyward.llm.words import as_bytes, lengths_to_offsets
from keyward.sources.workspace import materialize

# A context's bucket is the bit length of its count, so bucket 0 holds unseen contexts.
N_BUCKETS = 64

# EM only needs the ratio of each token's estimate to its lower-order probability. Tokens are counted by that ratio,
# quantized to this grid, which keeps the histogram small and the ratios accurate to about 1%.
_STEPS_PER_DOUBLING = 32
_DOUBLINGS = 48
_RATIO_GRID = np.append(
    0,
    np.exp2(
        np.arange(2 * _DOUBLINGS * _STEPS_PER_DOUBLING + 1) / _STEPS_PER_DOUBLING
        - _DOUBLINGS
    ),
)

_SCORE_SCHEMA = "doc_id BIGINT, trained_on BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class InterpolationModel:
    """Totals over the counted documents, and the interpolation weight for each order and bucket."""

    n_docs: int
    n_tokens: int
    n_types: int
    weights: Sequence[np.ndarray] = ()

    def estimates(
        self, counts: np.ndarray, lengths: np.ndarray, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's maximum-likelihood estimate and context bucket, given `context_length` preceding tokens."""
        if context_length == 0:
            context_counts = np.full(counts.shape[1], self.n_tokens)
        else:
            context_counts = np.roll(counts[context_length - 1], 1)
            context_counts[lengths_to_offsets(lengths)[:-1]] = self.n_docs
        return (
            counts[context_length] / np.maximum(context_counts, 1),
            np.frexp(context_counts)[1],
        )

    def probabilities(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's probability, interpolated over the orders that have weights."""
        interpolated = np.full(counts.shape[1], 1 / (self.n_types + 1))
        for context_length, weights in enumerate(self.weights):
            estimates, buckets = self.estimates(counts, lengths, context_length)
            interpolated += weights[buckets] * (estimates - interpolated)
        return interpolated


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    block_bytes: int = 4 << 20,
    fan_out: int = 512,
) -> tuple[DataFrame, InterpolationModel]:
    """Train on the rows where `is_training` is true and score all rows. Return the scores and the fitted model.

    The scores are `(doc_id, trained_on, n_tokens, n_known, base_score, score)`. `score` is the text's log10
    probability, and `base_score` is the same under an add-one unigram baseline. Text is split on ASCII whitespace,
    A to Z are lowercased, and an end token is appended. A null or empty text has only the end token.

    One in `deleted_one_in` training texts is held out to fit the weights, selected by hash so that duplicates stay
    in the same split. Duplicate rows are each counted and scored, null ids get no special handling, and other columns
    are ignored. With no training rows, every token is the unknown word and both scores are 0.
    """
    is_held_out = F.xxhash64(document_text()) % deleted_one_in == 0
    role = F.when(
        is_training,
        F.when(is_held_out, int(DocumentRole.DELETED)).otherwise(
            int(DocumentRole.RETAINED)
        ),
    )
    role = role.otherwise(int(DocumentRole.UNCOUNTED))
    docs_with_roles = docs.select(
        document_id().alias("doc_id"), document_text().alias("text"), role.alias("role")
    )
    corpus = CountedCorpus(docs_with_roles, order, block_bytes, fan_out)
    mixture = replace(
        _init_model(corpus, [DocumentRole.RETAINED, DocumentRole.DELETED]),
        weights=_fit_weights(corpus, order),
    )
    return (
        corpus.map_blocks(partial(_score_block, mixture=mixture), _SCORE_SCHEMA),
        mixture,
    )


def _init_model(corpus: CountedCorpus, roles: list[DocumentRole]) -> InterpolationModel:
    return InterpolationModel(
        int(corpus.n_docs[roles].sum()),
        int(corpus.n_tokens[roles].sum()),
        corpus.n_types,
    )


def _fit_weights(corpus: CountedCorpus, order: int) -> Sequence[np.ndarray]:
    """Fit the weights one order at a time on all held-out tokens, using the counts of the retained documents."""
    held_out = corpus.map_blocks(
        _pack_retained_counts, "lengths BINARY, counts BINARY", only_deleted=True
    )
    events = materialize(held_out, "deleted")
    mixture = _init_model(corpus, [DocumentRole.RETAINED])
    for _ in range(order):
        histogram = sum_arrays(
            events,
            partial(_compute_ratio_histograms, mixture=mixture),
            (N_BUCKETS, len(_RATIO_GRID)),
        )
        mixture = replace(
            mixture, weights=[*mixture.weights, _fit_em_weights(histogram)]
        )
    return mixture.weights


def _pack_retained_counts(block: CountedBlock) -> pa.Table:
    return pa.table(
        {
            "lengths": [pack_ints(block.lengths)],
            "counts": [pack_ints((block.counts - block.deleted).ravel())],
        }
    )


def _compute_ratio_histograms(
    events: pa.RecordBatch, mixture: InterpolationModel
) -> Iterator[np.ndarray]:
    """Yield histograms of held-out tokens by bucket and ratio, for the lowest order that has no weights yet."""
    for lengths, counts in zip(
        map(unpack, as_bytes(events["lengths"])),
        map(unpack, as_bytes(events["counts"])),
    ):
        counts = counts.reshape(-1, lengths.sum())
        estimates, buckets = mixture.estimates(counts, lengths, len(mixture.weights))
        ratios = (estimates / mixture.probabilities(counts, lengths)).clip(
            _RATIO_GRID[1], _RATIO_GRID[-1]
        )
        grid_indices = (
            np.rint((np.log2(ratios) + _DOUBLINGS) * _STEPS_PER_DOUBLING).astype(
                np.int64
            )
            + 1
        )
        yield np.bincount(
            buckets * len(_RATIO_GRID) + grid_indices * (estimates > 0),
            minlength=N_BUCKETS * len(_RATIO_GRID),
        )


def _fit_em_weights(histogram: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """Fit each bucket's weight with EM. An empty bucket inherits the previous bucket's weight, starting from 0.5.

    A pseudocount of 0.5 for each mixture component keeps weights below 1, and therefore every probability above 0.
    """
    weights, weight = np.zeros(N_BUCKETS), 0.5
    for bucket in range(1, N_BUCKETS):
        nonzero_bins = np.flatnonzero(histogram[bucket])
        n_tokens = histogram[bucket, nonzero_bins]
        ratios = _RATIO_GRID[nonzero_bins]
        delta = np.inf
        while len(nonzero_bins) and abs(delta) > tolerance:
            expected_counts = (
                n_tokens * weight * ratios / (weight * ratios + 1 - weight)
            )
            delta = (expected_counts.sum() + 0.5) / (n_tokens.sum() + 1) - weight
            weight += delta
        weights[bucket] = weight
    return weights


def _score_block(block: CountedBlock, mixture: InterpolationModel) -> pa.Table:
    doc_offsets = lengths_to_offsets(block.lengths)[:-1]
    unigram_counts = block.counts[0]
    baseline_probabilities = (unigram_counts + 1) / (
        mixture.n_tokens + mixture.n_types + 1
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained_on": block.roles != DocumentRole.UNCOUNTED,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(baseline_probabilities), doc_offsets
            ),
            "score": np.add.reduceat(
                np.log10(mixture.probabilities(block.counts, block.lengths)),
                doc_offsets,
            ),
        }
    )
