"""Subword segmentation lattices, with likelihoods and posteriors computed by the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from keyward.llm.words import concat_text_bytes


class PieceTrie:
    """A byte trie of vocabulary pieces. They must include all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [-1]
            + [
                prefix_to_node[prefix[:-1]] * 256 + prefix[-1]
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece ID of every match in `data`. A match starting at `i` ends by `limits[i]`."""
        start = end = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = [(start[:0], end[:0], node[:0])]
        while len(start):
            node = self._steps.get_indexer(node * 256 + data[end])
            end = end + 1
            piece_ids = np.where(node > 0, self._piece_at[node], -1)
            matched = np.flatnonzero(piece_ids >= 0)
            active = np.flatnonzero((node > 0) & (end < limits[start]))
            matches.append((start[matched], end[matched], piece_ids[matched]))
            start = start[active]
            end = end[active]
            node = node[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation graph with a state at each byte boundary of each word and an edge for each matching piece.

    `pieces` and `words` hold the piece ID and word index of each edge.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = concat_text_bytes(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, ends, self.pieces = trie.occurrences(
            np.frombuffer(data, np.uint8), offsets[1:][byte_to_word]
        )
        self.words = byte_to_word[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._n_states = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per row of piece log probabilities."""
        forward = self._sweep(
            self._sources, self._targets, self._firsts, log_probabilities, self.pieces
        )
        return forward[:, self._lasts]

    def posteriors(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is in its word's segmentation, given edge log weights."""
        weights = edge_weights[None, :]
        edges = np.arange(len(edge_weights))
        (forward,) = self._sweep(
            self._sources, self._targets, self._firsts, weights, edges
        )
        (backward,) = self._sweep(
            self._targets, self._sources, self._lasts, weights, edges
        )
        log_joint = forward[self._sources] + edge_weights + backward[self._targets]
        return np.exp(log_joint - forward[self._lasts][self.words])

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        weights: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths from a word's origin state to each state.

        `columns` maps each edge to its column of log weights in `weights`. Vectorized across words, one byte per step.
        """
        steps = np.abs(targets - origins[self.words])
        sort_idx = np.argsort(steps * self._n_states + targets)
        sources = sources[sort_idx]
        targets = targets[sort_idx]
        steps = steps[sort_idx]
        columns = columns[sort_idx]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        states = targets[edge_offsets[:-1]]
        log_sums = np.zeros((len(weights), self._n_states))
        for start, stop in pairwise(
            np.flatnonzero(np.diff(steps[edge_offsets[:-1]], prepend=-1, append=-1))
        ):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_scores = log_sums.take(sources[edges], axis=1) + weights.take(
                columns[edges], axis=1
            )
            log_sums[:, states[start:stop]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[start:stop] - edges.start, axis=1
            )
        return log_sums
