"""An array-backed BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), traversed breadth-first."""

from __future__ import annotations

import numpy as np

# Each node has one child slot per distance. Slots 0 and 65 stay empty; lookups outside 1 to 64 are clipped to them.
_N_CHILD_SLOTS = 66


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_tree_arrays(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert distinct fingerprints in order, with the first as root. Return parent indices and distances to parents."""
    parents = np.zeros(len(nodes), np.int64)
    pending = np.arange(1, len(nodes))
    while len(pending):
        slots = parents[pending] * _N_CHILD_SLOTS + _hamming_distances(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_indices, inverse_indices = np.unique(
            slots, return_index=True, return_inverse=True
        )
        slot_owners = pending[first_indices][inverse_indices]
        has_collision = slot_owners != pending
        pending = pending[has_collision]
        parents[pending] = slot_owners[has_collision]
    return parents, _hamming_distances(nodes, nodes[parents])


class BkTree:
    """A tree whose children are keyed by Hamming distance to the parent, built from `build_tree_arrays` output."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, distances: np.ndarray):
        self._nodes = nodes
        self._children = np.full((len(nodes), _N_CHILD_SLOTS), -1, np.int32)
        self._children[parents[1:], distances[1:]] = np.arange(1, len(nodes))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs that differ in at most `radius` bits.

        By the triangle inequality, a match can only lie below an edge whose key is within the radius of the
        query's distance to the parent. All other subtrees are pruned.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int32)
        matches = [(query_idx[:0], node_idx[:0])]
        while len(query_idx):
            distance = _hamming_distances(queries[query_idx], self._nodes[node_idx])
            matches.append(
                (query_idx[distance <= radius], node_idx[distance <= radius])
            )
            edges = (distance[:, None] + np.arange(-radius, radius + 1)).clip(
                0, _N_CHILD_SLOTS - 1
            )
            children = self._children[node_idx[:, None], edges]
            query_idx = query_idx[np.nonzero(children >= 0)[0]]
            node_idx = children[children >= 0]
        matched_queries, matched_nodes = zip(*matches)
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
