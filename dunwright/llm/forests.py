"""Reduce the edges found by a task to a spanning forest with the same connected components."""

from __future__ import annotations

import numpy as np

from dunwright.llm.arrays import factorize

MAX_PENDING_EDGES = 1 << 20


class SpanningForest:
    """Accumulates edges between 64-bit node ids and compacts them with union-find to fewer edges than nodes."""

    def __init__(self):
        self._links = [np.zeros((2, 0), np.int64)]
        self._pending = 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add an edge between `src[i]` and `dst[i]` for each `i`."""
        self._links.append(np.array([src, dst]))
        self._pending += len(src)
        if self._pending > MAX_PENDING_EDGES + self._links[0].shape[1]:
            self._links, self._pending = [np.array(self.edges())], 0

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots, where a root is the minimum node of its connected component."""
        endpoint_codes, unique_ids = factorize(
            np.concatenate(self._links, axis=1).ravel()
        )
        nodes, ranks = np.unique(unique_ids.to_numpy(), return_inverse=True)
        left, right = ranks[endpoint_codes].reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        is_non_root = parent != np.arange(len(nodes))
        return nodes[is_non_root], nodes[parent[is_non_root]]
