"""A vantage-point tree over 64-bit fingerprints using Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

VANTAGE_CANDIDATES = 4
VANTAGE_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class _InternalNode:
    """A split node: points within ``reach`` bits of ``vantage`` are in ``inner``, and the rest are in ``outer``.

    Each child is either another internal node or a leaf index.
    """

    vantage: np.uint64
    reach: int
    inner: _InternalNode | int
    outer: _InternalNode | int


class VantageTree:
    """An index of distinct points, split by distance to a vantage point until each leaf has at most ``leaf_size``.

    Attributes:
        leaves: for each leaf, the indices of its points in the input array.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._build(
            points, np.random.default_rng(0).permutation(len(points)), leaf_size
        )

    def visit(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's index with the indices of the queries that may be within ``radius`` of one of its points.

        By the triangle inequality, the distances from any vantage point to a query and to a matching point differ
        by at most the radius. With radius 0, every query reaches exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, _InternalNode):
                distances = np.bitwise_count(queries.take(query_indices) ^ node.vantage)
                stack.append(
                    (node.inner, query_indices[distances <= node.reach + radius])
                )
                stack.append(
                    (node.outer, query_indices[distances > node.reach - radius])
                )
            else:
                yield node, query_indices

    def _build(
        self, points: np.ndarray, indices: np.ndarray, leaf_size: int
    ) -> _InternalNode | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        subset = points[indices]
        # Pick the vantage point with the highest distance variance, so fewer queries have to follow both branches.
        vantage = subset[
            np.bitwise_count(
                subset[:VANTAGE_CANDIDATES, None] ^ subset[-VANTAGE_SAMPLE_SIZE:]
            )
            .var(axis=1)
            .argmax()
        ]
        distances = np.bitwise_count(subset ^ vantage)
        threshold = int(
            np.abs(2 * np.bincount(distances).cumsum()[:-1] - len(subset)).argmin()
        )
        halves = indices[distances <= threshold], indices[distances > threshold]
        return _InternalNode(
            vantage,
            threshold,
            *[self._build(points, half[::-1], leaf_size) for half in halves],
        )
