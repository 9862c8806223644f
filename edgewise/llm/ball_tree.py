"""Exact maximum inner product search over sparse integer vectors using a ball tree (Ram and Gray, 2012).

Each node stores the centroid ``c`` of its vectors and a bounding radius ``r``, so their scores are at most
``q . c + r |q|``. In a sparse space most of ``r`` comes from columns absent from the query, so each node also stores
a per-column radius, and the tighter of the two bounds is used. Bounds are floating point and always rounded up.
Scores are exact integers computed at the leaves.
"""

import heapq
from typing import NamedTuple

import numpy as np

from edgewise.llm.text import lengths_to_offsets, offsets_to_row_indices

LEAF_ROWS = 128
# Well above the relative rounding error of summing up to a billion non-negative doubles.
BOUND_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``k`` is the slice ``offsets[k]:offsets[k + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return SparseRows(offsets, self.columns[indices], self.values[indices])

    def transposed(self, n_columns: int) -> "SparseRows":
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return SparseRows(
            offsets, offsets_to_row_indices(self.offsets)[order], self.values[order]
        )


class TopKCollector:
    """Tracks the top ``k`` positive scores, breaking ties by smaller id. Scores below ``floor`` are rejected."""

    def __init__(self, k: int):
        self._k, self._heap, self.floor = k, [], 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self.floor
        for score, vector_id in zip(
            scores[is_candidate].tolist(), ids[is_candidate].tolist()
        ):
            (heapq.heappush if len(self._heap) < self._k else heapq.heappushpop)(
                self._heap, (score, -vector_id)
            )
        if len(self._heap) == self._k:
            self.floor = self._heap[0][0]

    def ranking(self) -> list[tuple[int, int]]:
        """Return (id, score) pairs in descending score order."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._heap, reverse=True)
        ]


class _Leaf(NamedTuple):
    """A leaf's vectors in column-major order, so scoring reads only the query's columns."""

    ids: np.ndarray
    by_column: SparseRows

    def scores(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        offsets, rows, values = self.by_column.take(columns)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, rows, values * np.repeat(weights, offsets[1:] - offsets[:-1]))
        return scores


class _NodeGeometry:
    """Computes the centroid, radii and split of one node's vectors."""

    def __init__(self, vectors: SparseRows, n_columns: int):
        self._vectors = vectors
        self._n_rows = len(vectors.offsets) - 1
        self._rows = offsets_to_row_indices(vectors.offsets)
        self._values = vectors.values.astype(float)
        self._squares = np.bincount(self._rows, np.square(self._values), self._n_rows)
        self.centroid = (
            np.bincount(vectors.columns, self._values, n_columns) / self._n_rows
        )
        # Distances are differences of large sums, so the rounding tolerance is relative to those sums.
        self._from_centroid = self._apart(self.centroid) + BOUND_TOLERANCE * (
            self._squares + self.centroid @ self.centroid
        )
        self.radius = np.sqrt(self._from_centroid.max())
        column_maxima = np.zeros(n_columns)
        np.maximum.at(column_maxima, vectors.columns, self._values)
        self.column_radii = column_maxima - self.centroid

    def _along(self, point: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * point[self._vectors.columns], self._n_rows
        )

    def _apart(self, point: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from ``point``."""
        return self._squares - 2 * self._along(point) + point @ point

    def _farthest(self, distances: np.ndarray) -> np.ndarray:
        _, columns, values = self._vectors.take(distances.argmax(keepdims=True))
        return np.bincount(columns, values, len(self.centroid))

    def halves(self) -> list[np.ndarray]:
        """Split the row indices at the median projection onto the line between two distant pivot vectors."""
        first_pivot = self._farthest(self._from_centroid)
        second_pivot = self._farthest(self._apart(first_pivot))
        return np.array_split(
            np.argsort(self._along(first_pivot - second_pivot), kind="stable"), 2
        )


class BallTree:
    """An index of one or more ``vectors``. Vector values and query weights must be non-negative."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: SparseRows,
        n_columns: int,
        leaf_rows: int = LEAF_ROWS,
    ):
        self._nodes: list[_Leaf | list[int]] = []
        centroids, radii, column_radii = [], [], []

        def build_subtree(ids: np.ndarray, vectors: SparseRows) -> int:
            geometry = _NodeGeometry(vectors, n_columns)
            if len(ids) <= leaf_rows:
                node = _Leaf(ids, vectors.transposed(n_columns))
            else:
                node = [
                    build_subtree(ids[half], vectors.take(half))
                    for half in geometry.halves()
                ]
            self._nodes.append(node)
            centroids.append(geometry.centroid)
            radii.append(geometry.radius)
            column_radii.append(geometry.column_radii)
            return len(self._nodes) - 1

        self._root = build_subtree(ids, vectors)
        self._centroids = np.column_stack(centroids)
        self._radii = np.array(radii)
        self._column_radii = np.column_stack(column_radii)

    def bounds(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an integer-valued upper bound on the scores in each node's subtree. The root comes last."""
        radius_term = np.minimum(
            self._radii * np.linalg.norm(weights), weights @ self._column_radii[columns]
        )
        return np.ceil(
            (weights @ self._centroids[columns] + radius_term) * (1 + BOUND_TOLERANCE)
        )

    def search(
        self, columns: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Pass every top-k candidate to ``collector`` and return the number of vectors scored.

        Nodes are visited best-first by upper bound. A bound equal to the floor is not pruned, as it may win a tie.
        """
        bounds = self.bounds(columns, weights).tolist()
        n_scored = 0
        frontier = [(-bounds[self._root], self._root)]
        while frontier and -frontier[0][0] >= collector.floor:
            node = self._nodes[heapq.heappop(frontier)[1]]
            if isinstance(node, _Leaf):
                collector.offer(node.ids, node.scores(columns, weights))
                n_scored += len(node.ids)
            else:
                for child in node:
                    heapq.heappush(frontier, (-bounds[child], child))
        return n_scored
