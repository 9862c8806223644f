"""Conjugate gradient solver and connected components for sparse symmetric matrices in NumPy."""

import numpy as np

from edgewise.errors import NotConvergedError

# Number of elementwise products per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 2**17


class SymmetricMatrix:
    """A positive semi-definite matrix built from COO entries of both triangles. Diagonal entries must be nonzero."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        order = np.lexsort((columns, rows))
        self._columns = columns[order]
        self._values = values[order].astype(float)
        self._starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        self._diagonal = self._values[rows[order] == self._columns]

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each row of ``vectors``."""
        return np.add.reduceat(
            vectors.take(self._columns, axis=1) * self._values, self._starts, axis=1
        )

    def solve(self, rhs: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
        """Solve ``A x = b`` for each row of ``rhs``, until its squared, diagonally scaled residual is within tolerance.

        Uses conjugate gradients with a Jacobi (diagonal) preconditioner, starting from zero. For a singular matrix this
        converges to the solution with the minimum diagonally weighted norm.
        """
        chunk_size = max(_CELLS_PER_CHUNK // len(self._values), 1)
        chunks = (
            slice(start, start + chunk_size) for start in range(0, len(rhs), chunk_size)
        )
        return np.concatenate(
            [self._descend(rhs[rows], tolerances[rows, None]) for rows in chunks]
        )

    def _descend(self, residual: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
        solution = np.zeros_like(residual)
        direction = residual / self._diagonal
        sq_norm = (residual * direction).sum(axis=1, keepdims=True)
        # Exact arithmetic needs at most one iteration per unknown; allow extra for rounding error.
        for _ in range(100 + 10 * len(self._diagonal)):
            if not (is_active := sq_norm > tolerances).any():
                return solution
            product = self.times(direction)
            step = (
                is_active
                * sq_norm
                / np.where(
                    is_active, (direction * product).sum(axis=1, keepdims=True), 1
                )
            )
            solution = solution + step * direction
            residual = residual - step * product
            preconditioned = residual / self._diagonal
            prev_sq_norm = np.where(is_active, sq_norm, np.inf)
            sq_norm = (residual * preconditioned).sum(axis=1, keepdims=True)
            direction = preconditioned + sq_norm / prev_sq_norm * direction
        raise NotConvergedError("the factors' effects did not converge")


def smallest_reachable(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]
