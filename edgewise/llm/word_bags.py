"""Hashed bag-of-words features and a logistic regression with one weight per hash bucket.

Each bag is stored as sorted, distinct 16-bit bucket indices, so it takes at most 128 KB regardless of text length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgewise.llm.logistic import sigmoid
from edgewise.llm.text import TokenizedTexts, count_runs, offsets_to_row_indices

WORD_BUCKETS = 2**16
# Relative tolerances: TOLERANCE for the gradient norm, STEP_TOLERANCE for the residual of each Newton step's solve.
TOLERANCE = 1e-6
STEP_TOLERANCE = 0.05

_BUCKET_DTYPE = np.dtype("<u2")


def pack_bags(tokens: TokenizedTexts) -> pa.Array:
    """Serialize each text's distinct hash buckets to bytes."""
    keys = offsets_to_row_indices(tokens.offsets) * WORD_BUCKETS + (
        tokens.hashes % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    keys, _ = count_runs(np.sort(keys))
    offsets = _BUCKET_DTYPE.itemsize * np.searchsorted(
        keys, np.arange(len(tokens.offsets)) * WORD_BUCKETS
    )
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), keys.astype(_BUCKET_DTYPE)))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


class BagOfWordsMatrix:
    """Sparse text-by-bucket matrix of packed bags. Rows are L2-normalised, or all zero for texts with no words."""

    def __init__(self, packed: pa.Array | pa.ChunkedArray):
        sizes = pc.binary_length(packed).to_numpy() // _BUCKET_DTYPE.itemsize
        self._slots = np.frombuffer(b"".join(packed.to_pylist()), _BUCKET_DTYPE).astype(
            np.intp
        )
        self._rows = np.repeat(np.arange(len(sizes)), sizes)
        self._scales = 1 / np.sqrt(np.maximum(sizes, 1))

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-bucket weights."""
        return (
            np.bincount(self._rows, weights.take(self._slots), len(self._scales))
            * self._scales
        )

    def by_slot(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector of per-text values."""
        return np.bincount(
            self._slots, (values * self._scales).take(self._rows), WORD_BUCKETS
        )


def _solve(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system with the matrix-free conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    sq_norm = rhs @ rhs
    while sq_norm > STEP_TOLERANCE**2 * (rhs @ rhs):
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / sq_norm * direction
        sq_norm = residual @ residual
    return solution


def fit_word_weights(
    bags: BagOfWordsMatrix,
    labels: np.ndarray,
    base_log_odds: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression weights with ``base_log_odds`` as an offset, using Newton-CG.

    Minimises the log loss plus ``penalty / 2`` times the squared L2 norm of the weights, so they learn to correct the
    base model's errors. Buckets that appear in no text keep a weight of 0.
    """

    def loss(candidate: np.ndarray) -> float:
        log_odds = base_log_odds + bags.by_text(candidate)
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + penalty / 2 * (candidate @ candidate)
        )

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            bags.by_slot(probs * (1 - probs) * bags.by_text(vector)) + penalty * vector
        )

    weights = np.zeros(WORD_BUCKETS)
    initial_grad_norm = np.linalg.norm(bags.by_slot(sigmoid(base_log_odds) - labels))
    current_loss = loss(weights)
    while True:
        probs = sigmoid(base_log_odds + bags.by_text(weights))
        gradient = bags.by_slot(probs - labels) + penalty * weights
        if np.linalg.norm(gradient) <= TOLERANCE * initial_grad_norm:
            return weights
        step = _solve(hessian_vector_product, gradient)
        while (new_loss := loss(weights - step)) > current_loss:
            step /= 2
        if new_loss == current_loss:
            return weights
        weights, current_loss = weights - step, new_loss


def word_log_odds_column(bags: Column | str, weights: np.ndarray) -> Column:
    """Return the words' contribution to the log odds for a column of packed bags."""

    def word_odds(packed: pa.Array) -> pa.Array:
        return pa.array(BagOfWordsMatrix(packed).by_text(weights))

    return F.arrow_udf(word_odds, "double")(bags)
