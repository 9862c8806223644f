"""Spark aggregation and factorization of the Gram (cross-product) matrix of a design matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from edgewise.functions.arrays import to_numpy, to_struct

# A term is collinear if projecting out the preceding terms leaves less than this fraction of its sum of squares.
RANK_TOLERANCE = 1e-10

_FACTORS_SCHEMA = StructType(
    [
        StructField("whitener", ArrayType(ArrayType(DoubleType()))),
        StructField("rank", LongType()),
        StructField("estimable", ArrayType(BooleanType())),
    ]
)


def sum_gram(vector: str, width: int, weight: str = "1d") -> str:
    """Aggregate an array column into its weighted Gram matrix. Symmetric entries share one sum."""

    def entry_expr(i: int, j: int) -> str:
        return f"sum({weight} * {vector}[{min(i, j)}] * {vector}[{max(i, j)}])"

    rows = (
        f"array({', '.join(entry_expr(i, j) for j in range(width))})"
        for i in range(width)
    )
    return f"array({', '.join(rows)})"


def compute_whitening_matrices(grams: np.ndarray) -> np.ndarray:
    """Compute a lower-triangular ``W`` for each ``X'X`` in a batch, such that ``X W'`` has orthonormal columns.

    Uses Gram-Schmidt in term order. A collinear term gets a row of zeros, so ``W'W`` is a
    generalized inverse and the last row is the last term with all the others projected out.
    """
    whiteners = np.zeros_like(grams)
    for term in range(grams.shape[1]):
        basis = whiteners[:, :term]
        projection = (basis @ grams[:, term, :, None])[:, :, 0]
        residual_ss = grams[:, term, term] - np.square(projection).sum(axis=1)
        is_independent = residual_ss > RANK_TOLERANCE * grams[:, term, term]
        direction = -(projection[:, None, :] @ basis)[:, 0]
        direction[:, term] = 1.0
        whiteners[is_independent, term] = direction[is_independent] / np.sqrt(
            residual_ss[is_independent, None]
        )
    return whiteners


def _estimable_mask(grams: np.ndarray, whiteners: np.ndarray) -> np.ndarray:
    """Flag estimable coefficients: those whose term is independent and not aliased with any collinear term."""
    norms = np.sqrt(np.einsum("bii->bi", grams))
    norms[norms == 0] = 1.0
    aliases = (
        whiteners.transpose(0, 2, 1)
        @ (whiteners @ grams)
        * norms[:, :, None]
        / norms[:, None, :]
    )
    is_independent = np.einsum("bii->bi", whiteners) > 0
    return is_independent & ~(
        (np.abs(aliases) > 1e-6) & ~is_independent[:, None, :]
    ).any(axis=2)


def factorize_grams(column: pa.Array) -> pa.Array:
    """Return a struct with the ``whitener``, ``rank`` and ``estimable`` mask of each Gram matrix."""
    grams = to_numpy(column)
    whiteners = compute_whitening_matrices(grams)
    ranks = (np.einsum("bii->bi", whiteners) > 0).sum(axis=1)
    return to_struct(
        whitener=whiteners, rank=ranks, estimable=_estimable_mask(grams, whiteners)
    )


def factorize(gram: str) -> Column:
    """Apply ``factorize_grams`` as an Arrow UDF, aliased to ``factors``. The input column must not contain nulls."""
    return F.arrow_udf(factorize_grams, _FACTORS_SCHEMA)(gram).alias("factors")
