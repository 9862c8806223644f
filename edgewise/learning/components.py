"""Principal component analysis (PCA) of connectome variation across subjects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.errors import StudyFailedError
from edgewise.functions.arrays import to_arrow, to_numpy
from edgewise.functions.gram import RANK_TOLERANCE
from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.learning.bands import Bands, TiledMatrix
from edgewise.learning.features import (
    build_feature_arrays,
    feature_positions,
    sum_over_rows,
)
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import with_join_hint, create_local_table

# The full covariance matrix is formed up to this many edges. Above it, only its products with vectors are computed.
MAX_COVARIANCE_EDGES = 1_000
# A larger block of vectors needs fewer iterations, but the whole block is sent to every task.
MAX_BLOCK_SIZE = 32
# Larger blocks stay distributed in bands of edges. They are materialized every iteration, so they use fewer vectors.
MAX_BLOCK_CELLS = 8_000_000
BANDED_BLOCK_SIZE = 16
MAX_ITERATIONS = 1_000

_LOADINGS_SCHEMA = "component int, roi_i int, roi_j int, loading double, eigenvalue double, variance_share double"
_SCORES_SCHEMA = "subject_id bigint, component int, score double"


@dataclass(frozen=True)
class PcaResult:
    """``loadings`` per component and edge, and ``scores`` per component and subject."""

    loadings: DataFrame
    scores: DataFrame


def _multiply_by_scatter(centred_df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Compute ``V X'X`` for the row vectors ``V``."""
    return (
        sum_over_rows(centred_df, lambda rows: vectors @ rows.T @ rows, *vectors.shape)
        if len(vectors)
        else vectors
    )


def _rayleigh_ritz(scatter: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the eigenproblem for a scatter matrix projected onto a basis.

    Returns the leading Ritz values, and orthonormal coefficients that span their Ritz vectors and the previous ones.
    """
    values, eigenvectors = np.linalg.eigh(scatter)
    values = values[::-1][:block]
    top_vectors = eigenvectors[:, ::-1][:, :block]
    return (
        values,
        np.linalg.qr(np.hstack([top_vectors, np.eye(len(scatter), block)])).Q.T,
    )


def _has_converged(values: np.ndarray, residual_norms: np.ndarray, k: int) -> bool:
    return (residual_norms[:k] <= 1e-9 * values[:k] + 1e-12 * values[0]).all()


def _top_eigenpairs(
    centred_df: DataFrame, n_edges: int, k: int, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues of the scatter matrix (sums of squares) and their unit eigenvectors as rows.

    Uses LOBPCG (Knyazev, 2001): a block of vectors is refined within the span of itself, the previous block and its
    residuals. One pass over the data updates the whole block, and a block of size ``n_edges`` is exact after one pass.
    """
    basis = images = np.zeros((0, n_edges))
    directions = np.random.default_rng(0).standard_normal((block, n_edges))
    for _ in range(MAX_ITERATIONS):
        new_basis = np.linalg.qr(np.vstack([basis, directions]).T).Q.T[len(basis) :]
        basis = np.vstack([basis, new_basis])
        images = np.vstack([images, _multiply_by_scatter(centred_df, new_basis)])
        values, ritz_coeffs = _rayleigh_ritz(images @ basis.T, block)
        basis = ritz_coeffs @ basis
        images = ritz_coeffs @ images
        directions = images[:block] - values[:, None] * basis[:block]
        if _has_converged(values, np.linalg.norm(directions, axis=1), k):
            return values[:k], basis[:k]
    raise StudyFailedError(
        f"the principal components did not converge in {MAX_ITERATIONS} passes"
    )


def _top_eigenpairs_banded(
    matrix: TiledMatrix, k: int, block: int
) -> tuple[np.ndarray, Bands]:
    """Distributed version of ``_top_eigenpairs`` that collects only Gram matrices to the driver.

    The basis and its images are stored in one table. Here ``basis``, ``images`` and ``directions`` are small
    coefficient matrices that define linear combinations of that table's vectors.
    """
    extended = new_basis = matrix.random_vectors(block)
    for _ in range(MAX_ITERATIONS):
        vectors = extended.stored_with(matrix.times_scatter(new_basis))
        gram, (basis, images) = vectors.gram(), np.split(np.eye(vectors.height), 2)
        whitener = np.linalg.inv(np.linalg.cholesky(basis @ gram @ basis.T))
        values, ritz_coeffs = _rayleigh_ritz(
            whitener @ images @ gram @ basis.T @ whitener.T, block
        )
        basis = ritz_coeffs @ whitener @ basis
        images = ritz_coeffs @ whitener @ images
        # Compute a second Gram matrix for the residuals, which would be lost to rounding error in the first.
        vectors = vectors.mixed(
            np.vstack([basis, images, images[:block] - values[:, None] * basis[:block]])
        )
        gram, (basis, images, directions) = vectors.gram(), np.split(
            np.eye(vectors.height), [len(ritz_coeffs), -block]
        )
        norms = np.sqrt(gram.diagonal()[-block:])
        if _has_converged(values, norms, k):
            return values[:k], vectors.mixed(basis[:block])
        directions = directions[norms > 0] / norms[norms > 0, None]
        directions -= directions @ gram @ basis.T @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(directions @ gram @ directions.T)
        is_independent = eigenvalues > RANK_TOLERANCE
        directions = (
            eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        ).T @ directions
        if len(directions) == 0:
            break
        extended = vectors.mixed(np.vstack([basis, directions, images]))
        new_basis = vectors.mixed(directions)
    raise StudyFailedError(
        f"the principal components did not converge in {MAX_ITERATIONS} passes"
    )


def _pca_in_memory(
    centred_df: DataFrame, n_edges: int, k: int, block: int
) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Run PCA with the eigenvectors held on the driver.

    Returns the sums of squares, the loadings by ``position`` and the scores by ``subject_id``. Both DataFrames have
    a ``value`` for each sign-normalized ``vector``.
    """
    sum_squares, eigenvectors = _top_eigenpairs(centred_df, n_edges, k, block)
    for eigenvector in eigenvectors:
        eigenvector *= np.sign(eigenvector[np.abs(eigenvector).round(12).argmax()])

    def project(features: pa.Array) -> pa.Array:
        return to_arrow(to_numpy(features) @ eigenvectors.T)

    vector, position = np.indices(eigenvectors.shape, dtype=np.int32).reshape(2, -1)
    loadings = pa.table(
        {"vector": vector, "position": position, "value": eigenvectors.ravel()}
    )
    scores = F.posexplode(F.arrow_udf(project, "array<double>")("features")).alias(
        "vector", "value"
    )
    return (
        sum_squares,
        centred_df.sparkSession.createDataFrame(loadings),
        centred_df.select("subject_id", scores),
    )


def _pca_banded(
    centred_df: DataFrame, n_subjects: int, n_edges: int, k: int
) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Distributed version of ``_pca_in_memory`` that collects nothing that grows with the number of edges."""
    matrix = TiledMatrix.cut(centred_df, n_subjects, n_edges)
    sum_squares, eigenvectors = _top_eigenpairs_banded(
        matrix, k, min(max(k + 1, BANDED_BLOCK_SIZE), n_edges)
    )
    sign_agg = aliased_columns(
        sign="sign(min_by(value, struct(-round(abs(value), 12), position)))"
    )
    signs = [
        row.sign
        for row in sorted(
            eigenvectors.cells().groupBy("vector").agg(*sign_agg).collect()
        )
    ]
    eigenvectors = eigenvectors.mixed(np.diag(signs)[:k])
    return sum_squares, eigenvectors.cells(), matrix.scores(eigenvectors)


def principal_components(tested: TestedEdges, n_components: int = 5) -> PcaResult:
    """Compute the leading principal components of the edges, each signed so that its largest loading is positive."""
    spark = tested.spark
    n_edges = tested.n_edges
    n_subjects = tested.design.n_rows
    if n_edges == 0:
        return PcaResult(
            create_local_table(spark, [], _LOADINGS_SCHEMA),
            create_local_table(spark, [], _SCORES_SCHEMA),
        )
    total_ss = tested.fits.selectExpr("sum(m2)").first()[0]
    centred_df = build_feature_arrays(
        tested, tested.strips("value - edge.mean", mean="mean")
    )
    k = min(n_components, n_edges)
    block = n_edges if n_edges <= MAX_COVARIANCE_EDGES else max(k + 1, MAX_BLOCK_SIZE)
    if block * n_edges <= MAX_BLOCK_CELLS:
        sum_squares, loadings, scores = _pca_in_memory(centred_df, n_edges, k, block)
    else:
        sum_squares, loadings, scores = _pca_banded(centred_df, n_subjects, n_edges, k)
    has_variance = F.col("vector") < int((sum_squares / total_ss > 1e-12).sum())
    component = (F.col("vector") + 1).alias("component")
    component_ss = F.lit(sum_squares.tolist())[F.col("vector")]
    statistics = (
        F.col("value").alias("loading"),
        (component_ss / (n_subjects - 1)).alias("eigenvalue"),
        (component_ss / total_ss).alias("variance_share"),
    )
    positions = with_join_hint(feature_positions(tested), 32 * n_edges)
    return PcaResult(
        loadings.filter(has_variance)
        .join(positions, "position")
        .select(component, *EDGE_KEY, *statistics),
        scores.filter(has_variance).select(
            "subject_id", component, F.col("value").alias("score")
        ),
    )
