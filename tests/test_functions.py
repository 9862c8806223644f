"""Tests for edge indexing, tail probabilities, random draws, design matrix factorization and module detection."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.functions import distributions, triangle
from edgewise.functions.gram import compute_whitening_matrices
from edgewise.functions.sql import aliased_columns
from edgewise.inference.bootstrap import resample_counts
from edgewise.learning.modules import detect_modules_batch, detect_modules
from tests.compare import to_pandas
from tests.naive import statistics


@pytest.mark.parametrize("n_rois", [2, 13, 3600])
def test_edges_are_indexed_in_row_major_order(spark, n_rois):
    indices_df = spark.range(n_rois * (n_rois - 1) // 2)
    roi_pairs = to_pandas(
        indices_df.select(
            *aliased_columns(**triangle.edge_index_to_rois("id", str(n_rois)))
        )
    )
    np.testing.assert_array_equal(roi_pairs.to_numpy().T, np.triu_indices(n_rois, 1))


def test_edge_indices_round_trip_at_row_boundaries_of_voxel_atlas(spark):
    n_rois = "1000000"
    boundaries_df = spark.range(int(n_rois) - 1).selectExpr(
        "id AS i", f"explode(array(id + 1, {n_rois} - 1)) AS j"
    )
    round_trip_df = boundaries_df.select(
        "*",
        *aliased_columns(
            k=triangle.edge_index("i", "j", n_rois),
            **triangle.edge_index_to_rois("k", n_rois),
        ),
    )
    assert round_trip_df.where("roi_i != i OR roi_j != j").isEmpty()


def test_tail_probabilities(spark):
    expected = {
        distributions.t_two_sided_pvalue("0d", "5"): 1.0,
        distributions.t_two_sided_pvalue("-1d", "1"): 0.5,
        distributions.t_two_sided_pvalue("2d", "2"): 1 - 2 / math.sqrt(6),
        distributions.t_two_sided_pvalue("2.228138851986274d", "10"): 0.05,
        distributions.t_two_sided_pvalue("35d", "30000"): statistics.t_test_pvalue(
            35, 30000
        ),
        distributions.t_two_sided_pvalue("double('inf')", "3"): 0.0,
        distributions.f_upper_tail("3d", "2", "8"): (1 + 2 * 3 / 8) ** -4,
        distributions.normal_two_sided_pvalue("-30d"): math.erfc(30 / math.sqrt(2)),
        distributions.pvalue_to_abs_z("0.05"): 1.959963984540054,
        distributions.chi_square_upper_tail("5d", "2"): math.exp(-2.5),
        distributions.binomial_upper_tail("2", "3", "0.25"): 3 * 0.25**2 * 0.75
        + 0.25**3,
    }
    assert list(spark.range(1).selectExpr(*expected).first()) == pytest.approx(
        list(expected.values()), rel=1e-9, abs=0
    )


def test_pvalue_is_null_for_null_statistic_or_zero_degrees_of_freedom(spark):
    undefined_exprs = distributions.t_two_sided_pvalue(
        "double(NULL)", "3"
    ), distributions.t_two_sided_pvalue("1d", "0")
    assert list(spark.range(1).selectExpr(*undefined_exprs).first()) == [None, None]


def test_hash_based_draws_have_expected_moments(spark):
    draws = {
        "normal": distributions.normal_draw("id"),
        "few": distributions.chi_square_draw("3", "id", "1"),
        "many": distributions.chi_square_draw("80", "id", "2"),
    }
    sample = to_pandas(spark.range(50_000).select(*aliased_columns(**draws)))
    np.testing.assert_allclose(sample.mean(), [0, 3, 80], rtol=0.01, atol=0.02)
    np.testing.assert_allclose(sample.var(), [1, 6, 160], rtol=0.05)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.integers(1, 6))
def test_whitening_recovers_rank_and_orthonormal_basis(seed, n_subjects, n_terms):
    design = np.random.default_rng(seed).integers(
        0, 2, (n_subjects, n_terms)
    ) * 10.0 ** np.arange(n_terms)
    (whitening_matrix,) = compute_whitening_matrices((design.T @ design)[None])
    basis = design @ whitening_matrix.T
    is_independent = np.diag(whitening_matrix) > 0
    assert is_independent.sum() == statistics.rank(design)
    np.testing.assert_allclose(basis.T @ basis, np.diag(is_independent), atol=1e-9)


def test_resample_counts_are_multinomial_across_blocks():
    block_sizes = np.array([7, 7, 6])
    counts = np.hstack(
        [resample_counts(block_sizes, block, 4000, seed=0) for block in range(3)]
    )
    assert (counts.sum(axis=1) == 20).all()
    np.testing.assert_allclose(np.cov(counts.T), np.eye(20) - 1 / 20, atol=0.1)


def test_cliques_and_isolated_regions_form_separate_modules():
    roi_i, roi_j = np.triu_indices(13, 1)
    weights = np.where(
        roi_i // 4 == roi_j // 4,
        1.0,
        np.where((roi_j == roi_i + 1) & (roi_j < 12), 0.3, -0.2),
    )
    assert detect_modules(roi_i, roi_j, weights)[1].tolist() == [0] * 4 + [4] * 4 + [
        8
    ] * 4 + [12]


def reference_modules(weights):
    adjacency = np.fmax(weights, 0)
    modules = np.arange(len(weights))
    strength = adjacency.sum(axis=1)

    def bisect(nodes):
        modularity = (adjacency - np.outer(strength, strength) / strength.sum())[
            np.ix_(nodes, nodes)
        ] / strength.sum()
        modularity -= np.diag(modularity.sum(axis=1))
        signs = np.where(np.linalg.eigh(modularity).eigenvectors[:, -1] >= 0, 1, -1)
        while True:
            best_flip = max(
                signs * (1 - 2 * np.eye(len(signs))),
                key=lambda candidate: candidate @ modularity @ candidate,
            )
            if best_flip @ modularity @ best_flip <= signs @ modularity @ signs + 1e-11:
                break
            signs = best_flip
        modules[nodes] = nodes[0]
        if signs @ modularity @ signs > 1e-10:
            bisect(nodes[signs > 0])
            bisect(nodes[signs < 0])

    if strength.any():
        bisect(np.flatnonzero(strength))
    return modules


def test_batched_module_detection_matches_per_graph_reference():
    rng = np.random.default_rng(0)
    graphs = np.array([np.corrcoef(rng.normal(size=(20, 8))) for _ in range(200)])
    graphs[:, np.arange(20), np.arange(20)] = graphs[::3, 0] = graphs[::3, :, 0] = (
        graphs[5]
    ) = np.nan
    graphs[7] = -np.abs(graphs[7])
    np.testing.assert_array_equal(
        detect_modules_batch(graphs), [reference_modules(weights) for weights in graphs]
    )
