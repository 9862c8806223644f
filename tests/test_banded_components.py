"""Tests that PCA over many edges runs distributed and matches a dense decomposition."""

import numpy as np
import pandas as pd

from edgewise.learning import bands, components
from edgewise.plans.individuals import connectome_components
from tests import compare
from tests.naive.biobank import EDGE_KEYS


def test_banded_pca_does_not_collect_full_edge_vectors(
    spark, data_dir, naive_bank, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "MAX_BLOCK_CELLS", 100)
    monkeypatch.setattr(bands, "BAND_EDGES", 8)
    monkeypatch.setattr(bands, "BLOCK_SUBJECTS", 70)
    monkeypatch.delattr(components, "sum_over_rows")
    expected = naive_bank.connectome_components()
    actual = connectome_components(spark, data_dir, str(tmp_path)).toPandas()
    compare.assert_frames_close(actual, expected, ["component", *EDGE_KEYS])
    scores = pd.read_parquet(tmp_path / "scores").pivot(
        index="subject_id", columns="component", values="score"
    )
    loadings = expected.pivot(index=EDGE_KEYS, columns="component", values="loading")
    np.testing.assert_allclose(
        scores, (naive_bank.matrix - naive_bank.matrix.mean()) @ loadings, atol=1e-9
    )


def test_eigenpairs_match_dense_svd_when_edge_count_exceeds_basis_size(
    spark, monkeypatch
):
    monkeypatch.setattr(bands, "BAND_EDGES", 64)
    monkeypatch.setattr(bands, "BLOCK_SUBJECTS", 30)
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((80, 80))
        * 0.85 ** np.arange(80)
        @ rng.standard_normal((80, 301))
    )
    features_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "subject_id long, features array<double>"
    )
    eigenvalues, eigenvectors = components._top_eigenpairs_banded(
        bands.TiledMatrix.cut(features_df, *matrix.shape),
        3,
        components.BANDED_BLOCK_SIZE,
    )
    actual = (
        eigenvectors.cells()
        .toPandas()
        .pivot(index="vector", columns="position", values="value")
        .to_numpy()[:3, :301]
    )
    dense_svd = np.linalg.svd(matrix)
    np.testing.assert_allclose(eigenvalues, dense_svd.S[:3] ** 2, rtol=1e-10)
    np.testing.assert_allclose(
        actual * np.sign(actual[:, :1] * dense_svd.Vh[:3, :1]),
        dense_svd.Vh[:3],
        atol=1e-8,
    )
