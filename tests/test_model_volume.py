"""Tests that multi-pass models shuffle edge values in chunks (strips) and limit the number of shuffles."""

import pandas as pd

from tests.volume import run_with_shuffle_metrics, write_synthetic_biobank


def test_imputation_does_not_shuffle_one_row_per_subject_and_edge(spark, tmp_path):
    data_dir = write_synthetic_biobank(tmp_path, n_subjects=300, n_regions=24)
    measurements = pd.read_parquet(tmp_path / "bank_edges.parquet").iloc[5:]
    measurements.to_parquet(tmp_path / "bank_edges.parquet")
    rows, shuffles = run_with_shuffle_metrics(spark, "imputed_edge_glm", data_dir)
    assert sum(row.n_imputed for row in rows) == 5 and {
        row.n_subjects for row in rows
    } == {300}
    assert max(shuffle.n_rows for shuffle in shuffles) < len(measurements) / 4


def test_huber_iterations_reuse_one_design_matrix_join(spark, tmp_path):
    rows, shuffles = run_with_shuffle_metrics(
        spark,
        "huber_edge_glm",
        write_synthetic_biobank(tmp_path, n_subjects=1_000, n_regions=4),
    )
    # Each subject's three strips are shuffled twice: for averaging, then for a join shared by the OLS fit and all iterations.
    assert len(rows) == 6 and sum(shuffle.n_rows >= 3_000 for shuffle in shuffles) == 2
