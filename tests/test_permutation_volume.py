"""Test that permutation jobs do not shuffle data for every (subject, permutation) pair."""

import numpy as np
import pytest

from edgewise.cli import find_jobs
from edgewise.inference import tiles
from edgewise.inference.permutation import N_PERMUTATIONS, keyed_permutation
from tests.volume import run_with_shuffle_metrics, write_synthetic_biobank

N_SUBJECTS = 3_001
N_REGIONS = 4
ONE_DOUBLE_PER_SUBJECT_SHUFFLE_BYTES = 8 * N_SUBJECTS * N_PERMUTATIONS


@pytest.fixture
def two_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SUBJECTS", 2_000)
    return write_synthetic_biobank(tmp_path, N_SUBJECTS, N_REGIONS)


def test_inverse_permutation_restores_original_order():
    permuted = keyed_permutation(np.arange(700), 700, [0, 5])
    assert (
        keyed_permutation(permuted, 700, [0, 5], inverse=True) == np.arange(700)
    ).all()


def test_region_profiles_are_shuffled_once(spark, two_blocks):
    rows, shuffles = run_with_shuffle_metrics(spark, "region_profile_test", two_blocks)
    assert sorted(row.roi for row in rows if row.p_perm < 0.001) == [0, 1]
    assert (
        sum(shuffle.n_bytes for shuffle in shuffles)
        < ONE_DOUBLE_PER_SUBJECT_SHUFFLE_BYTES
    )
    assert sum(shuffle.n_rows >= N_SUBJECTS * N_REGIONS for shuffle in shuffles) == 1


def test_network_based_statistic_does_not_shuffle_design_rows_per_permutation(
    spark, two_blocks
):
    rows, shuffles = run_with_shuffle_metrics(
        spark, "network_based_statistic", two_blocks
    )
    assert [(row.component, row.n_edges, row.p_component < 0.03) for row in rows] == [
        (0, 1, True)
    ]
    assert (
        sum(shuffle.n_bytes for shuffle in shuffles)
        < ONE_DOUBLE_PER_SUBJECT_SHUFFLE_BYTES
    )


def test_max_t_has_bounded_shuffle_volume_and_is_independent_of_chunk_size(
    spark, two_blocks, monkeypatch
):
    rows, shuffles = run_with_shuffle_metrics(spark, "permutation_max_t", two_blocks)
    assert (
        sum(shuffle.n_bytes for shuffle in shuffles)
        < ONE_DOUBLE_PER_SUBJECT_SHUFFLE_BYTES
    )
    # Force three chunks; the last holds a subject position from only one block.
    monkeypatch.setattr(tiles, "SHELF_CELLS", 7_500)
    chunked_rows, _ = run_with_shuffle_metrics(spark, "permutation_max_t", two_blocks)
    np.testing.assert_allclose(sorted(chunked_rows), sorted(rows), rtol=1e-9)


@pytest.mark.parametrize(
    "name",
    [
        "network_based_statistic",
        "permutation_max_t",
        "region_profile_test",
        "bootstrap_intervals",
    ],
)
def test_values_are_shuffled_only_for_averaging_and_tiling(spark, tmp_path, name):
    n_subjects, n_regions = 5_000, 6
    data_dir = write_synthetic_biobank(tmp_path, n_subjects, n_regions)
    rows, shuffles = run_with_shuffle_metrics(spark, name, data_dir)
    assert (
        sum(shuffle.n_rows >= n_subjects * (n_regions - 1) for shuffle in shuffles) == 2
    )
    with_broadcast_design = find_jobs()[name](spark, data_dir).collect()
    assert rows
    np.testing.assert_allclose(sorted(rows), sorted(with_broadcast_design), rtol=1e-9)
