"""Test that results are independent of how edges are grouped into strips: full, single-edge, sparse or untested."""

import pytest

from edgewise.inference import tiles
from tests import compare, made_up
from tests.jobs import JOB_KEYS, run_job, submit_selected_jobs
from tests.naive.biobank import EDGE_KEYS, NaiveBiobank

# Remap the seven regions to indices that straddle strip boundaries and include large gaps.
REGION_INDICES = [0, 7, 8, 15, 16, 17, 1000]


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    subjects, edges = made_up.make_clean_biobank(60).values()
    remapped = [
        row | {key: REGION_INDICES[row[key]] for key in EDGE_KEYS} for row in edges
    ]
    with_constant = [
        row | {"correlation": 0.0} if (row["roi_i"], row["roi_j"]) == (0, 1000) else row
        for row in remapped
    ]
    with_missing = [
        row
        for row in with_constant
        if (row["roi_i"], row["roi_j"]) != (7, 16) or row["subject_id"] % 2
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("scattered"),
        bank_subjects=subjects,
        bank_edges=with_missing,
    )


@pytest.fixture(scope="module")
def results(request, spark, scattered_dir):
    def run_with_reference(name):
        return (
            run_job(spark, name, scattered_dir),
            getattr(NaiveBiobank(scattered_dir), name)(),
        )

    with pytest.MonkeyPatch.context() as patch:
        # Use more bands than strips so that some tiles are empty.
        patch.setattr(tiles, "BAND_EDGES", 1)
        return submit_selected_jobs(request, run_with_reference)


@pytest.mark.parametrize(
    "name",
    [
        "case_control_glm",
        "stream_edge_glm",
        "region_centrality",
        "graph_measures_glm",
        "connectome_components",
    ],
)
def test_deterministic_results_match_reference(name, results):
    compare.assert_frames_close(*results[name].result(), JOB_KEYS[name])


@pytest.mark.parametrize(
    ("name", "keys", "column"),
    [
        ("permutation_max_t", EDGE_KEYS, "p_fwer"),
        ("region_profile_test", ["roi"], "p_perm"),
    ],
)
def test_permutation_results_match_reference(name, keys, column, results):
    compare.assert_same_permutation_test(*results[name].result(), keys, column)


@pytest.mark.parametrize("name", ["bootstrap_intervals"])
def test_bootstrap_intervals_match_reference(name, results):
    compare.assert_intervals_close(*results[name].result())
