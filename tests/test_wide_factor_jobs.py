"""Test that residual and subsample jobs give the same results with absorbed factors as with dummy variables."""

import inspect

import pytest

from edgewise.cli import find_jobs
from edgewise.operators import design
from edgewise.operators.design import factor
from edgewise.operators.groups import STANDARD_COVARIATES, Comparison
from tests import made_up
from tests.compare import assert_frames_close
from tests.jobs import JOB_KEYS, run_job, submit_selected_jobs, settings
from tests.naive import statistics
from tests.naive.biobank import NaiveBiobank

FACTORS = ["family", "scanner"]
COVARIATES = (*STANDARD_COVARIATES, *map(factor, FACTORS))
JOBS = [
    "age_interaction_glm",
    "align_edges",
    "all_diagnoses_glm",
    "available_case_glm",
    "control_scale",
    "diagnosis_omnibus_test",
    "fisher_z_glm",
    "graph_measures_glm",
    "leave_one_site_out",
    "longitudinal_glm",
    "network_level_glm",
    "robust_error_glm",
    "site_clustered_glm",
    "site_meta_analysis",
    "split_half_replication",
    "spread_difference_glm",
    "standardize_edges",
]


@pytest.fixture(scope="module")
def crossed_dir(tmp_path_factory):
    """Write the messy biobank test data with two crossed factors.

    One scanner covers a third of the subjects. ``MAX_TERMS`` is lowered so that dummy encoding is rejected.
    """

    def add_factors(subject):
        k = subject["subject_id"]
        return subject | {
            "family": f"f{k % 23}",
            "scanner": f"s{k % 19 if k % 3 else 'main'}",
        }

    def build_design_with_dummies(sample, numerical, categorical, last=None):
        return original_design_matrix(sample, numerical, [*categorical, *FACTORS], last)

    tables = made_up.make_all_tables()
    original_design_matrix = statistics.design_matrix
    tables["bank_subjects"] = [*map(add_factors, tables["bank_subjects"])]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(statistics, "design_matrix", build_design_with_dummies)
        patch.setattr(design, "MAX_TERMS", 18)
        yield made_up.write_tables(tmp_path_factory.mktemp("crossed"), **tables)


def run_adjusted_job(spark, name, data_dir):
    if "comparison" in inspect.signature(find_jobs()[name]).parameters:
        return run_job(
            spark, name, data_dir, comparison=Comparison(covariates=COVARIATES)
        )
    return run_job(spark, name, data_dir, covariates=COVARIATES)


@pytest.fixture(scope="module")
def results(request, spark, crossed_dir):
    return submit_selected_jobs(
        request, lambda name: run_adjusted_job(spark, name, crossed_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_with_two_crossed_factors_matches_reference(name, results, crossed_dir):
    result = results[name].result()
    assert result.select_dtypes(float).notna().any().all() and len(result) > 0
    assert_frames_close(
        result, getattr(NaiveBiobank(crossed_dir), name)(), JOB_KEYS[name]
    )


def test_robust_errors_match_reference_when_broadcast_is_disabled(spark, crossed_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = run_adjusted_job(spark, "robust_error_glm", crossed_dir)
    assert_frames_close(
        result,
        NaiveBiobank(crossed_dir).robust_error_glm(),
        JOB_KEYS["robust_error_glm"],
    )
