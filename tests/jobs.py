"""Helpers to run jobs by name and check them against their brute-force reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from edgewise.cli import find_jobs
from tests import compare
from tests.naive.archive import NaiveArchive
from tests.naive.biobank import EDGE_KEYS, NaiveBiobank
from tests.naive.findings import FAMILY_KEYS, NaiveFindings

CONNECTOME_KEYS = ["strategy", "atlas", "subject"]

# Key columns of each job with deterministic output.
JOB_KEYS = {
    "read_phenotype": ["subject"],
    "read_atlas": ["atlas", "roi"],
    "discover_runs": ["kind", "path"],
    "read_motion": ["path"],
    "validate_matrices": ["path"],
    "read_matrices": ["path", "edge_index"],
    "file_pairing_audit": CONNECTOME_KEYS,
    "motion_qc": CONNECTOME_KEYS,
    "average_runs": [*CONNECTOME_KEYS, "edge_index"],
    "eligible_subjects": CONNECTOME_KEYS,
    "exclusion_report": ["strategy", "subject"],
    "sample_summary": ["strategy", "diagnosis"],
    "build_cohort": ["subject"],
    "stack_subjects": CONNECTOME_KEYS,
    "edge_coverage": ["strategy", "atlas", "edge_index"],
    "association_study": ["edge_index"],
    "association_study_covariates": ["edge_index"],
    "strategy_sweep": ["strategy", "edge_index"],
    "check_study_requests": ["request_id"],
    "run_study_requests": ["request_id", "edge_index"],
    "motion_threshold_sensitivity": ["fd_max_limit", "fd_mean_limit", "edge_index"],
    "strategy_agreement": ["strategy_a", "strategy_b"],
    "strategy_consensus": ["edge_index"],
    "strategy_motion_benchmark": ["strategy"],
    "summarize_results": [*FAMILY_KEYS, "edge_index"],
    "write_result_matrices": [*FAMILY_KEYS, "row_roi", "col_roi"],
    "write_edge_table": [*FAMILY_KEYS, "edge_index"],
    "result_matrices": [*FAMILY_KEYS, "roi"],
    "fdr_across_studies": [*FAMILY_KEYS, "edge_index"],
    "top_edges": [*FAMILY_KEYS, "place"],
    "region_burden": [*FAMILY_KEYS, "roi"],
    "significant_components": [*FAMILY_KEYS, "roi"],
    "network_enrichment": [*FAMILY_KEYS, "network_a", "network_b"],
    "pvalue_inflation": FAMILY_KEYS,
    "cross_study_evidence": ["atlas", "edge_index"],
    "case_control_glm": EDGE_KEYS,
    "edge_betas": EDGE_KEYS,
    "edge_coefficients": [*EDGE_KEYS, "term"],
    "group_availability": ["level"],
    "select_groups": ["subject_id"],
    "align_edges": ["subject_id", *EDGE_KEYS],
    "encode_design": ["subject_id", "term"],
    "control_scale": EDGE_KEYS,
    "standardize_edges": ["subject_id", *EDGE_KEYS],
    "formula_terms_glm": EDGE_KEYS,
    "all_diagnoses_glm": ["diagnosis", *EDGE_KEYS],
    "diagnosis_omnibus_test": EDGE_KEYS,
    "symptom_association": EDGE_KEYS,
    "age_interaction_glm": EDGE_KEYS,
    "available_case_glm": EDGE_KEYS,
    "robust_error_glm": EDGE_KEYS,
    "huber_edge_glm": EDGE_KEYS,
    "fisher_z_glm": EDGE_KEYS,
    "network_level_glm": ["network_a", "network_b"],
    "split_half_replication": EDGE_KEYS,
    "longitudinal_glm": EDGE_KEYS,
    "equivalence_test": EDGE_KEYS,
    "edge_power": EDGE_KEYS,
    "spread_difference_glm": EDGE_KEYS,
    "subject_influence": ["subject_id"],
    "site_clustered_glm": EDGE_KEYS,
    "covariate_balance": ["site", "covariate"],
    "scanner_drift": ["site", "month"],
    "site_meta_analysis": EDGE_KEYS,
    "leave_one_site_out": ["left_out_site", *EDGE_KEYS],
    "mixed_effects_glm": EDGE_KEYS,
    "site_harmonization": ["subject_id", *EDGE_KEYS],
    "run_reliability": EDGE_KEYS,
    "outlier_runs": ["subject_id", "run_id"],
    "run_fingerprints": ["subject_id", "run_id"],
    "load_archive": ["strategy", "atlas"],
    "cohort_history": [*CONNECTOME_KEYS, "valid_from"],
    "external_replication": [*FAMILY_KEYS, "edge_index"],
    "scan_batch_glm": EDGE_KEYS,
    "region_centrality": ["subject_id", "roi"],
    "graph_measures_glm": ["measure", "roi"],
    "normative_deviation": ["subject_id"],
    "edge_risk_score": ["subject_id"],
    "connectome_components": ["component", *EDGE_KEYS],
    "stream_ingest_matrices": ["strategy", "atlas", "month"],
    "stream_motion_qc": CONNECTOME_KEYS,
    "stream_cohort": ["strategy", "subject"],
    "stream_pair_files": ["stem", "status"],
    "stream_site_motion": ["site", "strategy", "week_start"],
    "stream_edge_glm": EDGE_KEYS,
}

# The iterative fits and their reference implementations stop at slightly different points.
TOLERANCES = {
    "mixed_effects_glm": {"rtol": 1e-5, "atol": 1e-6},
    "huber_edge_glm": {"atol": 1e-8},
}
# Fingerprints are compared in single precision.
TOLERANCES["run_fingerprints"] = {"atol": 1e-6}


class ReferenceJobs:
    """Brute-force reference implementations of all jobs for one data directory."""

    def __init__(self, data_dir):
        self.parts = (
            NaiveArchive(data_dir),
            NaiveBiobank(data_dir),
            NaiveFindings(data_dir),
        )

    def check(self, name, actual):
        expected = next(
            getattr(reference, name)
            for reference in self.parts
            if hasattr(reference, name)
        )()
        compare.assert_frames_close(
            actual, expected, JOB_KEYS[name], **TOLERANCES.get(name, {})
        )


def run_job(spark, name, data_dir, **options):
    return compare.to_pandas(find_jobs()[name](spark, data_dir, **options))


def submit_selected_jobs(request, runner):
    """Return a future of ``runner(name)`` for the ``name`` of each selected test that uses the requesting fixture.

    Query planning dominates the runtime of jobs on tiny tables, so running them concurrently is much faster.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = {
        test.callspec.params["name"]
        for test in module_tests
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(runner, name) for name in sorted(job_names)}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
