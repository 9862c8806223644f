"""Check each deterministic batch job against its brute-force reference implementation on messy data."""

import pytest

from tests.jobs import JOB_KEYS, ReferenceJobs, run_job, submit_selected_jobs

BATCH_JOBS = [name for name in JOB_KEYS if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def naive(data_dir):
    return ReferenceJobs(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return submit_selected_jobs(request, lambda name: run_job(spark, name, data_dir))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_reference_on_synthetic_data(name, results, naive):
    assert len(results[name].result()) > 0
    naive.check(name, results[name].result())


@pytest.fixture(scope="module")
def naive_sample(sample_dir):
    return ReferenceJobs(sample_dir)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return submit_selected_jobs(request, lambda name: run_job(spark, name, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "run_study_requests",
        "case_control_glm",
        "leave_one_site_out",
        "summarize_results",
    ],
)
def test_matches_reference_on_sample_data(name, sample_results, naive_sample):
    naive_sample.check(name, sample_results[name].result())
