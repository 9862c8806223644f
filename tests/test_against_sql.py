"""Check jobs that have a SQL equivalent against DuckDB results on the sample tables."""

from pathlib import Path

import duckdb
import pytest

from edgewise.plans import cohorts_sql, findings_sql, ingest_sql, streams_sql
from tests.compare import assert_frames_close
from tests.jobs import JOB_KEYS, run_job, submit_selected_jobs

SQL_BY_JOB = {
    "read_phenotype": ingest_sql.PHENOTYPE,
    "read_atlas": ingest_sql.REGIONS,
    "discover_runs": ingest_sql.RUN_FILES,
    "read_motion": ingest_sql.MOTION,
    "validate_matrices": ingest_sql.MATRIX_CHECKS,
    "read_matrices": ingest_sql.RUN_EDGES,
    "file_pairing_audit": ingest_sql.PAIRING_AUDIT,
    "motion_qc": cohorts_sql.MOTION_VERDICTS,
    "average_runs": cohorts_sql.SUBJECT_AVERAGES,
    "exclusion_report": cohorts_sql.EXCLUSIONS,
    "sample_summary": cohorts_sql.SAMPLE_SIZES,
    "summarize_results": findings_sql.LABELLED_RESULTS,
    "fdr_across_studies": findings_sql.POOLED_QVALUES,
    "top_edges": findings_sql.STRONGEST_EDGES,
    "region_burden": findings_sql.REGION_FINDINGS,
    "stream_ingest_matrices": streams_sql.MONTHLY_INGEST,
    "stream_site_motion": streams_sql.WEEKLY_MOTION,
}


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table_path in Path(sample_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    return submit_selected_jobs(request, lambda name: run_job(spark, name, sample_dir))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_query(name, results, database):
    assert_frames_close(
        results[name].result(),
        database.sql(SQL_BY_JOB[name]).to_arrow_table().to_pandas(),
        JOB_KEYS[name],
    )
