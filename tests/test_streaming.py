"""Test that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from edgewise.sources.archive import stream_archive
from edgewise.streaming.files import FilePairing, MatrixIngest
from edgewise.streaming.motion import SubjectMotionMonitor
from tests import compare, made_up
from tests.jobs import CONNECTOME_KEYS, ReferenceJobs, run_job, submit_selected_jobs

STREAMED_TABLES = {
    "stream_ingest_matrices": ["matrix_files"],
    "stream_motion_qc": ["sidecar_files"],
    "stream_site_motion": ["sidecar_files"],
    "stream_cohort": ["sidecar_files", "matrix_files"],
    "stream_pair_files": ["sidecar_files", "matrix_files"],
    "stream_edge_glm": ["bank_edges"],
}


class StreamingSource:
    """A file source for tests that appends batches of rows to the streamed tables in a data folder."""

    def __init__(self, folder, streamed_tables):
        self.tables = made_up.make_all_tables()
        self.n_deliveries = 0
        static_tables = {
            name: rows
            for name, rows in self.tables.items()
            if name not in streamed_tables
        }
        self.data_dir = made_up.write_tables(folder / "in", **static_tables)
        self.output_dir = str(folder / "out")

    def deliver(self, **tables):
        self.n_deliveries += 1
        for name, rows in tables.items():
            staging_path = Path(self.data_dir) / f"{name}.parquet" / ".arriving"
            made_up.write_rows(staging_path, name, rows, like=self.tables[name][0])
            staging_path.rename(staging_path.with_name(f"{self.n_deliveries}.parquet"))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("feeds")

    def run_in_two_random_batches(name):
        source = StreamingSource(root / name, STREAMED_TABLES[name])
        rng = np.random.default_rng(0)
        permuted_tables = {
            table: rng.permutation(source.tables[table]).tolist()
            for table in STREAMED_TABLES[name]
        }
        for batch_index in range(2):
            source.deliver(
                **{
                    table: rows[batch_index::2]
                    for table, rows in permuted_tables.items()
                }
            )
            run_job(spark, name, source.data_dir, output_dir=source.output_dir)
        return run_job(spark, name, source.data_dir, output_dir=source.output_dir)

    return submit_selected_jobs(request, run_in_two_random_batches)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_results_are_independent_of_order_batching_and_restarts(
    name, results, data_dir
):
    ReferenceJobs(data_dir).check(name, results[name].result())


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, naive_archive, stored
):
    class CrashingMotionMonitor(SubjectMotionMonitor):
        def apply(self, batch, version):
            if stored:
                super().apply(batch, version)
            raise RuntimeError("made-up crash")

    source = StreamingSource(tmp_path, ["sidecar_files"])
    source.deliver(sidecar_files=source.tables["sidecar_files"][::2])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingMotionMonitor(
            stream_archive(spark, source.data_dir), source.output_dir
        ).catch_up()
    source.deliver(sidecar_files=source.tables["sidecar_files"][1::2])
    qc_results = run_job(
        spark, "stream_motion_qc", source.data_dir, output_dir=source.output_dir
    )
    compare.assert_frames_close(qc_results, naive_archive.motion_qc(), CONNECTOME_KEYS)


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="sidecar_files"):
        run_job(spark, "stream_motion_qc", str(tmp_path))


def make_run_file_row(run, suffix, content, hour):
    return made_up.make_file_row(
        f"sub-001_run-{run}_feature-Plain_res-2_{suffix}", content, delay_hours=hour
    )


def sidecar(run, hour, fd_mean=0.1):
    return make_run_file_row(
        run, "timeseries.json", made_up.sidecar(fd_mean=fd_mean), hour
    )


def matrix(run, hour, cell=0.5):
    return make_run_file_row(
        run, "desc-correlation_matrix.tsv", made_up.matrix([cell] * 21), hour
    )


def test_running_query_processes_each_new_batch(spark, tmp_path):
    source = StreamingSource(tmp_path, ["sidecar_files"])
    qc_results = []
    source.deliver(sidecar_files=[])
    job = SubjectMotionMonitor(
        stream_archive(spark, source.data_dir), source.output_dir
    )
    query = job.start(every="100 milliseconds")
    try:
        for run, fd_mean in enumerate([0.1, 0.6, 0.1]):
            source.deliver(sidecar_files=[sidecar(run, hour=run, fd_mean=fd_mean)])
            # The first call may return at the end of a trigger that started before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            qc_results += [(row.n_runs, row.passed) for row in job.verdicts().collect()]
    finally:
        query.stop()
    assert qc_results == [(1, True), (2, False), (3, False)]


def test_cohort_member_is_deleted_when_late_arriving_run_fails_qc(spark, tmp_path):
    source = StreamingSource(tmp_path, STREAMED_TABLES["stream_cohort"])
    source.deliver(
        sidecar_files=[sidecar(1, hour=500)], matrix_files=[matrix(1, hour=501)]
    )
    assert run_job(
        spark, "stream_cohort", source.data_dir, output_dir=source.output_dir
    )["subject"].tolist() == ["sub-001"]
    source.deliver(sidecar_files=[sidecar(2, hour=0, fd_mean=0.6)])
    assert run_job(
        spark, "stream_cohort", source.data_dir, output_dir=source.output_dir
    ).empty


def test_unpaired_file_is_flagged_once_after_24_hours(spark, tmp_path):
    source = StreamingSource(tmp_path, STREAMED_TABLES["stream_pair_files"])
    overdue_counts = []
    source.deliver(sidecar_files=[sidecar(0, hour=0)])
    for run, hour in enumerate([24, 25, 99], start=1):
        source.deliver(
            sidecar_files=[sidecar(run, hour)], matrix_files=[matrix(run, hour)]
        )
        job = FilePairing(stream_archive(spark, source.data_dir), source.output_dir)
        job.catch_up()
        overdue_counts.append(job.store.read("overdue").count())
    assert overdue_counts == [0, 1, 1]
    assert sorted(row.status for row in job.runs().collect()) == [
        "paired",
        "paired",
        "paired",
        "sidecar_alone",
    ]


def test_rejected_matrices_are_quarantined_with_their_reason(spark, tmp_path):
    source = StreamingSource(tmp_path, ["matrix_files"])
    source.deliver(matrix_files=[matrix(1, hour=0), matrix(2, hour=0, cell="inf")])
    job = MatrixIngest(stream_archive(spark, source.data_dir), source.output_dir)
    job.catch_up()
    (rejected,) = job.store.read("quarantine").collect()
    assert (rejected.path, rejected.reason) == (matrix(2, hour=0)["path"], "bad_cell")
    assert job.store.read("edges").count() == 21
