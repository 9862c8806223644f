"""Tests that the cost of a micro-batch scales with its size rather than with the accumulated state."""

from itertools import product
from unittest.mock import Mock

import pytest

from edgewise.incremental import sweeps
from edgewise.operators.groups import DEFAULT_COMPARISON
from edgewise.sinks.versioned import TableSpec, VersionedStore
from edgewise.sources.archive import open_archive
from edgewise.sources.tables import read_table
from edgewise.streaming.files import FilePairing
from edgewise.streaming.results import IncrementalStudy
from tests import compare
from tests.naive.biobank import EDGE_KEYS


def test_small_commits_do_not_rewrite_large_initial_commit(spark, tmp_path):
    tables = {
        "totals": TableSpec("id bigint, n bigint", keys=["id"], combine={"n": "sum(n)"})
    }
    store = VersionedStore(spark, str(tmp_path), **tables)
    for version, size in enumerate([5_000] + [2] * 20):
        store.commit(
            version,
            add={"totals": spark.range(0, size, 1, 1).selectExpr("id", "1L AS n")},
        )
    assert spark.read.parquet(f"{tmp_path}/data/*/totals").count() == 5_000 + 2 * 20
    reloaded_df = VersionedStore(spark, str(tmp_path), **tables).read(
        "totals", only=spark.range(1, 3).hint("broadcast")
    )
    assert len(reloaded_df.inputFiles()) < 8 and dict(reloaded_df.collect()) == {
        1: 21,
        2: 1,
    }


def test_incremental_study_updates_only_subjects_in_batch(
    spark, data_dir, naive_bank, tmp_path
):
    updated_subject_counts = []

    class IncrementalStudySpy(IncrementalStudy):
        def _revise(self, current_df, strips):
            updated_subject_counts.append(
                strips.select("subject_id").distinct().count()
            )
            return super()._revise(current_df, strips)

    edges_df = read_table(spark, data_dir, "bank_edges")
    subjects_df = read_table(spark, data_dir, "bank_subjects")
    late_subject_ids = naive_bank.sample.index[:10].tolist()
    late_predicate = f"subject_id IN {tuple(late_subject_ids)} AND roi_i < 3"
    initial_job = IncrementalStudy(
        edges_df, str(tmp_path), subjects_df.filter("age > 40"), DEFAULT_COMPARISON
    )
    initial_job.apply(edges_df.filter(f"NOT ({late_predicate})"), 0)
    # Restarting with a different phenotype table forces the job to reprocess all subjects once.
    job = IncrementalStudySpy(edges_df, str(tmp_path), subjects_df, DEFAULT_COMPARISON)
    for version, (subject_id, parity) in enumerate(
        product(late_subject_ids, range(2)), start=1
    ):
        job.apply(
            edges_df.filter(
                f"{late_predicate} AND subject_id = {subject_id} AND roi_j % 2 = {parity}"
            ),
            version,
        )
    assert updated_subject_counts[0] > 100 and updated_subject_counts[1:] == [1] * 19
    rewritten_df = (
        spark.read.parquet(f"{tmp_path}/data/*/sums")
        .filter("_version > 0")
        .select("subject_id")
        .distinct()
    )
    assert sorted(row.subject_id for row in rewritten_df.collect()) == sorted(
        late_subject_ids
    )
    compare.assert_frames_close(job.results(), naive_bank.stream_edge_glm(), EDGE_KEYS)


def test_pairing_small_batches_does_not_rewrite_overdue_table(
    spark, data_dir, tmp_path
):
    def make_file_events(start, end, hour, kind):
        timestamp = f"timestamp_seconds({3_600 * hour})"
        time_exprs = (
            f"IF({kind == file_kind}, {timestamp}, NULL) AS {file_kind}_at"
            for file_kind in ("sidecar", "matrix")
        )
        return spark.range(start, end, 1, 1).selectExpr(
            "string(id) AS stem", *time_exprs
        )

    job = FilePairing(open_archive(spark, data_dir), str(tmp_path))
    job.apply(
        make_file_events(0, 5_000, 0, "sidecar").union(
            make_file_events(0, 1, 100, "matrix")
        ),
        0,
    )
    for version in range(1, 21):
        job.apply(make_file_events(version, version + 1, 1, "matrix"), version)
    assert spark.read.parquet(f"{tmp_path}/data/*/overdue").count() == 4_999
    assert spark.read.parquet(f"{tmp_path}/data/*/waiting").isEmpty()
    counts = dict(job.runs().groupBy("status").count().collect())
    assert counts == {"paired": 20, "sidecar_alone": 4_980, "matrix_alone": 1}


def test_sweep_wave_parses_only_filenames_for_its_strategies(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sweeps,
        "StudyBatch",
        batch_mock := Mock(side_effect=RuntimeError("made-up stop")),
    )
    archive = open_archive(spark, data_dir)
    with pytest.raises(RuntimeError, match="made-up stop"):
        sweeps.SweepStore(spark, str(tmp_path)).sync(archive, ["Plain"])
    batch_paths = {row.path for row in batch_mock.call_args.args[0].listing().collect()}
    strategy_paths = {
        row.path for row in archive.listing("strategy = 'Plain'").collect()
    }
    assert (
        strategy_paths
        and strategy_paths <= batch_paths
        and all("feature-Plain_" in path for path in batch_paths)
    )
