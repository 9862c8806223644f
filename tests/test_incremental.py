"""Tests that incremental merges, resumed runs and refreshes match a full recomputation."""

from datetime import datetime, timezone

import numpy as np
import pytest

from edgewise.filesystem import HadoopDirectory
from edgewise.incremental.averages import AverageStore
from edgewise.incremental.sweeps import SweepStore
from edgewise.plans.cohorts import update_averages
from edgewise.plans.strategies import refresh_sweep, resume_sweep
from edgewise.sinks import versioned
from edgewise.sinks.versioned import TableSpec, VersionedStore
from edgewise.sources.archive import open_archive
from tests import compare, made_up
from tests.jobs import JOB_KEYS
from tests.naive.archive import NaiveArchive

CUTOFF_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)
BEFORE_CUTOFF_PREDICATE = f"received_at < TIMESTAMP '{CUTOFF_TIME.isoformat()}'"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def crash(*_):
    raise RuntimeError("made-up crash")


def test_late_runs_are_merged_exactly_once_after_crash(
    spark, data_dir, naive_archive, tmp_path
):
    archive = open_archive(spark, data_dir)
    store = AverageStore(spark, str(tmp_path))
    early_reference = NaiveArchive(
        data_dir, keep=lambda file: file["received_at"] < CUTOFF_TIME
    )
    store.merge(archive.only_files(BEFORE_CUTOFF_PREDICATE))
    late_archive = archive.only_files(f"NOT {BEFORE_CUTOFF_PREDICATE}")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(HadoopDirectory, "touch", crash)
        store.merge(late_archive)
    compare.assert_frames_close(
        store.averages().drop("outcome"),
        early_reference.average_runs(),
        JOB_KEYS["average_runs"],
    )

    def get_expected_outcome(row):
        n_before, n_after = (
            len(reference.ok_matrices_of.get(row[:3], []))
            for reference in (early_reference, naive_archive)
        )
        return (
            "inserted"
            if n_before == 0
            else "unchanged" if n_before == n_after else "updated"
        )

    expected = naive_archive.average_runs()
    expected["outcome"] = [
        get_expected_outcome(row) for row in expected.itertuples(index=False)
    ]
    assert expected["outcome"].nunique() == 3
    compare.assert_frames_close(
        update_averages(spark, late_archive, str(tmp_path)),
        expected,
        JOB_KEYS["average_runs"],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert store.merge(archive) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_skips_already_ingested_files(spark, data_dir, naive_archive, tmp_path):
    archive = open_archive(spark, data_dir)
    store = AverageStore(spark, str(tmp_path))
    merged_counts = store.merge(
        archive.only_files(BEFORE_CUTOFF_PREDICATE)
    ), store.merge(archive)
    assert all(merged_counts) and sum(merged_counts) == len(
        naive_archive.validate_matrices()
    )
    compare.assert_frames_close(
        store.averages().drop("outcome"),
        naive_archive.average_runs(),
        JOB_KEYS["average_runs"],
    )


def test_crashed_sweep_preserves_completed_strategies_by_default(
    spark, data_dir, tmp_path, monkeypatch
):
    run_wave = SweepStore._run_wave

    def fail_after_first_wave(store, *args):
        return crash() if store.folder.exists("records") else run_wave(store, *args)

    monkeypatch.setattr(SweepStore, "_run_wave", fail_after_first_wave)
    with pytest.raises(RuntimeError):
        resume_sweep(spark, data_dir, str(tmp_path))
    assert SweepStore(spark, str(tmp_path)).records().count() == 4


def test_resumed_sweep_skips_completed_strategies(
    spark, data_dir, naive_archive, tmp_path
):
    class FailingSweepStore(SweepStore):
        def save(self, table, df):
            should_fail = self.folder.exists("records")
            super().save(table, df.limit(5) if should_fail else df)
            if should_fail:
                crash()

    archive = open_archive(spark, data_dir)
    store = SweepStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError):
        FailingSweepStore(spark, str(tmp_path)).sync(
            archive, archive.strategies, per_wave=2
        )
    assert {row.strategy for row in store.results().collect()} == {"Plain"}
    completed_mtimes = get_file_mtimes(tmp_path / "results" / "strategy=Plain")

    summary = compare.to_pandas(
        resume_sweep(spark, archive, str(tmp_path))
    ).sort_values("strategy")
    assert summary[["strategy", "attempt", "status", "n_edges"]].values.tolist() == [
        ["Combined", 1, "failed", 0],
        ["Plain", 1, "done", 21],
        ["PlainGlobal", 2, "done", 21],
        ["Rigid", 2, "done", 21],
        ["Tiny", 2, "failed", 0],
        ["Unused", 2, "failed", 0],
    ]
    compare.assert_frames_close(
        store.results(), naive_archive.strategy_sweep(), JOB_KEYS["strategy_sweep"]
    )
    assert get_file_mtimes(tmp_path / "results" / "strategy=Plain") == completed_mtimes

    mtimes_before = get_file_mtimes(tmp_path)
    assert store.sync(archive, archive.strategies) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_refresh_reruns_only_strategies_with_new_files(
    spark, data_dir, naive_archive, tmp_path
):
    archive = open_archive(spark, data_dir)
    output = tmp_path / "sweep"
    without_global = archive.only_files("NOT contains(path, 'PlainGlobal')")
    SweepStore(spark, str(output)).sync(without_global, archive.strategies)
    mtimes_before = get_file_mtimes(output / "results" / "strategy=Plain")

    tables = made_up.make_archive_tables()
    rigid_sidecars = [
        file for file in tables["sidecar_files"] if "Rigid" in file["path"]
    ]
    tables["sidecar_files"] += [
        made_up.make_file_row(f"late/{file['path']}", "{}") for file in rigid_sidecars
    ]
    updated_dir = made_up.write_tables(tmp_path / "grown", **tables)
    changes = refresh_sweep(spark, updated_dir, str(output))

    keys = JOB_KEYS["strategy_sweep"]
    updated_results = NaiveArchive(updated_dir).strategy_sweep()
    expected = naive_archive.strategy_sweep().query("strategy != 'PlainGlobal'")
    expected = expected.merge(updated_results, "outer", keys, suffixes=("_before", ""))
    was_significant = expected["qval_before"] <= 0.05
    is_significant = expected["qval"] <= 0.05
    expected["finding"] = np.select(
        [was_significant & is_significant, is_significant, was_significant],
        ["kept", "gained", "lost"],
        "none",
    )
    assert expected["finding"].nunique() == 4 and "Rigid" not in set(
        updated_results["strategy"]
    )
    compare.assert_frames_close(changes, expected, keys)
    compare.assert_frames_close(
        SweepStore(spark, str(output)).results(), updated_results, keys
    )
    assert get_file_mtimes(output / "results" / "strategy=Plain") == mtimes_before


def test_versioned_tables_upsert_append_replace_and_compact(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    schema = "key int, note string, amount bigint"
    tables = {
        "keyed": TableSpec(schema, ["key"], {"amount": "sum(amount)"}),
        "log": TableSpec(schema),
        "last": TableSpec(schema),
    }
    store = VersionedStore(spark, str(tmp_path), **tables)
    assert store.version() == -1 and store.read("keyed").isEmpty()
    changes = [
        (1, "'first'", 1),
        (2, "'other'", 10),
        (1, "'second'", 2),
        (2, "string(NULL)", 20),
    ]
    for version, (key, note, amount) in enumerate(changes):
        change_df = spark.sql(
            f"SELECT {key} AS key, {note} AS note, {amount}L AS amount"
        )
        store.commit(
            version,
            add={"keyed": change_df, "log": change_df},
            replace={"last": change_df},
        )
    assert sorted(map(tuple, store.read("keyed").collect())) == [
        (1, "second", 3),
        (2, None, 30),
    ]
    assert len(store.read("keyed").inputFiles()) == 2
    assert (store.read("log").count(), store.read("last").count()) == (4, 1)
    with pytest.raises(ValueError, match="already"):
        store.commit(3, add={"log": change_df})
