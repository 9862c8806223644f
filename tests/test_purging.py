"""Test that purging subjects from a stored archive deletes all their data and matches a fresh load without them."""

import shutil
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from edgewise import cli
from edgewise.errors import EdgewiseError, IncompleteOutputError
from edgewise.incremental import archive_store
from edgewise.incremental.archive_store import ArchiveStore
from edgewise.operators.design import numeric
from edgewise.operators.study import Study
from edgewise.plans.cohorts import cohort_as_of, cohort_history
from edgewise.plans.loading import purge_withdrawn
from edgewise.runtime import run_concurrently
from edgewise.sources.archive import open_archive
from edgewise.sources.tables import read_table
from tests import made_up
from tests.compare import assert_frames_close
from tests.jobs import CONNECTOME_KEYS, settings
from tests.naive.archive import NaiveArchive

# The derived column does not affect results, but a refit must be able to load it from the store.
STUDY = Study(derived=[numeric("months", "12 * age")])
# Covers the subject with a third of all files, some with bad files, a strategy's only subject, and all Wide20 patients.
WITHDRAWN_SUBJECTS = {
    f"sub-{k:03d}" for k in (0, 9, 12, 33, *range(1, 25, 5), *range(3, 25, 5))
}


def read_parquet_tables(folder):
    def normalize(value):
        return round(value, 8) + 0.0 if isinstance(value, float) else value

    return {
        table.name: sorted(
            repr(list(map(normalize, row.values())))
            for row in pq.read_table(table).to_pylist()
        )
        for table in Path(folder).glob("*.parquet")
    }


@pytest.fixture(scope="module")
def others_dir(tmp_path_factory):
    """Write an archive that excludes withdrawn subjects and subjects missing from the participants table."""
    tables = made_up.make_archive_tables()
    folder = tmp_path_factory.mktemp("others")
    subject_rows = [
        ("sub-" + (row["participant_id"] or "").removeprefix("sub-"), row)
        for row in tables["participants"]
    ]
    retained_subjects = {subject for subject, _ in subject_rows} - WITHDRAWN_SUBJECTS
    tables["participants"] = [
        row for subject, row in subject_rows if subject in retained_subjects
    ]
    for name in ("sidecar_files", "matrix_files"):
        tables[name] = [
            row
            for row in tables[name]
            if row["path"].split("/")[1] in retained_subjects
        ]
    return made_up.write_tables(folder, **tables)


@pytest.fixture(scope="module")
def loads(spark, data_dir, others_dir, tmp_path_factory):
    def load_store(source_dir, folder):
        ArchiveStore(spark, str(folder)).load(open_archive(spark, source_dir), STUDY)
        return folder

    full_dir = tmp_path_factory.mktemp("whole")
    fresh_dir = tmp_path_factory.mktemp("fresh")
    return run_concurrently(
        spark,
        lambda: load_store(data_dir, full_dir),
        lambda: load_store(others_dir, fresh_dir),
    )


@pytest.fixture
def store_dir(loads, tmp_path):
    return str(shutil.copytree(loads[0], tmp_path / "store"))


def assert_matches_fresh_load(store_dir, fresh_dir):
    assert read_parquet_tables(store_dir) | {
        "erasures.parquet": []
    } == read_parquet_tables(fresh_dir)
    store_dump = "".join(
        repr(pq.read_table(part).to_pylist())
        for part in Path(store_dir).rglob("part-*.parquet")
    )
    assert not [
        subject for subject in {*WITHDRAWN_SUBJECTS, "sub-065"} if subject in store_dump
    ]


def test_purge_matches_fresh_load_and_is_idempotent(
    spark, store_dir, loads, others_dir, naive_archive
):
    participants = read_table(spark, others_dir, "participants")
    expected = naive_archive.purge_withdrawn(NaiveArchive(others_dir))
    assert "Wide20" in set(
        pd.read_parquet(f"{store_dir}/study_results.parquet")["atlas"]
    )
    assert_frames_close(
        purge_withdrawn(spark, store_dir, participants), expected, ["strategy", "atlas"]
    )
    assert_matches_fresh_load(store_dir, loads[1])
    assert "Wide20" not in set(
        pd.read_parquet(f"{store_dir}/study_results.parquet")["atlas"]
    )
    after_first_purge = read_parquet_tables(store_dir)
    ArchiveStore(spark, store_dir).purge(participants)
    assert read_parquet_tables(store_dir) == after_first_purge


def test_interrupted_purge_completes_on_retry(
    spark, store_dir, loads, others_dir, monkeypatch
):
    def write_partial_edges_then_fail(spark, folder, tables):
        if folder != store_dir:
            return original_write(spark, folder, tables)
        original_write(
            spark,
            folder,
            {
                "participants": tables["participants"],
                "run_edges": tables["run_edges"].limit(1),
            },
        )
        raise InterruptedError

    original_write = archive_store._write
    store = ArchiveStore(spark, store_dir)
    participants = read_table(spark, others_dir, "participants")
    expected_erasures = store.preview_purge(participants).toPandas()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive_store, "_write", write_partial_edges_then_fail)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            store.purge(participants)
    with pytest.raises(IncompleteOutputError, match="stopped midway"):
        open_archive(spark, store_dir)
    store.purge(participants)
    assert_matches_fresh_load(store_dir, loads[1])
    assert_frames_close(
        store.table("erasures").drop("purge"), expected_erasures, ["strategy", "atlas"]
    )


def test_cli_previews_and_runs_purge(spark, data_dir, tmp_path):
    ArchiveStore(spark, store_path := str(tmp_path / "store")).load(
        open_archive(spark, data_dir)
    )
    (tmp_path / "sheet.tsv").write_text(
        "participant_id\tdiagnosis\tgender\tage\n002\tCTRL\tF\t30\n"
    )
    command = ["purge", store_path, "--phenotype", str(tmp_path / "sheet.tsv")]
    before = read_parquet_tables(store_path)
    assert (
        cli.main([*command, "--dry-run"]) == 0
        and read_parquet_tables(store_path) == before
    )
    assert cli.main(command) == 0
    assert {
        row.subject for row in open_archive(spark, store_path).listing().collect()
    } == {"sub-002"}


def test_purge_rejects_folder_of_raw_tables(spark, data_dir):
    with pytest.raises(EdgewiseError, match="not a store"):
        purge_withdrawn(spark, data_dir, read_table(spark, data_dir, "participants"))


def test_cohort_history_supports_point_in_time_queries(spark, data_dir, tmp_path):
    for _ in range(2):
        history = cohort_history(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    valid_from = (
        history.query("status == 'member'")["valid_from"]
        .sort_values()
        .iloc[40]
        .to_pydatetime()
    )
    for as_of in (
        valid_from - timedelta(microseconds=1),
        valid_from,
        made_up.START_TIME + timedelta(days=9_999),
    ):
        snapshot = NaiveArchive(
            data_dir, keep=lambda file, as_of=as_of: file["received_at"] <= as_of
        )
        assert_frames_close(
            cohort_as_of(spark, str(tmp_path), as_of).select(CONNECTOME_KEYS),
            snapshot.eligible_subjects(),
            CONNECTOME_KEYS,
        )
    assert (
        cli.main(
            ["freeze", str(tmp_path), str(tmp_path / "frozen"), "--at", "2060-01-01"]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "frozen" / "cohort")) == len(
        snapshot.eligible_subjects()
    )
