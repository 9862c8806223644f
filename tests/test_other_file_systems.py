"""Test outputs and stores on file systems accessible only through Hadoop, such as HDFS or an object store."""

import pytest

from edgewise.plans.cohorts import update_averages
from edgewise.sources import walking
from edgewise.sources.folders import list_tree, read_tree
from edgewise.task_files import list_folders
from tests import made_up
from tests.compare import assert_frames_close
from tests.jobs import JOB_KEYS, run_job


def test_remote_result_files_match_local_and_overwrite_stale_files(
    spark, data_dir, tmp_path, remote
):
    def read_tsv_files(folder):
        return {
            path.name: path.read_bytes() for path in (tmp_path / folder).glob("*.tsv")
        }

    local_result = run_job(
        spark, "write_result_matrices", data_dir, output_dir=str(tmp_path / "direct")
    )
    (tmp_path / "renamed").mkdir()
    (tmp_path / "renamed" / min(read_tsv_files("direct"))).write_text("stale")
    remote_result = run_job(
        spark, "write_result_matrices", data_dir, output_dir=f"{remote}/renamed"
    )
    assert read_tsv_files("renamed") == read_tsv_files("direct")
    assert_frames_close(remote_result, local_result, JOB_KEYS["write_result_matrices"])
    assert not list(tmp_path.rglob("_staging-*"))


def test_hidden_folders_and_empty_files_are_read(spark, tmp_path, remote):
    contents = {
        f"{folder}/sub-1_timeseries.json": folder[2:]
        for folder in ("a", "_b", "a/.c/d", "_b/_e")
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    files = read_tree(spark, remote, "timeseries.json").collect()
    assert sorted(
        (file.path.removeprefix(f"{remote}/"), file.content) for file in files
    ) == sorted(contents.items())


@pytest.mark.parametrize("name", ["write_result_matrices", "write_edge_table"])
def test_rerun_returns_and_publishes_only_current_families(
    spark, data_dir, tmp_path, remote, name
):
    first_result = run_job(spark, name, data_dir, output_dir=f"{remote}/out")
    removed_id = first_result["study_id"].min()
    edge_tests = [row for row in made_up.edge_tests() if row["study_id"] != removed_id]
    subset_dir = made_up.write_tables(
        tmp_path / "fewer", edge_tests=edge_tests, atlas_files=made_up.atlas_files()
    )
    for file in list(tmp_path.glob(f"out/study-{removed_id}_*")):
        file.with_name(file.name.replace("study-", "study-77")).write_bytes(
            file.read_bytes()
        )
    rerun_result = run_job(spark, name, subset_dir, output_dir=f"{remote}/out")
    assert_frames_close(
        rerun_result,
        first_result[first_result["study_id"] != removed_id],
        JOB_KEYS[name],
    )
    assert not list(tmp_path.glob(f"out/study-{removed_id}_*"))
    assert (
        len(list(tmp_path.glob("out/study-77*")))
        == len(list(tmp_path.glob("out/superseded/*/study-*")))
        > 0
    )


def test_remote_versioned_store_update_is_idempotent(
    spark, data_dir, naive_archive, remote
):
    update_averages(spark, data_dir, f"{remote}/averages")
    rerun_df = update_averages(spark, data_dir, f"{remote}/averages")
    assert_frames_close(
        rerun_df,
        naive_archive.average_runs().assign(outcome="unchanged"),
        JOB_KEYS["average_runs"],
    )


@pytest.mark.parametrize("budget", [3, 5_000])
def test_distributed_listing_is_independent_of_task_budget(
    spark, tmp_path, remote, monkeypatch, budget
):
    monkeypatch.setattr(walking, "ENTRIES_PER_TASK", budget)
    folders = ["flat"] * 3_000 + [f"site:{k % 4}/person [{k}]*/func" for k in range(60)]
    names = [f"{folder}/sub-{k}_timeseries.json" for k, folder in enumerate(folders)]
    for name in [*names, "flat/notes.txt"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    (tmp_path / "flat" / "loop").symlink_to(tmp_path)
    (tmp_path / "flat" / "sub-gone_timeseries.json").symlink_to(tmp_path / "nowhere")
    listing = list_tree(spark, remote, ["timeseries.json"])
    assert listing.inputFiles() == []
    assert sorted((row.path, row.n_bytes) for row in listing.collect()) == sorted(
        (f"{remote}/{n}", 2) for n in names
    )


def test_listing_task_defers_folders_over_budget(spark, tmp_path, remote):
    for k in range(50):
        (tmp_path / f"sub-{k}").mkdir()
    entries = list_folders(
        spark.sql(f"SELECT '{remote}/' AS path"), ".*", budget=10
    ).collect()
    assert sorted(map(tuple, entries)) == sorted(
        (f"{remote}/sub-{k}/", None, None) for k in range(50)
    )


def test_read_tree_traverses_hadoop_mount_points(spark, tmp_path, remote):
    (tmp_path / "sub-1_timeseries.json").write_text("{}")
    (file,) = read_tree(
        spark, remote.removesuffix("made-up-mount"), "timeseries.json"
    ).collect()
    assert (file.path, file.content) == (f"{remote}/sub-1_timeseries.json", "{}")
