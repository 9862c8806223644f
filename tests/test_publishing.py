"""Test that tasks commit result files and that output is marked complete only after a fully successful run."""

import zlib
from unittest.mock import Mock

import pytest

from edgewise import cli
from edgewise.errors import IncompleteOutputError
from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal_array
from edgewise.sinks import text_files
from edgewise.sinks.text_files import (
    Destination,
    find_damaged_files,
    list_published_files,
    write_text_files,
)
from edgewise.task_files import move_files, write_staged


class SimulatedInterruption(Exception):
    pass


def make_lines_df(spark, file_ids, text):
    files = spark.sql(
        f"SELECT explode({literal_array(f'd{k % 2}/{k}.tsv' for k in file_ids)}) AS file"
    )
    return files.selectExpr(
        "file", f"stack(2, 1, 'é', 0, '{text}') AS (position, line)"
    )


def read_published_files(folder):
    return {
        int(path.stem): path.read_text().split()[0] for path in folder.glob("d?/*.tsv")
    }


def test_manifest_lists_written_files_with_size_and_checksum(spark, tmp_path, remote):
    write_text_files(make_lines_df(spark, [1, 2], "first"), Destination(remote, "job"))
    content = "first\né\n".encode()
    assert (tmp_path / "d1" / "1.tsv").read_bytes() == content
    expected = [
        (name, len(content), zlib.crc32(content)) for name in ("d0/2.tsv", "d1/1.tsv")
    ]
    assert (
        sorted(
            map(
                tuple, list_published_files(spark, Destination(remote, "job")).collect()
            )
        )
        == expected
    )


def test_driver_file_operations_do_not_scale_with_file_count(
    spark, tmp_path, remote, monkeypatch
):
    path_spy = Mock(side_effect=HadoopDirectory._path)
    n_operations = []
    monkeypatch.setattr(
        HadoopDirectory, "_path", lambda folder, name: path_spy(folder, name)
    )
    for n_files in (2, 120):
        write_text_files(
            make_lines_df(spark, range(n_files), "text"),
            Destination(f"{remote}/{n_files}", "job"),
        )
        n_operations.append(path_spy.call_count)
        assert len(read_published_files(tmp_path / str(n_files))) == n_files
    assert n_operations[1] == 2 * n_operations[0]


@pytest.mark.parametrize("stopped", ["writing reports", "renaming"])
def test_interrupted_rerun_is_reported_as_incomplete(
    spark, tmp_path, monkeypatch, stopped
):
    def move_odd_files_then_fail(moves):
        move_files(moves.filter("target LIKE '%/d1/%'")).collect()
        raise SimulatedInterruption

    destination = Destination(str(tmp_path), "job")
    write_text_files(make_lines_df(spark, [1, 2, 4], "first"), destination)
    assert cli.main(["verify", str(tmp_path)]) == 0
    report_writers = (
        [Mock(side_effect=SimulatedInterruption)]
        if stopped == "writing reports"
        else []
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(text_files, "move_files", move_odd_files_then_fail)
        write_text_files(
            make_lines_df(spark, [1, 2, 3], "second"), destination, *report_writers
        )
    partial_output = {1: "second", 3: "second"} if stopped == "renaming" else {}
    assert (
        read_published_files(tmp_path)
        == dict.fromkeys([1, 2, 4], "first") | partial_output
    )
    with pytest.raises(IncompleteOutputError, match="has not finished"):
        list_published_files(spark, destination)
    assert cli.main(["verify", str(tmp_path)]) == 1

    write_text_files(make_lines_df(spark, [2], "third"), destination)
    assert (
        read_published_files(tmp_path) == {2: "third"}
        and cli.main(["verify", str(tmp_path)]) == 0
    )
    assert len(list(tmp_path.glob("superseded/*/d?/*.tsv"))) == len(
        {1, 4, *partial_output}
    )
    assert not list(tmp_path.glob("_staging-*"))


def test_detects_modified_files_missing_files_and_truncated_manifest(spark, tmp_path):
    destination = Destination(str(tmp_path), "job")
    write_text_files(make_lines_df(spark, [1, 2, 3], "first"), destination)
    (tmp_path / "d1" / "1.tsv").write_text("fifth\né\n")
    (tmp_path / "d0" / "2.tsv").unlink()
    assert sorted(
        row.file for row in find_damaged_files(spark, destination).collect()
    ) == ["d0/2.tsv", "d1/1.tsv"]
    next(tmp_path.rglob(text_files.MANIFEST_FILE)).write_text('{"files"')
    with pytest.raises(IncompleteOutputError):
        list_published_files(spark, destination)


def test_failed_file_move_fails_the_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        text_files,
        "move_files",
        lambda moves: moves.selectExpr("*", "false AS arrived"),
    )
    with pytest.raises(IncompleteOutputError, match="1 of 1 files"):
        write_text_files(
            make_lines_df(spark, [1], "first"), Destination(str(tmp_path), "job")
        )
    assert not list(tmp_path.rglob(text_files.MANIFEST_FILE))


def test_move_files_is_idempotent_on_retry(spark, tmp_path, remote):
    (tmp_path / "staged").write_text("text")
    moved_df = move_files(
        spark.sql(f"SELECT '{remote}/staged' AS path, '{remote}/new/final' AS target")
    )
    assert [moved_df.first().arrived for _ in range(2)] == [True, True]
    assert (tmp_path / "new" / "final").read_text() == "text"


def test_write_staged_fails_when_folder_is_not_shared_with_driver(spark, tmp_path):
    staged_df = write_staged(
        spark.sql("SELECT 'a.tsv' AS file, binary('text') AS content"),
        f"{tmp_path}/elsewhere",
    )
    with pytest.raises(Exception, match="must be shared"):
        staged_df.collect()
    assert not (tmp_path / "elsewhere").exists()


def test_streaming_query_leaves_no_duplicate_jar_unavailable_to_new_executors(
    spark, tmp_path
):
    write_text_files(
        make_lines_df(spark, [1], "text"), Destination(str(tmp_path), "job")
    )
    spark.readStream.text(f"{tmp_path}/d1").writeStream.trigger(
        availableNow=True
    ).start(format="noop", checkpointLocation=f"{tmp_path}/stream").awaitTermination()
    assert spark._jsc.sc().listJars().toString().count("edgewise-task-files") == 1
