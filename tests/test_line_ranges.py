"""Test that reading large matrices and quoted sheets in line-aligned byte ranges matches whole-file reads."""

import csv
import io
import random

import numpy as np
import pandas as pd
import pytest

from edgewise.incremental.averages import AverageStore
from edgewise.plans.ingest import validate_matrices
from edgewise.sources import matrices, sheets
from edgewise.sources.archive import Archive, open_archive
from edgewise.sources.sheets import read_sheet
from edgewise.sources.walking import split_into_byte_ranges, read_ranges
from tests import made_up
from tests.compare import assert_frames_close, to_pandas
from tests.jobs import JOB_KEYS, run_job, submit_selected_jobs


@pytest.mark.parametrize("range_bytes", [1, 4, 7])
def test_every_line_is_read_by_exactly_one_range(spark, tmp_path, remote, range_bytes):
    content = "\n\nab\r\né漢字 and a long line\nc\n\nno end".encode()
    (tmp_path / "lines").write_bytes(content)
    file_df = spark.sql(f"SELECT '{remote}/lines' AS path, {len(content)}L AS n_bytes")
    chunks = [
        bytes(row.content)
        for row in sorted(
            read_ranges(split_into_byte_ranges(file_df, range_bytes)).collect()
        )
    ]
    assert [
        line for chunk in chunks for line in chunk.splitlines(keepends=True)
    ] == content.splitlines(keepends=True)


@pytest.fixture(scope="module")
def in_pieces(request, spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("ranges")
    sources = {
        "tables": data_dir,
        "tree": Archive.from_files(spark, *made_up.write_tree(root)),
    }

    def run(name):
        result = run_job(spark, name[1], sources[name[0]])
        return (
            result.assign(path=result["path"].str.removeprefix(f"file:{root}/"))
            if "path" in result
            else result
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matrices, "PIECE_CELLS", 7)
        patch.setattr(matrices, "RANGE_BYTES", 45)
        return submit_selected_jobs(request, run)


@pytest.mark.parametrize(
    "name",
    [
        *(
            (source, job)
            for source in ("tables", "tree")
            for job in ("read_matrices", "stack_subjects")
        ),
        *((source, "validate_matrices") for source in ("tables", "tree")),
        ("tree", "eligible_subjects"),
        ("tree", "average_runs"),
        ("tables", "edge_coverage"),
        ("tables", "stream_ingest_matrices"),
    ],
    ids=": ".join,
)
def test_chunked_matrices_match_reference_statuses_and_edges(
    name, in_pieces, naive_archive
):
    assert_frames_close(
        in_pieces[name].result(), getattr(naive_archive, name[1])(), JOB_KEYS[name[1]]
    )


def make_archive(spark, folder, source, contents, n_rois):
    """Build an archive with one matrix per item in ``contents``, numbering the subjects in that order."""
    files = {
        f"sub-{k}_feature-A_desc-correlation_matrix.tsv": content
        for k, content in enumerate(contents)
    }
    labels = "1\tRegion\n" * n_rois
    if source == "tables":
        rows = [made_up.make_file_row(*file) for file in files.items()]
        atlases = [{"atlas": "Core12", "content": labels}]
        return open_archive(
            spark, made_up.write_tables(folder, matrix_files=rows, atlas_files=atlases)
        )
    for name, content in {**files, "labels.tsv": labels}.items():
        (folder / name).write_text(content)
    return Archive.from_files(
        spark, str(folder), "", {"Core12": f"{folder}/labels.tsv"}
    )


def as_tsv(square):
    return pd.DataFrame(square).to_csv(sep="\t", header=False, index=False)


@pytest.mark.parametrize("source", ["tables", "tree"])
def test_row_size_is_bounded_for_large_atlas(spark, tmp_path, source):
    n_rois = 900
    matrix = (
        np.random.default_rng(8).uniform(-1, 1, (n_rois, n_rois)).astype(np.float32)
    )
    valid_tsv = as_tsv(matrix)
    contents = {
        "ok": valid_tsv,
        "bad_cell": valid_tsv[:-2] + "x\n",
        "bad_shape": valid_tsv + valid_tsv[: valid_tsv.index("\n")],
    }
    archive = make_archive(spark, tmp_path, source, contents.values(), n_rois)
    parsed = to_pandas(
        archive.matrices().select("subject", "status", "first_edge", "edges")
    )
    assert parsed.sort_values("subject")["status"].dropna().tolist() == list(contents)
    chunks = parsed.sort_values("first_edge")["edges"].dropna()
    np.testing.assert_array_equal(
        np.concatenate(chunks.tolist()), matrix[np.triu_indices(n_rois, 1)]
    )
    assert chunks.map(len).max() < 100_000


@pytest.mark.parametrize("source", ["tables", "tree"])
def test_detects_single_cell_asymmetry_across_ranges(spark, tmp_path, source):
    n_rois = 400
    upper = np.triu(
        np.random.default_rng(9).uniform(-1, 1, (n_rois, n_rois)).astype(np.float32), 1
    )
    upper[0, 399], upper[3, 350], upper[5, 390] = np.nan, 1.5, 0
    symmetric = upper + upper.T + 7 * np.eye(n_rois, dtype=np.float32)
    symmetric[390, 5] = -0.0
    perturbed, with_nan, swapped = (symmetric.copy() for _ in range(3))
    perturbed[398, 1], with_nan[398, 1] = (
        np.nextafter(perturbed[398, 1], np.float32(2)),
        np.nan,
    )
    swapped[398, [1, 2]] = swapped[398, [2, 1]]
    contents = list(
        map(as_tsv, (symmetric, perturbed, with_nan, swapped, symmetric[1:]))
    )
    actual = sorted(
        validate_matrices(
            spark, make_archive(spark, tmp_path, source, contents, n_rois)
        ).collect()
    )
    assert min(map(len, contents)) > matrices.RANGE_BYTES
    assert [row[1:] for row in actual] == [
        ("ok", 1, 1, True),
        *[("ok", 1, 1, False)] * 3,
        ("bad_shape", *[None] * 3),
    ]


def test_average_store_merges_tree_in_ranges_and_skips_ingested_files(
    spark, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(matrices, "RANGE_BYTES", 200)
    run_matrices = (
        np.random.default_rng(10).uniform(-1, 1, (2, 12, 12)).astype(np.float32)
    )
    tree = tmp_path_factory.mktemp("tree")
    store = AverageStore(spark, str(tmp_path_factory.mktemp("averages")))
    assert (
        store.merge(make_archive(spark, tree, "tree", [as_tsv(run_matrices[0])], 12))
        == 1
    )
    updated_archive = make_archive(spark, tree, "tree", map(as_tsv, run_matrices), 12)
    assert updated_archive.matrix_paths().count() == 2
    # The already ingested file is still listed, but opening it would now fail.
    next(tree.glob("sub-0_*")).unlink()
    assert (store.merge(updated_archive), store.merge(updated_archive)) == (1, 0)
    values = to_pandas(store.averages()).sort_values(["subject", "edge_index"])["value"]
    np.testing.assert_array_equal(
        values,
        np.concatenate([matrix[np.triu_indices(12, 1)] for matrix in run_matrices]),
    )


def make_synthetic_spreadsheet(n_rows, line_ending):
    """Return the bytes of a quoted TSV file and its expected rows.

    The notes contain line breaks, tabs and quotes. Some span multiple byte ranges, and some resemble data rows.
    """
    rng, buffer = random.Random(3), io.StringIO()
    fragments = ["\n", "\n\n", "\t", '"', '""', "é", "sub-9\tCTRL\n", "moved " * 3]
    notes = [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 5, 80])))
        for _ in range(n_rows)
    ]
    rows = [(f"{k:04d}", note, notes[k - 1]) for k, note in enumerate(notes)]
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerows(
        [("participant_id", "notes\nso far", "a.b"), *rows]
    )
    buffer.write('\nshort\t5\'11"\n\nempty\t""\t\nlast\tno\t"line\nend"')
    rows += [
        ("short", "5'11\"", None),
        ("empty", None, None),
        ("last", "no", "line\nend"),
    ]
    return buffer.getvalue().replace("\n", line_ending).encode(), rows


@pytest.mark.parametrize(
    ("range_bytes", "line_ending"), [(16, "\n"), (200, "\r\n"), (5_000, "\n")]
)
def test_parallel_read_of_quoted_sheet_matches_single_task(
    spark, tmp_path, remote, monkeypatch, range_bytes, line_ending
):
    content, expected = make_synthetic_spreadsheet(300, line_ending)
    (tmp_path / "sheet.tsv").write_bytes(content)
    single_task_df = read_sheet(spark, f"{remote}/sheet.tsv", quoted=True)
    monkeypatch.setattr(sheets, "RANGE_BYTES", range_bytes)
    parallel_df = read_sheet(spark, f"{remote}/sheet.tsv", quoted=True)
    actual = parallel_df.selectExpr("*", "spark_partition_id()").collect()
    assert (
        parallel_df.columns == single_task_df.columns
        and len({row[-1] for row in actual}) > 1
    )
    assert (
        sorted(row[:-1] for row in actual)
        == sorted(map(tuple, single_task_df.collect()))
        == sorted(expected)
    )
