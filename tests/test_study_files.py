"""End-to-end CLI tests that run a study from an input directory tree to its five result files."""

import logging
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from edgewise import cli
from edgewise.errors import MissingColumnError, StudyFailedError
from edgewise.incremental.trees import load_new_files
from edgewise.operators.design import numeric
from edgewise.operators.study import Study
from edgewise.plans.cohorts import motion_qc
from edgewise.plans.streams import stream_motion_qc
from edgewise.plans.studies import (
    association_study,
    association_study_covariates,
    run_study_requests,
    study_from_files,
)
from edgewise.sources import walking
from edgewise.sources.archive import Archive
from edgewise.sources.folders import read_tree
from edgewise.sources.sheets import read_sheet
from tests import made_up
from tests.compare import assert_frames_close
from tests.naive import statistics

NAME = "Patient-Healthy_feature-Base_atlas-toy"
OUTPUT_SUFFIXES = [
    "",
    "_betas",
    "_fdr_corrected_pvalues",
    "_pvalues",
    "_standardized_betas",
]
REGION_LABELS = ["Visual", "Motor", "Limbic", "Visual"]

# Synthetic subjects: ID, diagnosis, gender, age, mean motion, and six edge values.
SUBJECTS = [
    ("sub-01", "Patient", "F", 21, 0.10, [0.62, 0.10, 0.21, 0.30, 0.35, 0]),
    ("02", "Patient", "M", 34, 0.25, [0.58, 0.05, 0.35, 0.28, 0.20, 0]),
    ("03", "Patient", "F", 28, 0.15, [0.66, 0.12, 0.18, np.nan, 0.41, 0]),
    ("sub-04", "Patient", "M", 45, 0.30, [0.55, -0.02, 0.27, 0.33, 0.30, 0]),
    ("sub-05", "Patient", "F", 39, 0.50, [0.61, 0.08, 0.30, 0.25, 0.28, 0]),
    ("sub-06", "Healthy", "M", 25, 0.12, [0.31, 0.22, 0.25, 0.31, 0.25, 0]),
    ("sub-07", "Healthy", "F", 31, 0.22, [0.35, 0.15, 0.19, 0.27, 0.25, 0]),
    ("sub-08", "Healthy", "M", 42, 0.18, [0.28, 0.25, 0.33, 0.35, 0.25, 0]),
    ("sub-09", "Healthy", "F", 36, 0.35, [0.38, 0.11, 0.22, 0.29, 0.25, 0]),
    ("sub-10", "Healthy", "M", 29, 0.28, [0.30, 0.19, 0.29, 0.32, 0.25, 0]),
]
# One row per edge: strong effect, weak effect, no effect, missing for one subject, constant in controls, constant.
EXPECTED_STATS = np.array(
    [
        [0.2683725, 7.431889, 6.817639e-06, 2.727056e-05],
        [-0.1114575, -2.245375, 0.03530201, 0.07060401],
        [0.01733823, 0.3492886, 0.5498679, 0.5498679],
        [np.nan, np.nan, np.nan, np.nan],
        [0.05268641, 0.05268641, 0.1675522, 0.2234029],
        [0, 0, np.nan, np.nan],
    ]
)


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("raw files")
    motion_outlier = ("sub-11", "Healthy", "F", 50, 0.51, [0.9] * 6)
    phenotype_lines = ["participant_id\tdiagnosis\tgender\tage\tsex"]
    for depth, (participant, diagnosis, gender, age, motion, edges) in enumerate(
        [*SUBJECTS, motion_outlier]
    ):
        subject = "sub-" + participant.removeprefix("sub-")
        subject_dir = root.joinpath("scans", subject, *["one deeper"] * (depth % 3))
        subject_dir.mkdir(parents=True)
        runs = [
            ("Base", "toy", edges),
            ("BaseGlobal", "toy", edges[::-1]),
            ("Base", "other", [1]),
        ]
        for strategy, atlas, values in runs:
            stem = f"{subject}_task-rest_feature-{strategy}_atlas-{atlas}_"
            (subject_dir / f"{stem}timeseries.json").write_text(
                made_up.sidecar(1.2, motion)
            )
            (subject_dir / f"{stem}desc-correlation_matrix.tsv").write_text(
                made_up.matrix(values)
            )
        phenotype_lines.append(f"{participant}\t{diagnosis}\t{gender}\t{age}\t{gender}")
    (
        root / "scans" / "sub-01_run-2_feature-Base_desc-correlation_matrix.tsv"
    ).write_text("1\t0.5\n")
    (root / "participants.tsv").write_text("\r\n".join(phenotype_lines))
    (root / "labels.tsv").write_text(
        "".join(f"{9 - k}\t{label}\n" for k, label in enumerate(REGION_LABELS))
    )
    return root


def run_study_command(input_dir, output_dir, *options, strategy="Base"):
    file_args = [
        "--phenotype",
        str(input_dir / "participants.tsv"),
        "--atlas",
        "toy",
        "--atlas-file",
        str(input_dir / "labels.tsv"),
    ]
    study_args = [
        "--strategy",
        strategy,
        "--patient",
        "Patient",
        "--control",
        "Healthy",
    ]
    return cli.main(
        [
            "study",
            str(input_dir / "scans"),
            str(output_dir),
            *file_args,
            *study_args,
            *options,
        ]
    )


def read_tsv(path):
    """Return the header, the index column, and the remaining values as a float array."""
    header, *rows = (line.split("\t") for line in path.read_text().splitlines())
    values = np.array([[float(cell or "nan") for cell in row[1:]] for row in rows])
    return header, [row[0] for row in rows], values


def test_study_writes_five_files_and_overwrites_previous_results(spark, tree, tmp_path):
    (tmp_path / f"{NAME}_desc-cwas.tsv").write_text("stale\n" * 100)
    (tmp_path / "notes.txt").write_text("not ours")
    assert run_study_command(tree, tmp_path, "--categorical-covariates", "sex") == 0
    result_files = [f"{NAME}_desc-cwas{suffix}.tsv" for suffix in OUTPUT_SUFFIXES]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        *result_files,
        "notes.txt",
        "reports",
    ]

    header, index, values = read_tsv(tmp_path / result_files[0])
    assert header == ["", "betas", "stand_betas", "pvals", "qval"] and index == list(
        "012345"
    )
    np.testing.assert_allclose(values, EXPECTED_STATS, rtol=1e-5)
    for name, column in zip(result_files[1:], [0, 3, 2, 1]):
        header, index, matrix = read_tsv(tmp_path / name)
        assert header == ["", *REGION_LABELS] and index == REGION_LABELS
        np.testing.assert_array_equal(matrix, matrix.T)
        np.testing.assert_array_equal(np.diag(matrix), 0)
        np.testing.assert_array_equal(matrix[np.triu_indices(4, 1)], values[:, column])

    def read_report(name, *columns):
        return pd.read_parquet(tmp_path / "reports" / NAME / name)[
            list(columns)
        ].values.tolist()

    assert read_report(
        "outcomes", "status", "n_cases", "n_controls", "n_edges", "df"
    ) == [["ok", 5, 5, 6, 5]]
    assert list(read_report("outcomes", "terms")[0][0]) == [
        "intercept",
        "age",
        "mean_fd",
        "gender=M",
        "case",
    ]
    assert read_report("exclusions", "participant_id", "reason") == [
        ["sub-11", "fd_mean"]
    ]
    assert read_report("malformed_files", "subject", "reason") == [
        ["sub-01", "bad_shape"]
    ]


def test_sweep_with_derived_covariate_tolerates_failed_strategy(spark, tree, tmp_path):
    output_dir = tmp_path / "new" / "folder, too"
    assert (
        run_study_command(
            tree,
            output_dir,
            "--derived-covariate",
            "ln(age)",
            strategy="Base, BaseGlobal,Absent",
        )
        == 0
    )
    assert len(list(output_dir.glob("*.tsv"))) == 10
    outcomes = pd.read_parquet(next(output_dir.glob("reports/*/outcomes")))
    statuses = dict(zip(outcomes["strategy"], outcomes["status"]))
    assert statuses == {"Base": "ok", "BaseGlobal": "ok", "Absent": "empty_cohort"}

    subjects = pd.DataFrame(
        SUBJECTS, columns=["id", "diagnosis", "gender", "age", "motion", "edges"]
    )
    is_case = (subjects["diagnosis"] == "Patient").to_numpy()
    covariates = subjects.assign(log_age=np.log(subjects["age"]))
    design = statistics.design_matrix(
        covariates, ["age", "motion", "log_age"], ["gender"], is_case
    )
    expected = statistics.fit_all(
        design, pd.DataFrame(list(subjects["edges"]), dtype="float32"), ~is_case
    )
    actual = read_tsv(output_dir / f"{NAME}_desc-cwas.tsv")[2]
    np.testing.assert_allclose(
        actual[:, :3], expected[["betas", "stand_betas", "pvals"]], rtol=1e-8
    )


def test_study_without_controls_fails_with_missing_group_status(spark, tree, tmp_path):
    study = Study("Base", "toy", "Patient", "../Nobody")
    paths = map(
        str, [tree / "scans", tmp_path, tree / "participants.tsv", tree / "labels.tsv"]
    )
    with pytest.raises(StudyFailedError, match="missing_group, 5 cases and 0 controls"):
        study_from_files(spark, *paths, study)
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]
    assert pd.read_parquet(tmp_path / "reports" / study.name / "outcomes")[
        "status"
    ].tolist() == ["missing_group"]


def test_cli_fails_and_logs_missing_phenotype_column(spark, tree, tmp_path, caplog):
    (tmp_path / "sheet.tsv").write_text(
        "participant_id\tdiagnosis\tgender\n01\tPatient\tF\n"
    )
    with caplog.at_level(logging.ERROR):
        assert (
            run_study_command(
                tree, tmp_path / "out", "--phenotype", str(tmp_path / "sheet.tsv")
            )
            == 1
        )
    assert "no column 'age'" in caplog.text


def test_derived_covariate_can_reference_any_phenotype_column(
    spark, data_dir, naive_archive
):
    study = Study(
        derived=[numeric("education_months", "12 * numbers['education_years']")]
    )
    results_df = association_study(spark, data_dir, study=study).select(
        "edge_index", "betas", "pvals"
    )
    assert_frames_close(
        results_df,
        naive_archive.study(numerical=["education_years"])[1],
        ["edge_index"],
    )


def test_unknown_covariate_raises_error_with_column_name(spark, data_dir):
    with pytest.raises(MissingColumnError, match="'handedness'"):
        association_study_covariates(spark, data_dir, categorical="machine, handedness")


def test_incremental_load_preserves_study_results_and_streams_each_file_once(
    spark, tree, tmp_path
):
    scans_dir = tmp_path / "scans é"
    tables_dir = str(tmp_path / "tables")
    qc_dir = str(tmp_path / "verdicts")
    shutil.copytree(tree / "scans", scans_dir / "north")
    source_args = [
        "--phenotype",
        str(tree / "participants.tsv"),
        "--atlas",
        "toy",
        str(tree / "labels.tsv"),
    ]
    assert (
        cli.main(
            ["load", str(scans_dir), tables_dir, "--strategy", "Base", *source_args]
        )
        == 0
    )
    results_df = association_study(
        spark, tables_dir, study=Study("Base", "toy", "Patient", "Healthy")
    ).sort("edge_index")
    np.testing.assert_allclose(
        results_df.toPandas()[["betas", "stand_betas", "pvals", "qval"]],
        EXPECTED_STATS,
        rtol=1e-5,
    )
    stream_motion_qc(spark, tables_dir, qc_dir)

    (scans_dir / "south").mkdir()
    late_file, empty_file = (
        scans_dir / "south" / f"sub-0{k}_run-9_feature-Base_atlas-toy_timeseries.json"
        for k in (1, 2)
    )
    late_file.write_text(made_up.sidecar(1.0, 0.3))
    os.utime(late_file, (1e9, 1e9))
    empty_file.touch()
    assert load_new_files(spark, str(scans_dir), tables_dir) == {
        "sidecar": 2,
        "matrix": 0,
    }
    assert load_new_files(spark, f"{scans_dir}/", tables_dir) == {
        "sidecar": 0,
        "matrix": 0,
    }
    sites = pd.read_parquet(f"{tables_dir}/sidecar_files.parquet")["site"]
    assert sites.value_counts().to_dict() == {"north": 33, "south": 2}
    multi_run_df = (
        stream_motion_qc(spark, tables_dir, qc_dir)
        .where("n_runs > 1")
        .select("subject", "n_runs", "passed")
    )
    assert sorted(map(tuple, multi_run_df.collect())) == [
        ("sub-01", 2, True),
        ("sub-02", 2, False),
    ]


@pytest.mark.parametrize("hidden", ["_rescans", ".late/deeper"])
def test_high_motion_sidecar_in_hidden_directory_fails_subject_qc(
    spark, tree, tmp_path, monkeypatch, hidden
):
    monkeypatch.setattr(walking, "ENTRIES_PER_TASK", 0)
    scans_dir = shutil.copytree(tree / "scans", tmp_path / "scans")
    (scans_dir / hidden).mkdir(parents=True)
    (scans_dir / hidden / "sub-01_feature-Base_atlas-toy_timeseries.json").write_text(
        made_up.sidecar(1.0, 0.9)
    )
    archive = Archive.from_files(spark, str(scans_dir), "", {"toy": ""}, ["Base"])
    failed_df = motion_qc(spark, archive).where("atlas = 'toy' AND NOT passed")
    assert sorted(row.subject for row in failed_df.collect()) == ["sub-01", "sub-11"]


def test_failed_rerun_moves_stale_results_to_superseded(spark, tree, tmp_path):
    (tmp_path / "notes.tsv").write_text("not ours")
    assert run_study_command(tree, tmp_path) == 0
    assert run_study_command(tree, tmp_path, "--fd-max", "0.1") == 1
    assert [path.name for path in tmp_path.glob("*.tsv")] == ["notes.tsv"]
    assert len(list(tmp_path.glob("superseded/*/*.tsv"))) == 5


@pytest.mark.parametrize("options", [[], ["--parsed"]])
def test_load_defaults_to_user_atlas_when_filename_has_none(
    spark, tree, tmp_path, options
):
    (scans_dir := tmp_path / "scans").mkdir()
    for file in (tree / "scans").rglob("*Base_atlas-toy*"):
        shutil.copy(file, scans_dir / file.name.replace("atlas-toy", "res-2"))
    tables_dir = str(tmp_path / "tables")
    phenotype = str(tree / "participants.tsv")
    labels = str(tree / "labels.tsv")
    for _ in range(1 + len(options)):
        assert (
            cli.main(
                [
                    "load",
                    str(scans_dir),
                    tables_dir,
                    "--phenotype",
                    phenotype,
                    "--atlas",
                    "own",
                    labels,
                    *options,
                ]
            )
            == 0
        )
    settings = {
        "strategy": "Base",
        "atlas": "own",
        "patient": "Patient",
        "control": "Healthy",
        "categorical": "sex",
    }
    override_args = [arg for setting in settings.items() for arg in ("--set", *setting)]
    assert (
        cli.main(
            [
                "job",
                "association_study",
                tables_dir,
                str(tmp_path / "out"),
                *override_args,
            ]
        )
        == 0
    )
    np.testing.assert_allclose(
        read_tsv(next(tmp_path.glob("out/*cwas.tsv")))[2], EXPECTED_STATS, rtol=1e-5
    )
    if options:
        assert len(pd.read_parquet(f"{tables_dir}/run_edges.parquet")) == 11


def test_zero_byte_files_are_read_as_empty_strings(spark, tmp_path):
    input_dir = tmp_path / "100% a+b"
    input_dir.mkdir()
    contents = {
        "sub-1_feature-A_x_timeseries.json": "",
        "sub-2_feature-A_x_timeseries.json": "{}",
    }
    for name, content in {**contents, "sub-3_feature-B_x_timeseries.json": ""}.items():
        (input_dir / name).write_text(content)
    files = read_tree(spark, str(tmp_path), "timeseries.json", ["A"]).collect()
    assert sorted((file.path, file.content) for file in files) == [
        (f"file:{input_dir / name}", content) for name, content in contents.items()
    ]


def test_read_sheet_preserves_quotes_unless_quoting_is_enabled(spark, tmp_path):
    (tmp_path / "sheet.tsv").write_text('participant_id\tnotes\n007\t"said ""no"""\n')
    assert tuple(read_sheet(spark, str(tmp_path / "sheet.tsv")).first()) == (
        "007",
        '"said ""no"""',
    )
    assert tuple(
        read_sheet(spark, str(tmp_path / "sheet.tsv"), quoted=True).first()
    ) == ("007", 'said "no"')


def test_writes_directory_per_valid_request_and_outcome_per_request(
    spark, data_dir, naive_archive, tmp_path
):
    run_study_requests(spark, data_dir, str(tmp_path))
    statuses = naive_archive.check_study_requests().set_index("request_id")["status"]
    file_counts = {
        path.name: len(list(path.iterdir())) for path in tmp_path.glob("request-*")
    }
    assert file_counts == {
        f"request-{request_id}": 5 for request_id in statuses.index[statuses == "ok"]
    }
    outcomes = pd.read_parquet(tmp_path / "reports" / "requests" / "outcomes")
    assert outcomes.set_index("request_id")["status"].to_dict() == statuses.to_dict()
    assert statuses.nunique() == 7


def test_cli_runs_job_by_name(spark, data_dir, naive_archive, tmp_path):
    assert cli.main(["job", "read_phenotype", data_dir, str(tmp_path)]) == 0
    assert len(pd.read_parquet(tmp_path / "read_phenotype")) == len(
        naive_archive.people
    )
    assert pd.read_parquet(tmp_path / "quarantine")[
        "reason"
    ].value_counts().to_dict() == {"conflict": 4, "no_id": 2}
