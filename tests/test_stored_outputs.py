"""Test the files that jobs write to their output folders in addition to the rows they return."""

import numpy as np
import pandas as pd
import pytest

from edgewise.errors import EdgewiseError
from edgewise.inference.robust import huber_effects
from edgewise.learning.normative import NormativeModel
from edgewise.operators.groups import DEFAULT_COMPARISON
from edgewise.operators.measurements import compute_subject_means
from edgewise.operators.study import Study
from edgewise.plans.biobank import Biobank
from edgewise.sources.atlas import parse_regions
from tests import compare
from tests.jobs import run_job, submit_selected_jobs
from tests.naive.biobank import EDGE_KEYS


def on(*job_names):
    return pytest.mark.parametrize("name", job_names)


@pytest.fixture(scope="module")
def folders(request, spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("outputs")

    def run(name):
        run_job(spark, name, data_dir, output_dir=str(root / name))
        return root / name

    return submit_selected_jobs(request, run)


@pytest.fixture
def folder(name, folders):
    return folders[name].result()


@on("read_matrices")
def test_run_edges_are_partitioned_by_strategy_and_atlas_and_overwritten_on_rerun(
    name, folder, spark, data_dir
):
    assert (
        len(pd.read_parquet(folder / "run_edges" / "strategy=Plain" / "atlas=Wide20"))
        == 25 * 3
    )
    reasons = pd.read_parquet(folder / "quarantine")["reason"].value_counts().to_dict()
    assert reasons == {"bad_shape": 2, "bad_cell": 2, "unknown_atlas": 1}
    n_rows = len(pd.read_parquet(folder / "run_edges"))
    assert len(run_job(spark, name, data_dir, output_dir=str(folder))) == n_rows


def test_folder_not_written_by_a_job_is_not_overwritten(spark, data_dir, tmp_path):
    (tmp_path / "quarantine").mkdir()
    (tmp_path / "quarantine" / "notes.txt").write_text("not ours")
    with pytest.raises(EdgewiseError, match="not the output of an earlier run"):
        run_job(spark, "read_phenotype", data_dir, output_dir=str(tmp_path))
    assert (tmp_path / "quarantine" / "notes.txt").exists()


@on("build_cohort")
def test_cohort_is_stored_with_phenotypes_edges_and_exclusions(folder, naive_archive):
    members = naive_archive.build_cohort()
    cohort = pd.read_parquet(folder / "cohort")
    assert set(naive_archive.participants[0]) <= set(cohort.columns)
    compare.assert_frames_close(
        cohort[["subject", "site", "machine", "mean_fd"]], members, ["subject"]
    )
    averages = naive_archive.average_runs().merge(
        members[["strategy", "atlas", "subject"]]
    )
    assert averages["value"].isna().any()
    compare.assert_frames_close(
        pd.read_parquet(folder / "edges"),
        averages,
        ["subject", "edge_index"],
        skip=EDGE_KEYS,
    )
    excluded = naive_archive.exclusion_report().query("strategy == 'Plain'")
    compare.assert_frames_close(
        pd.read_parquet(folder / "exclusions"),
        excluded,
        ["subject"],
        skip=["participant_id"],
    )


@on("export_cohort_tables")
def test_exported_cohort_gives_same_study_results_as_source_files(
    folder, spark, naive_archive
):
    compare.assert_frames_close(
        run_job(spark, "case_control_glm", str(folder)),
        naive_archive.association_study(),
        EDGE_KEYS,
    )
    subjects = pd.read_parquet(folder / "bank_subjects.parquet").set_index(
        "subject_id"
    )["participant_id"]
    assert subjects.to_dict() == dict(
        enumerate(naive_archive.build_cohort().sort_values("subject")["participant_id"])
    )


@on("export_cohort_tables")
def test_exported_cohort_preserves_atlas(folder, spark):
    regions = (
        spark.read.parquet(f"{folder}/atlas_files.parquet")
        .where("atlas = 'Core12'")
        .transform(parse_regions)
    )
    pairs = run_job(spark, "network_level_glm", str(folder))
    assert {*pairs["network_a"], *pairs["network_b"]} == {
        row.network for row in regions.collect()
    } - {None}
    with pytest.raises(EdgewiseError, match="on the atlas Core12, not Bank24"):
        run_job(spark, "network_level_glm", str(folder), atlas="Bank24")
    with pytest.raises(EdgewiseError, match="no column 'symptom_score'"):
        run_job(spark, "symptom_association", str(folder))


def test_empty_cohort_is_reported_as_failed(spark, data_dir, tmp_path):
    assert run_job(
        spark, "build_cohort", data_dir, output_dir=str(tmp_path), study=Study("Unused")
    ).empty
    assert pd.read_parquet(tmp_path / "report")["status"].tolist() == ["failed"]


@on("summarize_results")
def test_families_that_cannot_be_mapped_to_an_atlas_are_reported(folder):
    reasons = (
        pd.read_parquet(folder / "set_aside").set_index("study_id")["reason"].to_dict()
    )
    assert reasons == {
        5: "edge_out_of_range",
        6: "edge_out_of_range",
        7: "unknown_atlas",
    }


@on("write_result_matrices")
def test_only_complete_families_are_exported(folder):
    assert len(list(folder.glob("*.tsv"))) == 4 * 5
    assert (
        pd.read_parquet(folder / "reports" / "not_exported").set_index("study_id")[
            "reason"
        ][2]
        == "incomplete"
    )


@on("site_meta_analysis")
def test_per_site_effects_are_stored(folder, naive_bank):
    expected = (
        naive_bank.fit(naive_bank.sample.query("site == 'south'"))
        .dropna(subset="pvals")
        .reset_index()
    )
    actual = pd.read_parquet(folder / "site_effects").query("site == 'south'")
    compare.assert_frames_close(actual, expected, EDGE_KEYS, skip=["site"])


@on("site_harmonization")
def test_per_site_adjustments_are_stored(folder, naive_bank):
    adjustments = pd.read_parquet(folder / "adjustments")
    assert adjustments.groupby("site").size().tolist() == [len(naive_bank.tested)] * 3
    assert adjustments["variance"].between(0.3, 3).all()


@on("huber_edge_glm", "mixed_effects_glm")
def test_iterative_fits_converge(folder):
    assert pd.read_parquet(folder / "not_converged").empty


def test_huber_fit_reports_non_convergence_at_iteration_limit(
    spark, data_dir, naive_bank
):
    edge_fit = Biobank.read(spark, data_dir).fit_testable(DEFAULT_COMPARISON)
    assert huber_effects(edge_fit, max_passes=1).where("NOT converged").count() == len(
        naive_bank.tested
    )


@on("normative_deviation")
def test_stored_normative_model_scores_unseen_subjects(
    folder, spark, data_dir, naive_bank
):
    biobank = Biobank.read(spark, data_dir)
    unseen_subjects = biobank.subjects.where("diagnosis = 'PSYCH'")
    scores = NormativeModel.load(spark, str(folder)).score(
        unseen_subjects, compute_subject_means(biobank.measurements)
    )
    compare.assert_frames_close(
        scores,
        naive_bank.normative_deviation().query("diagnosis == 'PSYCH'"),
        ["subject_id"],
    )


@on("edge_risk_score")
def test_fold_weights_are_fitted_on_other_folds(folder, naive_bank):
    training_fit = naive_bank.fit(
        naive_bank.sample.query("fold != 2"), naive_bank.matrix
    ).query("pvals < 0.05")
    actual = pd.read_parquet(folder / "weights").query("fold == 2")[
        [*EDGE_KEYS, "weight"]
    ]
    compare.assert_frames_close(
        actual,
        training_fit.assign(weight=training_fit["stand_betas"]).reset_index(),
        EDGE_KEYS,
    )


@on("connectome_components")
def test_component_scores_are_stored_for_every_subject(folder, naive_bank):
    scores = pd.read_parquet(folder / "scores").pivot(
        index="subject_id", columns="component", values="score"
    )
    loadings = naive_bank.connectome_components().pivot(
        index=EDGE_KEYS, columns="component", values="loading"
    )
    np.testing.assert_allclose(
        scores, (naive_bank.matrix - naive_bank.matrix.mean()) @ loadings, atol=1e-9
    )
