"""Tests for the accuracy guarantees and determinism of sketches, resampling and ML models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from edgewise.learning.stored import EdgeModel
from edgewise.operators.measurements import compute_subject_means
from edgewise.plans.biobank import Biobank
from tests import compare, made_up
from tests.jobs import run_job, submit_selected_jobs
from tests.naive.biobank import EDGE_KEYS, NaiveBiobank

WRITING_JOBS = (
    "diagnosis_classifier",
    "brain_age",
    "patient_subtypes",
    "matched_sample_glm",
)


def on(*names):
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(request, spark, data_dir, output):
    def run(name):
        return run_job(
            spark,
            name,
            data_dir,
            **({"output_dir": str(output / name)} if name in WRITING_JOBS else {}),
        )

    return submit_selected_jobs(request, run)


@pytest.fixture
def result(name, results):
    return results[name].result()


@on("approx_motion_profile")
def test_motion_sketches(result, naive_archive):
    compare.assert_motion_profile(result, naive_archive)


@on("approx_control_centiles")
def test_centile_sketches(result, naive_bank):
    compare.assert_centiles(result, naive_bank)


@on("approx_fdr_cutoff")
def test_fdr_cutoffs_are_within_error_bounds(result, naive_findings):
    compare.assert_cutoffs_within_bounds(result, naive_findings)


@pytest.mark.parametrize(
    "name, keys, column",
    [
        ("permutation_max_t", EDGE_KEYS, "p_fwer"),
        ("network_based_statistic", ["component"], "p_component"),
        ("region_profile_test", ["roi"], "p_perm"),
    ],
)
def test_permutation_tests(name, keys, column, result, naive_bank):
    assert len(result) > 1
    compare.assert_same_permutation_test(
        result, getattr(naive_bank, name)(), keys, column
    )


@on("bootstrap_intervals")
def test_bootstrap_intervals(result, naive_bank):
    compare.assert_intervals_close(result, naive_bank.bootstrap_intervals())


@on("diagnosis_classifier")
def test_classifier_is_accurate_out_of_sample_and_saved(
    name, result, naive_bank, output
):
    risk = naive_bank.edge_risk_score()
    compare.assert_frames_close(result, risk, ["subject_id"], skip=["probability"])
    baseline_auc = compare.area_under_curve(risk["score"], risk["is_case"])
    assert (
        compare.area_under_curve(result["probability"], result["is_case"])
        >= baseline_auc - 0.05
        > 0.7
    )
    assert np.square(result["probability"] - result["is_case"]).mean() < 0.2

    performance = pd.read_parquet(output / name / "performance").set_index("fold")
    for fold, fold_df in result.groupby("fold"):
        expected = compare.area_under_curve(fold_df["probability"], fold_df["is_case"])
        assert performance["auc"][fold] == pytest.approx(expected, abs=0.005)
    weights = LogisticRegressionModel.load(str(output / name / "model")).coefficients
    feature_index = pd.read_parquet(output / name / "features").set_index(EDGE_KEYS)[
        "position"
    ]
    assert weights[int(feature_index[0, 1])] > 0 > weights[int(feature_index[1, 2])]


@on("brain_age")
def test_brain_age_model_is_accurate_out_of_sample_and_saved(
    name, result, naive_bank, output
):
    compare.assert_frames_close(
        result,
        naive_bank.sample.reset_index(),
        ["subject_id"],
        skip=["predicted_age", "age_gap"],
    )
    np.testing.assert_allclose(
        result["age_gap"], result["predicted_age"] - result["age"]
    )
    controls = result[~result["is_case"]]
    assert controls["age_gap"].abs().mean() <= 1.15 * naive_bank.ridge_age_error()
    performance = pd.read_parquet(output / name / "performance").sort_values("fold")
    mae_by_fold = controls["age_gap"].abs().groupby(controls["fold"]).mean()
    np.testing.assert_allclose(performance["mean_abs_error"], mae_by_fold)
    assert LinearRegressionModel.load(str(output / name / "model")).numFeatures == len(
        naive_bank.tested
    )


@on("brain_age")
def test_saved_model_scores_unseen_subjects(
    name, result, spark, data_dir, naive_bank, output
):
    loaded = EdgeModel.load(spark, str(output / name), LinearRegressionModel)
    predictions = loaded.predict(
        compute_subject_means(Biobank.read(spark, data_dir).measurements)
    )
    complete_cases = naive_bank.values[naive_bank.tested.index].dropna()
    expected = (
        complete_cases @ loaded.model.coefficients.toArray() + loaded.model.intercept
    )
    assert len(expected) > len(result)
    compare.assert_frames_close(
        predictions, expected.rename("prediction").reset_index(), ["subject_id"]
    )


@on("patient_subtypes")
def test_subtype_clustering_is_near_optimal(name, result, naive_bank, output):
    compare.assert_subtypes_near_optimal(result, naive_bank)
    saved_means = pd.read_parquet(output / name / "subtype_means").sort_values(
        ["subtype", *EDGE_KEYS]
    )
    expected_means = (
        naive_bank.patient_residuals()
        .groupby(result.set_index("subject_id")["subtype"])
        .mean()
    )
    np.testing.assert_allclose(
        saved_means["mean"], expected_means.to_numpy().ravel(), atol=1e-10
    )


@on("consensus_modules")
def test_consensus_recovers_ground_truth_modules_in_both_groups(result):
    modules = (
        result.sort_values("roi").groupby("diagnosis")["module"].agg(list).to_dict()
    )
    assert modules == dict.fromkeys(["CTRL", "MOOD"], [0, 0, 0, 3, 3, 3, 3])
    assert result["stability"].min() > 0.9 and result["crossover"].max() < 0.1
    assert (result["n_regions"] == np.where(result["module"] == 0, 3, 4)).all()


@on("matched_sample_glm")
def test_matching_maximizes_pairs_per_stratum(name, result, naive_bank, output):
    def count_by_stratum(df):
        strata = [
            df["site"],
            df["gender"],
            np.floor(df["age"] / 10),
            np.floor(df["head_motion"] * 10),
        ]
        return pd.crosstab(strata, df["is_case"])

    matched = naive_bank.sample.loc[
        pd.read_parquet(output / name / "matched_sample")["subject_id"]
    ]
    max_pairs = count_by_stratum(naive_bank.sample).min(axis=1)
    for is_case in (True, False):
        assert (
            count_by_stratum(matched)[is_case].to_dict()
            == max_pairs[max_pairs > 0].to_dict()
        )
    compare.assert_frames_close(
        result,
        naive_bank.fit(matched).assign(n_pairs=max_pairs.sum()).reset_index(),
        EDGE_KEYS,
    )


@on("imputed_edge_glm")
def test_imputation_retains_all_subjects_and_edges(result, naive_bank):
    subjects = naive_bank.measured.query("diagnosis in ('MOOD', 'CTRL')")
    fits = result.set_index(EDGE_KEYS).sort_index()
    assert (
        fits["n_imputed"].to_dict()
        == naive_bank.values.loc[subjects.index].isna().sum().to_dict()
    )
    available_case_fits = (
        naive_bank.available_case_glm().set_index(EDGE_KEYS).dropna(subset="pvals")
    )
    tested = fits.dropna(subset="pvals")
    assert list(tested.index) == list(available_case_fits.index)
    assert (tested["n_subjects"] == len(subjects)).all() and len(subjects) > len(
        naive_bank.sample
    )
    assert (
        (tested["betas"] - available_case_fits["betas"]).abs() < tested["std_error"]
    ).all()


@pytest.fixture(scope="module")
def reordered_results(request, spark, tmp_path_factory):
    """Run the jobs on the same input rows, reversed and split across several files."""
    input_dir = tmp_path_factory.mktemp("reordered")
    for table, rows in made_up.make_biobank_tables().items():
        for part in range(3):
            made_up.write_rows(
                input_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                rows[::-1][part::3],
            )
    return submit_selected_jobs(
        request, lambda name: run_job(spark, name, str(input_dir))
    )


@pytest.mark.parametrize(
    "name, keys",
    [
        ("permutation_max_t", EDGE_KEYS),
        ("bootstrap_intervals", EDGE_KEYS),
        ("imputed_edge_glm", EDGE_KEYS),
        ("patient_subtypes", ["subject_id"]),
    ],
)
def test_random_draws_do_not_depend_on_row_order(name, keys, result, reordered_results):
    compare.assert_frames_close(reordered_results[name].result(), result, keys)


def test_imputation_without_missing_values_matches_standard_glm(spark, tmp_path):
    input_dir = made_up.write_tables(tmp_path, **made_up.make_clean_biobank(40))
    expected = (
        NaiveBiobank(input_dir)
        .case_control_glm()
        .assign(n_imputed=0, missing_information=0.0)
    )
    compare.assert_frames_close(
        run_job(spark, "imputed_edge_glm", input_dir, n_imputations=3),
        expected,
        EDGE_KEYS,
    )


def test_imputation_recovers_effects_from_held_out_values(spark, tmp_path):
    subjects, rows = made_up.make_clean_biobank(300).values()
    expected = NaiveBiobank(
        made_up.write_tables(
            tmp_path / "whole", bank_subjects=subjects, bank_edges=rows
        )
    ).tested
    older_patients = {
        subject["subject_id"]
        for subject in subjects
        if subject["diagnosis"] == "MOOD" and subject["age"] > 50
    }
    null_covariates = {"gender": None, "head_motion": None}
    incomplete_dir = made_up.write_tables(
        tmp_path / "holed",
        bank_subjects=[
            subject | null_covariates if k % 9 == 0 else subject
            for k, subject in enumerate(subjects)
        ],
        bank_edges=[
            row
            for row in rows
            if not (row["subject_id"] in older_patients and row["roi_i"] == 1)
        ],
    )
    fits = (
        run_job(spark, "imputed_edge_glm", incomplete_dir)
        .set_index(EDGE_KEYS)
        .sort_index()
    )
    assert ((fits["betas"] - expected["betas"]).abs() < 2 * fits["std_error"]).all()
    is_imputed = fits["n_imputed"] > 0
    assert (
        fits["missing_information"][is_imputed].min()
        > 0.05
        > fits["missing_information"][~is_imputed].max()
    )
    assert (fits["std_error"] / expected["std_error"])[is_imputed].mean() > 1.05
