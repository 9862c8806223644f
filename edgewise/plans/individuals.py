"""Subject-level analyses: normative deviations, risk scores, predictions and subtypes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.components import principal_components
from edgewise.learning.features import FOLD_EXPR, feature_positions
from edgewise.learning.normative import NormativeModel
from edgewise.learning.prediction import (
    CrossValidationResult,
    classify_diagnosis,
    predict_age,
)
from edgewise.learning.risk import compute_fold_weights, score_subjects
from edgewise.learning.stored import EdgeModel
from edgewise.learning.subtypes import find_subtypes
from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison, filter_groups
from edgewise.operators.measurements import compute_mean_strips
from edgewise.operators.regression import TestedEdges
from edgewise.plans.biobank import Biobank
from edgewise.runtime import run_concurrently, materialize, resolve_output_folder
from edgewise.sinks.tables import write_table


def normative_deviation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Score each subject's deviation from a normative model of the controls. Saves the model to score new subjects."""
    biobank = Biobank.read(spark, data_dir)
    mean_strips = materialize(compute_mean_strips(biobank.measurements))
    controls = filter_groups(biobank.subjects, comparison.group, [comparison.control])
    model = NormativeModel.train(controls, mean_strips, comparison.covariates)
    scores = model.save(resolve_output_folder(spark, output_dir, "normative")).score(
        biobank.subjects, mean_strips
    )
    return scores.select(
        "subject_id", comparison.group, "n_edges", "n_high", "n_low", "rms_z"
    )


def edge_risk_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Compute an out-of-sample diagnosis risk score for each subject. Writes each fold's ``weights``."""
    regression = Biobank.read(spark, data_dir).compare(comparison, fold=FOLD_EXPR)
    weights = write_table(
        compute_fold_weights(regression),
        resolve_output_folder(spark, output_dir, "risk"),
        "weights",
    )
    return score_subjects(regression, weights)


def _write_model_outputs(
    result: CrossValidationResult, tested_edges: TestedEdges, folder: str
) -> DataFrame:
    """Write each fold's ``performance`` and return the predictions.

    If a model was fitted, also saves the Spark ML ``model`` and the mapping from its ``features`` to edges.
    """
    write_tasks = [partial(write_table, result.performance, folder, "performance")]
    if result.model is not None:
        write_tasks.append(
            partial(
                EdgeModel(result.model, feature_positions(tested_edges)).save, folder
            )
        )
    run_concurrently(tested_edges.spark, *write_tasks)
    return result.predictions


def diagnosis_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Return each subject's cross-validated probability of being a patient. Saves a model fitted on the full sample."""
    tested_edges = Biobank.read(spark, data_dir).fit_testable(comparison)
    return _write_model_outputs(
        classify_diagnosis(tested_edges),
        tested_edges,
        resolve_output_folder(spark, output_dir, "classifier"),
    )


def brain_age(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Predict each subject's age out of sample from their connectome. Saves a model fitted on all controls."""
    tested_edges = Biobank.read(spark, data_dir).fit_testable(comparison, age="age")
    return _write_model_outputs(
        predict_age(tested_edges),
        tested_edges,
        resolve_output_folder(spark, output_dir, "brain-age"),
    )


def connectome_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
    n_components: int = 5,
) -> DataFrame:
    """Run PCA on the connectomes and return the loadings. Writes each subject's component ``scores``."""
    components = principal_components(
        Biobank.read(spark, data_dir).fit_testable(comparison), n_components
    )
    write_table(
        components.scores,
        resolve_output_folder(spark, output_dir, "components"),
        "scores",
    )
    return components.loadings


def patient_subtypes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
    n_subtypes: int = 3,
) -> DataFrame:
    """Cluster patients by covariate-adjusted connectivity. Writes the ``subtype_means`` table."""
    subtypes = find_subtypes(
        Biobank.read(spark, data_dir).fit_testable(comparison), n_subtypes
    )
    write_table(
        subtypes.means,
        resolve_output_folder(spark, output_dir, "subtypes"),
        "subtype_means",
    )
    return subtypes.patients
