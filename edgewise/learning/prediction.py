"""Cross-validated prediction of diagnosis and age from connectomes. All predictions are out of sample.

Both models are ridge-penalized and linear. The penalty is derived from a prior on the variance a whole
connectome can explain, so it scales with the number of edges and needs no tuning on held-out data.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns, preceding_rows_window
from edgewise.learning.features import (
    FOLD_EXPR,
    N_FOLDS,
    apply_model,
    to_ml_vectors,
    build_feature_arrays,
)
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import run_concurrently, materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
# Prior variance of a subject's log odds of being a patient, across all edges combined.
LOG_ODDS_VARIANCE = 3.0
# Prior fraction of the variance in age explained by all edges combined.
AGE_VARIANCE_EXPLAINED = 0.7

# Takes (examples, example count, label standard deviation) and returns a model, or None if none can be fitted.
Trainer = Callable[[DataFrame, int, float | None], Model | None]


@dataclass(frozen=True)
class CrossValidationResult:
    """Held-out ``predictions``, their ``performance`` per fold, and the ``model`` trained on all folds."""

    predictions: DataFrame
    performance: DataFrame
    model: Model | None


def _predict_out_of_fold(
    tested: TestedEdges, label_expr: str, train_filter: str, train: Trainer
) -> tuple[DataFrame, Model | None]:
    """Return (subject_id, fold, is_case, label, predicted) rows and the model trained on all folds."""
    if tested.n_edges:
        strips = tested.strips()
    else:
        # Spark ML requires at least one feature, so supply an uninformative constant.
        strips = tested.design.rows.selectExpr(
            "*", "0 AS roi_i", "0 AS first_j", "array(0d) AS means"
        )
    keys = ["subject_id", "fold", "is_case", "label"]
    labelled = strips.select("*", *aliased_columns(fold=FOLD_EXPR, label=label_expr))
    subjects = build_feature_arrays(tested, labelled, keep=keys[1:])
    examples = to_ml_vectors(subjects.filter(train_filter))

    # Fold N_FOLDS is empty, so holding it out trains on the full dataset.
    holdout_folds = range(N_FOLDS + 1)
    train_labels = [f"IF(fold = {fold}, NULL, label)" for fold in holdout_folds]
    label_stats = examples.selectExpr(
        *(f"struct(count({expr}), stddev_pop({expr}))" for expr in train_labels)
    ).first()
    train_tasks = [
        partial(train, examples.filter(f"fold != {fold}"), *label_stats[fold])
        for fold in holdout_folds
    ]
    *fold_models, model = run_concurrently(subjects.sparkSession, *train_tasks)
    if n_unconverged := sum(
        m.summary.totalIterations >= MAX_ITERATIONS for m in (*fold_models, model) if m
    ):
        log.warning(
            "%d of %d models did not converge in %d steps",
            n_unconverged,
            N_FOLDS + 1,
            MAX_ITERATIONS,
        )

    def predict_fold(fold: int, fold_model: Model | None) -> DataFrame:
        holdout_df = subjects.filter(f"fold = {fold}")
        if fold_model is None:
            return holdout_df.selectExpr(*keys, "double(NULL) AS predicted")
        return apply_model(fold_model, holdout_df).selectExpr(
            *keys, "prediction AS predicted"
        )

    return (
        materialize(
            reduce(DataFrame.union, map(predict_fold, range(N_FOLDS), fold_models))
        ),
        model,
    )


def _classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC (on probabilities rounded to four decimals), Brier score and accuracy per fold."""
    bins = predictions.groupBy(
        "fold", *aliased_columns(bin="round(probability, 4)")
    ).agg(
        *aliased_columns(
            cases="count_if(is_case)",
            controls="count_if(NOT is_case)",
            squared_error="sum(pow(probability - double(is_case), 2))",
            correct="count_if((probability > 0.5) = is_case)",
        )
    )
    ranked = bins.filter("bin IS NOT NULL").selectExpr(
        "*",
        f"coalesce(sum(controls) {preceding_rows_window(['fold'], ['bin'])}, 0) AS controls_below",
    )
    return ranked.groupBy("fold").agg(
        *aliased_columns(
            n_subjects="sum(cases + controls)",
            auc="try_divide(sum(cases * (controls_below + controls / 2)), double(sum(cases)) * sum(controls))",
            brier="sum(squared_error) / sum(cases + controls)",
            accuracy="sum(correct) / sum(cases + controls)",
        )
    )


def classify_diagnosis(tested: TestedEdges) -> CrossValidationResult:
    """Predict each subject's ``probability`` of being a case with logistic regression trained on the other folds."""

    def train(
        examples: DataFrame, n_examples: int, label_sd: float | None
    ) -> Model | None:
        if not label_sd:
            return None
        penalty = tested.n_edges / (LOG_ODDS_VARIANCE * n_examples)
        # With no edges, omit the intercept and predict 0.5: training and held-out case rates are anticorrelated.
        estimator = LogisticRegression(
            regParam=penalty,
            fitIntercept=tested.n_edges > 0,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        return estimator.fit(examples)

    scored, model = _predict_out_of_fold(tested, "double(is_case)", "true", train)
    predictions = scored.selectExpr(
        "subject_id", "fold", "is_case", "predicted AS probability"
    )
    return CrossValidationResult(
        predictions, _classification_metrics(predictions), model
    )


def predict_age(tested: TestedEdges) -> CrossValidationResult:
    """Compute each subject's ``predicted_age`` and ``age_gap`` by ridge regression on the other folds' controls."""

    def train(
        controls: DataFrame, n_controls: int, age_sd: float | None
    ) -> Model | None:
        if n_controls == 0:
            return None
        penalty = (
            max(tested.n_edges, 1)
            * (1 - AGE_VARIANCE_EXPLAINED)
            / AGE_VARIANCE_EXPLAINED
        )
        # Spark ML averages the loss over subjects and divides the penalty by the label's standard deviation.
        return LinearRegression(
            regParam=penalty * age_sd / n_controls, maxIter=MAX_ITERATIONS
        ).fit(controls)

    scored, model = _predict_out_of_fold(tested, "double(age)", "NOT is_case", train)
    predictions = scored.selectExpr(
        "subject_id",
        "fold",
        "is_case",
        "label AS age",
        "predicted AS predicted_age",
        "predicted - label AS age_gap",
    )
    metrics = aliased_columns(
        n_controls="count(age_gap)",
        mean_abs_error="avg(abs(age_gap))",
        rms_error="sqrt(avg(age_gap * age_gap))",
    )
    return CrossValidationResult(
        predictions,
        predictions.filter("NOT is_case").groupBy("fold").agg(*metrics),
        model,
    )
