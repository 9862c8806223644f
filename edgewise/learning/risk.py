"""Per-subject risk scores computed from a study's effect map, analogous to a polygenic risk score."""

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.least_squares import fit_edges
from edgewise.operators.regression import Regression
from edgewise.runtime import with_join_hint


def compute_fold_weights(regression: Regression, alpha: float = 0.05) -> DataFrame:
    """For each ``fold``, return the ``weight`` and ``baseline`` of edges with p below ``alpha`` in the other folds.

    Moments are aggregated once per fold and merged, rather than fitting each training set from scratch.
    Only edges that are testable in the full sample qualify, so no subject has missing edges.
    """
    fold_moments = regression.moments("fold").materialized()
    testable_edges = fit_edges(fold_moments.pool()).filter("t_stat IS NOT NULL")
    selected_edges = fit_edges(fold_moments.leave_one_out()).filter(
        f"pvals < {literal(float(alpha))}"
    )
    return selected_edges.join(testable_edges, list(EDGE_KEY), "semi").selectExpr(
        "fold", *EDGE_KEY, "stand_betas AS weight", "control_mean AS baseline", "pvals"
    )


def score_subjects(regression: Regression, weights: DataFrame) -> DataFrame:
    """Compute each subject's ``score`` from their fold's weights, or null if the fold has no weights."""
    scores = (
        regression.observations()
        .join(with_join_hint(weights, 64 * weights.count()), ["fold", *EDGE_KEY])
        .groupBy("subject_id")
        .agg(
            *aliased_columns(
                n_edges="count(*)", score="sum(weight * (value - baseline))"
            )
        )
    )
    subjects = regression.design.rows.select("subject_id", "fold", "is_case")
    return subjects.join(scores, "subject_id", "left").fillna(0, ["n_edges"])
