"""Robust inference: sandwich standard errors and Huber regression."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from edgewise.functions.distributions import t_two_sided_pvalue
from edgewise.functions.gram import factorize, sum_gram
from edgewise.functions.numeric import dot, matvec, sum_of_squares, transpose_matvec
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.least_squares import COEFFICIENTS
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import materialize

# In residual standard deviations; costs 5% efficiency when the errors are normal (Huber, 1964).
HUBER_TUNING = 1.345


def _scores(tested: TestedEdges) -> DataFrame:
    """Return the observations with a ``score``: each residual's contribution to its edge's estimate."""
    # A subject's weight in the estimate is their design row times the last row of (X'X)^-1.
    rows = tested.residuals(
        contrast="transform(element_at(whitener, -1), cell -> cell * unit_error)"
    )
    return rows.selectExpr(
        "*", f"{dot('x', 'contrast', tested.design.width)} * residual AS score"
    )


def sandwich_errors(tested: TestedEdges) -> DataFrame:
    """Return each edge's OLS ``std_error``, its HC1 ``robust_error``, and ``pvals`` based on the latter."""
    variances = (
        _scores(tested)
        .groupBy(*EDGE_KEY)
        .agg(*aliased_columns(variance="sum(score * score)"))
    )
    return tested.fits.join(variances, list(EDGE_KEY)).select(
        *EDGE_KEY,
        "betas",
        "std_error",
        *aliased_columns(
            robust_error="IF(sse = 0, 0d, sqrt(n_subjects / df * variance))",
            pvals=t_two_sided_pvalue("try_divide(betas, robust_error)", "df"),
        ),
    )


def clustered_errors(tested: TestedEdges, cluster_column: str) -> DataFrame:
    """Return each edge's cluster-robust ``cluster_error`` (Liang and Zeger, 1986), and ``pvals`` based on it.

    Errors may be arbitrarily correlated within each value of the design's ``cluster_column``.
    A single cluster yields nulls.
    """
    variances = (
        _scores(tested)
        .groupBy(*EDGE_KEY, cluster_column)
        .agg(*aliased_columns(score="sum(score)"))
        .groupBy(*EDGE_KEY)
        .agg(*aliased_columns(n_clusters="count(*)", variance="sum(score * score)"))
    )
    small_sample_correction = (
        "try_divide(n_clusters, n_clusters - 1) * (n_subjects - 1) / df"
    )
    return tested.fits.join(variances, list(EDGE_KEY)).select(
        *(*EDGE_KEY, "n_clusters", "betas", "std_error"),
        *aliased_columns(
            cluster_error=f"sqrt({small_sample_correction} * IF(sse = 0, 0d, variance))",
            pvals=t_two_sided_pvalue(
                "try_divide(betas, cluster_error)", "(n_clusters - 1)"
            ),
        ),
    )


def huber_effects(
    tested: TestedEdges, tuning: float = HUBER_TUNING, max_passes: int = 200
) -> DataFrame:
    """Fit Huber regression, returning each edge's ``betas``, fixed ``threshold``, ``robust_beta`` and ``converged``.

    All edges take damped Newton steps together, one aggregation over the values per step, and drop
    out as they converge. The loss is piecewise quadratic, so a few passes usually suffice.
    Prepare ``tested`` with ``many_passes``, or a large sample's values are shuffled on every pass.
    """
    active = tested.fits.filter("sse > 0").select(
        *EDGE_KEY,
        "betas",
        *aliased_columns(
            threshold=f"{literal(float(tuning))} * sqrt(sse / df)",
            best=COEFFICIENTS,
            best_loss="double('inf')",
            trial="best",
            damping="1e-3",
            converged="false",
        ),
    )
    converged_batches, n_active = [], tested.n_edges
    for _ in range(max_passes):
        if n_active == 0:
            break
        state = materialize(_run_newton_step(replace(tested, n_edges=n_active), active))
        converged_batches.append(state.filter("converged"))
        active = state.filter("NOT converged")
        n_active = active.count()
    return reduce(DataFrame.unionByName, converged_batches, active).selectExpr(
        *EDGE_KEY,
        "betas",
        "threshold",
        "element_at(IF(converged, trial, best), -1) AS robust_beta",
        "converged",
    )


def _run_newton_step(tested: TestedEdges, state: DataFrame) -> DataFrame:
    """Evaluate each edge's ``trial`` coefficients and propose the next ones.

    ``damping`` is the weight of the outliers in the Hessian: near 0 gives Newton's step, and 1 gives the
    reweighted least squares step, which always descends. A step that increases the loss is retried with 1.
    """
    width = tested.design.width
    rows = tested.beside(state.select(*EDGE_KEY, "threshold", "trial", "damping"))
    row_terms = aliased_columns(
        residual=f"value - {dot('x', 'trial', width)}",
        pull="greatest(-threshold, least(threshold, residual))",
        weight="IF(pull = residual, 1d, damping * pull / residual)",
    )
    aggregates = aliased_columns(
        loss="sum(pull * (residual - pull / 2))",
        gradient=f"array({', '.join(f'sum(pull * x[{k}])' for k in range(width))})",
        curvature=sum_gram("x", width, "weight"),
    )
    evaluated = (
        rows.select(*EDGE_KEY, "x", *row_terms)
        .groupBy(*EDGE_KEY)
        .agg(*aggregates)
        .select("*", factorize("curvature"))
    )
    with_state = evaluated.join(state.hint("shuffle_hash"), list(EDGE_KEY)).select(
        "*",
        *aliased_columns(
            improved="loss <= best_loss * (1 + 1e-12)",
            whitened=matvec("factors.whitener", "gradient"),
        ),
    )
    step = transpose_matvec("factors.whitener", "whitened")
    return with_state.select(
        *EDGE_KEY,
        "betas",
        "threshold",
        *aliased_columns(
            best="IF(improved, trial, best)",
            best_loss="IF(improved, loss, double('inf'))",
            trial=f"IF(improved, zip_with(trial, {step}, (start, change) -> start + change), best)",
            damping="IF(improved, greatest(damping / 10, 1e-6), 1d)",
            converged=f"improved AND {sum_of_squares('whitened')} <= 1e-13 * threshold * threshold",
        ),
    )
