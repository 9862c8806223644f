"""Remove site effects on location and scale using empirical Bayes (ComBat; Johnson et al., 2007)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from edgewise.functions.arrays import to_numpy, to_struct
from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import Design, absorb
from edgewise.operators.least_squares import fit_edges, solve_designs
from edgewise.operators.moments import compute_moments, compute_gram_matrix
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import with_join_hint, run_concurrently, materialize

MAX_ITERATIONS = 10_000

_POSTERIOR_SCHEMA = StructType(
    [StructField("shift", DoubleType()), StructField("variance", DoubleType())]
)


@dataclass(frozen=True)
class HarmonizationResult:
    """The ``harmonized`` values and the adjustments per site and edge. Both are empty if ``failure`` is set."""

    values: DataFrame
    adjustments: DataFrame
    failure: str | None


def _estimate_posterior(*columns: pa.Array) -> pa.Array:
    """Shrink each site's per-edge location and scale estimates towards that site's priors, estimated over all edges."""
    n, location, scale, location_mean, location_variance, scale_mean, scale_variance = (
        map(to_numpy, columns)
    )
    prior_strength = scale_mean**2 / scale_variance
    shift, variance = location, scale
    for _ in range(MAX_ITERATIONS):
        previous_variance = variance
        prior_weight = np.maximum(variance, np.finfo(float).tiny)
        shift = (n * location_variance * location + prior_weight * location_mean) / (
            n * location_variance + prior_weight
        )
        sum_squares = (n - 1) * scale + n * (location - shift) ** 2
        variance = (scale_mean * (1 + prior_strength) + sum_squares / 2) / (
            n / 2 + 1 + prior_strength
        )
        if np.allclose(variance, previous_variance, rtol=1e-13, atol=0, equal_nan=True):
            return to_struct(shift=shift, variance=variance)
    raise ArithmeticError(
        f"the site adjustments did not converge in {MAX_ITERATIONS:,} steps"
    )


def _design_rank(design: Design) -> int:
    solution = (
        solve_designs(compute_gram_matrix(design), design.width).select("rank").first()
    )
    return solution.rank if solution else 0


def _standardize(residuals_df: DataFrame, site_column: str) -> DataFrame:
    """Compute ``n`` and the standardized residual mean (``level``) and variance (``spread``) per site and edge.

    Residuals are standardized by each edge's pooled mean and standard deviation.
    """
    site_stats_df = materialize(
        residuals_df.groupBy(site_column, *EDGE_KEY).agg(
            *aliased_columns(
                n="count(*)", mean="avg(residual)", variance="var_samp(residual)"
            )
        )
    )
    pooled_stats_df = site_stats_df.groupBy(*EDGE_KEY).agg(
        *aliased_columns(
            pooled_mean="sum(n * mean) / sum(n)",
            pooled_sd="sqrt(sum((n - 1) * variance) / sum(n))",
        )
    )
    return site_stats_df.join(pooled_stats_df, list(EDGE_KEY)).selectExpr(
        "* EXCEPT (mean, variance)",
        "try_divide(mean - pooled_mean, pooled_sd) AS level",
        "try_divide(variance, pooled_sd * pooled_sd) AS spread",
    )


def harmonize(
    tested_edges: TestedEdges, site_column: str = "site"
) -> HarmonizationResult:
    """Harmonize values across sites with at least two subjects, preserving the effects of the model's terms.

    Site fixed effects are absorbed by centring the design within each site, so they add no columns to the model.
    """
    design_df = tested_edges.design.rows
    eligible_sites_df = design_df.groupBy(site_column).count().filter("count >= 2")
    design = replace(
        tested_edges.design,
        rows=materialize(design_df.join(eligible_sites_df, site_column, "semi")),
    )
    centred_design = absorb(design, site_column)
    moments = compute_moments(
        centred_design,
        tested_edges.with_design(centred_design).observations(),
        EDGE_KEY,
    )
    fits_df, rank, rank_with_sites = run_concurrently(
        design_df.sparkSession,
        lambda: materialize(fit_edges(moments)),
        lambda: _design_rank(design),
        lambda: _design_rank(centred_design),
    )
    residuals_df = replace(tested_edges.with_design(design), fits=fits_df).residuals()
    estimates_df = materialize(_standardize(residuals_df, site_column))
    prior_moments = {
        "level_mean": "avg(level)",
        "level_variance": "var_samp(level)",
        "spread_mean": "avg(spread)",
        "spread_variance": "var_samp(spread)",
    }
    priors_df = estimates_df.groupBy(site_column).agg(*aliased_columns(**prior_moments))
    n_sites, scales_vary = priors_df.selectExpr(
        "count(*)", "min(spread_variance) > 1e-20"
    ).first()

    failure_conditions = {
        "there are fewer than two testable edges": tested_edges.n_edges < 2,
        "the site effects are not estimable": rank == 0
        or rank_with_sites < rank + n_sites - 1,
        "an edge has no residual variance": not fits_df.filter("sse = 0").isEmpty(),
        "a site has the same spread on every edge": not scales_vary,
    }
    failure = next(
        (reason for reason, failed in failure_conditions.items() if failed), None
    )

    posterior = F.arrow_udf(_estimate_posterior, _POSTERIOR_SCHEMA)(
        "n", "level", "spread", *prior_moments
    )
    adjustments_df = materialize(
        estimates_df.filter(F.lit(failure is None))
        .join(with_join_hint(priors_df, 96 * n_sites), site_column)
        .withColumn("posterior", posterior)
        .select(site_column, *EDGE_KEY, "n", "pooled_mean", "pooled_sd", "posterior.*")
    )
    adjusted_residual_expr = (
        "pooled_mean + (residual - pooled_mean - pooled_sd * shift) / sqrt(variance)"
    )
    harmonized_df = residuals_df.join(
        with_join_hint(adjustments_df, 112 * n_sites * tested_edges.n_edges),
        [site_column, *EDGE_KEY],
    ).selectExpr(
        "subject_id",
        *EDGE_KEY,
        f"value - residual + {adjusted_residual_expr} AS harmonized",
    )
    return HarmonizationResult(harmonized_df, adjustments_df, failure)
