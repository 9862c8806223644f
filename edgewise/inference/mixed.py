"""Linear mixed models with a random intercept per site, fitted by restricted maximum likelihood (REML).

The likelihood depends on an edge only through its least squares fit and its per-site sums. One
aggregation computes both; the search for the variance ratio then runs on a short vector per edge.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from edgewise.functions.arrays import to_numpy, to_struct
from edgewise.functions.sql import aliased_columns
from edgewise.operators.groups import MAX_GROUPS
from edgewise.operators.least_squares import fit_edges
from edgewise.operators.moments import cross_product_array
from edgewise.operators.regression import Regression
from edgewise.runtime import collect_bounded

# Ratios of site variance to error variance: 0, then a logarithmic grid that brackets the global optimum.
_VARIANCE_RATIO_GRID = np.concatenate([[0.0], np.logspace(-9, 6, 61)])
_INVERSE_GOLDEN_RATIO = (np.sqrt(5) - 1) / 2
_ESTIMATES_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("shift", "scale", "site_share")]
    + [StructField("converged", BooleanType())]
)


@dataclass(frozen=True)
class _RestrictedLikelihood:
    """Restricted likelihoods for a batch of edges, in coordinates where the design is orthonormal."""

    site_sizes: np.ndarray
    site_terms: np.ndarray
    site_residuals: np.ndarray
    sse: np.ndarray

    def at(self, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the deviance, the last coefficient's shift from OLS, and its standard error at each edge's ratio."""
        rank = self.site_terms.shape[1]
        dof = self.site_sizes.sum() - rank
        shrinkage = ratio[:, None] / (1 + ratio[:, None] * self.site_sizes)
        outer = np.einsum("si,sj->sij", self.site_terms, self.site_terms)
        information = np.eye(rank) - np.tensordot(shrinkage, outer, axes=1)
        inverse = np.linalg.inv(information)
        score = -(shrinkage * self.site_residuals) @ self.site_terms
        shift = np.einsum("eij,ej->ei", inverse, score)
        gls_sse = (
            self.sse
            - (shrinkage * self.site_residuals**2).sum(axis=1)
            - (score * shift).sum(axis=1)
        )
        gls_sse = np.maximum(gls_sse, 1e-14 * self.sse)
        deviance = (
            dof * np.log(gls_sse / self.sse)
            + np.log1p(ratio[:, None] * self.site_sizes).sum(axis=1)
            + np.linalg.slogdet(information).logabsdet
        )
        return deviance, shift[:, -1], np.sqrt(gls_sse / dof * inverse[:, -1, -1])

    def best_ratio(self) -> np.ndarray:
        """Find each edge's variance ratio by grid search, refined by golden-section search.

        The result is 0 unless another ratio lowers the deviance by more than the numerical tolerance.
        """
        zeros = np.zeros(len(self.sse))
        design_spans_sites = (
            self.site_terms**2 / self.site_sizes[:, None]
        ).sum() > len(self.site_sizes) - 1e-8
        if design_spans_sites or (self.site_sizes == 1).all():
            return zeros
        best_index = np.argmin(
            [self.at(zeros + ratio)[0] for ratio in _VARIANCE_RATIO_GRID], axis=0
        )
        low = _VARIANCE_RATIO_GRID[np.maximum(best_index - 1, 0)]
        high = _VARIANCE_RATIO_GRID[
            np.minimum(best_index + 1, len(_VARIANCE_RATIO_GRID) - 1)
        ]
        for _ in range(40):
            left = high - _INVERSE_GOLDEN_RATIO * (high - low)
            right = low + _INVERSE_GOLDEN_RATIO * (high - low)
            go_left = self.at(left)[0] <= self.at(right)[0]
            low = np.where(go_left, low, left)
            high = np.where(go_left, right, high)
        best = (low + high) / 2
        return np.where(self.at(best)[0] < self.at(zeros)[0] - 1e-10, best, 0.0)


def random_intercept_effects(
    regression: Regression, site_column: str = "site"
) -> DataFrame:
    """Return each testable edge's ``betas``, ``std_error``, ``site_share`` and whether the search ``converged``.

    Every subject of ``regression`` must have a site.
    """
    edge_key = regression.edge
    width = regression.design.width
    site_moments = regression.moments(site_column).materialized()
    design_sums = site_moments.terms.filter("term = 0").selectExpr(
        site_column, cross_product_array(width)
    )
    site_sums = np.array(
        [sums for _, sums in sorted(collect_bounded(design_sums, MAX_GROUPS, "sites"))]
    )

    def fit_reml(
        whiteners: pa.Array,
        projections: pa.Array,
        site_totals: pa.Array,
        sse_values: pa.Array,
    ) -> pa.Array:
        (whitener,), sse = to_numpy(whiteners[:1]), to_numpy(sse_values)
        site_terms = site_sums @ whitener.T
        is_independent = np.diag(whitener) > 0
        has_residuals = sse > 0
        residuals = (
            to_numpy(site_totals) - to_numpy(projections) @ site_terms.T
        ) * has_residuals[:, None]
        likelihood = _RestrictedLikelihood(
            site_sums[:, 0],
            site_terms[:, is_independent],
            residuals,
            np.where(has_residuals, sse, 1.0),
        )
        ratio = likelihood.best_ratio()
        _, shift, scale = likelihood.at(ratio)
        return to_struct(
            shift=shift,
            scale=scale * has_residuals,
            site_share=ratio / (1 + ratio),
            converged=ratio < _VARIANCE_RATIO_GRID[-2],
        )

    site_totals = site_moments.edges.groupBy(*edge_key).agg(
        *aliased_columns(
            totals=f"sort_array(collect_list(struct({site_column}, xy_0))).xy_0"
        )
    )
    fits = (
        fit_edges(site_moments.pool())
        .filter("t_stat IS NOT NULL")
        .join(site_totals, list(edge_key))
    )
    reml = F.arrow_udf(fit_reml, _ESTIMATES_SCHEMA)(
        "whitener", "projections", "totals", "sse"
    )
    return fits.withColumn("reml", reml).selectExpr(
        *edge_key,
        "betas + reml.shift * unit_error AS betas",
        "reml.scale * unit_error AS std_error",
        "reml.site_share",
        "reml.converged",
    )
