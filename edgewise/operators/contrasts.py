"""Estimate one term's effect on every edge from cohort tables, adjusting for covariates of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.numeric import dot, is_constant
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import FIRST_J_EXPR, SLOT_EXPR, STRIP_KEY
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.absorption import AbsorbedDesign, AbsorbedEdges
from edgewise.operators.design import Covariate, Design, Encoding, all_present_predicate
from edgewise.operators.least_squares import solve_designs
from edgewise.operators.moments import Moments, compute_gram_matrix
from edgewise.operators.regression import (
    Regression,
    TestedEdges,
    build_sample_design,
    observe,
    sample_strips,
)
from edgewise.runtime import join_group_summary, run_concurrently, materialize

# Each indicator column adds an aggregate over all measurements. Factors that would exceed this total are absorbed.
MAX_INDICATORS = 16


def wide_factors(sample: DataFrame, covariates: Sequence[Covariate]) -> list[Covariate]:
    """Return the factors to absorb, highest cardinality first.

    Approximate distinct counts are enough, because the fit is exact whether or not a factor is absorbed.
    """
    factors = [
        covariate for covariate in dict.fromkeys(covariates) if covariate.categorical
    ]
    if not factors:
        return []
    counts = sample.selectExpr(
        *(f"approx_count_distinct({cov.expression}, 0.1)" for cov in factors)
    ).first()
    by_cardinality = sorted(zip(counts, factors), key=lambda pair: pair[0])
    n_indicators = 0
    to_absorb = []
    for n_levels, covariate in by_cardinality:
        n_indicators += n_levels - 1
        to_absorb = (
            [covariate, *to_absorb] if n_indicators > MAX_INDICATORS else to_absorb
        )
    return to_absorb


def _build_designs(
    sample: DataFrame,
    values: DataFrame,
    terms: Sequence[Covariate],
    to_absorb: Sequence[Covariate],
    keep: dict[str, str],
) -> tuple[Design, AbsorbedDesign | None]:
    """Build the design without the ``to_absorb`` factors, plus an ``AbsorbedDesign`` for them if there are any."""
    if not to_absorb:
        return build_sample_design(sample, values, terms, **keep), None
    level_hashes = ", ".join(
        f"xxhash64({k}, {covariate.expression})"
        for k, covariate in enumerate(to_absorb)
    )
    sample = sample.withColumn("_levels", F.expr(f"array({level_hashes})"))
    explicit_terms = [
        *(term for term in terms[:-1] if term not in to_absorb),
        terms[-1],
    ]
    design = build_sample_design(
        sample, values, explicit_terms, study="0L", levels="_levels", **keep
    )
    return design, AbsorbedDesign(design)


def absorb_values(
    absorbed: AbsorbedDesign, moments: Moments, rows: DataFrame
) -> AbsorbedEdges:
    """Fit the factors to design ``rows`` that each hold either a strip of ``means`` or a single edge's ``value``."""
    if "means" in rows.columns:
        key_prefix = ", ".join(key for key in moments.edge if key != "roi_j")
        row_strip = f"xxhash64({key_prefix}, first_j)"
        values = "means"
        edge_strip = f"xxhash64({key_prefix}, {FIRST_J_EXPR})"
        slot = SLOT_EXPR
    else:
        row_strip = edge_strip = f"xxhash64({', '.join(moments.edge)})"
        values, slot = "array(value)", "0"
    return absorbed.absorb(
        moments.materialized(),
        rows.select("*", *aliased_columns(strip=row_strip, values=values)),
        edge_strip,
        slot,
    )


@dataclass(frozen=True)
class Contrast:
    """The last term of a model. Other terms are not reported, so high-cardinality factors can be ``absorbed``."""

    regression: Regression
    absorbed: AbsorbedDesign | None = None

    @classmethod
    def prepare(
        cls,
        subjects: DataFrame,
        measurements: DataFrame,
        terms: Sequence[Covariate],
        **keep: str,
    ) -> "Contrast":
        """Select the sample and average its runs, as ``Regression.prepare`` does."""
        sample = subjects.filter(all_present_predicate(terms))
        to_absorb, strips = run_concurrently(
            sample.sparkSession,
            partial(wide_factors, sample, terms[:-1]),
            partial(sample_strips, sample, measurements),
        )
        design, absorbed = _build_designs(sample, strips, terms, to_absorb, keep)
        return cls(Regression.of_strips(design, strips), absorbed)

    @classmethod
    def of_values(
        cls,
        subjects: DataFrame,
        values: DataFrame,
        terms: Sequence[Covariate],
        edges: DataFrame,
        edge: Sequence[str] = EDGE_KEY,
    ) -> "Contrast":
        """Build a contrast for ``edges`` from a materialized table with one ``value`` per subject and ``edge`` key."""
        sample = subjects.filter(all_present_predicate(terms))
        design, absorbed = _build_designs(
            sample, values, terms, wide_factors(sample, terms[:-1]), {}
        )
        return cls(Regression(design, values, edges, tuple(edge)), absorbed)

    @property
    def sample(self) -> DataFrame:
        """The analysed subjects, with ``is_case`` and any columns requested through ``keep``."""
        return self.regression.design.rows

    def on(
        self, values: DataFrame, edges: DataFrame, edge: Sequence[str] = EDGE_KEY
    ) -> "Contrast":
        """Apply the same model to other ``values`` for the same subjects.

        The values are materialized if factors are absorbed, because absorption scans them twice.
        """
        values = materialize(values) if self.absorbed else values
        return replace(
            self,
            regression=Regression(self.regression.design, values, edges, tuple(edge)),
        )

    def with_case_interaction(self, term: str) -> "Contrast":
        """Return the contrast for an added interaction between case status and ``term``."""
        design = self.regression.design.with_case_interaction(term)
        return Contrast(
            replace(self.regression, design=design),
            self.absorbed and AbsorbedDesign(design),
        )

    def _absorbed_edges(self) -> AbsorbedEdges:
        self.absorbed.solve()
        regression = self.regression
        moments = (
            replace(regression, design=self.absorbed.design)
            .moments()
            .covering(regression.edges)
        )
        return absorb_values(
            self.absorbed,
            moments,
            regression.values.join(regression.design.lookup(), "subject_id"),
        )

    def fit(self) -> DataFrame:
        """Fit and t-test every edge. Statistics are null where they cannot be computed."""
        return self._absorbed_edges().fit() if self.absorbed else self.regression.fit()

    def tested(self) -> TestedEdges:
        """Return the testable edges of a model fitted on strips, for residual-based methods.

        Absorbed factors are partialled out of both the values and the terms, so the residuals and the last term's
        weights match the full model. In that case the returned values are no longer the raw measurements.
        """
        if not self.absorbed:
            return TestedEdges.fit(self.regression.design, self.regression.values)
        edges = self._absorbed_edges().stored()
        residual_strips = edges.remainders().selectExpr(
            "subject_id", *STRIP_KEY, "values AS means", "filled"
        )
        tables = residual_strips, edges.fit().filter("t_stat IS NOT NULL")
        strips, fits = run_concurrently(
            residual_strips.sparkSession,
            *(partial(materialize, table) for table in tables),
        )
        return TestedEdges(self.absorbed.design, strips, fits, fits.count())

    def weights(self) -> Design:
        """Return a ``weight`` per subject such that each edge's effect is the weighted sum of its values.

        The weights are the residuals of the last term regressed on all others, divided by their sum of squares.
        They are null if the effect is not estimable.
        """
        design = self.absorbed.design if self.absorbed else self.regression.design
        last_whitener_row = solve_designs(
            compute_gram_matrix(design), design.width
        ).selectExpr("element_at(whitener, -1) AS line")
        weight_expr = f"{dot('x', 'line', design.width)} * nullif(element_at(line, -1), 0d) AS weight"
        rows = join_group_summary(
            design.rows.select("subject_id", "x"), last_whitener_row
        ).selectExpr("subject_id", weight_expr)
        return Design(rows, Encoding(()), design.n_rows)

    def betas(self) -> DataFrame:
        """Estimate each edge's effect without a significance test, using one sum per edge regardless of model width."""
        weights = self.weights()
        constant = is_constant("min(value)", "max(value)")
        betas = f"""CASE WHEN count(weight, value) = {weights.n_rows}
                    THEN IF({constant}, 0d, sum(weight * value)) END"""
        effects = (
            observe(weights, self.regression.values)
            .groupBy(*EDGE_KEY)
            .agg(*aliased_columns(betas=betas))
        )
        return self.regression.edges.join(effects, list(EDGE_KEY), "left")
