"""Shared helpers for jobs that run on biobank cohort tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.triangle import EDGE_KEY
from edgewise.incremental.subject_strips import stored_strips
from edgewise.operators.contrasts import Contrast
from edgewise.operators.design import all_present_predicate
from edgewise.operators.fdr import add_qvalues
from edgewise.operators.groups import Comparison
from edgewise.operators.regression import Regression, TestedEdges
from edgewise.runtime import materialize
from edgewise.sources.tables import read_table


@dataclass(frozen=True)
class Biobank:
    """Cohort tables: ``subjects`` (one row per subject), ``measurements`` (one per run and edge) and optional ``averages``."""

    subjects: DataFrame
    measurements: DataFrame
    averages: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Biobank":
        tables = (
            read_table(spark, data_dir, name)
            for name in ("bank_subjects", "bank_edges")
        )
        return cls(*tables, stored_strips(spark, data_dir))

    @property
    def values(self) -> DataFrame:
        """The input for models of subject means: the stored averages if available, otherwise the measurements."""
        return self.measurements if self.averages is None else self.averages

    def contrast(
        self, comparison: Comparison, among: str = "true", **keep: str
    ) -> Contrast:
        """Prepare a model like ``compare``, but for the group difference only. Factors may have any number of levels."""
        return Contrast.prepare(
            comparison.members(self.subjects.filter(among)),
            self.values,
            comparison.terms,
            **keep,
        )

    def compare(
        self, comparison: Comparison, among: str = "true", **keep: str
    ) -> Regression:
        """Prepare the case-control model for subjects matching the ``among`` predicate, retaining the ``keep`` columns."""
        members = comparison.members(self.subjects.filter(among))
        return Regression.prepare(members, self.values, comparison.terms, **keep)

    def select(self, comparison: Comparison, **keep: str) -> Regression:
        """Select the same sample and values as ``compare`` without encoding covariates, for jobs that fit no model."""
        return self.compare(
            replace(comparison, covariates=()),
            all_present_predicate(comparison.covariates),
            **keep,
        )

    def fit_testable(
        self,
        comparison: Comparison,
        among: str = "true",
        many_passes: bool = False,
        by_subject: bool = False,
        **keep: str,
    ) -> TestedEdges:
        """Fit the case-control model and prepare its testable edges for reuse. Set ``many_passes`` for repeated passes."""
        members = comparison.members(self.subjects.filter(among))
        return TestedEdges.prepare(
            members, self.values, comparison.terms, many_passes, by_subject, **keep
        )


def corrected(
    fits: DataFrame,
    *columns: str,
    family: Sequence[str] = (),
    edge: Sequence[str] = EDGE_KEY,
) -> DataFrame:
    """Select the family keys, edge keys and ``columns``, which must include ``pvals``, and add the FDR-adjusted ``qval``."""
    tests = materialize(fits.selectExpr(*family, *edge, *columns))
    return add_qvalues(tests, edge, family).select(*tests.columns, "qval")
