"""Fit the same linear model to every edge of a cohort stored in tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.numeric import dot
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import FIRST_J_EXPR, SLOT_EXPR, STRIP_KEY, map_slots
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import (
    ROW_BYTES,
    Covariate,
    Design,
    all_present_predicate,
    encode,
)
from edgewise.operators.least_squares import COEFFICIENTS, fit_edges
from edgewise.operators.measurements import (
    get_edges_from_strips,
    filter_measured_subjects,
    compute_mean_strips,
    explode_means,
)
from edgewise.operators.moments import Moments, compute_moments
from edgewise.runtime import (
    with_join_hint,
    fits_broadcast,
    repartition_small_groups,
    flag_matching_keys,
    materialize,
    store_bucketed,
)


def build_sample_design(
    subjects: DataFrame,
    measurements: DataFrame,
    terms: Sequence[Covariate],
    **keep: str,
) -> Design:
    """Build the design for ``subjects`` (with ``is_case``) that have no missing terms and at least one measurement.

    Only the phenotype expressions in ``keep`` are retained, to avoid name collisions with model columns.
    """
    design = encode(
        materialize(
            filter_measured_subjects(
                subjects.filter(all_present_predicate(terms)), measurements
            )
        ),
        terms,
    )
    return replace(
        design,
        rows=design.rows.select("subject_id", "is_case", "x", *aliased_columns(**keep)),
    )


def join_design(design: Design, values: DataFrame) -> DataFrame:
    """Join ``values`` to the design rows by subject, unless they already include the design columns."""
    return (
        values
        if {*design.rows.columns} <= {*values.columns}
        else values.join(design.lookup(), "subject_id")
    )


def observe(design: Design, values: DataFrame) -> DataFrame:
    """Join the sample's ``values`` to their design rows, ready for per-edge aggregation.

    Accepts one row per edge or strips. Strips are exploded only after any shuffle.
    """
    joined = join_design(design, values)
    return (
        explode_means(repartition_small_groups(joined, STRIP_KEY, design.n_rows))
        if "means" in values.columns
        else joined
    )


def sample_strips(
    sample: DataFrame, measurements: DataFrame, by_subject: bool = False
) -> DataFrame:
    """Materialize the mean strips needed to model ``sample``. Input that is already in strips is returned unchanged.

    Subjects outside the sample only determine which edges exist, so they are aggregated under a null ID.
    With ``by_subject``, if the design is too large to broadcast, strips are bucketed so the join does not shuffle them.
    """
    if "means" in measurements.columns:
        return measurements
    n_subjects = sample.count()
    flagged = flag_matching_keys(
        measurements, sample.select("subject_id"), 24 * n_subjects
    )
    strips = compute_mean_strips(
        flagged.withColumn("subject_id", F.expr("IF(_wanted, subject_id, NULL)"))
    )
    if by_subject and not fits_broadcast(sample.sparkSession, ROW_BYTES * n_subjects):
        return store_bucketed(strips, "subject_id", n_subjects)
    return materialize(strips)


def _build_design_and_strips(
    subjects: DataFrame,
    measurements: DataFrame,
    terms: Sequence[Covariate],
    keep: dict[str, str],
    by_subject: bool = False,
) -> tuple[Design, DataFrame]:
    """Build the sample's design and materialized mean strips in one scan of the measurements."""
    strips = sample_strips(
        subjects.filter(all_present_predicate(terms)), measurements, by_subject
    )
    return build_sample_design(subjects, strips, terms, **keep), strips


@dataclass(frozen=True)
class Regression:
    """A design, its subjects' ``values`` per edge or in strips, and the ``edges`` to report on.

    Values are averaged before being joined to the design, so subjects with many runs do not cause join skew.
    """

    design: Design
    values: DataFrame
    edges: DataFrame
    edge: tuple[str, ...] = EDGE_KEY

    @classmethod
    def prepare(
        cls,
        subjects: DataFrame,
        measurements: DataFrame,
        terms: Sequence[Covariate],
        **keep: str,
    ) -> "Regression":
        """Select the sample and average its runs."""
        return cls.of_strips(
            *_build_design_and_strips(subjects, measurements, terms, keep)
        )

    @classmethod
    def of_strips(cls, design: Design, strips: DataFrame) -> "Regression":
        """Build a regression over every edge present in the materialized ``strips``."""
        return cls(design, strips, get_edges_from_strips(strips))

    def observations(self) -> DataFrame:
        """Return each value joined to its subject's design row."""
        return observe(self.design, self.values)

    def moments(self, *family: str) -> Moments:
        """Compute the sample's moments, optionally grouped by the ``family`` columns."""
        return compute_moments(self.design, self.observations(), self.edge, family)

    def fit(self) -> DataFrame:
        """Fit every edge in ``edges``, returning null for statistics that cannot be computed."""
        return fit_edges(self.moments().covering(self.edges))


@dataclass(frozen=True)
class TestedEdges:
    """Non-constant edges present for every subject: a complete subjects-by-edges matrix and its fits.

    The matrix is materialized for reuse. Passes that aggregate over subjects read it as one row per edge;
    passes that shuffle it read it in strips.
    """

    design: Design
    stored_strips: DataFrame
    fits: DataFrame
    n_edges: int

    @classmethod
    def prepare(
        cls,
        subjects: DataFrame,
        measurements: DataFrame,
        terms: Sequence[Covariate],
        many_passes: bool = False,
        by_subject: bool = False,
        **keep: str,
    ) -> "TestedEdges":
        """Select the sample, average its runs and fit the edges.

        If the design is too large to broadcast, ``many_passes`` pre-joins it to the strips to avoid repeated shuffles,
        and ``by_subject`` buckets the strips for methods that also join other per-subject tables to them.
        """
        design, strips = _build_design_and_strips(
            subjects, measurements, terms, keep, by_subject
        )
        if many_passes and not fits_broadcast(strips.sparkSession, design.n_bytes):
            strips = materialize(join_design(design, strips))
        return cls.fit(design, strips)

    @classmethod
    def fit(cls, design: Design, stored_strips: DataFrame) -> "TestedEdges":
        """Fit the model to the subjects' ``means`` and keep the edges that have a p-value."""
        observations = observe(design, stored_strips)
        fits = materialize(
            fit_edges(compute_moments(design, observations, EDGE_KEY)).filter(
                "t_stat IS NOT NULL"
            )
        )
        return cls(design, stored_strips, fits, fits.count())

    @property
    def spark(self) -> SparkSession:
        return self.fits.sparkSession

    def with_design(self, design: Design) -> "TestedEdges":
        """Return a copy with the same edges and fits but a design with fewer subjects or more columns."""
        return replace(self, design=design)

    def observations(self, **edge_exprs: str) -> DataFrame:
        """Return each ``value`` with its subject's design row and ``edge_exprs`` evaluated on its edge's fit."""
        return self.beside(self.fits.select(*EDGE_KEY, *aliased_columns(**edge_exprs)))

    def beside(self, edges: DataFrame) -> DataFrame:
        """Inner-join the observations to ``edges`` on the edge key."""
        return observe(self.design, self.stored_strips).join(
            self._as_lookup(edges, len(edges.columns)), list(EDGE_KEY)
        )

    def residuals(self, **edge_exprs: str) -> DataFrame:
        """Return the ``observations`` with a ``residual`` column added."""
        observations = self.observations(coefficients=COEFFICIENTS, **edge_exprs)
        return observations.selectExpr(
            "*", f"value - {dot('x', 'coefficients', self.design.width)} AS residual"
        )

    def strips(self, value_expr: str = "value", **edge_exprs: str) -> DataFrame:
        """Return design rows joined to strips whose ``means`` hold ``value_expr`` for tested edges and null elsewhere.

        ``value_expr`` may reference ``value``, the design columns, and ``edge_exprs`` as ``edge.<name>``.
        """
        edge_lookup = (
            self.fits.select(
                "roi_i",
                *aliased_columns(first_j=FIRST_J_EXPR, slot=SLOT_EXPR, **edge_exprs),
            )
            .groupBy(*STRIP_KEY)
            .agg(
                *aliased_columns(
                    edges=f"map_from_entries(collect_list((slot, struct({', '.join(['slot', *edge_exprs])}))))"
                )
            )
            .select(*STRIP_KEY, *aliased_columns(edges=map_slots("edges[{slot}]")))
        )
        sample = join_design(self.design, self.stored_strips)
        joined = sample.join(
            self._as_lookup(edge_lookup, len(EDGE_KEY) + len(edge_exprs)),
            list(STRIP_KEY),
        )
        means_expr = f"zip_with(means, edges, (value, edge) -> IF(edge IS NULL, NULL, {value_expr})) AS means"
        return joined.selectExpr("* EXCEPT (means, edges)", means_expr)

    def residual_strips(self) -> DataFrame:
        """Return the residuals as ``strips``."""
        return self.strips(
            f"value - {dot('x', 'edge.coefficients', self.design.width)}",
            coefficients=COEFFICIENTS,
        )

    def _as_lookup(self, edges: DataFrame, n_columns: int) -> DataFrame:
        """Add a size-based join hint, assuming no per-edge column is larger than a coefficient vector."""
        return with_join_hint(
            edges, self.n_edges * n_columns * (24 + 8 * self.design.width)
        )
