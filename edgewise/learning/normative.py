"""Normative models: fit each edge on controls and score how far subjects deviate from the fit."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.numeric import dot
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import Covariate, Design, Encoding
from edgewise.operators.least_squares import COEFFICIENTS, fit_edges
from edgewise.operators.measurements import filter_measured_subjects
from edgewise.operators.moments import compute_moments
from edgewise.operators.regression import build_sample_design, observe
from edgewise.runtime import with_join_hint, create_local_table, materialize
from edgewise.sinks.tables import write_tables


@dataclass(frozen=True)
class NormativeModel:
    """The covariate encoding, and each usable edge's ``coefficients`` and ``residual_sd``."""

    encoding: Encoding
    edges: DataFrame

    @classmethod
    def train(
        cls, controls: DataFrame, values: DataFrame, covariates: Sequence[Covariate]
    ) -> "NormativeModel":
        """Fit the edges present in every control. ``values`` holds each subject's means, per edge or in strips.

        Linearly dependent terms make predictions arbitrary, so a rank-deficient model scores no subjects.
        """
        design = build_sample_design(
            controls.selectExpr("*", "false AS is_case"), values, covariates
        )
        fits = fit_edges(compute_moments(design, observe(design, values), EDGE_KEY))
        model_columns = aliased_columns(
            coefficients=COEFFICIENTS,
            residual_sd="CASE WHEN complete AND sse > 0 THEN sqrt(sse / df) END",
            identified=f"rank = {design.width}",
        )
        return cls(design.encoding, fits.select(*EDGE_KEY, *model_columns))

    def save(self, folder: str) -> "NormativeModel":
        """Write the model to ``folder`` and return a copy backed by the written edges table."""
        spark = self.edges.sparkSession
        encoding_row = {
            "terms": self.encoding.terms,
            "covariates": self.encoding.to_json(),
        }
        encoding_df = create_local_table(
            spark, [encoding_row], "terms array<string>, covariates string"
        )
        edges, _ = write_tables(spark, folder, edges=self.edges, encoding=encoding_df)
        return NormativeModel(self.encoding, edges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NormativeModel":
        encoding = Encoding.from_json(
            spark.read.parquet(f"{folder}/encoding").first().covariates
        )
        return cls(encoding, spark.read.parquet(f"{folder}/edges"))

    def score(
        self, subjects: DataFrame, values: DataFrame, z_threshold: float = 1.96
    ) -> DataFrame:
        """Return ``rms_z`` and edge counts above and below the normal range for each measured, eligible subject."""
        n_edges, identified = self.edges.selectExpr(
            "count(*)", "bool_or(identified)"
        ).first()
        eligible = subjects.filter(self.encoding.accepts() if identified else "false")
        measured = materialize(filter_measured_subjects(eligible, values))
        design = Design(
            self.encoding.apply(measured).select("subject_id", "x"),
            self.encoding,
            measured.count(),
        )
        usable_edges = with_join_hint(
            self.edges.filter("residual_sd IS NOT NULL"),
            n_edges * (64 + 8 * design.width),
        )
        bound = literal(float(z_threshold))
        count_exprs = {
            "n_edges": "count(z)",
            "n_high": f"count_if(z > {bound})",
            "n_low": f"count_if(z < -{bound})",
        }
        deviations = (
            observe(design, values)
            .join(usable_edges, list(EDGE_KEY))
            .selectExpr(
                "subject_id",
                f"(value - {dot('x', 'coefficients', design.width)}) / residual_sd AS z",
            )
            .groupBy("subject_id")
            .agg(*aliased_columns(**count_exprs, rms_z="sqrt(avg(z * z))"))
        )
        return measured.join(deviations, "subject_id", "left").fillna(
            0, list(count_exprs)
        )
