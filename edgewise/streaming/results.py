"""Streaming case-control study that updates its published results as measurements arrive."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.strips import MEANS_EXPR, STRIP_KEY, sum_slots
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import Design, encode
from edgewise.operators.fdr import add_qvalues
from edgewise.operators.groups import Comparison
from edgewise.operators.least_squares import EFFECT_COLUMNS, fit_edges
from edgewise.operators.measurements import (
    aggregate_strips,
    get_edges_from_strips,
    filter_measured_subjects,
)
from edgewise.operators.moments import (
    Moments,
    cross_product_array,
    moment_aggregates,
    combine_signed_moments,
    compute_gram_matrix,
)
from edgewise.operators.regression import observe
from edgewise.runtime import with_join_hint, materialize
from edgewise.sinks.versioned import TableSpec
from edgewise.streaming.job import StreamJob

# Constant edges must be detected exactly, but min/max do not support retraction. Instead, values are all equal if and
# only if their hashes have zero variance, and integer sums can be updated without rounding error.
_VALUE_HASH_EXPR = "CAST(hash(value) AS decimal(10, 0))"
_HASH_AGGREGATES = {
    f"{prefix}{name}": f"sum({term}) FILTER (WHERE value IS NOT NULL AND {predicate})"
    for prefix, predicate in (("", "true"), ("control_", "NOT is_case"))
    for name, term in (
        ("codes", _VALUE_HASH_EXPR),
        ("squared_codes", f"{_VALUE_HASH_EXPR} * {_VALUE_HASH_EXPR}"),
    )
}
_MOMENT_TYPES = {"n": "bigint", "mean": "double", "m2": "double"}
_STORED_COLUMN_TYPES = {
    **{
        f"{prefix}{name}": dtype
        for prefix in ("", "control_")
        for name, dtype in _MOMENT_TYPES.items()
    },
    **dict.fromkeys(_HASH_AGGREGATES, "decimal(38, 0)"),
}


class IncrementalStudy(StreamJob):
    """Maintains sums and counts per subject and edge, and moments per edge, republishing results after every batch.

    Each batch retracts its subjects' previous means from the moments and adds their new ones, so its cost scales with
    the batch size. The moments are fully recomputed only if the phenotype has changed since the last start.
    """

    tables = {
        "sums": TableSpec(
            "subject_id bigint, roi_i int, first_j int, totals array<double>, counts array<bigint>, filled int",
            keys=("subject_id", *STRIP_KEY),
            combine={
                "totals": sum_slots("totals"),
                "counts": sum_slots("counts"),
                "filled": "bit_or(filled)",
            },
        ),
        "measured": TableSpec("subject_id bigint"),
        "moments": TableSpec(
            "roi_i int, roi_j int, design string, xy array<double>, "
            + ", ".join(map(" ".join, _STORED_COLUMN_TYPES.items()))
        ),
        "results": TableSpec(
            "roi_i int, roi_j int, n_with_value bigint, betas double, stand_betas double, pvals double, qval double"
        ),
    }

    def __init__(
        self,
        measurements: DataFrame,
        folder: str,
        subjects: DataFrame,
        comparison: Comparison,
    ):
        super().__init__(
            measurements.select("subject_id", *EDGE_KEY, "correlation"), folder
        )
        self._sample = comparison.sample(subjects)
        self._terms = comparison.terms

    @cached_property
    def _design(self) -> Design:
        """The design matrix for all eligible subjects. Terms with no measured subjects yet are redundant."""
        design = encode(self._sample, self._terms)
        return replace(
            design, rows=materialize(design.rows.select("subject_id", "is_case", "x"))
        )

    @cached_property
    def _digest(self) -> str:
        return str(
            self._design.rows.selectExpr(
                "sum(CAST(xxhash64(subject_id, x) AS decimal(28, 0)))"
            ).first()[0]
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_sums = materialize(
            aggregate_strips(batch, ["subject_id"], totals="sum", counts="count")
        )
        stored_moments = self.store.read("moments").filter(
            f"design = {literal(self._digest)}"
        )
        if stored_moments.isEmpty():
            deltas = self.store.read("sums", pending=batch_sums).selectExpr(
                "*", "1 AS sign"
            )
        else:
            subjects = materialize(batch_sums.select("subject_id").distinct())
            previous_sums = materialize(
                self.store.read(
                    "sums", only=with_join_hint(subjects, 16 * subjects.count())
                )
            )
            sums_spec = self.tables["sums"]
            updated_sums = (
                previous_sums.union(batch_sums)
                .groupBy(*sums_spec.keys)
                .agg(*aliased_columns(**sums_spec.combine))
            )
            deltas = updated_sums.selectExpr("*", "1 AS sign").union(
                previous_sums.selectExpr("*", "-1")
            )
        deltas = materialize(
            deltas.select(
                "subject_id",
                *STRIP_KEY,
                "filled",
                "sign",
                *aliased_columns(means=MEANS_EXPR),
            )
        )
        added_subjects = (
            deltas.groupBy("subject_id")
            .min("sign")
            .filter("`min(sign)` > 0")
            .select("subject_id")
        )
        moments = materialize(self._revise(stored_moments, deltas))
        results = self._fit(
            moments, self.store.read("measured", pending=added_subjects)
        )
        changes = {"sums": batch_sums, "measured": added_subjects}
        self.store.commit(
            version, add=changes, replace={"moments": moments, "results": results}
        )

    def _unpacked(self, moments: DataFrame) -> DataFrame:
        return moments.selectExpr(
            "* EXCEPT (design, xy)",
            *(f"xy[{k}] AS xy_{k}" for k in range(self._design.width)),
        )

    def _revise(self, stored_moments: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return the stored moments after adding the strips with ``sign`` 1 and retracting those with ``sign`` -1."""
        width = self._design.width
        aggregates = aliased_columns(**moment_aggregates(width), **_HASH_AGGREGATES)
        partial_moments = (
            observe(self._design, deltas).groupBy(*EDGE_KEY, "sign").agg(*aggregates)
        )
        for base_rows in (
            self._unpacked(stored_moments),
            get_edges_from_strips(deltas),
        ):
            partial_moments = partial_moments.unionByName(
                base_rows.selectExpr("*", "1 AS sign"), allowMissingColumns=True
            )
        return combine_signed_moments(
            partial_moments,
            EDGE_KEY,
            [*(f"xy_{k}" for k in range(width)), *_HASH_AGGREGATES],
        ).select(
            *EDGE_KEY,
            *aliased_columns(
                design=literal(self._digest), xy=cross_product_array(width)
            ),
            *aliased_columns(
                **{
                    name: f"CAST({name} AS {dtype})"
                    for name, dtype in _STORED_COLUMN_TYPES.items()
                }
            ),
        )

    def _fit(self, moments: DataFrame, measured_subjects: DataFrame) -> DataFrame:
        design = replace(
            self._design,
            rows=filter_measured_subjects(self._design.rows, measured_subjects),
        )
        # The fit only checks whether min and max differ, so 0/1 placeholders are sufficient.
        has_variance = "double({0}n * {0}squared_codes != {0}codes * {0}codes)".format
        min_max_columns = aliased_columns(
            low="0d",
            high=has_variance(""),
            control_low="0d",
            control_high=has_variance("control_"),
        )
        edges = self._unpacked(moments).select("*", *min_max_columns)
        fits = fit_edges(
            Moments(compute_gram_matrix(design), edges, (), EDGE_KEY, design.width)
        )
        return add_qvalues(
            materialize(
                fits.selectExpr(*EDGE_KEY, "n AS n_with_value", *EFFECT_COLUMNS)
            ),
            EDGE_KEY,
        )

    def results(self) -> DataFrame:
        return self.store.read("results")
