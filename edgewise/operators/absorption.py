"""Least squares with high-cardinality fixed effects, such as families or scan batches, without dummy variables.

The factors are absorbed: they are partialled out of the few remaining terms, whose slopes then equal those of the full
model (Frisch-Waugh-Lovell). This is enough to estimate an edge's effect. Its residual variance also needs the sum of
squares explained by the factors, computed from one sum per level. Any number of factors may be crossed, nested or
duplicated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from edgewise.functions.gram import RANK_TOLERANCE
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import STRIP_WIDTH, map_slots
from edgewise.joins import broadcast_or_skew_join
from edgewise.operators.design import Design
from edgewise.operators.factor_rank import compute_factor_ranks
from edgewise.operators.least_squares import fit_edges, solve_designs
from edgewise.operators.level_equations import LevelEquations
from edgewise.operators.moments import Moments, compute_gram_matrix
from edgewise.runtime import (
    with_join_hint,
    join_group_summary,
    run_concurrently,
    materialize,
)

_STRIP_KEY = ["study", "strip"]


def _sum_by_level(strips: DataFrame, **sums: str) -> DataFrame:
    """Group by study, strip and level, counting subjects as ``n`` and summing each expression per slot of ``values``."""
    exploded = strips.selectExpr(*_STRIP_KEY, "values", "explode(levels) AS level")
    sum_exprs = {
        name: map_slots(f"coalesce(sum({expr}), 0d)") for name, expr in sums.items()
    }
    return exploded.groupBy(*_STRIP_KEY, "level").agg(
        *aliased_columns(n="count(*)", **sum_exprs)
    )


@dataclass(frozen=True)
class AbsorbedEdges:
    """Per-level ``effects`` on the centred edges in ``strips``. ``moments`` holds each edge's strip and slot."""

    moments: Moments
    models: DataFrame
    strips: DataFrame
    effects: DataFrame
    n_factors: int

    def stored(self) -> "AbsorbedEdges":
        """Materialize the effects to avoid solving twice when both ``fit`` and ``remainders`` are needed."""
        return replace(self, effects=materialize(self.effects))

    def fit(self) -> DataFrame:
        """Run ``fit_edges`` for the full model, including the absorbed factors."""
        explained_ss = aliased_columns(
            explained=map_slots("sum(sums[{slot}] * effects[{slot}])")
        )
        edges = self.moments.edges.join(
            self.effects.groupBy(_STRIP_KEY).agg(*explained_ss), _STRIP_KEY, "left"
        )
        edges = edges.selectExpr(
            "* EXCEPT (strip, slot, explained)", "explained[slot] AS absorbed_m2"
        )
        return fit_edges(replace(self.moments, edges=edges), self.models)

    def remainders(self) -> DataFrame:
        """Return the strips with level effects subtracted from ``values``. Large levels do not cause join skew."""
        rows = self.strips
        effects = self.effects.select("strip", "level", "n", "effects")
        n_bytes = effects.count() * (64 + 8 * STRIP_WIDTH)
        residual_expr = map_slots("get(values, {slot}) - coalesce(effects[{slot}], 0d)")
        for factor in range(self.n_factors):
            with_level = rows.selectExpr("*", f"get(levels, {factor}) AS level")
            with_effects = broadcast_or_skew_join(
                with_level, effects, ["strip", "level"], "n", n_bytes
            )
            rows = with_effects.selectExpr(
                "* EXCEPT (values, level, effects)", f"{residual_expr} AS values"
            )
        return rows


class AbsorbedDesign:
    """A design whose rows also hold a ``study`` ID and the subject's ``levels`` for the factors to absorb.

    Level IDs must be unique across factors and studies. ``family`` lists ``study`` and any associated grouping columns,
    and is empty if there is only one study.
    """

    def __init__(self, design: Design, family: Sequence[str] = ()):
        self._raw, self._family = design, tuple(family)

    @cached_property
    def equations(self) -> LevelEquations:
        return LevelEquations.of_subjects(self._raw.rows)

    def _level_effects(self) -> DataFrame:
        """Return each ``level`` with its size ``n`` and its ``effects`` on every design term."""
        n_strips = math.ceil(self._raw.width / STRIP_WIDTH)
        strips = self._raw.rows.selectExpr(
            "*", f"explode(sequence(0L, {n_strips - 1}L)) AS strip"
        ).selectExpr(
            "*", f"slice(x, int(1 + {STRIP_WIDTH} * strip), {STRIP_WIDTH}) AS values"
        )
        rhs = _sum_by_level(
            strips, sums="get(values, {slot})", squares="pow(get(values, {slot}), 2)"
        )
        ordered_effects = (
            "flatten(sort_array(collect_list(struct(strip, effects))).effects)"
        )
        return (
            self.equations.solve(rhs, n_strips)
            .groupBy("level")
            .agg(*aliased_columns(n="max(n)", effects=ordered_effects))
        )

    @cached_property
    def design(self) -> Design:
        """The design with the factors partialled out of every term except the intercept."""
        rows, width = self._raw.rows, self._raw.width
        n_bytes = self.equations.n_levels * (64 + 8 * (width + STRIP_WIDTH))
        exploded = rows.selectExpr("*", "explode(levels) AS level")
        with_effects = broadcast_or_skew_join(
            exploded, materialize(self._level_effects()), ["level"], "n", n_bytes
        )
        residual_exprs = ", ".join(
            ["1d", *(f"x[{k}] - sum(effects[{k}])" for k in range(1, width))]
        )
        adjusted = materialize(
            with_effects.groupBy(rows.columns).agg(
                *aliased_columns(rests=f"array({residual_exprs})")
            )
        )
        # Zero out terms that are collinear with the factors, so their rounding noise doesn't inflate the rank.
        checks = (
            f"sum(pow(rests[{k}], 2)) > {RANK_TOLERANCE} * sum(pow(x[{k}], 2))"
            for k in range(width)
        )
        term_mask = adjusted.groupBy(*self._family).agg(
            *aliased_columns(varies=f"array({', '.join(checks)})")
        )
        cleaned = join_group_summary(adjusted, term_mask, self._family).selectExpr(
            "* EXCEPT (x, rests, varies)",
            "zip_with(rests, varies, (rest, kept) -> IF(kept, rest, 0d)) AS x",
        )
        return replace(self._raw, rows=materialize(cleaned))

    def solve(self) -> DataFrame:
        """Return the cached ``solve_designs`` result, with the absorbed factors included in ``rank``."""
        return self._models

    @cached_property
    def _models(self) -> DataFrame:
        equations = self.equations
        solved, ranks = run_concurrently(
            self._raw.rows.sparkSession,
            lambda: solve_designs(
                compute_gram_matrix(self.design, self._family),
                self._raw.width,
                self._family,
            ),
            lambda: materialize(compute_factor_ranks(equations)),
        )
        with_ranks = (
            join_group_summary(solved, ranks, ["study"])
            if self._family
            else join_group_summary(solved, ranks.drop("study"))
        )
        return materialize(
            with_ranks.selectExpr(
                "* EXCEPT (rank, factor_rank)", "rank + factor_rank - 1 AS rank"
            )
        )

    def absorb(
        self, moments: Moments, strips: DataFrame, strip_expr: str, slot_expr: str
    ) -> AbsorbedEdges:
        """Fit the factors to each edge, given the materialized ``moments`` of ``design``.

        ``strips`` holds each subject's ``study``, ``levels``, edge ``values`` and a numeric ``strip`` ID.
        ``strip_expr`` and ``slot_expr`` are SQL expressions that locate an edge of ``moments`` in those strips.
        """
        edges = moments.edges.select(
            "*",
            *aliased_columns(
                strip=strip_expr,
                slot=slot_expr,
                **({} if self._family else {"study": "0L"}),
            ),
        )
        # Skip edges with missing values: their sums are inconsistent with the equations, and they get no statistics anyway.
        complete_edges = join_group_summary(
            edges, self._models.select(*self._family, "n_subjects"), self._family
        ).filter("n = n_subjects")
        slot_filter = "FILTER (WHERE slot = {slot})"
        moment_aggs = aliased_columns(
            centres=map_slots(f"max(mean) {slot_filter}"),
            powers=map_slots(f"max(m2 / n + mean * mean) {slot_filter}"),
        )
        strip_moments = materialize(
            complete_edges.groupBy(_STRIP_KEY).agg(*moment_aggs)
        )
        n_strips, max_strips = (
            strip_moments.groupBy("study")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )

        totals = _sum_by_level(strips, totals="get(values, {slot})")
        centred = aliased_columns(
            sums=map_slots("coalesce(totals[{slot}] - n * centres[{slot}], 0d)"),
            squares=map_slots("coalesce(n * powers[{slot}], 0d)"),
        )
        rhs = totals.join(
            with_join_hint(strip_moments, 200 * (n_strips or 0)), _STRIP_KEY
        ).select("*", *centred)
        effects = self.equations.solve(rhs, max_strips or 0)
        return AbsorbedEdges(
            replace(moments, edges=edges),
            self._models,
            strips,
            effects,
            self.equations.n_factors,
        )
