"""Conjugate gradient solver for the normal equations of crossed factors with any number of levels.

The matrix counts the subjects shared by each pair of levels. Only nonzero entries are stored, as the rows of ``links``,
so it grows with the sample size rather than quadratically in the levels. Right-hand sides are batched into strips of a
few columns. If a study's links fit in one task, they are replicated and each task solves a subset of strips locally.
Otherwise, each iteration is a join and an aggregation, and no task holds more than part of one strip.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.errors import NotConvergedError
from edgewise.functions.arrays import to_arrow, to_numpy
from edgewise.functions.sparse import SymmetricMatrix
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import STRIP_WIDTH, map_slots
from edgewise.joins import MAX_HOT_KEYS, salted_join, get_shuffle_partitions
from edgewise.runtime import with_join_hint, materialize, resolve_output_folder
from edgewise.sinks.tables import write_table

MAX_LINKS_PER_TASK = 2_000_000
# Approximate amount of work (links times strips) that justifies a separate task.
PRODUCTS_PER_TASK = 1_000_000
# Convergence threshold for the residual, relative to the norm of the values that were summed.
TOLERANCE = 1e-12
MAX_JOIN_ITERATIONS = 2_000

_STRIP_KEYS = ["study", "strip"]
_LEVEL_KEYS = [*_STRIP_KEYS, "level"]
_SOLUTION_SCHEMA = "study bigint, strip bigint, level bigint, n bigint, sums array<double>, effects array<double>"


def _solve_strips(sides: pa.Table, links: pa.Table) -> pa.Table:
    sums = to_numpy(sides["sums"]).reshape(-1, STRIP_WIDTH)
    effects = np.zeros_like(sums)
    if len(sides):
        levels, row_idx = np.unique(links["level"].to_numpy(), return_inverse=True)
        matrix = SymmetricMatrix(
            row_idx,
            levels.searchsorted(links["other"].to_numpy()),
            links["weight"].to_numpy(),
        )
        strips, strip_idx = np.unique(sides["strip"].to_numpy(), return_inverse=True)
        column_idx = STRIP_WIDTH * strip_idx[:, None] + np.arange(STRIP_WIDTH)
        level_idx = levels.searchsorted(sides["level"].to_numpy())[:, None]
        rhs = np.zeros((STRIP_WIDTH * len(strips), len(levels)))
        rhs[column_idx, level_idx] = sums
        thresholds = TOLERANCE**2 * np.bincount(
            column_idx.ravel(), to_numpy(sides["squares"]).ravel()
        )
        effects = matrix.solve(rhs, thresholds)[column_idx, level_idx]
    passthrough_columns = {name: sides[name] for name in (*_LEVEL_KEYS, "n")}
    return pa.table(
        {**passthrough_columns, "sums": to_arrow(sums), "effects": to_arrow(effects)}
    )


def _expand_slot_templates(**templates: str) -> dict[str, str]:
    """Expand SQL templates into array expressions over strips, filling ``[]`` with each slot index."""
    return {
        name: map_slots(template.replace("[]", "[{slot}]"))
        for name, template in templates.items()
    }


@dataclass(frozen=True)
class LevelEquations:
    """Sparse normal equations. ``links`` holds the ``weight`` and both factors of each ``study, level, other`` entry.

    Level IDs are unique across factors and studies. A level's diagonal entry holds its subject count.
    """

    links: DataFrame
    n_studies: int
    n_factors: int
    n_levels: int
    n_links: int
    most_links: int

    @classmethod
    def of_subjects(cls, subjects: DataFrame) -> "LevelEquations":
        """Build the equations from each subject's ``study`` and ``levels``, an array with one level per factor."""
        pairs = subjects.selectExpr(
            "study", "levels", "posexplode(levels) AS (factor, level)"
        ).selectExpr(
            "study", "factor", "level", "posexplode(levels) AS (other_factor, other)"
        )
        return cls._of_links(
            pairs.groupBy(pairs.columns).agg(*aliased_columns(weight="count(*)"))
        )

    @classmethod
    def _of_links(cls, links: DataFrame) -> "LevelEquations":
        links = materialize(links)
        sizes = aliased_columns(
            n_factors="max(factor) + 1",
            n_levels="count_if(level = other)",
            n_links="count(*)",
        )
        totals = (
            "count(*)",
            "max(n_factors)",
            "sum(n_levels)",
            "sum(n_links)",
            "max(n_links)",
        )
        return cls(
            links,
            *(
                size or 0
                for size in links.groupBy("study")
                .agg(*sizes)
                .selectExpr(*totals)
                .first()
            ),
        )

    @property
    def levels(self) -> DataFrame:
        """One row per ``study, level`` with its subject count ``n``."""
        return self.links.filter("level = other").selectExpr(
            "study", "level", "weight AS n"
        )

    def restricted_to(self, levels: DataFrame) -> "LevelEquations":
        """Return the equations for a model with only the given levels as terms."""
        filtered_links = self.links.join(levels.select("level"), "level", "semi")
        return self._of_links(
            filtered_links.join(levels.selectExpr("level AS other"), "other", "semi")
        )

    @cached_property
    def _largest_levels(self) -> DataFrame:
        """Potential hot join keys: the few levels, such as a gender, that may co-occur with many of the others."""
        hot_levels = self.levels.filter(f"n * {MAX_HOT_KEYS} > {self.n_links}")
        return materialize(
            hot_levels.orderBy("n", ascending=False)
            .limit(MAX_HOT_KEYS)
            .selectExpr("level AS other")
        )

    def times(self, vectors: DataFrame, values: str) -> DataFrame:
        """Multiply the matrix by the ``values`` strips, adding the product as ``image`` per ``study, strip, level``."""
        operands = vectors.select(
            "strip", *aliased_columns(other="level", given=values)
        )
        joined = salted_join(self.links, operands, "other", self._largest_levels)
        products = joined.groupBy(_LEVEL_KEYS).agg(
            *aliased_columns(**_expand_slot_templates(image="sum(weight * given[])"))
        )
        return vectors.join(products, _LEVEL_KEYS)

    def solve(self, sides: DataFrame, n_strips: int) -> DataFrame:
        """Solve for each level's least-squares ``effects``, for at most ``n_strips`` strips of columns per study.

        ``sides`` holds the right-hand sides: per ``study``, ``strip`` and ``level`` of size ``n``, the ``sums`` of the
        subjects' values and of their ``squares``. The result replaces ``squares`` with ``effects``. Redundant levels
        are allowed.
        """
        if self.n_links == self.n_levels:
            return sides.select(
                *_LEVEL_KEYS,
                "n",
                "sums",
                *aliased_columns(**_expand_slot_templates(effects="sums[] / n")),
            )
        if self.most_links > MAX_LINKS_PER_TASK:
            return self._solve_by_joins(sides, n_strips)
        n_buckets = max(
            min(math.ceil(n_strips * self.most_links / PRODUCTS_PER_TASK), n_strips), 1
        )
        bucketed_rhs = sides.selectExpr(
            *_LEVEL_KEYS,
            "n",
            "sums",
            "squares",
            f"pmod(xxhash64(strip), {n_buckets}) AS bundle",
        )
        bucket_expr = f"explode(sequence(0L, {n_buckets - 1}L)) AS bundle"
        replicated_links = self.links.selectExpr(
            "study AS study", "level AS level", "other", "weight", bucket_expr
        )
        # These tasks are compute-heavy for their input size, so Spark must not coalesce the partitions.
        left, right = (
            df.repartition(get_shuffle_partitions(df), "study", "bundle")
            for df in (bucketed_rhs, replicated_links)
        )
        cogrouped = left.groupBy("study", "bundle").cogroup(
            right.groupBy("study", "bundle")
        )
        return cogrouped.applyInArrow(_solve_strips, _SOLUTION_SCHEMA)

    def _solve_by_joins(self, sides: DataFrame, n_strips: int) -> DataFrame:
        """Solve with the single-reduction conjugate gradient method (Chronopoulos and Gear, 1989).

        Iterations alternate between two checkpoint tables in the shared folder to bound lineage and disk usage.
        """
        folder = resolve_output_folder(sides.sparkSession, None, "gradients")
        zeros = map_slots("0d")
        initial_values = dict.fromkeys(
            ["effects", "direction", "direction_image", "size", "step"], zeros
        )
        state = sides.select(
            *_LEVEL_KEYS,
            "n",
            "sums",
            "squares",
            *aliased_columns(residual="sums", **initial_values),
        )
        state = write_table(state, folder, "state-1")
        aggregates = _expand_slot_templates(
            new_size="sum(residual[] * residual[] / n)",
            curvature="sum(residual[] * image[] / n)",
            is_open=f"sum(residual[] * residual[] / n) > {TOLERANCE**2} * sum(squares[])",
            size="max(size[])",
            step="max(step[])",
        )
        coefficient_exprs = _expand_slot_templates(
            kept="IF(is_open[] AND step[] > 0, new_size[] / size[], 0d)",
            new_step="IF(is_open[], new_size[] / (curvature[] - IF(kept[] > 0, kept[] * new_size[] / step[], 0d)), 0d)",
        )
        direction_updates = _expand_slot_templates(
            direction="residual[] / n + kept[] * direction[]",
            direction_image="image[] + kept[] * direction_image[]",
        )
        solution_updates = _expand_slot_templates(
            effects="effects[] + step[] * direction[]",
            residual="residual[] - step[] * direction_image[]",
        )
        for iteration in range(MAX_JOIN_ITERATIONS):
            checkpoint = write_table(
                self.times(state, map_slots("residual[{slot}] / n")),
                folder,
                f"state-{iteration % 2}",
            )
            totals = checkpoint.groupBy(_STRIP_KEYS).agg(*aliased_columns(**aggregates))
            coefficients = materialize(
                totals.select(
                    *_STRIP_KEYS,
                    "is_open",
                    "new_size",
                    *aliased_columns(**coefficient_exprs),
                )
            )
            if coefficients.filter("array_contains(is_open, true)").isEmpty():
                return checkpoint.select(*_LEVEL_KEYS, "n", "sums", "effects")
            joined = checkpoint.join(
                with_join_hint(coefficients, 400 * self.n_studies * n_strips),
                _STRIP_KEYS,
            )
            state = _replace_columns(
                _replace_columns(
                    joined, **direction_updates, size="new_size", step="new_step"
                ),
                **solution_updates,
            )
            state = state.select(checkpoint.drop("image").columns)
        raise NotConvergedError(
            f"the factors' effects did not converge in {MAX_JOIN_ITERATIONS:,} steps"
        )


def _replace_columns(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        *aliased_columns(**columns),
    )
