"""Compute the exact rank of crossed factors for degrees of freedom, without factorizing the design matrix.

Levels of two factors are connected if they share a subject. Within each connected component, both factors' indicators
sum to the same column, so one level is redundant. With two factors, this is the only redundancy (Abowd, Creecy and
Kramarz, 2002). Three or more factors can have further linear dependencies, such as age = period - cohort. Solving for a
known vector recovers everything except its null space component: random vectors identify the dependent levels, and
projecting those levels' unit vectors gives the nullity.
"""

from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import STRIP_WIDTH, map_slots
from edgewise.operators.contraction import label_components
from edgewise.operators.level_equations import LevelEquations
from edgewise.operators.ranking import with_positions
from edgewise.runtime import with_join_hint, materialize

# A level is linearly dependent if the recovery error of any of its random values (magnitude at most 1) exceeds this.
_MISS_TOLERANCE = 1e-6


def _find_pairwise_redundant_levels(equations: LevelEquations) -> DataFrame:
    """Return one redundant level per component, pairing each factor with the earlier one giving the most components."""
    cross_factor_links = equations.links.filter("other_factor < factor").selectExpr(
        "*", "xxhash64(level, other_factor) AS node"
    )
    labels = label_components(
        cross_factor_links.selectExpr("node", "xxhash64(other, factor) AS other"),
        equations.n_links // 2,
    )
    pair_keys = ["study", "factor", "other_factor"]
    levels = (
        cross_factor_links.groupBy(*pair_keys, "node", "level")
        .agg(*aliased_columns(n="sum(weight)"))
        .join(labels, "node")
    )
    # Dropping a component's largest level leaves its equations best conditioned.
    largest_levels = materialize(
        levels.groupBy(*pair_keys, "component").agg(
            *aliased_columns(level="max(struct(n, level)).level")
        )
    )
    best_pair_agg = aliased_columns(
        other_factor="max(struct(count, other_factor)).other_factor"
    )
    best_pairs = (
        largest_levels.groupBy(pair_keys)
        .count()
        .groupBy("study", "factor")
        .agg(*best_pair_agg)
    )
    return largest_levels.join(
        with_join_hint(best_pairs, 48 * equations.n_studies * equations.n_factors),
        pair_keys,
        "semi",
    )


def _project_onto_null_space(
    equations: LevelEquations, vectors: DataFrame, n_strips: int
) -> DataFrame:
    """Add ``lost``, the null space component of the ``values`` strips, which affects no subject's fitted value."""
    squares_expr = map_slots("n * values[{slot}] * values[{slot}]")
    right_hand_sides = equations.times(vectors, "values").selectExpr(
        "*", "image AS sums", f"{squares_expr} AS squares"
    )
    solutions = equations.solve(right_hand_sides, n_strips).select(
        "strip", "level", "effects"
    )
    projection_expr = map_slots("values[{slot}] - effects[{slot}]")
    return vectors.join(solutions, ["strip", "level"]).select(
        "*", *aliased_columns(lost=projection_expr)
    )


def _estimate_nullity(equations: LevelEquations) -> DataFrame:
    """Return the null space projection's diagonal as ``lost``, which sums to the nullity of each ``study``."""
    random_vectors = equations.levels.select(
        "*",
        *aliased_columns(
            strip="0L", values=map_slots("xxhash64(level, {slot}) / pow(2, 63)")
        ),
    )
    nonzero_projections = _project_onto_null_space(equations, random_vectors, 1).filter(
        f"exists(lost, part -> abs(part) > {_MISS_TOLERANCE})"
    )
    dependent_levels = materialize(nonzero_projections.select("study", "level"))
    if dependent_levels.isEmpty():
        return dependent_levels.selectExpr("study", "0d AS lost")

    # Levels in different components do not interact, so their unit vectors can share a column.
    subsystem = equations.restricted_to(dependent_levels)
    labels = label_components(
        subsystem.links.selectExpr("level AS node", "other"), subsystem.n_links
    )
    labelled_levels = materialize(
        subsystem.levels.join(labels.toDF("level", "component"), "level")
    )
    indexed_levels = materialize(
        with_positions(labelled_levels, ["component"], ["level"])
    )
    (n_strips,) = indexed_levels.selectExpr(
        f"1 + max(position) DIV {STRIP_WIDTH}"
    ).first()
    unit_vectors = indexed_levels.selectExpr(
        "*", f"explode(sequence(0L, (group_size - 1) DIV {STRIP_WIDTH})) AS strip"
    ).select(
        "*",
        *aliased_columns(
            own=f"int(position - {STRIP_WIDTH} * strip)",
            values=map_slots("double(own = {slot})"),
        ),
    )
    return _project_onto_null_space(subsystem, unit_vectors, n_strips).selectExpr(
        "study", "get(lost, own) AS lost"
    )


def compute_factor_ranks(equations: LevelEquations) -> DataFrame:
    """Return ``factor_rank`` per ``study``: the rank of its level indicator matrix, including the intercept."""
    retained_levels = equations.levels
    if equations.n_links > equations.n_levels:
        retained_levels = retained_levels.join(
            _find_pairwise_redundant_levels(equations).select("level"), "level", "anti"
        )
    contributions = retained_levels.selectExpr("study", "1d AS part")
    if equations.n_factors > 2:
        contributions = contributions.union(
            _estimate_nullity(
                equations.restricted_to(materialize(retained_levels))
            ).selectExpr("study", "-lost")
        )
    rounded_rank = "bigint(round(sum(part)))"
    validated_rank = f"IF(abs(sum(part) - {rounded_rank}) < 0.01, {rounded_rank}, raise_error('the rank of the factors is not clear'))"
    return contributions.groupBy("study").agg(
        *aliased_columns(factor_rank=validated_rank)
    )
