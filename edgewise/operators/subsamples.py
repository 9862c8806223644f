"""Fit one contrast on many subsamples at once: per site, leave-one-site-out, or on each edge's available cases.

A narrow design needs only its moments, which can be merged. Absorbed factors cannot be merged, since their fit depends on
the sample. In that case each subsample is a separate study with its own equations, and all studies are solved together.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.sql import literal_array, aliased_columns
from edgewise.operators.absorption import AbsorbedDesign
from edgewise.operators.contrasts import Contrast, absorb_values
from edgewise.operators.least_squares import fit_available, fit_edges
from edgewise.operators.moments import compute_moments
from edgewise.runtime import with_join_hint, materialize


def _build_subsample_designs(
    contrast: Contrast, members: DataFrame, family: Sequence[str]
) -> AbsorbedDesign:
    """Build and solve the subsample designs. ``members`` has one contrast design row per subject and ``study``."""
    hashed_levels_sql = "transform(levels, level -> xxhash64(study, level)) AS levels"
    rows = materialize(members.selectExpr("* EXCEPT (levels)", hashed_levels_sql))
    absorbed = AbsorbedDesign(
        replace(contrast.regression.design, rows=rows, n_rows=rows.count()), family
    )
    absorbed.solve()
    return absorbed


def _refit(
    contrast: Contrast,
    column: str,
    memberships_sql: str,
    expected_edges: DataFrame | None = None,
) -> DataFrame:
    """Refit with factors absorbed per subsample. ``memberships_sql`` gives the array of subsamples a subject belongs to."""
    family = ("study", column)
    study_id = F.xxhash64(column)
    members = contrast.sample.withColumn(
        column, F.explode(F.expr(memberships_sql))
    ).withColumn("study", study_id)
    absorbed = _build_subsample_designs(contrast, members, family)
    moments = replace(contrast.regression, design=absorbed.design).moments(*family)
    if expected_edges is not None:
        moments = moments.covering(expected_edges.withColumn("study", study_id))
    rows = contrast.regression.values.join(absorbed.design.lookup(), "subject_id")
    return absorb_values(absorbed, moments, rows).fit()


def _cross_edges_with_groups(
    contrast: Contrast, column: str, groups: Sequence[str]
) -> DataFrame:
    return contrast.regression.edges.selectExpr(
        "*", f"explode({literal_array(groups)}) AS {column}"
    )


def fit_per_group(contrast: Contrast, column: str) -> DataFrame:
    """Fit the contrast per value of the retained ``column``, on the edges with at least one row in that group."""
    if contrast.absorbed:
        return _refit(contrast, column, f"array({column})")
    return fit_edges(contrast.regression.moments(column))


def fit_per_group_with_shared(
    contrast: Contrast, column: str, groups: Sequence[str], shared: str
) -> DataFrame:
    """Fit every edge for each of the ``groups`` in ``column``. Subjects matching ``shared`` are included in every group."""
    memberships_sql = f"IF({shared}, {literal_array(groups)}, array({column}))"
    expected_edges = _cross_edges_with_groups(contrast, column, groups)
    if contrast.absorbed:
        return _refit(contrast, column, memberships_sql, expected_edges)
    return fit_edges(
        contrast.regression.moments(column)
        .pool(**{column: memberships_sql})
        .covering(expected_edges)
    )


def fit_leave_one_group_out(
    contrast: Contrast, column: str, groups: Sequence[str]
) -> DataFrame:
    """Fit every edge, leaving out each of the ``groups`` in turn. Subjects with a null ``column`` are always included.

    Absorbed factors require a full fit per group; otherwise a single pass covers all groups.
    """
    expected_edges = _cross_edges_with_groups(contrast, column, groups)
    if contrast.absorbed:
        return _refit(
            contrast,
            column,
            f"array_except({literal_array(groups)}, array({column}))",
            expected_edges,
        )
    return fit_edges(
        contrast.regression.moments(column).covering(expected_edges).leave_one_out()
    )


def fit_available_cases(contrast: Contrast) -> DataFrame:
    """Fit each edge on the subjects with a non-null value for it.

    With absorbed factors, edges observed in the same set of subjects share one study, keyed by a hash of the subject IDs.
    """
    regression = contrast.regression
    edge_keys = list(contrast.regression.edge)
    if not contrast.absorbed:
        return fit_available(
            regression.observations(),
            regression.design.width,
            edge_keys,
            regression.edges,
        )
    non_null_values = (
        regression.observations()
        .filter("value IS NOT NULL")
        .select("subject_id", *edge_keys, "value")
    )
    edge_studies = materialize(
        non_null_values.groupBy(edge_keys).agg(
            *aliased_columns(study="xxhash64(count(*), bit_xor(xxhash64(subject_id)))")
        )
    )
    study_values = materialize(
        non_null_values.join(
            with_join_hint(edge_studies, 64 * edge_studies.count()), edge_keys
        )
    )
    members = (
        study_values.select("subject_id", "study")
        .distinct()
        .join(contrast.sample.drop("study"), "subject_id")
    )
    absorbed = _build_subsample_designs(contrast, members, ["study"])
    observations = study_values.join(absorbed.design.lookup(), ["subject_id", "study"])
    moments = compute_moments(absorbed.design, observations, edge_keys, ["study"])
    moments = replace(
        moments, edges=regression.edges.join(moments.edges, edge_keys, "left")
    )
    return absorb_values(absorbed, moments, observations).fit()
