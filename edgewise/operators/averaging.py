"""Average each edge across a subject's matrix files, processing consecutive edge indices in strips."""

from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import MEANS_EXPR, STRIP_WIDTH, map_slots
from edgewise.runtime import with_join_hint, prefilter_by_keys
from edgewise.sources.runs import CONNECTOME_KEYS, CONNECTOME_KEY_BYTES


def sum_strips(matrices: DataFrame) -> DataFrame:
    """Compute ``n_runs`` and non-null cell ``totals`` and ``counts`` per strategy, atlas, subject and ``first_edge``."""
    # Avoid filtering on edges: the predicate would be pushed below the parsing step, and every file parsed twice.
    strip_starts = f"sequence(first_edge - first_edge % {STRIP_WIDTH}, first_edge + size(edges) - 1, {STRIP_WIDTH})"
    start_expr = f"explode(IF(array_size(edges) > 0, {strip_starts}, NULL)) AS start"
    # A strip may begin in one row of a file and end in the next, where its offset is negative.
    strips = matrices.selectExpr("*", start_expr).selectExpr(
        *CONNECTOME_KEYS, "edges", "start - first_edge AS offset", "start AS first_edge"
    )

    def aggregate_runs(agg_func: str) -> str:
        return f"slice({map_slots(agg_func + '(get(edges, offset + {slot}))')}, 1, max(size(edges) - offset))"

    return strips.groupBy(*CONNECTOME_KEYS, "first_edge").agg(
        *aliased_columns(
            n_runs="count_if(offset >= 0)",
            totals=aggregate_runs("sum"),
            counts=aggregate_runs("count"),
        )
    )


def sum_member_strips(
    matrices: DataFrame, members: DataFrame, n_members: int, row_bytes: int = 0
) -> DataFrame:
    """Sum the strips of ``members`` only and join their other columns, whose size per row is ``row_bytes``.

    Runs are aggregated before the join, so subjects with many runs do not cause skew.
    """
    strips = sum_strips(
        prefilter_by_keys(
            matrices, members.select(*CONNECTOME_KEYS), n_members * CONNECTOME_KEY_BYTES
        )
    )
    return strips.join(
        with_join_hint(members, n_members * (CONNECTOME_KEY_BYTES + row_bytes)),
        list(CONNECTOME_KEYS),
    )


def explode_strips(strips: DataFrame) -> DataFrame:
    """Explode strips to one row per edge, with ``edge_index``, the mean ``value`` and the count ``n_values``.

    Join subject-level tables to the strips first; their columns are preserved.
    """
    return strips.selectExpr("*", "posexplode(totals) AS (_slot, _total)").selectExpr(
        "* EXCEPT (first_edge, totals, counts, _slot, _total)",
        "bigint(first_edge + _slot) AS edge_index",
        "try_divide(_total, counts[_slot]) AS value",
        "counts[_slot] AS n_values",
    )


def average_edges(matrices: DataFrame) -> DataFrame:
    """Return each subject's unweighted mean per edge, ignoring missing cells. The mean is null if all are missing."""
    return explode_strips(sum_strips(matrices))


def pack_vectors(strips: DataFrame) -> DataFrame:
    """Collect each subject's means into one ``edges`` array, in edge order and with the same length as a run's."""
    ordered_means = f"flatten(sort_array(collect_list(struct(first_edge, {MEANS_EXPR} AS means))).means)"
    return strips.groupBy(*CONNECTOME_KEYS).agg(*aliased_columns(edges=ordered_means))
