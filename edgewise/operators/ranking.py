"""Exact ranks and medians within groups of any size.

A window function sorts each group in one task. Oversized groups are range-partitioned into ordered slices
instead, and a row's rank is its rank within its slice plus the sizes of the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.sql import aliased_columns, over, preceding_rows_window
from edgewise.runtime import with_join_hint, materialize

# Maximum group size to sort in a single task.
MAX_GROUP_ROWS = 50_000
# Above this many oversized groups, handling them separately is not worth it and all groups are range-partitioned.
MAX_LISTED_GROUPS = 10_000

GroupTransform = Callable[[DataFrame], DataFrame]


def dispatch_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    transform_small: GroupTransform,
    transform_large: GroupTransform,
) -> DataFrame:
    """Apply ``transform_small`` or ``transform_large`` to each group by row count. Group keys must not be null."""
    sizes = rows.groupBy(*by).count()
    oversized = (
        sizes.filter(f"count > {MAX_GROUP_ROWS}").limit(MAX_LISTED_GROUPS + 1).toArrow()
    )
    if len(oversized) == 0:
        return transform_small(rows)
    if not by or len(oversized) > MAX_LISTED_GROUPS:
        return transform_large(rows)
    oversized_keys = F.broadcast(rows.sparkSession.createDataFrame(oversized))
    return transform_small(rows.join(oversized_keys, list(by), "anti")).unionByName(
        transform_large(rows.join(oversized_keys, list(by), "semi"))
    )


def range_partition_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], uncut: str = "false"
) -> DataFrame:
    """Sort ``rows`` globally and split each group into slices that fit in one task.

    Adds ``_slice``, which increases with ``order``, the row's ``_position`` in its group, and the group's ``_total``.
    Leading rows that satisfy the ``uncut`` predicate stay in the same slice as their ties.
    Range boundaries are sampled and could change on recomputation, so the sorted rows are materialized.
    """
    sort_keys = [*by, *map(F.expr, order)]
    numbered = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS _row",
            "spark_partition_id() AS _range",
        )
    )
    sliced = materialize(numbered).selectExpr(
        "* EXCEPT (_range)",
        f"IF({uncut}, _range - {2**31}, _row DIV {MAX_GROUP_ROWS}) AS _slice",
    )
    sizes = sliced.groupBy("_slice", *by).agg(
        *aliased_columns(size="count(*)", _first_row="min(_row)")
    )
    counts = aliased_columns(
        _before=f"coalesce(sum(size) {preceding_rows_window(by, ['_slice'])}, 0)",
        _total=f"sum(size) {over(by)}",
    )
    offsets = materialize(sizes.select("_slice", *by, "_first_row", *counts))
    return sliced.join(
        with_join_hint(offsets, 128 * offsets.count()), ["_slice", *by]
    ).selectExpr(
        "* EXCEPT (_row, _first_row, _before)",
        "_before + _row - _first_row AS _position",
    )


def with_positions(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``order`` should produce few ties, since tied rows are sorted in one task. ``rows`` is read more than once.
    """

    def rank_with_window(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *aliased_columns(
                position=f"row_number() {over(by, order)} - 1L",
                group_size=f"count(*) {over(by)}",
            ),
        )

    def rank_with_range_partitions(df: DataFrame) -> DataFrame:
        sliced = range_partition_groups(df, by, order).drop("_slice")
        return sliced.withColumnsRenamed(
            {"_position": "position", "_total": "group_size"}
        )

    return dispatch_by_group_size(
        rows, by, rank_with_window, rank_with_range_partitions
    )


def exact_median(
    rows: DataFrame, value: str, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's exact ``median`` of non-null values. ``key`` uniquely identifies rows within a group.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """
    values = rows.select(*by, *key, *aliased_columns(_value=value)).filter(
        "_value IS NOT NULL"
    )
    middle_rows = with_positions(values, by, ["_value", *key]).filter(
        "position IN ((group_size - 1) DIV 2, group_size DIV 2)"
    )
    return middle_rows.groupBy(*by).agg(*aliased_columns(median="avg(_value)"))
