"""Convert edge lists to square, symmetric matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with its endpoints as ``roi`` and ``other_roi``."""
    return edges.selectExpr(
        "* EXCEPT (roi_i, roi_j)",
        "stack(2, roi_i, roi_j, roi_j, roi_i) AS (roi, other_roi)",
    )


def to_matrix_cells(
    edges: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    diagonal: float | None = 0.0,
) -> DataFrame:
    """Return one row per symmetric matrix cell (``roi``, ``other_roi``). Each group must contain all its edges."""
    # Each region's diagonal cell is emitted by one of its edges, so no list of regions is needed.
    stack_args = "roi_i, roi_j, true, roi_j, roi_i, true, roi_j, roi_j, roi_i = 0, roi_i, roi_i, roi_j = 1"
    diagonal_sql = "NULL" if diagonal is None else literal(float(diagonal))
    cells = edges.selectExpr(
        *group_keys, *columns, f"stack(4, {stack_args}) AS (roi, other_roi, wanted)"
    ).filter("wanted")
    return cells.select(
        *group_keys,
        "roi",
        "other_roi",
        *aliased_columns(
            **{
                column: f"IF(roi = other_roi, {diagonal_sql}, {column})"
                for column in columns
            }
        ),
    )


def to_matrix_rows(
    edges: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    diagonal: float | None = 0.0,
) -> DataFrame:
    """Return each group's symmetric matrix as one row per ``roi``, with ``columns`` as arrays in region order."""
    rows = (
        to_matrix_cells(edges, group_keys, columns, diagonal)
        .groupBy("roi", *group_keys)
        .agg(
            *aliased_columns(
                cells=f"sort_array(collect_list(struct(other_roi, {', '.join(columns)})))"
            )
        )
    )
    return rows.select(
        *group_keys,
        "roi",
        *aliased_columns(**{column: f"cells.{column}" for column in columns}),
    )
