"""Read and write a study's five TSV files: the edge table and one labelled square matrix per statistic."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.cells import split_tsv_line
from edgewise.functions.sql import literal, aliased_columns, over
from edgewise.operators.squares import to_matrix_rows
from edgewise.runtime import with_join_hint
from edgewise.sinks.text_files import Destination, write_text_files
from edgewise.sources.atlas import Atlases

# Matrix file suffix for each statistic, in the column order of the edge table.
MATRIX_SUFFIXES = {
    "betas": "_betas.tsv",
    "stand_betas": "_standardized_betas.tsv",
    "pvals": "_pvalues.tsv",
    "qval": "_fdr_corrected_pvalues.tsv",
}
STATISTICS = tuple(MATRIX_SUFFIXES)

# Appended to the study name to identify the files as connectome-wide association study (CWAS) output.
DESCRIPTION_TAG = "_desc-cwas"


def _tsv_line_expr(first_cell: str, cells: str) -> str:
    return rf"concat(coalesce(string({first_cell}), ''), '\t', array_join(CAST({cells} AS array<string>), '\t', ''))"


def _file_name_expr(suffix: str) -> str:
    return f"concat(name, {literal(DESCRIPTION_TAG + suffix)})"


def _first_row_per_study(results: DataFrame) -> DataFrame:
    return results.filter("edge_index = 0")


def _build_edge_table_lines(results: DataFrame) -> DataFrame:
    header = _first_row_per_study(results).select(
        *aliased_columns(
            file=_file_name_expr(".tsv"),
            position="-1L",
            line=literal("\t" + "\t".join(STATISTICS)),
        )
    )
    line_expr = _tsv_line_expr("edge_index", f"array({', '.join(STATISTICS)})")
    return header.union(
        results.select(
            *aliased_columns(
                file=_file_name_expr(".tsv"), position="edge_index", line=line_expr
            )
        )
    )


def _build_matrix_lines(
    results: DataFrame, atlases: Atlases, diagonal: float | None
) -> DataFrame:
    def build_stack_expr(position: str, line_exprs: list[str]) -> str:
        row_exprs = (
            f"{_file_name_expr(suffix)}, {position}, {line}"
            for suffix, line in zip(MATRIX_SUFFIXES.values(), line_exprs)
        )
        return f"stack({len(line_exprs)}, {', '.join(row_exprs)}) AS (file, position, line)"

    labels_expr = "sort_array(collect_list(struct(roi, label))).label"
    atlas_headers = (
        atlases.regions()
        .groupBy("atlas")
        .agg(*aliased_columns(header=_tsv_line_expr("NULL", labels_expr)))
    )
    header = (
        _first_row_per_study(results)
        .join(with_join_hint(atlas_headers, atlases.n_bytes), "atlas")
        .selectExpr(build_stack_expr("-1L", ["header"] * len(STATISTICS)))
    )
    matrix_rows = atlases.label_regions(
        to_matrix_rows(results, ["name", "atlas"], STATISTICS, diagonal)
    )
    body = matrix_rows.selectExpr(
        build_stack_expr(
            "bigint(roi)", [_tsv_line_expr("label", column) for column in STATISTICS]
        )
    )
    return header.union(body)


def write_result_files(
    results: DataFrame,
    atlases: Atlases,
    destination: Destination,
    diagonal: float | None = 0.0,
    reports: Sequence[Callable[[], object]] = (),
) -> None:
    """Write five files for each ``name`` in ``results``. Each study must include every edge of its atlas.

    A name may be prefixed with a subdirectory. ``results`` is evaluated more than once. Nulls are written as empty
    cells. ``diagonal`` (0 by default) fills the diagonal of all four matrices, including the p- and q-value ones.
    """
    lines = _build_edge_table_lines(results).union(
        _build_matrix_lines(results, atlases, diagonal)
    )
    write_text_files(lines, destination, *reports)


def write_edge_tables(
    results: DataFrame,
    destination: Destination,
    reports: Sequence[Callable[[], object]] = (),
) -> None:
    """Write only the edge table for each ``name``, for atlases too large for square matrices to be useful."""
    write_text_files(_build_edge_table_lines(results), destination, *reports)


def _file_name_part_expr(group: int) -> str:
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return f"regexp_extract({file_name}, '(?s)(.*){DESCRIPTION_TAG}(.*)', {group})"


def read_edge_tables(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """Read ``name, edge_index`` and the statistics from the edge tables in ``folder`` for the studies in ``names``."""
    schema = ", ".join(
        ["edge_index bigint", *(f"{column} double" for column in STATISTICS)]
    )
    edges = spark.read.csv(
        folder, schema, sep="\t", pathGlobFilter=f"*{DESCRIPTION_TAG}.tsv"
    )
    return (
        edges.filter("edge_index IS NOT NULL")
        .select(*aliased_columns(name=_file_name_part_expr(1)), "*")
        .join(names, "name", "semi")
    )


def read_matrix_files(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """Read the matrices in ``folder`` for ``names`` as one row per ``name`` and cell, with labels and statistics."""
    # Labels are not unique, so a region is identified only by its line position. Lines are read in order within
    # a split, and a file's line count is bounded by the number of regions in its atlas.
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=f"*{DESCRIPTION_TAG}_*.tsv"
    ).selectExpr(
        "value AS line",
        f"{_file_name_part_expr(1)} AS name",
        f"{_file_name_part_expr(2)} AS ending",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS arrival",
    )
    lines = lines.join(names, "name", "semi")
    file_window = over(
        ["name", "ending"], ["split", "arrival"], "ROWS UNBOUNDED PRECEDING"
    )
    numbered_lines = lines.selectExpr(
        "*",
        f"row_number() {file_window} - 2 AS row_roi",
        f"first(line) {file_window} AS header",
    )
    cell_exprs = {
        column: split_tsv_line(f"max(line) FILTER (WHERE ending = {literal(suffix)})")
        for column, suffix in MATRIX_SUFFIXES.items()
    }
    matrix_rows = (
        numbered_lines.filter("row_roi >= 0")
        .groupBy("row_roi", "name")
        .agg(*aliased_columns(labels=split_tsv_line("max(header)"), **cell_exprs))
    )
    return matrix_rows.selectExpr(
        "*", "posexplode(slice(labels, 2, size(labels))) AS (col_roi, label)"
    ).select(
        "name",
        "row_roi",
        "col_roi",
        *aliased_columns(
            row_label=f"nullif({STATISTICS[0]}[0], '')", col_label="nullif(label, '')"
        ),
        *aliased_columns(
            **{
                column: f"double(nullif({column}[col_roi + 1], ''))"
                for column in STATISTICS
            }
        ),
    )
