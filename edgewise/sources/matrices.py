"""Correlation matrices: square TSV files, parsed into edge arrays by the tasks that read them.

A parsed row holds the ``edges`` of a range of lines, indexed from ``first_edge``. A small matrix yields one row. A
large one yields several, so row size is not quadratic in the atlas size. Exactly one row per file has its ``status``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.cells import (
    MISSING_TOKENS,
    split_tsv_line,
    is_missing,
    lines,
    parse_number,
)
from edgewise.functions.sql import literal, aliased_columns, over, preceding_rows_window
from edgewise.functions.triangle import count_edges, edge_index_to_rois
from edgewise.runtime import materialize
from edgewise.sources.atlas import Atlases
from edgewise.sources.runs import CONNECTOME_KEYS
from edgewise.sources.walking import (
    split_into_byte_ranges,
    read_ranges,
    read_whole_files,
)

# Approximate cells per chunk when parsing loaded text, and bytes per range when reading a file.
PIECE_CELLS = 2**16
RANGE_BYTES = 2**20

# Cells guaranteed to be valid: a correlation in the usual format, any other decimal too small
# to overflow a float, or a missing-value token.
_SAFE_CELL_PATTERN = "|".join(
    [
        r"-?\d\.\d++",
        r" *+[+-]?+(?:\d{1,38}+(?:\.\d*+)?+|\.\d++)(?:[eE](?:-\d++|\+?0++))?+ *+",
        *(rf"\Q{token}\E" for token in MISSING_TOKENS),
    ]
)
_LINES_EXPR = lines("content")
_METRIC_MERGE_OPS = {"n_missing": "+", "n_out_of_range": "+", "asymmetry": "^"}
_VALID_CELL_PREDICATE = (
    f"{is_missing('cell')} OR {parse_number('cell', 'float')} IS NOT NULL"
)


def _status_expr(n_lines: str) -> str:
    """Build the status expression that checks ``content`` has ``n_lines`` lines of ``n_rois`` valid cells.

    The fast path is a single regex match on the whole text. Only the few that fail are split to find the reason.
    """
    safe_lines_pattern = "concat({}, n_rois - 1, {}, {}, {})".format(
        literal(rf"\A(?:\r?\n)*+(?:(?!\z)(?:(?:{_SAFE_CELL_PATTERN})\t){{"),
        literal(rf"}}+(?:{_SAFE_CELL_PATTERN})(?:(?:\r?\n)++|\z)){{"),
        n_lines,
        literal(r"}+\z"),
    )
    return f"""CASE
        WHEN n_rois IS NULL THEN 'unknown_atlas'
        WHEN n_rois > 0 AND regexp_instr(content, {safe_lines_pattern}) = 1 THEN 'ok'
        WHEN transform({_LINES_EXPR}, line -> size({split_tsv_line("line")})) != array_repeat(n_rois, {n_lines}) THEN 'bad_shape'
        WHEN forall({_LINES_EXPR}, line -> forall({split_tsv_line("line")}, cell -> {_VALID_CELL_PREDICATE})) THEN 'ok'
        ELSE 'bad_cell' END"""


def _upper_triangle_expr(first_line: str) -> str:
    """Extract the cells above the diagonal from ``content`` starting at ``first_line``, without splitting the rest."""
    line_suffixes = rf"transform({_LINES_EXPR}, (line, i) -> substring_index(line, '\t', {first_line} + i + 1 - n_rois))"
    upper_text = rf"array_join({line_suffixes}, '\t')"
    return f"slice({split_tsv_line(upper_text)}, 1, int({count_edges(f'(n_rois - {first_line})')}))"


def _float_array_expr(cells: str, condition: str = "status = 'ok'") -> str:
    parsed = f"transform({cells}, cell -> IF({is_missing('cell')}, NULL, try_cast(cell AS float)))"
    return f"IF({condition}, {parsed}, NULL)"


def _checked(matrices: DataFrame, atlases: Atlases) -> DataFrame:
    # Use a generator (stack) so that downstream filters on status do not re-evaluate the validation.
    status_expr = f"stack(1, {_status_expr('n_rois')}) AS status"
    return matrices.select("*", *aliased_columns(n_rois=atlases.n_rois())).selectExpr(
        "*", status_expr
    )


def _parse_chunks(chunks: DataFrame, has_status: str, has_edges: str) -> DataFrame:
    """Parse each chunk's ``content``, which starts at ``first_line``, into ``first_edge`` and ``edges``."""
    return chunks.selectExpr(
        "* EXCEPT (status, first_line, content)",
        f"IF({has_status}, status, NULL) AS status",
        f"int({count_edges('n_rois')} - {count_edges('(n_rois - first_line)')}) AS first_edge",
        f"{_float_array_expr(_upper_triangle_expr('first_line'), has_edges)} AS edges",
    )


def check_matrices(matrices: DataFrame, atlases: Atlases) -> DataFrame:
    """Replace ``content`` with ``n_rois`` and ``status``: ``unknown_atlas``, ``bad_shape``, ``bad_cell`` or ``ok``."""
    return _checked(matrices, atlases).drop("content")


def parse_matrices(
    matrices: DataFrame, atlases: Atlases, wanted: str = "true"
) -> DataFrame:
    """Validate as in ``check_matrices``, and add ``first_edge`` and ``edges`` (the cells above the diagonal).

    Edges are parsed only for valid files that match the ``wanted`` predicate. Cells are rounded to 32-bit floats, and
    missing values become null.
    """
    has_edges = f"status = 'ok' AND ({wanted})"
    lines_per_chunk = f"int(ceil({PIECE_CELLS} / n_rois))"
    chunk_struct = "named_struct('first_line', {}, 'content', {})".format
    chunk_expr = chunk_struct(
        "first", rf"concat_ws('\n', slice(every_line, first + 1, {lines_per_chunk}))"
    )
    split_expr = f"transform(array({_LINES_EXPR}), every_line -> transform(sequence(0, n_rois - 1, {lines_per_chunk}), first -> {chunk_expr}))"
    chunk_array = f"IF({has_edges} AND bigint(n_rois) * n_rois > {PIECE_CELLS}, {split_expr}[0], array({chunk_struct(0, 'content')}))"
    chunks = _checked(matrices, atlases).selectExpr(
        "* EXCEPT (content)", f"inline({chunk_array})"
    )
    return _parse_chunks(chunks, "first_line = 0", has_edges)


def _read_text_ranges(ranges: DataFrame) -> DataFrame:
    return read_ranges(ranges).selectExpr(
        "* EXCEPT (content)", "string(content) AS content"
    )


def _parse_large_files(files: DataFrame, atlases: Atlases, wanted: str) -> DataFrame:
    """Read large files in two passes, distributing each file's byte ranges across tasks.

    The first pass validates the ranges and shuffles their line counts to get line offsets, which locate the diagonal.
    The second rereads only valid files that match ``wanted``. Every file also gets one status row with null ``content``.
    """
    ranges = _read_text_ranges(
        split_into_byte_ranges(files, RANGE_BYTES).drop("n_bytes")
    )
    with_dimensions = ranges.select(
        "*", *aliased_columns(n_rois=atlases.n_rois(), n_lines=f"size({_LINES_EXPR})")
    )
    validated = with_dimensions.selectExpr(
        "* EXCEPT (content)", f"{_status_expr('n_lines')} AS own"
    )
    file_window = over(["path"])
    file_status = f"""CASE WHEN n_rois IS NULL THEN own
        WHEN sum(n_lines) {file_window} != n_rois OR bool_or(own = 'bad_shape') {file_window} THEN 'bad_shape'
        WHEN bool_or(own = 'bad_cell') {file_window} THEN 'bad_cell' ELSE 'ok' END"""
    first_line = (
        f"int(coalesce(sum(n_lines) {preceding_rows_window(['path'], ['start'])}, 0))"
    )
    with_offsets = materialize(
        validated.select(
            "*", *aliased_columns(status=file_status, first_line=first_line)
        ).drop("own")
    )
    content_rows = _read_text_ranges(
        with_offsets.filter(f"status = 'ok' AND n_lines > 0 AND ({wanted})")
    )
    status_rows = with_offsets.filter("start = 0").selectExpr(
        "*", "string(NULL) AS content"
    )
    return status_rows.unionByName(content_rows).drop("start", "end", "n_lines")


def _split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the files that fit in one range, with ``content`` loaded, and the larger files, unread."""
    return read_whole_files(files.filter(f"n_bytes <= {RANGE_BYTES}")), files.filter(
        f"n_bytes > {RANGE_BYTES}"
    )


def parse_listed_matrices(
    files: DataFrame, atlases: Atlases, wanted: str = "true"
) -> DataFrame:
    """Parse the files in a listing with ``n_bytes``, as in ``parse_matrices``. Large files are only read in ranges."""
    small_files, large_files = _split_by_size(files)
    parsed = parse_matrices(small_files, atlases, wanted)
    if large_files.isEmpty():
        return parsed
    chunks = _parse_large_files(large_files, atlases, wanted)
    return parsed.unionByName(
        _parse_chunks(chunks, "content IS NULL", "content IS NOT NULL")
    )


def _line_metrics_expr(first_line: str) -> str:
    """Build SQL for the metrics in ``_METRIC_MERGE_OPS`` over valid ``content`` starting at ``first_line``.

    Only one line's cells are in memory at a time. Equal cells at (i, j) and (j, i) have the same hash, so they cancel
    in the ``asymmetry`` XOR regardless of which tasks read them. A symmetric matrix therefore has asymmetry 0, while
    an asymmetric one does so with a probability of about 2^-64.
    """
    i = f"({first_line} + k)"
    hashes = f"transform(values, (value, j) -> IF(j = {i}, 0L, xxhash64(least({i}, j), greatest({i}, j), value)))"
    metrics_struct = f"""named_struct(
        'n_missing', bigint(size(filter(values, (value, j) -> j > {i} AND value IS NULL))),
        'n_out_of_range', bigint(size(filter(values, (value, j) -> j > {i} AND abs(value) > 1))),
        'asymmetry', aggregate({hashes}, 0L, (so_far, next) -> so_far ^ next))"""
    line_metrics = f"transform(array({_float_array_expr(split_tsv_line('text'), 'true')}), values -> {metrics_struct})[0]"
    initial_fields = ", ".join(f"'{name}', 0L" for name in _METRIC_MERGE_OPS)
    merged_fields = ", ".join(
        f"'{name}', total.{name} {operator} part.{name}"
        for name, operator in _METRIC_MERGE_OPS.items()
    )
    metrics_array = f"transform({_LINES_EXPR}, (text, k) -> {line_metrics})"
    return f"aggregate({metrics_array}, named_struct({initial_fields}), (total, part) -> named_struct({merged_fields}))"


def inspect_matrices(matrices: DataFrame, atlases: Atlases) -> DataFrame:
    """Report each file's status and, for valid files, the data quality issues that a study would silently accept.

    Small matrices are compared with their transpose. Metrics for large ones are aggregated line by line.
    """
    is_small, is_large = (
        f"status = 'ok' AND bigint(n_rois) * n_rois {operator} {PIECE_CELLS}"
        for operator in ("<=", ">")
    )
    transposed_cells = "flatten(transform(cells, (line, i) -> transform(slice(cells, i + 2, n_rois), below -> below[i])))"
    helper_columns = aliased_columns(
        edges=_float_array_expr(_upper_triangle_expr("0"), is_small),
        cells=f"IF({is_small}, transform({_LINES_EXPR}, line -> {split_tsv_line('line')}), NULL)",
        tally=f"IF({is_large}, {_line_metrics_expr('0')}, NULL)",
    )
    quality_metrics = aliased_columns(
        n_missing="coalesce(tally.n_missing, array_size(filter(edges, edge -> edge IS NULL)))",
        n_out_of_range="coalesce(tally.n_out_of_range, array_size(filter(edges, edge -> abs(edge) > 1)))",
        is_symmetric=f"coalesce(tally.asymmetry = 0, edges = {_float_array_expr(transposed_cells, is_small)})",
    )
    return (
        _checked(matrices, atlases)
        .select("*", *helper_columns)
        .select("path", "status", *quality_metrics)
    )


def inspect_listed_matrices(files: DataFrame, atlases: Atlases) -> DataFrame:
    """Inspect listed files as in ``inspect_matrices``. Large files are split across tasks without shuffling cells."""
    small_files, large_files = _split_by_size(files)
    inspected = inspect_matrices(small_files, atlases)
    if large_files.isEmpty():
        return inspected
    metrics_expr = f"inline(array({_line_metrics_expr('first_line')}))"
    range_metrics = _parse_large_files(large_files, atlases, "true").selectExpr(
        "path", "status", metrics_expr
    )
    aggregates = aliased_columns(
        n_missing="sum(n_missing)",
        n_out_of_range="sum(n_out_of_range)",
        is_symmetric="bit_xor(asymmetry) = 0",
    )
    return inspected.unionByName(
        range_metrics.groupBy("path", "status").agg(*aggregates)
    )


def run_edges(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode to one row per valid file and edge, with the file's keys and the columns in ``keep``."""
    return parsed.selectExpr(
        "*", "posexplode(edges) AS (position, correlation)"
    ).select(
        "path",
        *aliased_columns(edge_index="bigint(first_edge + position)"),
        "subject",
        "strategy",
        "atlas",
        *aliased_columns(**edge_index_to_rois("edge_index", "n_rois")),
        "correlation",
        *keep,
    )


def malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with its ``reason``."""
    return parsed.filter("status != 'ok'").selectExpr(
        "path", *CONNECTOME_KEYS, "status AS reason"
    )
