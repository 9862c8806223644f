"""DuckDB reference queries that independently validate the ingest jobs against the same input tables."""

from edgewise.functions.cells import MISSING_TOKENS


def text(cell: str) -> str:
    """Build a SQL expression that replaces missing-value tokens in ``cell`` with null."""
    return f"CASE WHEN {cell} NOT IN {MISSING_TOKENS} THEN {cell} END"


def parse_number_sql(cell: str, number_type: str = "DOUBLE") -> str:
    """Build a SQL expression that parses ``cell`` as a finite decimal number, or returns null if invalid."""
    cast_expr = f"try_cast(trim({cell}) AS {number_type})"
    is_decimal = (
        rf"regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({cast_expr}) THEN {cast_expr} END"


_GRID_EXPR = r"[string_split(line, chr(9)) FOR line IN regexp_split_to_array(content, '\r?\n') IF line != '']"


def _build_run_files_query(kind: str, suffix: str) -> str:
    return f"""
SELECT *, '{kind}' AS kind, split_part(name, '_', 1) AS subject,
       regexp_extract(name, '(?s)_.*?feature-([^_]*)', 1) AS strategy,
       if(contains(name, '_atlas-'), regexp_extract(name, '_atlas-([^_]*)', 1), 'Core12') AS atlas,
       left(path, -length('{suffix.lstrip("_")}')) AS stem
FROM (SELECT *, string_split(path, '/')[-1] AS name FROM {kind}_files)
WHERE regexp_full_match(name, '(?s)sub-[^_]*_.*feature-[^_]*_.*' || regexp_escape('{suffix}'))"""


SIDECAR_FILES = _build_run_files_query("sidecar", "_timeseries.json")
MATRIX_FILES = _build_run_files_query("matrix", "desc-correlation_matrix.tsv")
RUN_FILES = f"SELECT kind, path, subject, strategy, atlas FROM ({SIDECAR_FILES} UNION ALL {MATRIX_FILES})"

PHENOTYPE = f"""
WITH listed AS (
    SELECT 'sub-' || regexp_replace(participant_id, '^sub-', '') AS subject, participants AS cells
    FROM participants WHERE {text("participant_id")} IS NOT NULL
), people AS (
    SELECT subject, count(*) AS n_rows, if(count(DISTINCT cells) = 1, any_value(cells), NULL) AS cells
    FROM listed GROUP BY subject
)
SELECT subject, if(cells IS NULL, 'conflict', 'ok') AS status, n_rows, cells.participant_id,
       {text("cells.diagnosis")} AS diagnosis, {text("cells.gender")} AS gender, {parse_number_sql("cells.age")} AS age,
       {text("cells.site")} AS site, {text("cells.machine")} AS machine,
       {text("cells.magnetic_field_strength")} AS magnetic_field_strength,
       {parse_number_sql("cells.education_years")} AS education_years
FROM people"""

REGIONS = f"""
WITH grids AS (SELECT atlas, {_GRID_EXPR} AS grid FROM atlas_files),
lines AS (SELECT atlas, len(grid) AS n_rois, unnest(range(len(grid))) AS roi, unnest(grid) AS cells FROM grids)
SELECT atlas, roi::INT AS roi, nullif(cells[2], '') AS label, {text("cells[3]")} AS network,
       {parse_number_sql("cells[4]")} AS x, {parse_number_sql("cells[5]")} AS y, {parse_number_sql("cells[6]")} AS z, n_rois::INT AS n_rois
FROM lines"""

MOTION = f"""
WITH documents AS (SELECT *, if(json_valid(content), content, NULL) AS document FROM ({SIDECAR_FILES})),
numbers AS (
    SELECT *, [try_cast(value::VARCHAR AS DOUBLE) FOR value IN json_extract(document, ['$.FDMax', '$.FDMean'])] AS fd
    FROM documents
)
SELECT path, subject, strategy, atlas, coalesce(isfinite(fd[1]) AND isfinite(fd[2]), false) AS readable,
       if(readable, fd[1], NULL) AS fd_max, if(readable, fd[2], NULL) AS fd_mean
FROM numbers"""

_MATRIX_CELLS = f"""
WITH files AS MATERIALIZED (
    SELECT path, subject, strategy, atlas, n_rois, {_GRID_EXPR} AS grid,
           len(grid) = n_rois AND list_distinct([len(line) FOR line IN grid]) = [n_rois] AS square
    FROM ({MATRIX_FILES}) LEFT JOIN (SELECT DISTINCT atlas, n_rois FROM ({REGIONS})) USING (atlas)
), cells AS MATERIALIZED (
    SELECT path, (position // n_rois)::INT AS roi_i, (position - roi_i * n_rois)::INT AS roi_j,
           {parse_number_sql("cell", "FLOAT")} AS correlation, correlation IS NULL AND {text("cell")} IS NOT NULL AS corrupt
    FROM (SELECT path, n_rois, unnest(range(n_rois * n_rois)) AS position, unnest(flatten(grid)) AS cell
          FROM files WHERE square)
), statuses AS (
    SELECT * EXCLUDE (grid), CASE WHEN n_rois IS NULL THEN 'unknown_atlas' WHEN NOT square THEN 'bad_shape'
        WHEN path IN (SELECT path FROM cells WHERE corrupt) THEN 'bad_cell' ELSE 'ok' END AS status
    FROM files
)"""

MATRIX_CHECKS = f"""{_MATRIX_CELLS}, oddities AS (
    SELECT above.path, 'ok' AS status,
           count(*) FILTER (above.correlation IS NULL) AS n_missing,
           count(*) FILTER (abs(above.correlation) > 1) AS n_out_of_range,
           bool_and(above.correlation IS NOT DISTINCT FROM below.correlation) AS is_symmetric
    FROM cells above JOIN cells below
      ON above.path = below.path AND above.roi_i = below.roi_j AND above.roi_j = below.roi_i
    WHERE above.roi_i < above.roi_j GROUP BY above.path
)
SELECT path, status, n_missing, n_out_of_range, is_symmetric FROM statuses LEFT JOIN oddities USING (path, status)"""

RUN_EDGES = f"""{_MATRIX_CELLS}
SELECT path, row_number() OVER (PARTITION BY path ORDER BY roi_i, roi_j) - 1 AS edge_index,
       subject, strategy, atlas, roi_i, roi_j, correlation
FROM cells JOIN statuses USING (path) WHERE status = 'ok' AND roi_i < roi_j"""

PAIRING_AUDIT = f"""
WITH files AS (
    SELECT *, count(*) OVER (PARTITION BY stem) = 1 AS lone FROM ({SIDECAR_FILES} UNION ALL {MATRIX_FILES})
)
SELECT strategy, atlas, subject,
       count(*) FILTER (kind = 'sidecar') AS n_sidecars, count(*) FILTER (kind = 'matrix') AS n_matrices,
       count(*) FILTER (kind = 'sidecar' AND lone) AS n_lone_sidecars,
       count(*) FILTER (kind = 'matrix' AND lone) AS n_lone_matrices,
       count(*) - count(DISTINCT name) AS n_copies, subject IN (SELECT subject FROM ({PHENOTYPE})) AS listed
FROM files GROUP BY strategy, atlas, subject"""
