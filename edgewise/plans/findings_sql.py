"""DuckDB reference queries that independently validate the external study jobs against the same input tables."""

from edgewise.plans.ingest_sql import REGIONS

_CORRECTED_TESTS = """
WITH tests AS (
    SELECT study_id, atlas, edge_index, if(isfinite(betas), betas, NULL) AS betas,
           if(isfinite(stand_betas), stand_betas, NULL) AS stand_betas, if(isfinite(pvals), pvals, NULL) AS pvals
    FROM edge_tests
), ratios AS (
    SELECT *,
           count(pvals) OVER (PARTITION BY study_id, atlas) * pvals
               / count(pvals) OVER (PARTITION BY study_id, atlas ORDER BY pvals) AS own,
           count(pvals) OVER () * pvals / count(pvals) OVER (ORDER BY pvals) AS pooled
    FROM tests
)
SELECT * EXCLUDE (own, pooled),
       if(pvals IS NULL, NULL, least(1, min(own) OVER (PARTITION BY study_id, atlas ORDER BY pvals DESC))) AS qval,
       if(pvals IS NULL, NULL, least(1, min(pooled) OVER (ORDER BY pvals DESC))) AS qval_pooled
FROM ratios"""

POOLED_QVALUES = f"SELECT study_id, atlas, edge_index, pvals, qval, qval_pooled FROM ({_CORRECTED_TESTS})"

LABELLED_RESULTS = f"""
WITH regions AS MATERIALIZED (
    SELECT *, roi::BIGINT * n_rois - roi::BIGINT * (roi + 1) // 2 AS first_edge FROM ({REGIONS})
)
SELECT study_id, tests.atlas, edge_index, i.roi AS roi_i, j.roi AS roi_j, i.label AS label_i, j.label AS label_j,
       betas, stand_betas, pvals, qval
FROM ({_CORRECTED_TESTS}) tests
ASOF LEFT JOIN regions i ON tests.atlas = i.atlas AND edge_index >= i.first_edge
LEFT JOIN regions j ON tests.atlas = j.atlas AND j.roi = i.roi + 1 + edge_index - i.first_edge
QUALIFY bool_and(j.roi IS NOT NULL) OVER (PARTITION BY study_id, tests.atlas)"""

STRONGEST_EDGES = f"""
SELECT study_id, atlas,
       row_number() OVER (
           PARTITION BY study_id, atlas ORDER BY pvals, abs(stand_betas) DESC NULLS LAST, edge_index
       )::INT AS place,
       edge_index, label_i, label_j, stand_betas, pvals, qval
FROM ({LABELLED_RESULTS}) WHERE pvals IS NOT NULL QUALIFY place <= 10"""

REGION_FINDINGS = f"""
SELECT study_id, atlas, roi, label, count(pvals) AS n_tested,
       count(*) FILTER (round(qval, 10) <= 0.05 AND betas > 0) AS n_higher,
       count(*) FILTER (round(qval, 10) <= 0.05 AND betas < 0) AS n_lower,
       avg(abs(stand_betas)) FILTER (pvals IS NOT NULL) AS mean_abs_effect
FROM (SELECT *, unnest([roi_i, roi_j]) AS roi, unnest([label_i, label_j]) AS label FROM ({LABELLED_RESULTS}))
GROUP BY ALL"""
