"""DuckDB reference queries that independently validate the cohort jobs against the same input tables."""

from edgewise.plans.ingest_sql import MOTION, PHENOTYPE, RUN_EDGES

MOTION_VERDICTS = f"""
SELECT strategy, atlas, subject, count(*) AS n_runs, count(*) FILTER (NOT readable) AS n_unreadable,
       count(*) FILTER (fd_max > 3.0) AS n_over_max, count(*) FILTER (fd_mean > 0.5) AS n_over_mean,
       n_unreadable + n_over_max + n_over_mean = 0 AS passed, if(passed, avg(fd_mean), NULL) AS mean_fd
FROM ({MOTION}) GROUP BY strategy, atlas, subject"""

SUBJECT_AVERAGES = f"""
SELECT strategy, atlas, subject, edge_index, avg(correlation::DOUBLE) AS value, count(correlation) AS n_values
FROM ({RUN_EDGES}) GROUP BY ALL"""

SCREENED_SUBJECTS = f"""
WITH expected AS (
    SELECT *, 'Core12' AS atlas, unnest((SELECT list(strategy) FROM strategies)) AS strategy FROM ({PHENOTYPE})
), matrices AS (
    SELECT strategy, atlas, subject, count(DISTINCT path) AS n_matrices FROM ({RUN_EDGES}) GROUP BY ALL
)
SELECT *, CASE WHEN status = 'conflict' THEN 'conflict' WHEN n_runs IS NULL THEN 'no_metadata'
               WHEN n_unreadable > 0 THEN 'unreadable_metadata' WHEN n_over_max > 0 THEN 'fd_max'
               WHEN n_over_mean > 0 THEN 'fd_mean' WHEN n_matrices IS NULL THEN 'no_matrix' END AS reason
FROM expected
LEFT JOIN ({MOTION_VERDICTS}) USING (strategy, atlas, subject)
LEFT JOIN matrices USING (strategy, atlas, subject)"""

EXCLUSIONS = f"SELECT strategy, subject, reason FROM ({SCREENED_SUBJECTS}) WHERE reason IS NOT NULL"

SAMPLE_SIZES = f"""
SELECT strategy, coalesce(diagnosis, 'n/a') AS diagnosis, count(*) AS n_listed,
       count(*) FILTER (reason IS NULL) AS n_cohort,
       count(age) FILTER (reason IS NULL AND gender IS NOT NULL) AS n_complete,
       avg(age) FILTER (reason IS NULL) AS mean_age, avg(mean_fd) FILTER (reason IS NULL) AS mean_fd
FROM ({SCREENED_SUBJECTS}) WHERE status = 'ok' GROUP BY 1, 2"""
