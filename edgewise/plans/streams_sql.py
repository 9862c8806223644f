"""DuckDB reference queries that independently verify the streaming jobs' final output from the same tables."""

from edgewise.plans.ingest_sql import MATRIX_FILES, MOTION, RUN_EDGES

MONTHLY_INGEST = f"""
SELECT files.strategy, files.atlas, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month,
       count(DISTINCT edges.path) AS n_accepted, count(*) FILTER (edges.path IS NULL) AS n_rejected,
       count(correlation) AS n_values, avg(correlation::DOUBLE) AS mean_value
FROM ({MATRIX_FILES}) files LEFT JOIN ({RUN_EDGES}) edges ON files.path = edges.path
GROUP BY ALL"""

WEEKLY_MOTION = f"""
SELECT site, strategy, date_trunc('week', make_timestamp(epoch_us(modified_at)))::DATE AS week_start,
       count(*) FILTER (on_time) AS n_runs, count(*) FILTER (on_time AND NOT readable) AS n_unreadable,
       count(*) FILTER (on_time AND (fd_max > 3.0 OR fd_mean > 0.5)) AS n_high_motion,
       count(*) FILTER (NOT on_time) AS n_late, avg(fd_mean) FILTER (on_time) AS mean_fd
FROM (SELECT *, epoch_us(received_at) - epoch_us(modified_at) <= 168 * 3600e6 AS on_time
      FROM ({MOTION}) JOIN sidecar_files USING (path))
GROUP BY ALL"""
