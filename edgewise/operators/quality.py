"""Data quality checks for files, runs and edges."""

from pyspark.sql import DataFrame

from edgewise.functions.numeric import is_constant, pearson
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.strips import STRIP_KEY, map_slots
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.measurements import (
    compute_mean_strips,
    compute_run_means,
    compute_subject_means,
    explode_means,
)
from edgewise.operators.ranking import exact_median
from edgewise.runtime import with_join_hint, materialize
from edgewise.sources.runs import CONNECTOME_KEYS

# Scales the median absolute deviation to estimate a normal distribution's standard deviation.
MAD_TO_SD = 1.4826


def audit_file_pairing(listing: DataFrame, listed_subjects: DataFrame) -> DataFrame:
    """Count total, unpaired and duplicate files per strategy, atlas and subject, and flag listed subjects."""
    runs = listing.groupBy(*CONNECTOME_KEYS, "stem").agg(
        *aliased_columns(
            sidecars="count_if(kind = 'sidecar')", matrices="count_if(kind = 'matrix')"
        )
    )
    counts = {
        "n_sidecars": "sum(sidecars)",
        "n_matrices": "sum(matrices)",
        "n_lone_sidecars": "sum(IF(matrices = 0, sidecars, 0))",
        "n_lone_matrices": "sum(IF(sidecars = 0, matrices, 0))",
        "n_copies": "greatest(sum(sidecars) - 1, 0) + greatest(sum(matrices) - 1, 0)",
    }
    counts_by_name = runs.groupBy(
        *CONNECTOME_KEYS, *aliased_columns(name="substring_index(stem, '/', -1)")
    ).agg(*aliased_columns(**counts))
    audit = counts_by_name.groupBy(*CONNECTOME_KEYS).agg(
        *aliased_columns(**{column: f"sum({column})" for column in counts})
    )
    listed = (
        listed_subjects.select("subject")
        .distinct()
        .selectExpr("subject", "true AS listed")
    )
    return (
        audit.join(listed, "subject", "left")
        .fillna(False, ["listed"])
        .select(*CONNECTOME_KEYS, *counts, "listed")
    )


def profile_motion(motion: DataFrame) -> DataFrame:
    """Count readable runs and estimate subject counts and head motion percentiles per site and strategy."""
    return (
        motion.groupBy("site", "strategy")
        .agg(
            *aliased_columns(
                n_runs="count_if(readable)",
                n_subjects="hll_sketch_estimate(hll_sketch_agg(IF(readable, subject, NULL), 14))",
                fd_mean="percentile_approx(fd_mean, array(0.5, 0.95), 1000)",
                fd_max_p95="percentile_approx(fd_max, 0.95, 1000)",
            )
        )
        .filter("n_runs > 0")
        .selectExpr(
            "* EXCEPT (fd_mean, fd_max_p95)",
            "fd_mean[0] AS fd_mean_p50",
            "fd_mean[1] AS fd_mean_p95",
            "fd_max_p95",
        )
    )


def summarize_edge_coverage(averages: DataFrame) -> DataFrame:
    """Summarize missing values and testability per strategy, atlas and edge. Requires an ``is_case`` column."""
    control_value = "IF(is_case, NULL, value)"
    return averages.groupBy("strategy", "atlas", "edge_index").agg(
        *aliased_columns(
            n_subjects="count(*)",
            n_cases_missing="count_if(is_case AND n_values = 0)",
            n_controls_missing="count_if(NOT is_case AND n_values = 0)",
            n_recovered="count_if(n_values > 0 AND n_values < n_runs)",
            status=f"""CASE WHEN count(value) < count(*) THEN 'missing'
                            WHEN {is_constant("min(value)", "max(value)")} THEN 'constant'
                            WHEN {is_constant(f"min({control_value})", f"max({control_value})")} THEN 'constant_controls'
                            ELSE 'ok' END""",
        )
    )


def compute_intraclass_correlation(measurements: DataFrame) -> DataFrame:
    """Compute each edge's one-way ICC over subjects with at least two runs on it, allowing unequal run counts."""
    run_aggregates = {
        "n": "count(means[{slot}])",
        "total": "sum(means[{slot}])",
        "squares": "sum(means[{slot}] * means[{slot}])",
        "low": "min(means[{slot}])",
        "high": "max(means[{slot}])",
    }
    subject_stats = (
        compute_mean_strips(measurements, ["subject_id", "run_id"])
        .groupBy("subject_id", *STRIP_KEY)
        .agg(
            *aliased_columns(
                filled="bit_or(filled)",
                **{name: map_slots(sql) for name, sql in run_aggregates.items()},
            )
        )
        .selectExpr("*", f"explode({map_slots('{slot}')}) AS slot")
        .filter("getbit(filled, slot) = 1")
        .selectExpr(
            "roi_i",
            "first_j + slot AS roi_j",
            *(f"{name}[slot] AS {name}" for name in run_aggregates),
        )
    )
    multi_run_filter = "FILTER (WHERE n >= 2)"
    edge_stats = subject_stats.groupBy(*EDGE_KEY).agg(
        *aliased_columns(
            n_subjects=f"count(*) {multi_run_filter}",
            n_runs=f"coalesce(sum(n) {multi_run_filter}, 0)",
            n_squared=f"sum(double(n) * n) {multi_run_filter}",
            total=f"sum(total) {multi_run_filter}",
            squares=f"sum(try_divide(total * total, n)) {multi_run_filter}",
            squares_within=f"sum(greatest(squares - try_divide(total * total, n), 0d)) {multi_run_filter}",
            constant=is_constant(
                f"min(low) {multi_run_filter}", f"max(high) {multi_run_filter}"
            ),
        )
    )
    return edge_stats.select(
        *EDGE_KEY,
        "n_subjects",
        "n_runs",
        *aliased_columns(
            _between="try_divide(squares - try_divide(total * total, n_runs), n_subjects - 1)",
            _within="try_divide(squares_within, n_runs - n_subjects)",
            _typical_runs="try_divide(n_runs - try_divide(n_squared, n_runs), n_subjects - 1)",
            icc="IF(constant, NULL, try_divide(_between - _within, _between + (_typical_runs - 1) * _within))",
        ),
    ).drop("_between", "_within", "_typical_runs")


def flag_outlier_runs(measurements: DataFrame, n_deviations: float = 3.0) -> DataFrame:
    """Compute each run's ``similarity`` to the population mean connectome and flag unusually low values.

    Subjects are weighted equally in the mean, regardless of run count. The threshold uses the
    median and median absolute deviation, so it is robust to outliers.
    """
    mean_connectome = materialize(
        compute_subject_means(measurements)
        .groupBy(*EDGE_KEY)
        .agg(*aliased_columns(typical="avg(value)"))
    )
    runs = materialize(
        compute_run_means(measurements)
        .join(
            with_join_hint(mean_connectome, 32 * mean_connectome.count()),
            list(EDGE_KEY),
        )
        .groupBy("subject_id", "run_id")
        .agg(
            *aliased_columns(
                n_edges="count(value)",
                similarity=pearson("value", "typical", min_pairs=3),
            )
        )
    )

    def compute_median(expr: str) -> float:
        return exact_median(runs, expr, ["subject_id", "run_id"]).first().median or 0.0

    median_similarity = compute_median("similarity")
    threshold = median_similarity - n_deviations * MAD_TO_SD * compute_median(
        f"abs(similarity - {literal(median_similarity)})"
    )
    return runs.selectExpr(
        "*", f"coalesce(similarity < {literal(threshold)}, true) AS is_outlier"
    )


def compute_age_centiles(subjects: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of subject values per edge and age decade."""
    decades = subjects.filter("age BETWEEN 0 AND 130").selectExpr(
        "subject_id", "int(int(age) DIV 10 * 10) AS decade"
    )
    strips = compute_mean_strips(measurements).join(
        with_join_hint(decades, 24 * decades.count()), "subject_id"
    )
    values = explode_means(strips).filter("value IS NOT NULL")
    centiles = values.groupBy(*EDGE_KEY, "decade").agg(
        *aliased_columns(
            n_subjects="count(*)",
            centiles="percentile_approx(value, array(0.05, 0.5, 0.95), 1000)",
        )
    )
    return centiles.selectExpr(
        "* EXCEPT (centiles)",
        "centiles[0] AS p05",
        "centiles[1] AS p50",
        "centiles[2] AS p95",
    )
