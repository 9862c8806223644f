"""Longitudinal analysis: within-subject change and within-site drift."""

from pyspark.sql import DataFrame

from edgewise.functions.dates import utc_hour, utc_month, utc_week
from edgewise.functions.distributions import t_two_sided_pvalue
from edgewise.functions.sql import literal, aliased_columns, preceding_rows_window
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.measurements import RAW_CORRELATION

DAYS_PER_YEAR = 365.25


def with_scan_times(subjects: DataFrame, measurements: DataFrame) -> DataFrame:
    """Add the first scan's ``scan_week`` and ``scan_hour`` in UTC, dropping subjects with no site or no dated scan.

    ``scan_batch`` groups the subjects first scanned at the same site in the same week.
    """
    first_scans = measurements.groupBy("subject_id").agg(
        *aliased_columns(_first_scan="min(scanned_at)")
    )
    time_columns = {
        "scan_week": utc_week("_first_scan"),
        "scan_hour": utc_hour("_first_scan"),
    }
    time_columns["scan_batch"] = "concat(scan_week, ' ', site)"
    scanned_subjects = (
        subjects.drop(*time_columns)
        .join(first_scans, "subject_id")
        .filter("site IS NOT NULL AND _first_scan IS NOT NULL")
    )
    return scanned_subjects.select("*", *aliased_columns(**time_columns)).drop(
        "_first_scan"
    )


def compute_yearly_slopes(measurements: DataFrame, min_days: float) -> DataFrame:
    """Compute the yearly least squares slope for each subject and edge whose measurements span at least ``min_days``."""
    observations = measurements.select(
        "subject_id",
        *EDGE_KEY,
        *aliased_columns(level=RAW_CORRELATION, day="unix_seconds(scanned_at) / 86400"),
    )
    return (
        observations.filter("level IS NOT NULL AND day IS NOT NULL")
        .groupBy("subject_id", *EDGE_KEY)
        .agg(
            *aliased_columns(
                value=f"{DAYS_PER_YEAR} * regr_slope(level, day)",
                days="max(day) - min(day)",
            )
        )
        .filter(f"days >= {literal(float(min_days))}")
        .drop("days")
    )


def compute_monthly_drift(subjects: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute mean connectivity per site and month, with a two-sample t-test against all the site's earlier months.

    Each subject counts once per month in which they were scanned, regardless of the number of scans.
    """
    subject_months = (
        measurements.filter(f"scanned_at IS NOT NULL AND {RAW_CORRELATION} IS NOT NULL")
        .groupBy("subject_id", *aliased_columns(month=utc_month("scanned_at")))
        .agg(*aliased_columns(level="avg(correlation)"))
        .join(
            subjects.filter("site IS NOT NULL").select("subject_id", "site"),
            "subject_id",
        )
    )
    monthly_stats = subject_months.groupBy("site", "month").agg(
        *aliased_columns(
            n_subjects="count(*)",
            connectivity="avg(level)",
            squares="sum(level * level)",
        )
    )
    baseline_window = preceding_rows_window(["site"], ["month"])
    with_baseline = monthly_stats.select(
        "*",
        *aliased_columns(
            n_earlier=f"coalesce(sum(n_subjects) {baseline_window}, 0)",
            baseline=f"sum(n_subjects * connectivity) {baseline_window} / sum(n_subjects) {baseline_window}",
            earlier_squares=f"sum(squares) {baseline_window}",
        ),
    )
    ss_within_sql = "squares - n_subjects * pow(connectivity, 2) + earlier_squares - n_earlier * pow(baseline, 2)"
    dof_sql = "(n_subjects + n_earlier - 2)"
    std_error_sql = f"sqrt(greatest(try_divide({ss_within_sql}, {dof_sql}), 0) * (1 / n_subjects + try_divide(1, n_earlier)))"
    return with_baseline.select(
        *("site", "month", "n_subjects", "connectivity", "n_earlier", "baseline"),
        *aliased_columns(
            t_stat=f"try_divide(connectivity - baseline, {std_error_sql})",
            pvals=t_two_sided_pvalue("t_stat", dof_sql),
        ),
    )
