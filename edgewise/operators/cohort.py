"""Quality control: cohort selection and exclusion reasons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, literal_array, aliased_columns
from edgewise.sources.runs import CONNECTOME_KEYS


@dataclass(frozen=True)
class MotionLimits:
    """Maximum head motion allowed in a single run, in millimetres. Limits are inclusive."""

    fd_max: float = 3.0
    fd_mean: float = 0.5

    def over_max(self) -> str:
        return f"fd_max > {literal(float(self.fd_max))}"

    def over_mean(self) -> str:
        return f"fd_mean > {literal(float(self.fd_mean))}"

    def exceeded(self) -> str:
        """Return a SQL predicate for a readable run that exceeds either limit."""
        return f"({self.over_max()} OR {self.over_mean()})"

    def fails(self) -> str:
        """Return a SQL predicate for a run that fails QC and so excludes its subject."""
        return f"(NOT readable OR {self.exceeded()})"

    def exclusion_reason(self) -> str:
        return exclusion_reason(
            literal(float(self.fd_max)), literal(float(self.fd_mean))
        )


DEFAULT_LIMITS = MotionLimits()


def evaluate_motion_qc(
    motion: DataFrame, limits: MotionLimits = DEFAULT_LIMITS, **extra_aggs: str
) -> DataFrame:
    """Compute failed-run counts, ``passed``, ``mean_fd`` and ``extra_aggs`` per strategy, atlas and subject.

    A single failed run excludes the subject, regardless of the other runs. Supports streaming DataFrames.
    """
    passed = f"NOT bool_or({limits.fails()})"
    return motion.groupBy(*CONNECTOME_KEYS).agg(
        *aliased_columns(
            n_runs="count(*)",
            n_unreadable="count_if(NOT readable)",
            n_over_max=f"count_if({limits.over_max()})",
            n_over_mean=f"count_if({limits.over_mean()})",
            passed=passed,
            mean_fd=f"IF({passed}, avg(fd_mean), NULL)",
            **extra_aggs,
        )
    )


def aggregate_qc_metrics(
    motion: DataFrame, matrices: DataFrame | None = None, **extra_aggs: str
) -> DataFrame:
    """Aggregate the metrics used for cohort selection per strategy, atlas and subject, independent of motion limits.

    Sidecars and matrices are unioned rather than joined, so one aggregation covers both. Supports streaming DataFrames.
    Without ``matrices``, ``n_matrices`` is null and excludes no subjects.
    """
    files = (
        motion
        if matrices is None
        else motion.unionByName(matrices.drop("edges"), allowMissingColumns=True)
    )
    return files.groupBy(*CONNECTOME_KEYS).agg(
        *aliased_columns(
            n_sidecars="count(readable)",
            n_unreadable="count_if(NOT readable)",
            worst_fd_max="max(fd_max)",
            worst_fd_mean="max(fd_mean)",
            mean_fd="avg(fd_mean)",
            n_matrices=(
                "bigint(NULL)" if matrices is None else "count_if(status = 'ok')"
            ),
            **extra_aggs,
        )
    )


def count_matrices(qc_metrics: DataFrame, matrices: DataFrame) -> DataFrame:
    """Populate ``n_matrices`` for QC metrics that were computed from sidecars only."""
    valid_counts = (
        matrices.filter("status = 'ok'")
        .groupBy(*CONNECTOME_KEYS)
        .agg(*aliased_columns(n_matrices="count(*)"))
    )
    with_counts = qc_metrics.drop("n_matrices").join(
        valid_counts.hint("shuffle_hash"), list(CONNECTOME_KEYS), "left"
    )
    return with_counts.fillna(0, ["n_matrices"])


def exclusion_reason(fd_max_limit: str, fd_mean_limit: str) -> str:
    """Return a SQL expression for the first exclusion rule a listed subject matches, or null if none applies."""
    return f"""CASE
        WHEN status = 'conflict' THEN 'conflict'
        WHEN coalesce(n_sidecars, 0) = 0 THEN 'no_metadata'
        WHEN n_unreadable > 0 THEN 'unreadable_metadata'
        WHEN worst_fd_max > {fd_max_limit} THEN 'fd_max'
        WHEN worst_fd_mean > {fd_mean_limit} THEN 'fd_mean'
        WHEN n_matrices = 0 THEN 'no_matrix' END"""


def select_cohort(
    phenotype: DataFrame, qc_metrics: DataFrame, limits: MotionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the cohort members for each strategy and atlas, with their phenotype and ``mean_fd``."""
    return qc_metrics.join(phenotype, "subject").filter(
        f"({limits.exclusion_reason()}) IS NULL"
    )


def screen_subjects(
    phenotype: DataFrame,
    qc_metrics: DataFrame,
    strategies: Sequence[str],
    atlas: str,
    limits: MotionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row per listed subject and strategy, with the exclusion ``reason``, if any."""
    expected = phenotype.selectExpr(
        "*",
        f"explode({literal_array(strategies)}) AS strategy",
        f"{literal(atlas)} AS atlas",
    )
    return expected.join(qc_metrics, list(CONNECTOME_KEYS), "left").select(
        "*", *aliased_columns(reason=limits.exclusion_reason())
    )


def summarize_sample(screened: DataFrame) -> DataFrame:
    """Count listed, included and complete subjects per strategy and diagnosis, with the cohort's mean age and motion."""
    cohort_filter = "FILTER (WHERE reason IS NULL)"
    return screened.groupBy(
        "strategy", *aliased_columns(diagnosis="coalesce(diagnosis, 'n/a')")
    ).agg(
        *aliased_columns(
            n_listed="count(*)",
            n_cohort=f"count(*) {cohort_filter}",
            n_complete=f"count(gender, age) {cohort_filter}",
            mean_age=f"avg(age) {cohort_filter}",
            mean_fd=f"avg(mean_fd) {cohort_filter}",
        )
    )
