"""Resampling-based inference, which assumes neither normal errors nor independent edges."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.inference.bootstrap import N_RESAMPLES, percentile_intervals
from edgewise.inference.permutation import (
    N_PERMUTATIONS,
    component_size_test,
    max_t_test,
    profile_test,
)
from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison
from edgewise.plans.biobank import Biobank


def permutation_max_t(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    n_shuffles: int = N_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Compute per-edge max-T permutation p-values, controlling the family-wise error rate across all edges."""
    fitted = Biobank.read(spark, data_dir).fit_testable(comparison, by_subject=True)
    return max_t_test(fitted, n_shuffles, seed)


def network_based_statistic(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    edge_alpha: float = 0.001,
    n_shuffles: int = N_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Find connected components of suprathreshold edges and compute a p-value for each component's size."""
    fitted = Biobank.read(spark, data_dir).fit_testable(comparison, by_subject=True)
    return component_size_test(fitted, edge_alpha, n_shuffles, seed)


def region_profile_test(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    n_shuffles: int = N_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Test whether each region's connectivity profile differs between the groups."""
    fitted = Biobank.read(spark, data_dir).fit_testable(comparison, by_subject=True)
    return profile_test(fitted, n_shuffles, seed)


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    coverage: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each edge's group effect by resampling subjects."""
    fitted = Biobank.read(spark, data_dir).fit_testable(comparison, by_subject=True)
    return percentile_intervals(fitted, coverage, n_resamples, seed)
