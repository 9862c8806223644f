"""Descriptive connectome analyses: reliability, outliers, normative ranges and network structure."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.learning.modules import find_consensus_modules
from edgewise.operators.contrasts import Contrast
from edgewise.operators.fingerprints import TOLERANCE, match_runs
from edgewise.operators.graphs import eigenvector_centrality, region_measures
from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison, filter_groups
from edgewise.operators.least_squares import EFFECT_COLUMNS
from edgewise.operators.measurements import compute_mean_strips, get_measured_edges
from edgewise.operators.quality import (
    compute_age_centiles,
    flag_outlier_runs,
    compute_intraclass_correlation,
)
from edgewise.operators.subsamples import fit_available_cases
from edgewise.plans.biobank import Biobank, corrected
from edgewise.runtime import with_join_hint, materialize
from edgewise.sources.tables import read_table


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's test-retest reliability (ICC) from subjects with multiple runs."""
    return compute_intraclass_correlation(read_table(spark, data_dir, "bank_edges"))


def outlier_runs(
    spark: SparkSession, data_dir: str, n_deviations: float = 3.0
) -> DataFrame:
    """Flag runs whose connectome is an outlier in the population, as a QC step before analysis."""
    return flag_outlier_runs(read_table(spark, data_dir, "bank_edges"), n_deviations)


def run_fingerprints(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find each run's nearest neighbour in the biobank to detect mislabelled runs and duplicate subjects."""
    return match_runs(read_table(spark, data_dir, "bank_edges"), tolerance)


def approx_control_centiles(
    spark: SparkSession, data_dir: str, control: str = "CTRL"
) -> DataFrame:
    """Compute approximate centiles for each edge by age decade, using all controls."""
    biobank = Biobank.read(spark, data_dir)
    return compute_age_centiles(
        filter_groups(biobank.subjects, "diagnosis", [control]), biobank.measurements
    )


def region_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eigenvector centrality for each subject and region."""
    measurements = read_table(spark, data_dir, "bank_edges")
    return eigenvector_centrality(
        compute_mean_strips(measurements), get_measured_edges(measurements)
    )


def graph_measures_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test for group differences in each region's strength and clustering, with FDR correction per measure."""
    biobank = Biobank.read(spark, data_dir)
    sample = comparison.sample(biobank.subjects)
    keys = ["measure", "roi"]
    subject_ids = with_join_hint(sample.select("subject_id"), 24 * sample.count())
    strips = compute_mean_strips(biobank.measurements).join(
        subject_ids, "subject_id", "semi"
    )
    measures = materialize(region_measures(strips).filter("value IS NOT NULL"))
    contrast = Contrast.of_values(
        sample, measures, comparison.terms, measures.select(keys).distinct(), keys
    )
    fits = fit_available_cases(contrast)
    return corrected(
        fits, "n_subjects", *EFFECT_COLUMNS, family=["measure"], edge=["roi"]
    )


def consensus_modules(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Find network modules that are stable across subjects, separately for patients and controls."""
    biobank = Biobank.read(spark, data_dir)
    members = comparison.members(biobank.subjects).select(
        "subject_id", comparison.group
    )
    strips = compute_mean_strips(biobank.measurements).join(
        with_join_hint(members, 48 * members.count()), "subject_id"
    )
    return find_consensus_modules(strips, comparison.group)
