"""Case-control study diagnostics: equivalence tests, power analysis, heteroscedasticity and subject influence."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.inference.diagnostics import (
    equivalence,
    leave_one_out_influence,
    power_analysis,
    glejser_test,
)
from edgewise.operators.fdr import SIGNIFICANCE_LEVEL
from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison
from edgewise.plans.biobank import Biobank, corrected


def equivalence_test(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    margin: float = 0.2,
) -> DataFrame:
    """Test each edge for group equivalence within ``margin`` control standard deviations.

    A large p-value in the main study does not establish equivalence, as the sample may just be too small.
    """
    fits = Biobank.read(spark, data_dir).contrast(comparison).fit()
    return corrected(equivalence(fits, margin), "betas", "std_error", "bound", "pvals")


def edge_power(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    alpha: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Compute each edge's minimum detectable effect and the follow-up sample size needed for its observed effect."""
    return power_analysis(
        Biobank.read(spark, data_dir).contrast(comparison).fit(), alpha, power
    )


def spread_difference_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test each edge for unequal variance between patients and controls (Glejser test), regardless of group means."""
    fits = glejser_test(Biobank.read(spark, data_dir).contrast(comparison))
    return corrected(
        fits, "control_mean AS control_spread", "betas AS spread_difference", "pvals"
    )


def subject_influence(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Compute each subject's leave-one-out influence on the effects, to prioritize scans and records for review."""
    return leave_one_out_influence(
        Biobank.read(spark, data_dir).fit_testable(comparison)
    )
