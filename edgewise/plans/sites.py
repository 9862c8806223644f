"""Jobs that detect, model and remove site effects in multi-site cohorts."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.triangle import EDGE_KEY
from edgewise.inference.harmonization import harmonize
from edgewise.inference.meta_analysis import pool_effects
from edgewise.inference.mixed import random_intercept_effects
from edgewise.inference.robust import clustered_errors
from edgewise.operators.design import Covariate, factor, numeric
from edgewise.operators.groups import (
    DEFAULT_COMPARISON,
    Comparison,
    compare_covariates,
    list_levels,
)
from edgewise.operators.least_squares import EFFECT_COLUMNS
from edgewise.operators.study import parse_column_names
from edgewise.operators.subsamples import fit_per_group, fit_leave_one_group_out
from edgewise.operators.timeline import compute_monthly_drift, with_scan_times
from edgewise.plans.biobank import Biobank, corrected
from edgewise.runtime import join_group_summary, materialize, resolve_output_folder
from edgewise.sinks.tables import write_table, write_tables
from edgewise.sources.phenotype import require_columns
from edgewise.sources.tables import read_table

log = logging.getLogger(__name__)

BALANCE_COVARIATES = (
    numeric("age"),
    numeric("head_motion"),
    numeric("female", "gender = 'F'"),
)


def covariate_balance(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    covariates: Sequence[Covariate] = BALANCE_COVARIATES,
) -> DataFrame:
    """Measure covariate balance between patients and controls at each site."""
    return compare_covariates(
        comparison.members(read_table(spark, data_dir, "bank_subjects")),
        "site",
        covariates,
    )


def scanner_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's overall monthly connectivity with its history to detect drift, e.g. after a scanner upgrade."""
    biobank = Biobank.read(spark, data_dir)
    return compute_monthly_drift(biobank.subjects, biobank.measurements)


def scan_batch_glm(
    spark: SparkSession,
    data_dir: str,
    categorical: str = "scan_batch, scan_hour",
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Fit the model adjusted for scan site and time, to account for scanner drift and time-of-day effects.

    ``categorical`` lists factors with any number of levels: subject columns, or the ``scan_week``, ``scan_hour`` and
    ``scan_batch`` (site and week) of each subject's first scan. Levels are never dropped or merged, and ``df``
    is based on the exact rank of the design matrix. Subjects without a site or a dated scan are excluded.
    """
    biobank = Biobank.read(spark, data_dir)
    factor_names = parse_column_names(categorical)
    subjects = with_scan_times(biobank.subjects, biobank.measurements)
    require_columns(subjects, factor_names)
    adjusted = replace(
        comparison,
        covariates=tuple(
            dict.fromkeys([*comparison.covariates, *map(factor, factor_names)])
        ),
    )
    contrast = replace(biobank, subjects=materialize(subjects)).contrast(
        adjusted, batch="scan_batch"
    )
    fits = join_group_summary(
        contrast.fit(), contrast.sample.selectExpr("count(DISTINCT batch) AS n_batches")
    )
    return corrected(fits, "n_subjects", "n_batches", "df", *EFFECT_COLUMNS)


def site_meta_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Fit the model per site, write the ``site_effects``, and pool them in a random-effects meta-analysis."""
    contrast = Biobank.read(spark, data_dir).contrast(
        comparison, among="site IS NOT NULL", site="site"
    )
    fits = fit_per_group(contrast, "site").filter("std_error > 0")
    effects = fits.select(
        "site", *EDGE_KEY, "n_cases", "n_controls", "betas", "std_error"
    )
    site_effects = write_table(
        effects,
        resolve_output_folder(spark, output_dir, "meta-analysis"),
        "site_effects",
    )
    return corrected(
        pool_effects(site_effects, EDGE_KEY),
        "n_sites",
        "tau2",
        "betas",
        "std_error",
        "pvals",
    )


def leave_one_site_out(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Refit the model excluding each site in turn, to check whether a single site drives a finding."""
    contrast = Biobank.read(spark, data_dir).contrast(comparison, site="site")
    sites = list_levels(contrast.sample, "site")
    fits = fit_leave_one_group_out(contrast, "site", sites).withColumnRenamed(
        "site", "left_out_site"
    )
    return corrected(fits, "n_subjects", *EFFECT_COLUMNS, family=["left_out_site"])


def mixed_effects_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Estimate group effects with a random intercept per site. Writes non-converged edges to ``not_converged``."""
    regression = Biobank.read(spark, data_dir).compare(
        comparison, among="site IS NOT NULL", site="site"
    )
    effects = materialize(random_intercept_effects(regression))
    write_table(
        effects.filter("NOT converged"),
        resolve_output_folder(spark, output_dir, "mixed"),
        "not_converged",
    )
    return effects.drop("converged")


def site_clustered_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test group effects with cluster-robust standard errors, which allow arbitrary within-site correlation."""
    fitted = (
        Biobank.read(spark, data_dir)
        .contrast(comparison, among="site IS NOT NULL", site="site")
        .tested()
    )
    columns = ["n_clusters AS n_sites", "betas", "std_error", "cluster_error", "pvals"]
    return corrected(clustered_errors(fitted, "site"), *columns)


def site_harmonization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Remove site effects on location and scale, and write the ``harmonized`` edges and per-site ``adjustments``."""
    result = harmonize(
        Biobank.read(spark, data_dir).fit_testable(comparison, site="site")
    )
    if result.failure:
        log.warning("nothing was harmonized, because %s", result.failure)
    folder = resolve_output_folder(spark, output_dir, "harmonization")
    harmonized, _ = write_tables(
        spark, folder, harmonized=result.values, adjustments=result.adjustments
    )
    return harmonized
