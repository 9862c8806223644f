"""Case-control analyses with matched, split-half and longitudinal study designs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.contrasts import Contrast
from edgewise.operators.design import Covariate, factor, numeric
from edgewise.operators.fdr import is_significant
from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison
from edgewise.operators.least_squares import EFFECT_COLUMNS
from edgewise.operators.matching import coarsened_exact_match
from edgewise.operators.measurements import filter_measured_subjects, get_measured_edges
from edgewise.operators.subsamples import fit_available_cases, fit_per_group
from edgewise.operators.timeline import compute_yearly_slopes
from edgewise.plans.biobank import Biobank, corrected
from edgewise.runtime import materialize, resolve_output_folder
from edgewise.sinks.tables import write_table

MATCHING_STRATA = (
    factor("site"),
    factor("gender"),
    numeric("age_decade", "floor(age / 10)"),
    numeric("motion_band", "floor(head_motion * 10)"),
)


def matched_sample_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
    match_on: Sequence[Covariate] = MATCHING_STRATA,
) -> DataFrame:
    """Fit the GLM on 1:1 matched patients and controls, and write the ``matched_sample`` table.

    Linear covariate adjustment is not a substitute for matching.
    """
    biobank = Biobank.read(spark, data_dir)
    matched = coarsened_exact_match(
        filter_measured_subjects(
            comparison.sample(biobank.subjects), biobank.measurements
        ),
        match_on,
    )
    sample = write_table(
        matched, resolve_output_folder(spark, output_dir, "matching"), "matched_sample"
    )
    fits = Contrast.prepare(sample, biobank.values, comparison.terms).fit()
    return corrected(fits, "n_cases AS n_pairs", *EFFECT_COLUMNS)


def split_half_replication(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test whether findings in the discovery half (even subject IDs) replicate in the other half (odd IDs).

    A discovery is ``replicated`` if the effect in the replication half has the same sign and p <= 0.05.
    """
    contrast = Biobank.read(spark, data_dir).contrast(
        comparison, discovery="pmod(subject_id, 2) = 0"
    )
    fits = fit_per_group(contrast, "discovery")
    tests = corrected(fits, "betas", "pvals", family=["discovery"])
    pivoted = tests.groupBy(*EDGE_KEY).agg(
        *aliased_columns(
            discovery_betas="max(betas) FILTER (WHERE discovery)",
            discovery_qval="max(qval) FILTER (WHERE discovery)",
            replication_betas="max(betas) FILTER (WHERE NOT discovery)",
            replication_pvals="max(pvals) FILTER (WHERE NOT discovery)",
        )
    )
    is_replicated = f"{is_significant('replication_pvals')} AND discovery_betas * replication_betas > 0"
    return pivoted.selectExpr(
        "*",
        f"CASE WHEN {is_significant('discovery_qval')} THEN {is_replicated} END AS replicated",
    )


def longitudinal_glm(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    min_days: float = 30.0,
) -> DataFrame:
    """Test for group differences in each edge's yearly rate of change, using subjects with follow-up scans."""
    biobank = Biobank.read(spark, data_dir)
    slopes = materialize(compute_yearly_slopes(biobank.measurements, min_days))
    members = comparison.members(biobank.subjects)
    edges = get_measured_edges(biobank.measurements)
    fits = fit_available_cases(
        Contrast.of_values(members, slopes, comparison.terms, edges)
    )
    return corrected(
        fits,
        "n_cases",
        "n_controls",
        "control_mean AS control_rate",
        "betas AS rate_difference",
        "pvals",
    )
