"""Variants of the edge-wise model with different hypotheses, different scales or weaker assumptions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import EdgewiseError
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.inference.imputation import N_IMPUTATIONS, imputed_effects
from edgewise.inference.robust import huber_effects, sandwich_errors
from edgewise.operators.contrasts import Contrast
from edgewise.operators.design import CASE, Covariate, factor, numeric
from edgewise.operators.groups import (
    DEFAULT_COMPARISON,
    STANDARD_COVARIATES,
    Comparison,
    filter_groups,
    list_levels,
)
from edgewise.operators.least_squares import (
    COEFFICIENTS,
    EFFECT_COLUMNS,
    apply_joint_f_test,
)
from edgewise.operators.measurements import FISHER_Z, compute_mean_strips
from edgewise.operators.networks import NETWORK_PAIR_COLUMNS, average_over_networks
from edgewise.operators.subsamples import fit_available_cases, fit_per_group_with_shared
from edgewise.plans.biobank import Biobank, corrected
from edgewise.runtime import resolve_output_folder
from edgewise.sinks.tables import write_table
from edgewise.sources.atlas import Atlases
from edgewise.sources.phenotype import require_columns
from edgewise.sources.tables import read_table, read_default_atlas

BIOBANK_ATLAS = "Bank24"
NONLINEAR_TERMS = (
    numeric("age_squared", "age * age"),
    numeric("log_age", "ln(age)"),
    numeric("age_by_motion", "age * head_motion"),
)


def formula_terms_glm(
    spark: SparkSession,
    data_dir: str,
    derived: Sequence[Covariate] = NONLINEAR_TERMS,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Fit the case-control model with extra covariates defined as expressions over phenotype columns.

    Subjects are excluded if any expression evaluates to a null or non-finite value.
    """
    extended = replace(comparison, covariates=(*comparison.covariates, *derived))
    return corrected(
        Biobank.read(spark, data_dir).contrast(extended).fit(), "df", *EFFECT_COLUMNS
    )


def all_diagnoses_glm(
    spark: SparkSession,
    data_dir: str,
    control: str = "CTRL",
    covariates: Sequence[Covariate] = STANDARD_COVARIATES,
) -> DataFrame:
    """Compare each diagnosis with a shared control group, aggregating the control measurements only once."""
    biobank = Biobank.read(spark, data_dir)
    is_control = f"diagnosis = {literal(control)}"
    diagnoses = [
        level
        for level in list_levels(biobank.subjects, "diagnosis")
        if level != control
    ]
    subjects = filter_groups(biobank.subjects, "diagnosis").selectExpr(
        "*", f"NOT {is_control} AS is_case"
    )
    contrast = Contrast.prepare(
        subjects, biobank.values, [*covariates, CASE], diagnosis="diagnosis"
    )
    fits = fit_per_group_with_shared(
        contrast, "diagnosis", diagnoses, shared=is_control
    )
    return corrected(
        fits, "n_cases", "n_controls", *EFFECT_COLUMNS, family=["diagnosis"]
    )


def diagnosis_omnibus_test(
    spark: SparkSession,
    data_dir: str,
    group: str = "diagnosis",
    covariates: Sequence[Covariate] = STANDARD_COVARIATES,
) -> DataFrame:
    """Run an omnibus F-test on each edge for any difference among the levels of a group column."""
    biobank = Biobank.read(spark, data_dir)
    subjects = biobank.subjects.selectExpr("*", "true AS is_case")
    contrast = Contrast.prepare(subjects, biobank.values, [*covariates, factor(group)])
    n_indicators = len(contrast.regression.design.encoding.covariates[-1].levels[1:])
    return corrected(
        apply_joint_f_test(contrast.fit(), n_indicators),
        "df_groups",
        "df",
        "f_stat",
        "partial_eta2",
        "pvals",
    )


def symptom_association(
    spark: SparkSession,
    data_dir: str,
    diagnosis: str = "MOOD",
    score: str = "symptom_score",
    covariates: Sequence[Covariate] = STANDARD_COVARIATES,
) -> DataFrame:
    """Estimate the association between each edge's strength and a score among patients with the given diagnosis."""
    biobank = Biobank.read(spark, data_dir)
    require_columns(biobank.subjects, [score])
    patients = filter_groups(biobank.subjects, "diagnosis", [diagnosis]).selectExpr(
        "*", "true AS is_case"
    )
    return corrected(
        Contrast.prepare(patients, biobank.values, [*covariates, numeric(score)]).fit(),
        "n_subjects",
        "IF(t_stat IS NULL, NULL, betas) AS slope",
        "sin(atan2(t_stat, sqrt(df))) AS partial_r",
        "pvals",
    )


def age_interaction_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test whether each edge's age slope differs between patients and controls."""
    contrast = (
        Biobank.read(spark, data_dir).contrast(comparison).with_case_interaction("age")
    )
    age_index = contrast.regression.design.encoding.terms.index("age")
    is_testable = f"t_stat IS NOT NULL AND estimable[{age_index}]"
    return corrected(
        contrast.fit(),
        f"IF({is_testable}, {COEFFICIENTS}[{age_index}], NULL) AS control_slope",
        f"IF({is_testable}, betas, NULL) AS slope_difference",
        f"IF({is_testable}, pvals, NULL) AS pvals",
    )


def available_case_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Fit the case-control model on each edge's available subjects, so missing values do not exclude an edge."""
    fits = fit_available_cases(Biobank.read(spark, data_dir).contrast(comparison))
    return corrected(fits, "n_cases", "n_controls", "df", *EFFECT_COLUMNS)


def imputed_edge_glm(
    spark: SparkSession,
    data_dir: str,
    comparison: Comparison = DEFAULT_COMPARISON,
    n_imputations: int = N_IMPUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit the case-control model on all subjects, using multiple imputation for missing edges and covariates."""
    biobank = Biobank.read(spark, data_dir)
    pooled = imputed_effects(
        biobank.subjects, biobank.measurements, comparison, n_imputations, seed
    )
    return corrected(
        pooled,
        "n_subjects",
        "n_imputed",
        "betas",
        "std_error",
        "missing_information",
        "df",
        "pvals",
    )


def robust_error_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Test group effects with sandwich standard errors, which are robust to unequal group or site variances."""
    fitted = Biobank.read(spark, data_dir).contrast(comparison).tested()
    return corrected(
        sandwich_errors(fitted), "betas", "std_error", "robust_error", "pvals"
    )


def huber_edge_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Estimate outlier-robust group effects by Huber regression. Writes non-converged edges to ``not_converged``."""
    effects = huber_effects(
        Biobank.read(spark, data_dir).fit_testable(comparison, many_passes=True)
    )
    write_table(
        effects.filter("NOT converged"),
        resolve_output_folder(spark, output_dir, "huber"),
        "not_converged",
    )
    return effects.drop("converged")


def fisher_z_glm(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Fit the case-control model on Fisher z-transformed correlations, with raw-scale q-values for comparison."""
    biobank = Biobank.read(spark, data_dir)
    contrast = biobank.contrast(comparison)
    stack_expr = (
        f"stack(2, true, double(correlation), false, {FISHER_Z}) AS (raw, correlation)"
    )
    stacked_contrast = contrast.on(
        values=compute_mean_strips(
            biobank.measurements.selectExpr("subject_id", *EDGE_KEY, stack_expr),
            ["subject_id", "raw"],
        ),
        edges=contrast.regression.edges.selectExpr(
            "*", "explode(array(true, false)) AS raw"
        ),
        edge=("raw", *EDGE_KEY),
    )
    tests = corrected(stacked_contrast.fit(), *EFFECT_COLUMNS, family=["raw"])
    fisher_z_aggs = {
        column: f"max({column}) FILTER (WHERE NOT raw)"
        for column in (*EFFECT_COLUMNS, "qval")
    }
    return tests.groupBy(*EDGE_KEY).agg(
        *aliased_columns(**fisher_z_aggs, qval_raw="max(qval) FILTER (WHERE raw)")
    )


def network_level_glm(
    spark: SparkSession,
    data_dir: str,
    atlas: str = "",
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Test for group differences in mean connectivity within and between the atlas's networks.

    Exported tables record their atlas, and passing a different one raises. Other tables use ``atlas`` or ``Bank24``.
    """
    recorded_atlas = read_default_atlas(spark, data_dir)
    if atlas and recorded_atlas and atlas != recorded_atlas:
        raise EdgewiseError(
            f"the measurements in {data_dir} are on the atlas {recorded_atlas}, not {atlas}"
        )
    atlas = atlas or recorded_atlas or BIOBANK_ATLAS
    atlases = Atlases.from_files(read_table(spark, data_dir, "atlas_files"))
    network_contrast = average_over_networks(
        Biobank.read(spark, data_dir).contrast(comparison), atlases, atlas
    )
    return corrected(
        network_contrast.fit(), "n_edges", *EFFECT_COLUMNS, edge=NETWORK_PAIR_COLUMNS
    )
