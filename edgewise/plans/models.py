"""Edge-wise case-control GLM and its individual steps, for a cohort already stored in tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import StudyFailedError
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import build_design_cells, factor, numeric
from edgewise.operators.groups import (
    DEFAULT_COMPARISON,
    STANDARD_COVARIATES,
    Comparison,
    count_groups,
    flag_groups,
)
from edgewise.operators.least_squares import (
    EFFECT_COLUMNS,
    build_coefficient_table,
    fit_edges,
)
from edgewise.operators.scaling import compute_control_scales, standardize
from edgewise.plans.biobank import Biobank
from edgewise.runtime import run_concurrently, create_local_table, resolve_output_folder
from edgewise.sinks.tables import write_table
from edgewise.sources.tables import read_table

log = logging.getLogger(__name__)

SITE_ADJUSTED = Comparison(covariates=(*STANDARD_COVARIATES, factor("site")))
GENDER_DIFFERENCE = Comparison(
    "gender", "F", "M", (numeric("age"), numeric("head_motion"), factor("diagnosis"))
)

_REPORT_SCHEMA = "status string, n_listed bigint, n_selected bigint, n_cases bigint, n_controls bigint, n_edges bigint"


def case_control_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
    strict: bool = False,
) -> DataFrame:
    """Estimate and t-test the covariate-adjusted case-control difference for each edge.

    Writes the ``edges`` table and a ``report`` of counts. If a group is missing, the report records it and all
    statistics are null; with ``strict``, raises ``StudyFailedError``. Factors may have any number of levels.
    """
    biobank = Biobank.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "case-control")
    fits = (
        biobank.contrast(comparison)
        .fit()
        .select(*EDGE_KEY, "n_cases", "n_controls", "df", *EFFECT_COLUMNS)
    )
    edges, n_listed = run_concurrently(
        spark, partial(write_table, fits, folder, "edges"), biobank.subjects.count
    )
    counts = edges.selectExpr(
        "coalesce(max(n_cases), 0)", "coalesce(max(n_controls), 0)", "count(*)"
    )
    n_cases, n_controls, n_edges = counts.first()
    report = {
        "status": "ok" if n_cases and n_controls else "missing_group",
        "n_listed": n_listed,
        "n_selected": n_cases + n_controls,
        "n_cases": n_cases,
        "n_controls": n_controls,
        "n_edges": n_edges,
    }
    write_table(create_local_table(spark, [report], _REPORT_SCHEMA), folder, "report")
    summary = f"{comparison.case} against {comparison.control}: {report}"
    if strict and report["status"] != "ok":
        raise StudyFailedError(summary)
    log.log(logging.INFO if report["status"] == "ok" else logging.WARNING, summary)
    return edges.select(*EDGE_KEY, *EFFECT_COLUMNS)


def edge_betas(
    spark: SparkSession, data_dir: str, comparison: Comparison = GENDER_DIFFERENCE
) -> DataFrame:
    """Estimate per-edge effects of any group column for quick screening, without significance tests."""
    return Biobank.read(spark, data_dir).contrast(comparison).betas()


def edge_coefficients(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Return the full coefficient table for each edge, including the effects of age, motion and gender."""
    regression = Biobank.read(spark, data_dir).compare(comparison)
    return build_coefficient_table(
        fit_edges(regression.moments()), regression.design.encoding.terms, EDGE_KEY
    )


def group_availability(
    spark: SparkSession,
    data_dir: str,
    group: str = "diagnosis",
    requested: Sequence[str] = ("MOOD", "CTRL"),
) -> DataFrame:
    """Count the subjects in each level of a group column and report whether the requested levels exist."""
    return count_groups(read_table(spark, data_dir, "bank_subjects"), group, requested)


def select_groups(
    spark: SparkSession,
    data_dir: str,
    group: str = "diagnosis",
    levels: Sequence[str] = ("MOOD", "PSYCH", "CTRL"),
) -> DataFrame:
    """Return the subjects in any of the requested groups, with membership flags."""
    return flag_groups(
        read_table(spark, data_dir, "bank_subjects").select("subject_id", group),
        group,
        levels,
    )


def align_edges(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Join the sample's edge values to subject covariates, in the long format used by other modelling tools."""
    covariates = {
        covariate.name: covariate.expression for covariate in comparison.covariates
    }
    observations = (
        Biobank.read(spark, data_dir).select(comparison, **covariates).observations()
    )
    return observations.filter("value IS NOT NULL").select(
        "subject_id", *EDGE_KEY, "is_case", *covariates, "value"
    )


def encode_design(
    spark: SparkSession, data_dir: str, comparison: Comparison = SITE_ADJUSTED
) -> DataFrame:
    """Return the design matrix with one row per cell, flagging the term under test."""
    sample = comparison.sample(read_table(spark, data_dir, "bank_subjects"))
    return build_design_cells(sample, comparison.terms, "subject_id")


def control_scale(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Compute each edge's control-group mean and standard deviation, used to standardize effects."""
    return compute_control_scales(Biobank.read(spark, data_dir).select(comparison))


def standardize_edges(
    spark: SparkSession, data_dir: str, comparison: Comparison = DEFAULT_COMPARISON
) -> DataFrame:
    """Standardize each subject's edge values by the control-group standard deviation."""
    return standardize(Biobank.read(spark, data_dir).select(comparison))
