"""Study diagnostics: equivalence testing, power analysis, heteroscedasticity and subject influence."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from edgewise.functions.distributions import t_two_sided_pvalue
from edgewise.functions.numeric import matvec, sum_of_squares
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.strips import STRIP_KEY
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.contrasts import Contrast
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import join_group_summary, materialize


def equivalence(fits_df: DataFrame, margin: float) -> DataFrame:
    """Run two one-sided tests (TOST; Schuirmann, 1987) for each testable edge.

    A small p-value indicates that the effect lies within ``margin`` control standard deviations of zero.
    """
    testable_df = fits_df.filter("std_error > 0").drop("pvals")
    return testable_df.select(
        "*",
        *aliased_columns(
            bound=f"{literal(float(margin))} * control_scale",
            t_inside="(bound - abs(betas)) / std_error",
            pvals=f"abs(IF(t_inside > 0, 0, 1) - {t_two_sided_pvalue('t_inside', 'df')} / 2)",
        ),
    )


def power_analysis(fits_df: DataFrame, alpha: float, power: float) -> DataFrame:
    """Compute each testable edge's minimum detectable standardized effect and the sample size its observed effect requires.

    Both use the normal approximation, with ``alpha`` Bonferroni-corrected for the number of testable edges.
    """
    columns = [*EDGE_KEY, "n_subjects", "stand_betas"]
    testable_df = materialize(
        fits_df.filter("std_error > 0").select(
            *columns, "std_error", "control_scale", "t_stat"
        )
    )
    normal = NormalDist()
    required_t = literal(
        normal.inv_cdf(power)
        - normal.inv_cdf(alpha / (2 * max(testable_df.count(), 1)))
    )
    return testable_df.select(
        *columns,
        *aliased_columns(
            detectable_effect=f"{required_t} * std_error / control_scale",
            n_needed=f"ceil(n_subjects * pow(try_divide({required_t}, t_stat), 2))",
        ),
    )


def glejser_test(contrast: Contrast) -> DataFrame:
    """Test for heteroscedasticity by fitting the same model to the absolute residuals (Glejser, 1969)."""
    tested_edges = contrast.tested()
    abs_expr = "transform(means, residual -> abs(residual)) AS means"
    abs_residuals_df = tested_edges.residual_strips().selectExpr(
        "subject_id", *STRIP_KEY, abs_expr, "filled"
    )
    return (
        contrast.on(abs_residuals_df, tested_edges.fits.select(*EDGE_KEY))
        .fit()
        .filter("n > 0")
    )


def leave_one_out_influence(tested_edges: TestedEdges) -> DataFrame:
    """Compute how much omitting each subject would change the edge effects, in standard errors, without refitting.

    The change is the subject's residual times a factor that depends only on their design row (Belsley, Kuh
    and Welsch, 1980). It is null for subjects with a leverage of 1, such as the only member of a category.
    """
    scaled_residuals_df = tested_edges.residuals(
        std_error="nullif(std_error, 0d)"
    ).selectExpr("*", "abs(residual) / std_error AS error")
    subject_errors_df = scaled_residuals_df.groupBy("subject_id").agg(
        *aliased_columns(rms_error="sqrt(avg(error * error))", max_error="max(error)")
    )
    # All edges share the same design matrix, so its factorization can be read from any one fit.
    factors_df = tested_edges.fits.select("whitener", "unit_error").limit(1)
    joined_df = join_group_summary(
        subject_errors_df.join(tested_edges.design.lookup(), "subject_id"), factors_df
    )
    influence_columns = aliased_columns(
        leverage=sum_of_squares("whitened"),
        _pull="CASE WHEN leverage < 1 - 1e-9 THEN abs(element_at(whitened, -1)) * unit_error / (1 - leverage) END",
        rms_shift="_pull * rms_error",
        max_shift="_pull * max_error",
    )
    whitened_df = joined_df.select(
        "*", *aliased_columns(whitened=matvec("whitener", "x"))
    )
    return whitened_df.select("subject_id", "is_case", *influence_columns).drop("_pull")
