"""Fit ordinary least squares for every edge from its moments.

All edges in a family share one design matrix, which is factorized once. Fitting an edge then needs
only column expressions. The t-test applies to the design's last term.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.distributions import f_upper_tail, t_two_sided_pvalue
from edgewise.functions.gram import factorize, factorize_grams, sum_gram
from edgewise.functions.numeric import (
    balanced_sum,
    is_constant,
    sum_of_squares,
    transpose_matvec,
)
from edgewise.functions.sql import literal_array, aliased_columns
from edgewise.operators.moments import Moments, cross_product_array, moment_aggregates
from edgewise.runtime import join_group_summary

EFFECT_COLUMNS = ("betas", "stand_betas", "pvals")

MAX_LOCAL_CELLS = 250_000

# SQL expressions evaluated on a family's model or an edge's fit.
IS_ESTIMABLE_SQL = "(element_at(estimable, -1) AND n_subjects > rank)"
COEFFICIENTS = transpose_matvec("whitener", "projections")
NUISANCE_COEFFICIENTS = transpose_matvec(
    "whitener", "concat(slice(projections, 1, size(projections) - 1), array(0d))"
)

# Sums of squares below this fraction of an edge's total are treated as rounding error in a perfect fit.
_NOISE_FLOOR_SQL = "1e-12 * m2"


def solve_designs(
    terms: DataFrame, n_terms: int, family: Sequence[str] = ()
) -> DataFrame:
    """Return each family's ``n_subjects``, ``n_controls``, ``whitener``, ``rank`` and ``estimable`` terms.

    Gram matrices totalling at most ``MAX_LOCAL_CELLS`` entries are factorized on the driver, which keeps a study's
    tasks entirely in the JVM. Above that limit, they are factorized on the executors.
    """
    gram_expr = f"sort_array(collect_list(struct(term, {cross_product_array(n_terms)} AS line))).line"
    aggregates = aliased_columns(
        n_subjects="max(n)",
        n_controls="max(control_n)",
        absorbed_rank="max(absorbed_rank)",
        gram=gram_expr,
    )
    designs = terms.groupBy(*family).agg(*aggregates).filter("n_subjects > 0")
    max_local_designs = MAX_LOCAL_CELLS // n_terms**2
    local_designs = designs.limit(max_local_designs + 1).toArrow()
    if 0 < len(local_designs) <= max_local_designs:
        factorized_table = local_designs.append_column(
            "factors", factorize_grams(local_designs["gram"])
        ).drop_columns("gram")
        factorized = terms.sparkSession.createDataFrame(factorized_table)
    else:
        factorized = designs.select("*", factorize("gram"))
    model_cols = [
        "factors.whitener",
        "factors.rank + absorbed_rank AS rank",
        "factors.estimable",
    ]
    return factorized.selectExpr(*family, "n_subjects", "n_controls", *model_cols)


def fit_edges(moments: Moments, models: DataFrame | None = None) -> DataFrame:
    """Fit every edge on its family's full sample. Edges missing for any subject get null statistics.

    Pass the families' ``models`` if their designs are already solved.
    """
    if models is None:
        models = solve_designs(moments.terms, moments.width, moments.family)
    return _add_fit_statistics(
        join_group_summary(moments.edges, models, moments.family), moments.width
    )


def fit_available(
    observations: DataFrame,
    n_terms: int,
    edge_keys: Sequence[str],
    expected_edges: DataFrame | None = None,
) -> DataFrame:
    """Fit each edge with its own design matrix, using only the subjects with a non-null value for that edge.

    Edges in ``expected_edges`` get a row even if they have no observations.
    """
    moments = (
        observations.filter("value IS NOT NULL")
        .groupBy(*edge_keys)
        .agg(
            *aliased_columns(gram=sum_gram("x", n_terms), **moment_aggregates(n_terms))
        )
    )
    factorized = moments.select("*", factorize("gram")).selectExpr(
        "* EXCEPT (gram, factors)",
        "factors.*",
        "n AS n_subjects",
        "control_n AS n_controls",
    )
    return _add_fit_statistics(
        (
            factorized
            if expected_edges is None
            else expected_edges.join(factorized, list(edge_keys), "left")
        ),
        n_terms,
    )


def _add_fit_statistics(edge_moments: DataFrame, n_terms: int) -> DataFrame:
    """Add OLS statistics to rows that hold an edge's moments and its factorized design.

    ``projections`` are the edge's coordinates on the orthonormalized terms. ``effect`` is the last
    coefficient wherever it is estimable; ``betas`` also requires a residual degree of freedom.
    The optional ``absorbed_m2`` input column holds the sum of squares explained by absorbed factors.
    """
    within_ss = "m2 - absorbed_m2" if "absorbed_m2" in edge_moments.columns else "m2"
    projection_expr = balanced_sum([f"line[{k}] * xy_{k}" for k in range(n_terms)])
    projected = edge_moments.fillna(
        0, ["n", "n_subjects", "n_controls", "rank"]
    ).select(
        "*",
        *aliased_columns(
            n_cases="n_subjects - n_controls",
            df="n_subjects - rank",
            complete="n > 0 AND n = n_subjects",
            constant=is_constant("low", "high"),
            control_scale=f"""IF({is_constant("control_low", "control_high")}, 1d,
                                 sqrt(try_divide(control_m2, control_n)))""",
            projections=f"transform(whitener, (line, k) -> IF(n = 0 OR line[k] = 0, 0d, {projection_expr}))",
            unit_error=f"nullif(whitener[{n_terms - 1}][{n_terms - 1}], 0d)",
        ),
    )
    last_projection = f"projections[{n_terms - 1}]"
    return projected.select(
        "*",
        *aliased_columns(
            _unexplained=f"{within_ss} - {sum_of_squares(f'slice(projections, 2, {n_terms})')}",
            sse=f"IF(constant OR df = 0 OR _unexplained <= {_NOISE_FLOOR_SQL}, 0d, _unexplained)",
            effect=f"CASE WHEN complete THEN IF(constant, 0d, {last_projection}) * unit_error END",
            betas="CASE WHEN df > 0 THEN effect END",
            stand_betas="try_divide(betas, control_scale)",
            std_error="CASE WHEN betas IS NOT NULL AND NOT constant THEN sqrt(sse / df) * unit_error END",
            t_stat=f"""CASE WHEN std_error > 0 THEN betas / std_error
                            WHEN std_error = 0 AND pow({last_projection}, 2) > {_NOISE_FLOOR_SQL}
                            THEN sign(betas) * double('inf') END""",
            pvals=t_two_sided_pvalue("t_stat", "df"),
        ),
    ).drop("_unexplained")


def apply_joint_f_test(fits: DataFrame, n_tested_terms: int) -> DataFrame:
    """Replace the t-test with a joint F-test of the design's last ``n_tested_terms`` terms."""
    is_tested_term = f"k >= size(projections) - {n_tested_terms}"
    fits_with_ss = fits.drop("pvals").select(
        "*",
        *aliased_columns(
            df_groups=f"bigint(coalesce(array_size(filter(whitener, (line, k) -> {is_tested_term} AND line[k] > 0)), 0))",
            explained=sum_of_squares(
                f"filter(projections, (projection, k) -> {is_tested_term})"
            ),
        ),
    )
    return fits_with_ss.select(
        "*",
        *aliased_columns(
            f_stat="CASE WHEN complete AND sse > 0 AND df_groups > 0 THEN explained / df_groups / (sse / df) END",
            partial_eta2="CASE WHEN f_stat IS NOT NULL THEN explained / (explained + sse) END",
            pvals=f_upper_tail("f_stat", "df_groups", "df"),
        ),
    )


def build_coefficient_table(
    fits: DataFrame, terms: Sequence[str], edge_keys: Sequence[str]
) -> DataFrame:
    """Return ``estimate``, ``std_error`` and ``pvals`` per testable edge and estimable non-intercept term."""
    squared_whitener = (
        "transform(whitener, line -> transform(line, cell -> cell * cell))"
    )
    coefficient_cols = aliased_columns(
        term=literal_array(terms),
        estimate=COEFFICIENTS,
        variance=transpose_matvec(
            squared_whitener, f"array_repeat(sse / df, {len(terms)})"
        ),
    )
    coefficients = (
        fits.filter("t_stat IS NOT NULL")
        .select(*edge_keys, "df", "estimable", *coefficient_cols)
        .selectExpr(
            *edge_keys, "df", "inline(arrays_zip(term, estimable, estimate, variance))"
        )
        .filter("estimable AND term != 'intercept'")
    )
    inference_cols = aliased_columns(
        std_error="sqrt(variance)",
        pvals=t_two_sided_pvalue("try_divide(estimate, std_error)", "df"),
    )
    return coefficients.select(*edge_keys, "term", "estimate", *inference_cols)
