"""Multiple imputation of missing covariates and edges, with fits pooled by Rubin's rules.

1. Each covariate is regressed on the group and on the subject's overall connectivity.
2. Each edge is regressed on the analysis model's terms and on the mean of the subject's other edges.
3. Missing values are drawn from these models' posterior predictive distributions, once per imputation.
4. The analysis model is fitted on each completed data set, and the between-imputation variance is
   added to the variance of the estimates.

Only missing values and subjects with missing covariates are replicated per imputation. Everything else
is imputation 0, which is aggregated once and whose moments are shared by all imputations. Values are
joined to subjects while still packed in strips, and are only exploded in the task that aggregates them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from edgewise.functions.distributions import (
    chi_square_draw,
    normal_draw,
    t_two_sided_pvalue,
    uniform_draw,
)
from edgewise.functions.numeric import dot, transpose_matvec
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.design import (
    CASE,
    Covariate,
    Design,
    all_present_predicate,
    encode,
)
from edgewise.operators.groups import Comparison
from edgewise.operators.least_squares import fit_available, fit_edges
from edgewise.operators.measurements import (
    filter_measured_subjects,
    get_measured_edges,
    explode_means,
)
from edgewise.operators.moments import compute_moments
from edgewise.operators.ranking import with_positions
from edgewise.operators.regression import sample_strips
from edgewise.runtime import (
    with_join_hint,
    run_concurrently,
    materialize,
    prefilter_by_keys,
)

N_IMPUTATIONS = 20

_OVERALL_CONNECTIVITY_EXPR = "coalesce(try_divide(deviations, n_observed), 0d)"


@dataclass(frozen=True)
class _ImputationConfig:
    """The number of imputations and their random seed."""

    n_imputations: int
    seed: int

    def key(self, *columns: str) -> list[str]:
        return [*columns, "imputation", str(int(self.seed))]

    def each(self) -> str:
        return f"explode(sequence(1, {self.n_imputations})) AS imputation"

    def using_row(self) -> str:
        """Return a SQL expression for the array of imputations that a row belongs to."""
        return (
            f"IF(imputation = 0, sequence(1, {self.n_imputations}), array(imputation))"
        )

    def models(self, fits: DataFrame, key: Sequence[str]) -> DataFrame:
        """Draw ``sigma`` and ``coefficients`` from the posterior under a flat prior, per fit and imputation."""
        noise = normal_draw(*self.key(*key, "-1 - k"))
        return (
            fits.filter("df > 0")
            .selectExpr(*key, "sse", "df", "whitener", "projections", self.each())
            .selectExpr(
                "*", f"sqrt(sse / {chi_square_draw('df', *self.key(*key))}) AS sigma"
            )
            .selectExpr(
                "*",
                f"transform(projections, (projection, k) -> projection + sigma * {noise}) AS drawn",
            )
            .selectExpr(
                *key,
                "imputation",
                "sigma",
                f"{transpose_matvec('whitener', 'drawn')} AS coefficients",
            )
        )


def _explode_observed_values(strips: DataFrame) -> DataFrame:
    """Explode the strips into one row per non-null ``value``."""
    return explode_means(strips).filter("value IS NOT NULL")


def _add_deviations(strips: DataFrame, edge_means: DataFrame) -> DataFrame:
    """Explode the observed values and add each one's ``deviation`` from its edge's mean."""
    return (
        _explode_observed_values(strips)
        .join(edge_means, list(EDGE_KEY))
        .selectExpr("* EXCEPT (centre)", "value - centre AS deviation")
    )


@dataclass(frozen=True)
class _Observed:
    """The data before imputation: the sample's ``strips`` and its per-edge means (``centres``).

    The design may contain nulls. It holds each subject's value count and sum of ``deviations`` from the edge means.
    """

    design: Design
    strips: DataFrame
    centres: DataFrame
    edges: DataFrame
    n_edges: int

    @classmethod
    def gather(
        cls, subjects: DataFrame, measurements: DataFrame, comparison: Comparison
    ) -> "_Observed":
        columns = {
            f"covariate_{k}": covariate
            for k, covariate in enumerate(comparison.covariates)
        }
        members = filter_measured_subjects(
            comparison.members(subjects), measurements
        ).select(
            "subject_id",
            "is_case",
            *aliased_columns(
                **{name: covariate.expression for name, covariate in columns.items()}
            ),
        )
        sample, strips, edges = run_concurrently(
            subjects.sparkSession,
            lambda: materialize(members),
            lambda: sample_strips(comparison.members(subjects), measurements),
            lambda: materialize(get_measured_edges(measurements)),
        )
        design = encode(
            sample,
            [
                *(
                    replace(covariate, expression=name)
                    for name, covariate in columns.items()
                ),
                CASE,
            ],
        )
        n_edges = edges.count()
        # Anti-joining the few Bloom filter false positives is cheaper than joining the whole sample.
        false_positives = materialize(
            strips.select("subject_id").distinct().join(sample, "subject_id", "anti")
        )
        strips = strips.dropna(subset="subject_id").join(
            with_join_hint(false_positives, 16 * false_positives.count()),
            "subject_id",
            "anti",
        )
        observed_values = _explode_observed_values(strips)
        edge_means = with_join_hint(
            materialize(
                observed_values.groupBy(*EDGE_KEY).agg(
                    *aliased_columns(centre="avg(value)")
                )
            ),
            32 * n_edges,
        )
        values = _add_deviations(strips, edge_means)
        subject_totals = values.groupBy("subject_id").agg(
            *aliased_columns(n_observed="count(*)", deviations="sum(deviation)")
        )
        rows = materialize(
            design.rows.join(subject_totals, "subject_id", "left").fillna(
                0, ["n_observed", "deviations"]
            )
        )
        return cls(replace(design, rows=rows), strips, edge_means, edges, n_edges)

    @property
    def covariates(self) -> tuple[Covariate, ...]:
        return self.design.encoding.covariates[:-1]


def _impute_covariates(observed: _Observed, config: _ImputationConfig) -> DataFrame:
    """Draw ``fill_<k>`` for each missing covariate, with one row per incomplete subject and imputation.

    Categorical covariates are sampled with probabilities predicted by a linear model of each level's indicator.
    """
    key = ["position", "level"]
    predicted = dot("x", "coefficients", 3)
    random_key = config.key("subject_id", *key)
    targets, fill_exprs = [], {}
    for k, covariate in enumerate(observed.covariates):
        if covariate.categorical:
            levels = map(literal, covariate.levels or [""])
            targets += [
                f"{k}, {level}, double({covariate.expression} = {level})"
                for level in levels
            ]
            fill_expr = f"max_by(level, ln({uniform_draw(*random_key)}) / greatest({predicted}, 1e-9))"
        else:
            targets.append(f"{k}, '', {covariate.expression}")
            fill_expr = f"max({predicted} + sigma * {normal_draw(*random_key)})"
        fill_exprs[f"fill_{k}"] = f"{fill_expr} FILTER (WHERE position = {k})"
    unpivoted = observed.design.rows.selectExpr(
        "subject_id",
        "is_case",
        f"array(1d, double(is_case), {_OVERALL_CONNECTIVITY_EXPR}) AS x",
        f"stack({len(targets)}, {', '.join(targets)}) AS (position, level, value)",
    )
    models = with_join_hint(
        config.models(fit_available(unpivoted, 3, key), key),
        128 * len(targets) * config.n_imputations,
    )
    return (
        unpivoted.filter("value IS NULL")
        .join(models, key)
        .groupBy("subject_id", "imputation")
        .agg(*aliased_columns(**fill_exprs))
    )


def _build_imputed_design(observed: _Observed, config: _ImputationConfig) -> Design:
    """Build a design with complete subjects as imputation 0 and incomplete subjects once per imputation."""
    subjects = observed.design.rows.drop("x")
    encoding = observed.design.encoding
    all_rows = subjects.selectExpr("*", "0 AS imputation")
    if names := [covariate.expression for covariate in observed.covariates]:
        imputed_rows = subjects.join(
            _impute_covariates(observed, config), "subject_id"
        ).selectExpr(
            *(column for column in all_rows.columns if column not in names),
            *(f"coalesce({name}, fill_{k}) AS {name}" for k, name in enumerate(names)),
        )
        all_rows = all_rows.unionByName(imputed_rows)
    rows = materialize(
        encoding.apply(all_rows.filter(all_present_predicate(observed.covariates)))
    )
    return Design(rows, encoding, rows.count())


def _find_missing_values(observed: _Observed) -> DataFrame:
    """Return the (subject, edge) pairs whose value is null or whose row is absent."""
    incomplete_subjects = observed.design.rows.filter(
        f"n_observed < {observed.n_edges}"
    ).select("subject_id")
    indexed_edges = materialize(
        with_positions(observed.edges, [], EDGE_KEY).drop("group_size")
    )
    edges = with_join_hint(indexed_edges, 32 * observed.n_edges)
    n_bytes = 16 * incomplete_subjects.count()
    observed_positions = (
        _explode_observed_values(
            prefilter_by_keys(observed.strips, incomplete_subjects, n_bytes)
        )
        .join(edges, list(EDGE_KEY))
        .groupBy("subject_id")
        .agg(*aliased_columns(own="collect_list(position)"))
    )
    missing_expr = (
        f"array_except(sequence(0L, {observed.n_edges - 1}L), coalesce(own, array()))"
    )
    missing = incomplete_subjects.join(
        observed_positions, "subject_id", "left"
    ).selectExpr("subject_id", f"explode({missing_expr}) AS position")
    return missing.join(edges, "position").drop("position")


def _fit_imputation_models(observed: _Observed, config: _ImputationConfig) -> DataFrame:
    """Fit each edge on the subjects with its value and all covariates, then draw one model per imputation."""
    other_edges_mean = (
        "coalesce(try_divide(deviations - deviation, n_observed - 1), 0d)"
    )
    training_rows = (
        _add_deviations(
            observed.strips.join(observed.design.lookup(), "subject_id"),
            observed.centres,
        )
        .filter(all_present_predicate(observed.covariates))
        .selectExpr(
            *EDGE_KEY, "value", "is_case", f"concat(x, array({other_edges_mean})) AS x"
        )
    )
    return config.models(
        fit_available(training_rows, observed.design.width + 1, EDGE_KEY), EDGE_KEY
    )


def _impute_missing_values(
    missing: DataFrame, design: Design, models: DataFrame, config: _ImputationConfig
) -> DataFrame:
    """Return one row per missing value and imputation, with the subject's design row and an imputed ``value``."""
    predicted = f"{dot('x', 'coefficients', design.width)} + coefficients[{design.width}] * {_OVERALL_CONNECTIVITY_EXPR}"
    return (
        missing.join(design.lookup(), "subject_id")
        .selectExpr(
            "* EXCEPT (imputation)", f"explode({config.using_row()}) AS imputation"
        )
        .join(models, [*EDGE_KEY, "imputation"])
        .selectExpr(
            "*",
            f"{predicted} + sigma * {normal_draw(*config.key('subject_id', *EDGE_KEY))} AS value",
        )
    )


def pool_imputations(fits: DataFrame, n_imputations: int) -> DataFrame:
    """Pool fits by Rubin's rules, with the small-sample degrees of freedom of Barnard and Rubin (1999).

    ``missing_information`` is the fraction of the estimate's variance that is due to missing data.
    """
    pooled = fits.groupBy(*EDGE_KEY).agg(
        *aliased_columns(
            n_subjects="max(n_subjects)",
            betas=f"IF(count(betas) = {n_imputations}, avg(betas), NULL)",
            within=f"IF(count(std_error) = {n_imputations}, avg(std_error * std_error), NULL)",
            across=f"(1 + 1 / {n_imputations}) * var_samp(betas)",
            full_df="min(df)",
        )
    )
    observed_dof = "(full_df + 1) / (full_df + 3) * full_df * (1 - missing_information)"
    return pooled.select(
        *EDGE_KEY,
        "n_subjects",
        "betas",
        *aliased_columns(
            std_error="sqrt(within + across)",
            missing_information="round(try_divide(across, within + across), 15)",
            df=f"""IF(missing_information = 0, full_df,
                      1 / (pow(missing_information, 2) / {n_imputations - 1} + try_divide(1, {observed_dof})))""",
            pvals=t_two_sided_pvalue("try_divide(betas, std_error)", "df"),
        ),
    )


def imputed_effects(
    subjects: DataFrame,
    measurements: DataFrame,
    comparison: Comparison,
    n_imputations: int = N_IMPUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Estimate every measured edge's pooled effect over all measured members of the two groups.

    ``n_imputed`` counts the subjects whose value for the edge was imputed. Where nothing is missing, the
    results match those of the model without imputation.
    """
    if n_imputations < 2:
        raise ValueError("pooling takes at least two imputations")
    observed = _Observed.gather(subjects, measurements, comparison)
    config = _ImputationConfig(n_imputations, seed)
    design, missing, models = run_concurrently(
        subjects.sparkSession,
        lambda: _build_imputed_design(observed, config),
        lambda: materialize(_find_missing_values(observed)),
        lambda: materialize(_fit_imputation_models(observed, config)),
    )
    models = with_join_hint(
        models, observed.n_edges * n_imputations * (72 + 8 * design.width)
    )
    completed = _explode_observed_values(
        observed.strips.join(design.lookup(), "subject_id")
    ).unionByName(
        _impute_missing_values(missing, design, models, config),
        allowMissingColumns=True,
    )
    moments = compute_moments(design, completed, EDGE_KEY, ["imputation"]).pool(
        imputation=config.using_row()
    )
    return (
        observed.edges.join(
            missing.groupBy(*EDGE_KEY).agg(*aliased_columns(n_imputed="count(*)")),
            list(EDGE_KEY),
            "left",
        )
        .join(
            pool_imputations(fit_edges(moments), n_imputations), list(EDGE_KEY), "left"
        )
        .fillna(0, ["n_imputed", "n_subjects"])
    )
