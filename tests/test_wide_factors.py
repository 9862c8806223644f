"""Test that absorbing factors matches a full dummy-variable regression, including degrees of freedom."""

import hypothesis
import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st

from edgewise.functions.sparse import SymmetricMatrix
from edgewise.operators import contraction, contrasts, level_equations
from edgewise.operators.contraction import label_components
from edgewise.operators.design import factor, numeric
from edgewise.operators.factor_rank import compute_factor_ranks
from edgewise.operators.groups import STANDARD_COVARIATES, Comparison
from edgewise.operators.least_squares import EFFECT_COLUMNS
from edgewise.operators.level_equations import LevelEquations
from edgewise.plans.biobank import Biobank
from tests.compare import assert_frames_close, to_pandas
from tests.jobs import submit_selected_jobs
from tests.naive import statistics
from tests.naive.biobank import EDGE_KEYS, NUMERIC_COVARIATES


def indicators(factors):
    return np.column_stack(
        [np.equal.outer(levels, np.unique(levels)) for levels in factors]
    ).astype(float)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.integers(0, 2**32), st.integers(1, 80), st.integers(1, 4))
def test_conjugate_gradient_matches_least_squares_for_collinear_indicators(
    seed, n_subjects, n_factors
):
    rng = np.random.default_rng(seed)
    design = indicators(rng.integers(0, 15, (n_factors, n_subjects)))
    values = rng.normal(size=(3, n_subjects))
    gram = design.T @ design
    matrix = SymmetricMatrix(*np.nonzero(gram), gram[np.nonzero(gram)])
    effects = matrix.solve(values @ design, 1e-24 * np.square(values).sum(axis=1))
    np.testing.assert_allclose(
        values.T - design @ effects.T, statistics.residuals(design, values.T), atol=1e-9
    )


def test_ranks_are_exact_for_crossed_nested_disconnected_and_collinear_factors(spark):
    rng, k = np.random.default_rng(5), np.arange(120)
    age, period = rng.integers(0, 7, (2, 120))
    designs = [
        [k % 9],
        [k // 2, (k + 1) // 2],
        [k // 3, k // 12, k // 3],
        [k // 4, 3 * (k // 20) + k % 3],
        [age, period, period - age],
        [age + 10 * (k % 3), period + 10 * (k % 3), period - age + 20 * (k % 3)],
        [age, period, 7 * age + period],
        *(
            rng.integers(0, n_levels, (n_factors, 120))
            for n_levels in (5, 40, 90)
            for n_factors in (2, 3, 5)
        ),
    ]
    rows = [
        (study, levels)
        for study, factors in enumerate(designs)
        for levels in np.transpose(factors).tolist()
    ]
    subjects_df = spark.createDataFrame(rows, "study long, codes array<long>")
    levels_df = subjects_df.selectExpr(
        "study", "transform(codes, (code, k) -> xxhash64(study, k, code)) AS levels"
    )
    ranks = dict(compute_factor_ranks(LevelEquations.of_subjects(levels_df)).collect())
    assert ranks == {
        study: statistics.rank(indicators(factors))
        for study, factors in enumerate(designs)
    }


def test_labels_connected_components_when_graph_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(contraction, "MAX_LINKS_PER_TASK", 150)
    path_graph = [(k, k + 1) for k in range(400)]
    star_graph = [(-1, -k) for k in range(2, 300)]
    links = [*path_graph, *star_graph, (1000, 1001), (2000, 2000)]
    labels = to_pandas(
        label_components(
            spark.createDataFrame(links, "node long, other long"), len(links)
        )
    )
    min_nodes = labels.groupby("component")["node"].transform("min")
    assert labels["node"].is_unique and dict(
        zip(labels["node"], min_nodes)
    ) == statistics.components(links)


# Factors and extra numeric covariates, as expressions over a positive integer ``k`` that are valid in SQL and pandas.
MODELS = {
    "one factor": (["k % 41"], []),
    "two crossed": (["k % 23", "k * k % 37"], []),
    "three, and numbers that they explain": (
        ["k % 19", "k % 21", "k % 19 - k % 21"],
        ["k % 19", "age + k % 21"],
    ),
    "nested, with an idle level for most": (["k % 100", "k % 20"], []),
    "confounded with the groups": (["k % 20 + 20 * is_patient", "k % 23"], []),
    "a level for everyone": (["k"], []),
}


def build_contrast(spark, data_dir, factor_exprs, numeric_exprs):
    biobank = Biobank.read(spark, data_dir)
    subjects_df = biobank.subjects.selectExpr(
        "*", "subject_id + 10 AS k", "int(diagnosis = 'MOOD') AS is_patient"
    )
    covariates = (
        *(factor(expr, expr) for expr in factor_exprs),
        *(numeric(expr, expr) for expr in numeric_exprs),
    )
    return Biobank(subjects_df, biobank.measurements).contrast(
        Comparison(covariates=(*STANDARD_COVARIATES, *covariates))
    )


def fit_with_dummy_variables(naive_bank, factor_exprs, numeric_exprs):
    sample = naive_bank.sample.assign(
        k=naive_bank.sample.index + 10, is_patient=1 * naive_bank.sample["is_case"]
    )
    sample = sample.assign(
        **{expr: sample.eval(expr) for expr in (*factor_exprs, *numeric_exprs)}
    )
    design = statistics.design_matrix(
        sample,
        [*NUMERIC_COVARIATES, *numeric_exprs],
        ["gender", *factor_exprs],
        sample["is_case"],
    )
    return naive_bank.fit(sample, design=design).reset_index()


@pytest.fixture(scope="module")
def fits(request, spark, data_dir):
    def fit_model(name):
        contrast = build_contrast(spark, data_dir, *MODELS[name])
        assert contrast.absorbed and contrast.regression.design.width < 10
        return to_pandas(
            contrast.fit().select(*EDGE_KEYS, "df", *EFFECT_COLUMNS)
        ), to_pandas(contrast.betas())

    return submit_selected_jobs(request, fit_model)


@pytest.mark.parametrize("name", MODELS)
def test_fit_and_betas_match_dummy_variable_regression(name, fits, naive_bank):
    for result in fits[name].result():
        assert_frames_close(
            result, fit_with_dummy_variables(naive_bank, *MODELS[name]), EDGE_KEYS
        )


def test_solver_falls_back_to_joins_when_equations_exceed_task_limit(
    spark, data_dir, naive_bank, monkeypatch
):
    monkeypatch.setattr(level_equations, "MAX_LINKS_PER_TASK", 0)
    monkeypatch.setattr(contrasts, "MAX_INDICATORS", 0)
    model = ["k % 2"], []
    fit_df = (
        build_contrast(spark, data_dir, *model)
        .fit()
        .select(*EDGE_KEYS, "df", *EFFECT_COLUMNS)
    )
    assert_frames_close(fit_df, fit_with_dummy_variables(naive_bank, *model), EDGE_KEYS)


def test_absorbs_two_crossed_factors_with_twenty_thousand_levels(spark):
    rng = np.random.default_rng(6)
    n_subjects = 100_000
    n_levels = 20_000
    factors = pd.DataFrame(
        {name: rng.permutation(n_subjects) % n_levels for name in ("family", "scanner")}
    )
    fixed_effects = sum(rng.normal(size=n_levels)[factors[name]] for name in factors)
    is_case = rng.normal(fixed_effects) > 0
    values = pd.DataFrame(
        {"case": 1.0 * is_case, "edge": rng.normal(fixed_effects + 0.01 * is_case, 0.5)}
    )
    subjects = factors.assign(
        subject_id=factors.index, diagnosis=np.where(is_case, "MOOD", "CTRL")
    )
    edges = pd.DataFrame(
        {
            "subject_id": factors.index,
            "roi_i": 0,
            "roi_j": 1,
            "correlation": values["edge"],
        }
    )
    biobank = Biobank(
        spark.createDataFrame(subjects),
        spark.createDataFrame(edges.astype(dict.fromkeys(EDGE_KEYS, "int32"))),
    )
    contrast = biobank.contrast(
        Comparison(covariates=(factor("family"), factor("scanner")))
    )
    fit = contrast.fit().first()
    assert contrast.absorbed.equations.n_links <= 2 * (n_subjects + n_levels)

    # Compute the same residuals independently by demeaning on each factor in turn (alternating projections).
    for name in 80 * list(factors):
        values -= values.groupby(factors[name]).transform("mean")
    n_components = len(
        set(
            statistics.components(
                zip(factors["family"], -1 - factors["scanner"])
            ).values()
        )
    )
    dof = n_subjects - (2 * n_levels - n_components) - 1
    case_sum_squares = values["case"] @ values["case"]
    beta = values["case"] @ values["edge"] / case_sum_squares
    std_error = np.sqrt(
        np.square(values["edge"] - beta * values["case"]).sum() / dof / case_sum_squares
    )
    assert fit.df == dof and (fit.betas, fit.std_error) == pytest.approx(
        (beta, std_error), rel=1e-7
    )


def test_betas_use_one_sum_per_edge_regardless_of_design_width(spark, data_dir, capsys):
    build_contrast(
        spark, data_dir, [], [f"k % {modulus}" for modulus in range(2, 20)]
    ).betas().explain()
    assert capsys.readouterr().out.count("partial_sum(") == 1
