"""Textbook statistical routines for the reference implementations, computed one vector at a time."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

NAN = float("nan")


def incomplete_beta(x, a, b):
    """Evaluate the regularized incomplete beta function using its hypergeometric series."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - incomplete_beta(1 - x, b, a)
    k = np.arange(int(50 / (1 - x)) + 2000)
    series = 1 + np.cumprod((a + b + k) / (a + 1 + k) * x).sum()
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    return math.exp(log_prefactor) / a * series


def f_test_pvalue(f_stat, df_effect, df_error):
    return incomplete_beta(
        df_error / (df_error + df_effect * f_stat), df_error / 2, df_effect / 2
    )


def t_test_pvalue(t_stat, df):
    return f_test_pvalue(t_stat**2, 1, df)


def qvalues(pvals):
    pvals = np.asarray(pvals, dtype=float)
    qvals = np.full(len(pvals), NAN)
    valid_indices = np.flatnonzero(np.isfinite(pvals))
    sorted_pvals = np.sort(pvals[valid_indices])
    running_min = 1.0
    for index in sorted(valid_indices, key=lambda k: -pvals[k]):
        rank = np.searchsorted(sorted_pvals, pvals[index], side="right")
        running_min = min(running_min, len(valid_indices) * pvals[index] / rank)
        qvals[index] = running_min
    return qvals


def with_qvalues(rows):
    table = pd.DataFrame(rows)
    return table.assign(qval=qvalues(table["pvals"])) if len(table) else table


def correlation(x, y, min_pairs):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    is_complete = ~np.isnan(x) & ~np.isnan(y)
    if (
        is_complete.sum() < min_pairs
        or np.ptp(x[is_complete]) == 0
        or np.ptp(y[is_complete]) == 0
    ):
        return NAN
    return np.corrcoef(x[is_complete], y[is_complete])[0, 1]


def design_matrix(sample, numerical, categorical, last=None):
    """Build a design matrix from an intercept, numeric covariates, one-hot categories and, if given, ``last``.

    No reference level is dropped, so each categorical covariate adds one redundant column.
    """
    columns = [
        np.ones(len(sample)),
        *(sample[name].to_numpy(float) for name in numerical),
    ]
    for name in categorical:
        columns += [
            (sample[name] == level).to_numpy(float)
            for level in sorted(set(sample[name]))
        ]
    return np.column_stack(
        columns if last is None else [*columns, np.asarray(last, dtype=float)]
    )


def _safe_column_norms(design):
    norms = np.linalg.norm(design, axis=0)
    return np.where(norms > 0, norms, 1)


def rank(design):
    return (
        int(np.linalg.matrix_rank(design / _safe_column_norms(design), tol=1e-9))
        if len(design)
        else 0
    )


def pseudo_inverse(design):
    norms = _safe_column_norms(design)
    return np.linalg.pinv(design / norms, rcond=1e-9) / norms[:, None]


def is_estimable(design, column=-1):
    return rank(design) > rank(np.delete(design, column, axis=1))


def residuals(design, values):
    return values - design @ (pseudo_inverse(design) @ values)


@dataclass
class Fit:
    betas: float = NAN
    stand_betas: float = NAN
    pvals: float = NAN
    std_error: float = NAN
    t_stat: float = NAN


def fit_all(design, values, is_control):
    """Fit OLS to each column of ``values``.

    Return a DataFrame of ``Fit`` fields and residual degrees of freedom, indexed by ``values.columns``.
    """
    df = len(design) - rank(design)
    can_fit = df > 0 and is_estimable(design)
    pinv = pseudo_inverse(design) if can_fit else None

    def fit_column(y):
        if not can_fit or np.isnan(y).any():
            return Fit()
        if np.ptp(y) < 1e-15:
            return Fit(0.0, 0.0)
        coefficients = pinv @ y
        std_error = math.sqrt(
            np.square(y - design @ coefficients).sum() / df * (pinv[-1] @ pinv[-1])
        )
        scale = y[is_control].std() if np.ptp(y[is_control]) >= 1e-15 else 1.0
        beta = coefficients[-1]
        return Fit(
            beta,
            beta / scale,
            t_test_pvalue(beta / std_error, df),
            std_error,
            beta / std_error,
        )

    fits = [fit_column(y) for y in values.to_numpy(float).T]
    return pd.DataFrame(
        fits, index=values.columns, columns=list(Fit.__annotations__)
    ).assign(df=df)


def components(edges):
    """Map each region in ``edges`` to the smallest region ID in its connected component, using depth-first search."""
    neighbours = {}
    for i, j in edges:
        neighbours.setdefault(i, []).append(j)
        neighbours.setdefault(j, []).append(i)
    component_by_roi = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (roi := stack.pop()) not in component_by_roi:
                component_by_roi[roi] = root
                stack += neighbours[roi]
    return component_by_roi
