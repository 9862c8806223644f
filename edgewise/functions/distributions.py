"""Tail probabilities and deterministic random sampling, all evaluated in the JVM.

Spark SQL has no built-in special functions, so these call the bundled Commons Math library through ``reflect``.
"""

_COMMONS_MATH_SPECIAL = "org.apache.commons.math3.special"


def f_upper_tail(f_stat: str, df_effect: str, df_error: str) -> str:
    """Return the upper-tail probability of the F distribution, or null if the statistic is null."""
    x = f"double({df_error}) / ({df_error} + {df_effect} * {f_stat})"
    call = f"reflect('{_COMMONS_MATH_SPECIAL}.Beta', 'regularizedBeta', {x}, {df_error} / 2d, {df_effect} / 2d)"
    return f"CASE WHEN {f_stat} >= 0 AND {df_effect} > 0 AND {df_error} > 0 THEN double({call}) END"


def t_two_sided_pvalue(t_stat: str, df: str) -> str:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_upper_tail(f"pow({t_stat}, 2)", "1", df)


def normal_two_sided_pvalue(z_stat: str) -> str:
    """Return the two-sided p-value of a standard normal statistic."""
    call = f"reflect('{_COMMONS_MATH_SPECIAL}.Erf', 'erfc', abs({z_stat}) / sqrt(2d))"
    return f"CASE WHEN ({z_stat}) IS NOT NULL THEN double({call}) END"


def pvalue_to_abs_z(pvalue: str) -> str:
    """Convert a two-sided p-value to an absolute z-score."""
    call = f"reflect('{_COMMONS_MATH_SPECIAL}.Erf', 'erfcInv', double({pvalue}))"
    return f"CASE WHEN {pvalue} BETWEEN 0 AND 1 THEN sqrt(2d) * double({call}) END"


def chi_square_upper_tail(statistic: str, df: str) -> str:
    """Return the upper-tail probability of the chi-square distribution."""
    call = f"reflect('{_COMMONS_MATH_SPECIAL}.Gamma', 'regularizedGammaQ', {df} / 2d, greatest({statistic}, 0d) / 2d)"
    return f"CASE WHEN {statistic} IS NOT NULL AND {df} > 0 THEN double({call}) END"


def binomial_upper_tail(successes: str, trials: str, probability: str) -> str:
    """Return the binomial probability of at least ``successes`` successes in ``trials`` trials."""
    arguments = (
        f"double({probability}), double({successes}), {trials} - {successes} + 1d"
    )
    return f"IF({successes} = 0, 1d, double(reflect('{_COMMONS_MATH_SPECIAL}.Beta', 'regularizedBeta', {arguments})))"


def uniform_draw(*key: str) -> str:
    """Sample uniformly from (0, 1) by hashing ``key``, so task retries produce the same value."""
    return f"((shiftrightunsigned(xxhash64({', '.join(key)}), 12) + 0.5d) / {2**52}d)"


def normal_draw(*key: str) -> str:
    """Sample a standard normal value determined only by ``key``, using the Box-Muller transform."""
    return f"(sqrt(-2 * ln({uniform_draw(*key, '1')})) * cos(2 * pi() * {uniform_draw(*key, '2')}))"


def chi_square_draw(df: str, *key: str) -> str:
    """Sample a chi-square value: a sum of squared normals for small ``df``, else the Wilson-Hilferty approximation."""
    exact = f"aggregate(sequence(1, {df}), 0d, (_sum, _k) -> _sum + pow({normal_draw(*key, '_k')}, 2))"
    approximation = f"{df} * pow(1 - 2 / (9d * {df}) + {normal_draw(*key)} * sqrt(2 / (9d * {df})), 3)"
    return f"IF({df} < 30, {exact}, {approximation})"
