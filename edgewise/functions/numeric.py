"""Numeric SQL expressions shared by all statistics."""

from collections.abc import Sequence

# Means of identical values can differ by floating-point rounding; real measurements never differ by this little.
ROUNDING_TOLERANCE = 1e-14


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates skip them. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def is_constant(min_value: str, max_value: str) -> str:
    """Check whether a variable with this minimum and maximum is constant within the rounding tolerance."""
    return f"({max_value} - {min_value} <= {ROUNDING_TOLERANCE} * abs({max_value}))"


def pearson(x: str, y: str, min_pairs: int) -> str:
    """Aggregate the Pearson correlation over complete pairs. Null below ``min_pairs`` or if a variable is constant."""

    def has_variance(value: str, other: str) -> str:
        paired = f"IF({other} IS NULL, NULL, {value})"
        return "NOT " + is_constant(f"min({paired})", f"max({paired})")

    return f"""CASE WHEN count({x}, {y}) >= {min_pairs} AND {has_variance(x, y)} AND {has_variance(y, x)}
               THEN try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))) END"""


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum terms as a balanced binary tree, so the expression stays shallow even with thousands of terms."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
        if len(terms) > 16
        else f"({' + '.join(terms)})"
    )


def dot(left: str, right: str, width: int) -> str:
    """Return the dot product of two short arrays, unrolled so that it stays in whole-stage codegen."""
    return balanced_sum([f"{left}[{k}] * {right}[{k}]" for k in range(width)])


def sum_of_squares(vector: str) -> str:
    """Return the squared L2 norm of an array."""
    return f"aggregate({vector}, 0d, (_sum, _item) -> _sum + _item * _item)"


def matvec(matrix: str, vector: str) -> str:
    """Compute ``M v`` for a matrix stored as an array of rows."""
    products = f"zip_with(_row, {vector}, (_left, _right) -> _left * _right)"
    return f"transform({matrix}, _row -> aggregate({products}, 0d, (_sum, _item) -> _sum + _item))"


def transpose_matvec(matrix: str, vector: str) -> str:
    """Compute ``M' v`` for a square matrix stored as an array of rows."""
    products = f"zip_with({matrix}, {vector}, (_line, _weight) -> _line[_at] * _weight)"
    return f"transform({matrix}, (_unused, _at) -> aggregate({products}, 0d, (_sum, _item) -> _sum + _item))"
