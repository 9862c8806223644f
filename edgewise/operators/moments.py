"""Per-edge sufficient statistics for least squares, computed in one aggregation.

Moments of disjoint groups of subjects can be merged. Studies on overlapping samples, such as folds
or the same controls against several diagnoses, therefore share a single pass over the measurements.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns, over, preceding_rows_window
from edgewise.operators.design import Design
from edgewise.runtime import materialize

# Column prefix and value expression for the two sets of statistics: all subjects and controls only.
_VALUE_EXPRS_BY_PREFIX = {"": "value", "control_": "IF(is_case, NULL, value)"}


def _cross_product_aggregates(width: int) -> dict[str, str]:
    return {f"xy_{k}": f"sum(x[{k}] * value)" for k in range(width)}


def cross_product_array(width: int) -> str:
    """Build a SQL expression that combines the ``xy_<k>`` columns into one array."""
    return f"array({', '.join(f'coalesce(xy_{k}, 0d)' for k in range(width))})"


def moment_aggregates(width: int) -> dict[str, str]:
    """Build aggregates over rows with ``x``, ``is_case`` and ``value``. ``m2`` is the centred sum of squares."""
    aggregates = _cross_product_aggregates(width)
    for prefix, value in _VALUE_EXPRS_BY_PREFIX.items():
        aggregates |= {
            f"{prefix}n": f"count({value})",
            f"{prefix}mean": f"avg({value})",
            f"{prefix}m2": f"var_pop({value}) * count({value})",
            f"{prefix}low": f"min({value})",
            f"{prefix}high": f"max({value})",
        }
    return aggregates


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for each ``family`` (model key), per design term (``X'X``) and per edge (``X'y``)."""

    terms: DataFrame
    edges: DataFrame
    family: tuple[str, ...]
    edge: tuple[str, ...]
    width: int

    def materialized(self) -> "Moments":
        """Materialize the edge moments so they can be merged in several ways without rescanning the input."""
        return replace(self, edges=materialize(self.edges))

    def covering(self, expected_keys: DataFrame) -> "Moments":
        """Add null moments for the family and edge keys in ``expected_keys`` that have no observations."""
        return replace(
            self,
            edges=self.edges.join(expected_keys, [*self.family, *self.edge], "full"),
        )

    def pool(self, **families: str) -> "Moments":
        """Merge into new families. Each keyword gives an array of the new keys that an existing family maps to."""
        memberships = [
            f"explode({keys}) AS _new_{name}" for name, keys in families.items()
        ]

        def merge(
            df: DataFrame, keys: Sequence[str], agg_functions: dict[str, str]
        ) -> DataFrame:
            new_keys = aliased_columns(**{name: f"_new_{name}" for name in families})
            aggregates = {
                column: f"{function}({column})"
                for column, function in agg_functions.items()
            }
            return (
                df.selectExpr("*", *memberships)
                .groupBy(*new_keys, *keys)
                .agg(*aliased_columns(**aggregates))
            )

        return replace(self._merged(merge), family=tuple(families))

    def leave_one_out(self) -> "Moments":
        """For each family, merge the moments of all other families. A null family is never left out.

        Uses running aggregates in both directions, because a minimum cannot be recovered by subtraction.
        """
        (family_key,) = self.family

        def merge(
            df: DataFrame, keys: Sequence[str], agg_functions: dict[str, str]
        ) -> DataFrame:
            windows = [
                preceding_rows_window(keys, [f"{family_key} {order}"])
                for order in ("ASC NULLS FIRST", "DESC NULLS LAST")
            ]
            merge_templates = {
                "sum": "coalesce({}, 0) + coalesce({}, 0)",
                "min": "least({}, {})",
                "max": "greatest({}, {})",
            }
            aggregates = {
                column: merge_templates[function].format(
                    *(f"{function}({column}) {window}" for window in windows)
                )
                for column, function in agg_functions.items()
            }
            return df.select(family_key, *keys, *aliased_columns(**aggregates)).filter(
                f"{family_key} IS NOT NULL"
            )

        return self._merged(merge)

    def _merged(
        self, merge: Callable[[DataFrame, Sequence[str], dict[str, str]], DataFrame]
    ) -> "Moments":
        term_functions = dict.fromkeys(
            ["n", "control_n", "absorbed_rank", *_cross_product_aggregates(self.width)],
            "sum",
        )
        edge_functions = {
            column: {"low": "min", "high": "max"}.get(
                column.removeprefix("control_"), "sum"
            )
            for column in moment_aggregates(self.width)
        }
        edges = merge(
            _moments_to_sums(self.edges, self.edge),
            self.edge,
            {**edge_functions, "origin": "min"},
        )
        return replace(
            self,
            terms=merge(self.terms, ["term"], term_functions),
            edges=_sums_to_moments(edges),
        )


def _rewrite(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    replacements = (f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr(f"* EXCEPT ({', '.join(columns)})", *replacements)


def _moments_to_sums(edges: DataFrame, edge_keys: Sequence[str]) -> DataFrame:
    """Convert ``mean`` and ``m2`` to additive sums about an origin within the edge's range, to preserve precision."""
    sum_exprs = {}
    for prefix in _VALUE_EXPRS_BY_PREFIX:
        sum_exprs[f"{prefix}mean"] = f"{prefix}n * ({prefix}mean - origin)"
        sum_exprs[f"{prefix}m2"] = (
            f"{prefix}m2 + {prefix}n * pow({prefix}mean - origin, 2)"
        )
    return _rewrite(
        edges.selectExpr("*", f"max_by(mean, n) {over(edge_keys)} AS origin"), sum_exprs
    )


def _sums_to_moments(edges: DataFrame) -> DataFrame:
    moment_exprs = {}
    for prefix in _VALUE_EXPRS_BY_PREFIX:
        moment_exprs[f"{prefix}mean"] = f"origin + try_divide({prefix}mean, {prefix}n)"
        moment_exprs[f"{prefix}m2"] = (
            f"abs({prefix}m2 - try_divide(pow({prefix}mean, 2), {prefix}n))"
        )
    return _rewrite(edges, moment_exprs).drop("origin")


def combine_signed_moments(
    edges: DataFrame, edge_keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Combine each edge's counts, means, ``m2`` and ``sum_columns`` across groups, subtracting those with ``sign`` -1.

    Minima and maxima cannot be subtracted, so they are dropped.
    """
    signed_columns = [
        *sum_columns,
        *(
            f"{prefix}{name}"
            for prefix in _VALUE_EXPRS_BY_PREFIX
            for name in ("n", "m2")
        ),
    ]
    signed_sums = _moments_to_sums(
        _rewrite(edges, {name: f"sign * {name}" for name in signed_columns}), edge_keys
    )
    aggregates = {
        name: f"sum({name})"
        for name in (
            *signed_columns,
            *(f"{prefix}mean" for prefix in _VALUE_EXPRS_BY_PREFIX),
        )
    }
    return _sums_to_moments(
        signed_sums.groupBy(*edge_keys).agg(
            *aliased_columns(**aggregates, origin="min(origin)")
        )
    )


def compute_gram_matrix(design: Design, family: Sequence[str] = ()) -> DataFrame:
    """Compute each family's ``X'X`` as one row per ``term``, with its subject and control counts.

    ``absorbed_rank`` is the rank contributed by the absorbed categories, excluding the intercept.
    """
    entries = design.rows.selectExpr("*", "posexplode(x) AS (term, value)")
    absorbed_rank = (
        f"count(DISTINCT {design.absorbed}) - 1" if design.absorbed else "0L"
    )
    counts = {
        "n": "count(*)",
        "control_n": "count_if(NOT is_case)",
        "absorbed_rank": absorbed_rank,
    }
    return entries.groupBy(*family, "term").agg(
        *aliased_columns(**counts, **_cross_product_aggregates(design.width))
    )


def compute_moments(
    design: Design,
    observations: DataFrame,
    edge_keys: Sequence[str],
    family: Sequence[str] = (),
) -> Moments:
    """Compute moments from ``observations``, the design rows joined to their edge values."""
    keys = [*family, *edge_keys]
    aggregates = moment_aggregates(design.width)
    edges = observations.groupBy(*keys).agg(*aliased_columns(**aggregates))
    if design.absorbed:
        # The model absorbs the category means, so only within-category variation remains to be explained.
        categories = observations.groupBy(*keys, design.absorbed).agg(
            *aliased_columns(m2=aggregates["m2"])
        )
        edges = edges.drop("m2").join(
            categories.groupBy(*keys).agg(*aliased_columns(m2="sum(m2)")), keys
        )
    return Moments(
        compute_gram_matrix(design, family),
        edges,
        tuple(family),
        tuple(edge_keys),
        design.width,
    )
