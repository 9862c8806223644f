"""Random-effects meta-analysis (DerSimonian and Laird, 1986)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.distributions import normal_two_sided_pvalue
from edgewise.functions.sql import aliased_columns


def pool_effects(effects: DataFrame, edge_key: Sequence[str]) -> DataFrame:
    """Pool each edge's ``betas`` and positive ``std_error`` across sites. ``effects`` is read twice.

    ``tau2`` is the between-site variance of the true effects; heterogeneity increases the pooled standard error.
    """
    weighted = effects.selectExpr(
        *edge_key, "betas AS effect", "pow(std_error, -2) AS w"
    )
    cochran_q = "sum(w * effect * effect) - pow(sum(w * effect), 2) / sum(w)"
    raw_tau2 = f"try_divide({cochran_q} - count(*) + 1, sum(w) - sum(w * w) / sum(w))"
    heterogeneity = weighted.groupBy(*edge_key).agg(
        *aliased_columns(tau2=f"IF(count(*) = 1, 0d, greatest({raw_tau2}, 0d))")
    )
    pooled = (
        weighted.join(heterogeneity, list(edge_key))
        .groupBy(*edge_key)
        .agg(
            *aliased_columns(
                n_sites="count(*)",
                tau2="max(tau2)",
                betas="sum(effect / (1 / w + tau2)) / sum(1 / (1 / w + tau2))",
                std_error="pow(sum(1 / (1 / w + tau2)), -0.5)",
            )
        )
    )
    return pooled.select(
        "*", *aliased_columns(pvals=normal_two_sided_pvalue("betas / std_error"))
    )
