"""Aggregate region-level edges into connections within and between brain networks."""

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns
from edgewise.operators.contrasts import Contrast
from edgewise.operators.measurements import explode_means
from edgewise.sources.atlas import Atlases

NETWORK_PAIR_COLUMNS = ("network_a", "network_b")


def assign_network_pairs(edges: DataFrame, atlases: Atlases) -> DataFrame:
    """Add each edge's unordered network pair, dropping edges where either region has no network."""
    return (
        atlases.describe(edges, network="network")
        .filter("network_i IS NOT NULL AND network_j IS NOT NULL")
        .selectExpr(
            "* EXCEPT (network_i, network_j)",
            "least(network_i, network_j) AS network_a",
            "greatest(network_i, network_j) AS network_b",
        )
    )


def average_over_networks(contrast: Contrast, atlases: Atlases, atlas: str) -> Contrast:
    """Rebuild a strip-based contrast on each subject's mean over their available edges in each network pair."""

    def with_network_pairs(df: DataFrame) -> DataFrame:
        return assign_network_pairs(
            df.selectExpr("*", f"{literal(atlas)} AS atlas"), atlases
        )

    values = with_network_pairs(explode_means(contrast.regression.values))
    return contrast.on(
        values=values.groupBy("subject_id", *NETWORK_PAIR_COLUMNS).agg(
            *aliased_columns(value="avg(value)")
        ),
        edges=with_network_pairs(contrast.regression.edges)
        .groupBy(*NETWORK_PAIR_COLUMNS)
        .agg(*aliased_columns(n_edges="count(*)")),
        edge=NETWORK_PAIR_COLUMNS,
    )
