"""Distributed connected components using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.sparse import smallest_reachable
from edgewise.functions.sql import aliased_columns
from edgewise.joins import skew_join
from edgewise.runtime import store_columns

MAX_LINKS_PER_TASK = 2_000_000


def _label_components_locally(links: pa.Table) -> pa.Table:
    nodes, components = smallest_reachable(
        links["node"].to_numpy(), links["other"].to_numpy()
    )
    return pa.table({"node": nodes, "component": components})


def label_components(links: DataFrame, n_links: int, depth: int = 0) -> DataFrame:
    """Return ``node, component`` for every endpoint in an edge list of at most ``n_links`` ``node, other`` rows.

    All three columns are 64-bit integers. While the graph is too large for one task, each node is contracted into the
    first of itself and its neighbours in a random order. Each round removes a constant fraction of the nodes regardless
    of path length, so the number of rounds is logarithmic in the graph size.
    """
    if n_links <= MAX_LINKS_PER_TASK:
        return links.groupBy().applyInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    symmetric_links = links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    min_endpoint = f"least({', '.join(f'struct(xxhash64({endpoint}, {depth}) AS draw, {endpoint} AS id)' for endpoint in links.columns)})"
    parents = store_columns(
        symmetric_links.groupBy("node").agg(
            *aliased_columns(parent=f"min({min_endpoint}).id", degree="count(*)")
        )
    )
    for _ in ("node", "other"):
        links = skew_join(links, parents, ["node"], "degree").selectExpr(
            "other AS node", "parent AS other"
        )
    contracted = store_columns(links.filter("node != other").distinct())
    labels = label_components(contracted, contracted.count(), depth + 1).toDF(
        "parent", "component"
    )
    parent_labels = store_columns(
        parents.groupBy("parent").count().join(labels, "parent", "left")
    )
    labelled = skew_join(parents, parent_labels, ["parent"], "count")
    return labelled.selectExpr("node", "coalesce(component, parent) AS component")
