"""Patient subtyping by k-means clustering of connectome regression residuals."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.sql import literal_array, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.learning import kmeans
from edgewise.learning.features import build_feature_arrays, feature_positions
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import collect_bounded, create_local_table, materialize


@dataclass(frozen=True)
class SubtypeResult:
    """Each patient's ``subtype`` and ``distance`` from its centroid, and each subtype's ``mean`` per edge."""

    patients: DataFrame
    means: DataFrame


def find_subtypes(
    tested: TestedEdges, n_subtypes: int = 3, n_starts: int = 64, seed: int = 0
) -> SubtypeResult:
    """Return the best of ``n_starts`` k-means runs, with subtypes numbered from 1 by their smallest ``subject_id``.

    Both tables are empty if there are fewer distinct patients than subtypes.
    """
    spark = tested.spark
    vectors = build_feature_arrays(tested, tested.residual_strips().filter("is_case"))
    clustering = kmeans.cluster(vectors, tested.n_edges, n_subtypes, n_starts, seed)
    if clustering is None:
        return SubtypeResult(
            create_local_table(
                spark, [], "subject_id bigint, subtype int, distance double"
            ),
            create_local_table(
                spark, [], "subtype int, roi_i int, roi_j int, mean double"
            ),
        )
    assignments = materialize(clustering[0])
    centroids = clustering[1]
    min_ids = (
        assignments.groupBy("cluster")
        .agg(*aliased_columns(first="min(subject_id)"))
        .select("first", "cluster")
    )
    order = [
        cluster
        for _, cluster in sorted(collect_bounded(min_ids, n_subtypes, "subtypes"))
    ]
    subtype_expr = (
        f"int(array_position({literal_array(order, 'bigint')}, cluster)) AS subtype"
    )
    subtype, position = np.indices(centroids[order].shape, dtype=np.int32).reshape(
        2, -1
    )
    means = pa.table(
        {"subtype": subtype + 1, "position": position, "mean": centroids[order].ravel()}
    )
    return SubtypeResult(
        assignments.selectExpr("subject_id", subtype_expr, "distance"),
        spark.createDataFrame(means)
        .join(feature_positions(tested), "position")
        .select("subtype", *EDGE_KEY, "mean"),
    )
