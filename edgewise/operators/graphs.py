"""Connected components and per-subject graph measures over an atlas's regions."""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.errors import SizeLimitExceededError
from edgewise.functions.arrays import to_numpy, to_struct
from edgewise.functions.sparse import smallest_reachable
from edgewise.functions.sql import aliased_columns, over
from edgewise.operators.squares import symmetrize_edges
from edgewise.runtime import collect_bounded

MAX_REGIONS = 10_000
SHARD_EDGES = 100_000
SHARD_REGIONS = 64
SHARD_FAN_IN = 16
MAX_STACK_CELLS = 1_000_000
MAX_POWER_ITERATIONS = 200

# Maps a graph's edge list (roi_i, roi_j, weights) to the columns of its result table.
GraphMeasure = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
# Maps symmetric matrices of shape (graph, region, region), with NaN for missing values, and the region IDs to the
# columns of a result table. The first column holds each row's graph index, in ascending order.
StackMeasure = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
# Maps the same matrices, without the region IDs, to arrays of shape (graph, region).
RegionMeasure = Callable[[np.ndarray], tuple[np.ndarray, ...]]


def measure_graphs(
    strips: DataFrame, by: Sequence[str], measure: GraphMeasure, **output_types: str
) -> DataFrame:
    """Apply ``measure`` to each group's graph, returning the ``by`` columns and those in ``output_types``.

    The edges are the strips' non-null ``means``. They must be unique within a group, so the atlas bounds its size.
    """

    def measure_batch(graphs: pa.Array) -> pa.Array:
        roi_i, first_j, means = map(to_numpy, graphs.flatten().flatten())
        strip_idx, slot_idx = np.nonzero(~np.isnan(means))
        edges = (
            roi_i[strip_idx],
            first_j[strip_idx] + slot_idx.astype(np.int32),
            means[strip_idx, slot_idx],
        )
        split_points = np.searchsorted(
            strip_idx, np.cumsum(graphs.value_lengths().to_numpy())[:-1]
        )
        tables = [
            measure(*graph)
            for graph in zip(*(np.split(column, split_points) for column in edges))
        ]
        columns = {
            name: np.concatenate(chunks)
            for name, chunks in zip(output_types, zip(*tables))
        }
        offsets = np.cumsum([0, *(len(table[0]) for table in tables)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, to_struct(**columns))

    return _apply_measure_udf(strips, by, measure_batch, output_types)


def _apply_measure_udf(
    strips: DataFrame,
    by: Sequence[str],
    measure_batch: Callable[[pa.Array], pa.Array],
    output_types: Mapping[str, str],
) -> DataFrame:
    graphs = strips.groupBy(*by).agg(
        *aliased_columns(strips="collect_list(struct(roi_i, first_j, means))")
    )
    return_type = f"array<struct<{', '.join(f'{name} {data_type}' for name, data_type in output_types.items())}>>"
    return graphs.select(
        *by, F.inline(F.arrow_udf(measure_batch, return_type)("strips"))
    )


def edges_to_strips(edges: DataFrame, weight: str = "1d") -> DataFrame:
    """Convert each edge to a single-element strip. Intended for sparse graphs or a small number of graphs."""
    return edges.select(
        "*", *aliased_columns(first_j="roi_j", means=f"array({weight})")
    )


def get_unique_regions(roi_i: np.ndarray, roi_j: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct edge endpoints, raising if there are too many for a dense matrix."""
    regions = np.union1d(roi_i, roi_j)
    if len(regions) > MAX_REGIONS:
        raise SizeLimitExceededError(f"more than {MAX_REGIONS:,} regions in an atlas")
    return regions


def build_weight_matrix(
    regions: np.ndarray, roi_i: np.ndarray, roi_j: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build the symmetric weighted adjacency matrix over sorted ``regions``, with 0 for missing edges."""
    matrix = np.zeros((len(regions), len(regions)))
    rows = np.searchsorted(regions, roi_i)
    columns = np.searchsorted(regions, roi_j)
    matrix[rows, columns] = matrix[columns, rows] = weights
    return matrix


def _smallest_reachable(
    roi_i: np.ndarray, roi_j: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return smallest_reachable(roi_i, roi_j)


def connected_components(
    edges: DataFrame, by: Sequence[str], largest_graph: int
) -> DataFrame:
    """Return ``by, roi, component`` for each region with an edge, labelling components by their smallest region ID.

    Each graph of up to ``largest_graph`` edges is split into shards. Each shard is reduced to a spanning forest with
    at most one link per region, and forests are merged ``SHARD_FAN_IN`` at a time (Lattanzi et al., 2011). The
    number of passes therefore depends only on the graph's size, not on its diameter.
    """
    n_shards = max(1, math.ceil(largest_graph / SHARD_EDGES))
    # Hash blocks of consecutive regions, so a small atlas stays in one shard even when processed with a large one.
    shard_expr = f"pmod(xxhash64(roi_i DIV {SHARD_REGIONS}, roi_j DIV {SHARD_REGIONS}), {n_shards}) AS shard"
    links = edges.selectExpr(*by, "roi_i", "roi_j", shard_expr)
    while True:
        labels = measure_graphs(
            edges_to_strips(links),
            [*by, "shard"],
            _smallest_reachable,
            roi="int",
            component="int",
        )
        if n_shards == 1:
            return labels.drop("shard")
        links = labels.selectExpr(
            *by,
            "component AS roi_i",
            "roi AS roi_j",
            f"shard DIV {SHARD_FAN_IN} AS shard",
        )
        n_shards = math.ceil(n_shards / SHARD_FAN_IN)


def describe_components(
    edges: DataFrame, by: Sequence[str], largest_graph: int
) -> DataFrame:
    """Return each connected region's ``degree``, ``component`` and component size (``n_regions``, ``n_edges``)."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy(*by, "roi")
        .agg(*aliased_columns(degree="count(*)"))
    )
    regions = degrees.join(
        connected_components(edges, by, largest_graph).hint("shuffle_hash"),
        [*by, "roi"],
    )
    component_window = over([*by, "component"])
    return regions.select(
        "*",
        *aliased_columns(
            n_regions=f"count(*) {component_window}",
            n_edges=f"sum(degree) {component_window} DIV 2",
        ),
    )


def measure_stacks(
    strips: DataFrame,
    by: Sequence[str],
    measure: StackMeasure,
    regions: np.ndarray | None = None,
    **output_types: str,
) -> DataFrame:
    """Apply ``measure`` like ``measure_graphs``, but to stacks of dense adjacency matrices.

    The matrices cover ``regions``, which defaults to the regions present in each batch.
    """

    def measure_chunk(graphs: pa.Array, rois: np.ndarray) -> pa.Array:
        roi_i, first_j, means = map(to_numpy, graphs.flatten().flatten())
        strip_idx, slot_idx = np.nonzero(~np.isnan(means))
        graph_idx = np.repeat(
            np.arange(len(graphs)), graphs.value_lengths().to_numpy()
        )[strip_idx]
        rows = rois.searchsorted(roi_i[strip_idx])
        columns = rois.searchsorted(first_j[strip_idx] + slot_idx)
        stack = np.full((len(graphs), len(rois), len(rois)), np.nan)
        stack[graph_idx, rows, columns] = stack[graph_idx, columns, rows] = means[
            strip_idx, slot_idx
        ]
        result_graph_idx, *fields = measure(stack, rois.astype(np.int32))
        offsets = result_graph_idx.searchsorted(np.arange(len(graphs) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, to_struct(**dict(zip(output_types, fields)))
        )

    def measure_batch(graphs: pa.Array) -> pa.Array:
        rois = regions
        if rois is None:
            roi_i, first_j, means = map(to_numpy, graphs.flatten().flatten())
            rois = get_unique_regions(
                roi_i, (first_j[:, None] + np.arange(means.shape[1]))[~np.isnan(means)]
            )
        chunk_size = max(MAX_STACK_CELLS // len(rois) ** 2, 1)
        return pa.concat_arrays(
            [
                measure_chunk(graphs[start : start + chunk_size], rois)
                for start in range(0, len(graphs), chunk_size)
            ]
        )

    return _apply_measure_udf(strips, by, measure_batch, output_types)


def _measure_regions(
    strips: DataFrame,
    measure: RegionMeasure,
    measure_names: Sequence[str],
    regions: np.ndarray | None = None,
) -> DataFrame:
    """Return the named measures per ``subject_id`` and ``roi``.

    If ``regions`` is omitted, only regions where the subject has at least one value are returned.
    """

    def compute_region_rows(
        stack: np.ndarray, rois: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        graph_idx, region_idx = np.nonzero(
            ~np.isnan(stack).all(axis=2) | (regions is not None)
        )
        return (
            graph_idx,
            rois[region_idx],
            *(values[graph_idx, region_idx] for values in measure(stack)),
        )

    return measure_stacks(
        strips,
        ["subject_id"],
        compute_region_rows,
        regions,
        roi="int",
        **dict.fromkeys(measure_names, "double"),
    )


def leading_eigenvectors(weights: np.ndarray) -> np.ndarray:
    """Return the positive unit eigenvector of each matrix in a stack. Off-diagonal entries must be positive.

    Power iteration usually converges in a few dozen steps. Only nearly disconnected graphs need a full decomposition.
    """
    vectors = np.ones((*weights.shape[:2], 1))
    for _ in range(MAX_POWER_ITERATIONS):
        previous = vectors
        vectors = weights @ vectors + vectors
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        unconverged = np.abs(vectors - previous).max(axis=(1, 2)) > 1e-14
        if not unconverged.any():
            break
    vectors[unconverged] = np.abs(
        np.linalg.eigh(weights[unconverged]).eigenvectors[:, :, -1:]
    )
    return vectors[:, :, 0]


def eigenvector_centrality(strips: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``subject_id, roi, centrality`` for every region in ``edges``.

    Weights are 1 plus the edge's value (0 if missing for the subject), clipped to stay positive so that the
    leading eigenvector is unique and positive.
    """
    distinct_rois = symmetrize_edges(edges).select("roi").distinct()
    regions = np.array(
        sorted(
            row.roi
            for row in collect_bounded(
                distinct_rois, MAX_REGIONS, "regions in an atlas"
            )
        )
    )

    def compute_centralities(stack: np.ndarray) -> tuple[np.ndarray]:
        return (
            leading_eigenvectors(
                np.maximum(1 + np.nan_to_num(stack), 0.001) * (1 - np.eye(len(regions)))
            ),
        )

    return _measure_regions(strips, compute_centralities, ["centrality"], regions)


def _strength_and_clustering(stack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = np.fmax(stack, 0)
    n_measured = (~np.isnan(stack)).sum(axis=2)
    closed_triplets = (weights @ weights * weights).sum(axis=2)
    total_triplets = np.square(weights.sum(axis=2)) - np.square(weights).sum(axis=2)
    clustering = np.divide(
        closed_triplets,
        total_triplets,
        out=np.zeros_like(closed_triplets),
        where=total_triplets > 0,
    )
    return weights.sum(axis=2) / np.maximum(n_measured, 1), clustering


def region_measures(strips: DataFrame) -> DataFrame:
    """Compute two graph measures per subject and region from positive correlations, as ``measure, value`` rows.

    ``strength`` is the mean weight of the region's measured edges. ``clustering`` is its weighted
    clustering coefficient (Zhang and Horvath, 2005).
    """
    measure_names = ["strength", "clustering"]
    regions = _measure_regions(strips, _strength_and_clustering, measure_names)
    return regions.unpivot(["subject_id", "roi"], measure_names, "measure", "value")
