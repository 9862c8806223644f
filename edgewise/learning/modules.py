"""Detect brain networks by consensus clustering across subjects (Lancichinetti and Fortunato, 2012).

Each subject's graph is partitioned into modules. The fraction of a group's subjects that assign two
regions to the same module defines an agreement graph, whose modules are the group's networks. Unlike
the modules of a mean connectome, they cannot be driven by a few subjects with strong correlations,
and they come with a stability score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.sql import identifier, aliased_columns, over
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.graphs import (
    measure_stacks,
    get_unique_regions,
    build_weight_matrix,
)
from edgewise.operators.squares import symmetrize_edges
from edgewise.runtime import with_join_hint, materialize


def _spectral_bisect(submatrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bisect each modularity matrix in a stack. Return each region's side (1 or -1) and the modularity gain.

    The leading eigenvector gives the initial split, which is refined by greedily moving one region at a time
    while modularity improves.
    """
    sides = np.where(np.linalg.eigh(submatrices).eigenvectors[:, :, -1] >= 0, 1.0, -1.0)
    while True:
        contributions = sides * (submatrices @ sides[:, :, None])[:, :, 0]
        move_gains = np.diagonal(submatrices, axis1=1, axis2=2) - contributions
        improvable = np.flatnonzero(move_gains.max(axis=1) > 1e-12)
        if not len(improvable):
            return sides, contributions.sum(axis=1)
        sides[improvable, move_gains[improvable].argmax(axis=1)] *= -1


def detect_modules_batch(weights: np.ndarray) -> np.ndarray:
    """Apply Newman's (2006) spectral modularity method to the positive weights of each symmetric matrix in a stack.

    Labels each region with the index of its module's first region. Modules of the same size are bisected in one
    batch across all graphs, so there are fewer iterations than regions regardless of the number of graphs.
    """
    modularity = np.fmax(weights, 0)
    totals = modularity.sum(axis=(1, 2), keepdims=True)
    modularity /= np.where(totals > 0, totals, 1)
    strength = modularity.sum(axis=2)
    modularity -= strength[:, :, None] * strength[:, None, :]
    has_edges = strength > 0
    modules = np.where(
        has_edges, has_edges.argmax(axis=1)[:, None], np.arange(has_edges.shape[1])
    )
    pending_sizes = np.zeros_like(modules)
    pending_sizes[np.arange(len(has_edges)), has_edges.argmax(axis=1)] = has_edges.sum(
        axis=1
    )
    while (size := pending_sizes.max()) > 1:
        graph, label = np.nonzero(pending_sizes == size)
        pending_sizes[graph, label] = 0
        members = np.nonzero(modules[graph] == label[:, None])[1].reshape(-1, size)
        submatrices = modularity[
            graph[:, None, None], members[:, :, None], members[:, None, :]
        ]
        submatrices[:, np.arange(size), np.arange(size)] -= submatrices.sum(axis=2)
        sides, gains = _spectral_bisect(submatrices)
        graph, label, members, sides = (
            values[gains > 1e-10] for values in (graph, label, members, sides)
        )
        in_new_module = sides != sides[:, :1]
        new_label = members[np.arange(len(members)), in_new_module.argmax(axis=1)]
        modules[graph[:, None], members] = np.where(
            in_new_module, new_label[:, None], label[:, None]
        )
        pending_sizes[graph, label], pending_sizes[graph, new_label] = (
            ~in_new_module
        ).sum(axis=1), in_new_module.sum(axis=1)
    return modules


def detect_modules(
    roi_i: np.ndarray, roi_j: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a graph's regions and their modules, each labelled by its smallest region ID."""
    regions = get_unique_regions(roi_i, roi_j)
    return (
        regions,
        regions[
            detect_modules_batch(
                build_weight_matrix(regions, roi_i, roi_j, weights)[None]
            )[0]
        ],
    )


def _mark_coassigned_edges(
    stack: np.ndarray, rois: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each graph's edges, with a flag for whether both regions are in the same module."""
    modules, (graph, row, column) = detect_modules_batch(stack), np.nonzero(
        np.triu(~np.isnan(stack))
    )
    return graph, rois[row], rois[column], modules[graph, row] == modules[graph, column]


def _detect_group_modules(agreement: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``module`` per ``roi``. A group's edges stream into one task, which holds one atlas-sized matrix."""

    def detect_for_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        edges = pa.Table.from_batches(
            [batch.select([*EDGE_KEY, "agreement"]) for batch in batches]
        )
        regions, modules = detect_modules(
            *(column.to_numpy() for column in edges.columns)
        )
        yield pa.record_batch(
            {
                group_col: pa.repeat(key[0], len(regions)),
                "roi": regions,
                "module": modules,
            }
        )

    schema = agreement.selectExpr(
        identifier(group_col), "roi_i AS roi", "roi_i AS module"
    ).schema
    return (
        agreement.select(group_col, *EDGE_KEY, "agreement")
        .groupBy(group_col)
        .applyInArrow(detect_for_group, schema)
    )


def find_consensus_modules(strips: DataFrame, group_col: str) -> DataFrame:
    """Return the consensus ``module``, its ``n_regions`` and agreement scores for each group and region.

    ``strips`` holds each subject's group and means. ``stability`` is the mean fraction of subjects that
    co-assign the region with another region in its module, and is null for a single-region module.
    ``crossover`` is the same measure for regions outside the module.
    """
    coassignments = measure_stacks(
        strips,
        ["subject_id", group_col],
        _mark_coassigned_edges,
        roi_i="int",
        roi_j="int",
        together="boolean",
    )
    agreement = materialize(
        coassignments.groupBy(group_col, *EDGE_KEY).agg(
            *aliased_columns(agreement="avg(double(together))", n_subjects="count(*)")
        )
    )
    consensus = materialize(_detect_group_modules(agreement, group_col))
    edges = symmetrize_edges(agreement)
    n_bytes = 48 * consensus.count()
    for roi_col in ("roi", "other_roi"):
        edges = edges.join(
            with_join_hint(
                consensus.toDF(group_col, roi_col, f"{roi_col}_module"), n_bytes
            ),
            [group_col, roi_col],
        )
    region_stats = (
        edges.selectExpr("*", "roi_module = other_roi_module AS together")
        .groupBy(group_col, "roi")
        .agg(
            *aliased_columns(
                n_subjects="max(n_subjects)",
                stability="avg(agreement) FILTER (WHERE together)",
                crossover="avg(agreement) FILTER (WHERE NOT together)",
            )
        )
    )
    modules_with_size = consensus.selectExpr(
        "*", f"count(*) {over([group_col, 'module'])} AS n_regions"
    )
    return modules_with_size.join(region_stats, [group_col, "roi"])
