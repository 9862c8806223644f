"""k-means with batched restarts that share each pass over the data.

With few subjects and many edges, Lloyd's algorithm gets stuck early, because each subject's own
contribution to its centroid keeps it in that cluster. The first iterations therefore evaluate each
reassignment without that contribution, as in Hartigan's method. Every restart then finishes with
standard Lloyd iterations.
"""

import logging
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from edgewise.functions.arrays import to_arrow, to_numpy, to_struct
from edgewise.functions.distributions import uniform_draw
from edgewise.functions.sql import aliased_columns
from edgewise.learning.features import sum_over_rows

log = logging.getLogger(__name__)

# Centroids are sent to every task, so restarts run in batches of at most this many cells.
MAX_CENTROID_CELLS = 4_000_000
EXPLORATION_ITERATIONS = 6
MAX_ITERATIONS = 500
# A restart has converged when at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.002

_MEMBERSHIP_SCHEMA = StructType(
    [StructField("cluster", LongType()), StructField("distance", DoubleType())]
)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances (restart, row, cluster) from vectors (row, feature) to centroids (restart, cluster, feature)."""
    squared_norms = (
        np.square(vectors).sum(axis=1)[None, :, None]
        + np.square(centroids).sum(axis=2)[:, None, :]
    )
    distances = squared_norms - 2 * vectors @ centroids.transpose(0, 2, 1)
    return np.where(distances > 1e-12 * squared_norms, distances, 0.0)


def _init_centroids(
    features_df: DataFrame, n_features: int, n_clusters: int, restarts: range, seed: int
) -> np.ndarray | None:
    """Return k-means++ centroids for each restart, or ``None`` if there are too few distinct rows.

    Uses weighted sampling with exponential keys: each row draws a key whose rate is its squared distance to the
    nearest centroid, and the row with the smallest key is selected. Draws are derived from subject IDs, so the
    result does not depend on partitioning.
    """
    n_starts = len(restarts)
    restart_ids = f"sequence({restarts.start + 1}, {restarts.stop})"
    centroids = np.zeros((n_starts, 0, n_features))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = to_numpy(batch["features"])
            sample_keys = to_numpy(batch["clocks"]).T
            if centroids.size:
                with np.errstate(divide="ignore"):
                    sample_keys = sample_keys / _squared_distances(rows, centroids).min(
                        axis=2
                    )
            candidates = to_arrow(rows[sample_keys.argmin(axis=1)])
            yield pa.record_batch(
                {
                    "start": np.arange(n_starts),
                    "time": sample_keys.min(axis=1),
                    "centre": candidates,
                }
            )

    for cluster_idx in range(n_clusters):
        draw = uniform_draw("subject_id", "start", str(cluster_idx), str(int(seed)))
        keyed_df = features_df.select(
            "features",
            *aliased_columns(clocks=f"transform({restart_ids}, start -> -ln({draw}))"),
        )
        selected = (
            keyed_df.mapInArrow(
                sample_candidates, "start bigint, time double, centre array<double>"
            )
            .filter("time < double('inf')")
            .groupBy("start")
            .agg(*aliased_columns(centre="min_by(centre, time)"))
            .toArrow()
        )
        if len(selected) < n_starts:
            return None
        centroids = np.concatenate(
            [centroids, to_numpy(selected.sort_by("start")["centre"])[:, None]], axis=1
        )
    return centroids


class _Rule(NamedTuple):
    """Assignment rule for each restart: nearest centroid, or smallest cost increase (Hartigan) if ``sizes`` is set."""

    centres: np.ndarray
    sizes: np.ndarray | None = None

    def assign(self, rows: np.ndarray) -> np.ndarray:
        distances = _squared_distances(rows, self.centres)
        nearest = distances.argmin(axis=2)
        if self.sizes is None:
            return nearest
        is_nearest = nearest[:, :, None] == np.arange(self.centres.shape[1])
        n = self.sizes[:, None, :]
        return (
            distances * n / np.where(is_nearest, np.maximum(n - 1, 1), n + 1)
        ).argmin(axis=2)

    def only(self, restarts: np.ndarray | list[int]) -> "_Rule":
        return _Rule(
            self.centres[restarts], None if self.sizes is None else self.sizes[restarts]
        )


def _run_lloyd_step(
    features_df: DataFrame, rule: _Rule, previous: _Rule | None = None
) -> tuple[np.ndarray, ...]:
    """Run one iteration. Return cluster means, sizes, and each restart's fraction of rows reassigned since ``previous``."""
    n_starts, n_clusters, n_features = rule.centres.shape

    def sum_by_cluster(rows: np.ndarray) -> np.ndarray:
        labels = rule.assign(rows)
        one_hot = (labels[:, None, :] == np.arange(n_clusters)[:, None]).astype(float)
        reassigned = labels != (previous.assign(rows) if previous else labels)
        return np.concatenate(
            [
                one_hot @ rows,
                one_hot.sum(axis=2, keepdims=True),
                one_hot @ reassigned[:, :, None],
            ],
            axis=2,
        )

    totals = sum_over_rows(
        features_df, sum_by_cluster, n_starts, n_clusters, n_features + 2
    )
    sums = totals[:, :, :-2]
    sizes = totals[:, :, -2]
    n_reassigned = totals[:, :, -1]
    means = np.where(
        sizes[:, :, None] > 0, sums / np.maximum(sizes, 1)[:, :, None], rule.centres
    )
    return means, sizes, n_reassigned.sum(axis=1) / sizes.sum(axis=1)


class _ClusteringResult(NamedTuple):
    """The result of one restart. A higher between-cluster sum of squares (``spread``) means a lower within-cluster cost."""

    settled: bool
    spread: float
    rule: _Rule
    means: np.ndarray

    def merit(self) -> tuple[bool, float]:
        """Return the key for ranking results, rounded so that floating-point summation order cannot break ties."""
        return self.settled, float(f"{self.spread:.9e}")


def _run_restarts(
    features_df: DataFrame, initial_centroids: np.ndarray
) -> Iterator[_ClusteringResult]:
    """Run all restarts together, each until it converges or would produce an empty cluster.

    The first iteration never produces an empty cluster.
    """
    rule = _Rule(initial_centroids)
    means, sizes, _ = _run_lloyd_step(features_df, rule)
    for iteration in range(1, MAX_ITERATIONS + 1):
        next_rule = _Rule(means, sizes if iteration < EXPLORATION_ITERATIONS else None)
        next_means, next_sizes, reassigned_fraction = _run_lloyd_step(
            features_df, next_rule, previous=rule
        )
        converged = (reassigned_fraction <= CONVERGENCE_TOLERANCE) & (
            next_rule.sizes is None
        )
        active = ~converged & next_sizes.all(axis=1)
        if iteration == MAX_ITERATIONS and active.any():
            log.warning(
                "%d k-means starts did not converge in %d passes",
                active.sum(),
                MAX_ITERATIONS,
            )
            active[:] = False
        for restart in np.flatnonzero(~active):
            between_ss = sizes[restart] @ np.square(means[restart]).sum(axis=1)
            yield _ClusteringResult(
                converged[restart], between_ss, rule.only([restart]), means[[restart]]
            )
        if not active.any():
            return
        rule = next_rule.only(active)
        means = next_means[active]
        sizes = next_sizes[active]


def cluster(
    features_df: DataFrame, n_features: int, n_clusters: int, n_starts: int, seed: int
) -> tuple[DataFrame, np.ndarray] | None:
    """Run k-means. Return each ``subject_id``'s ``cluster`` and ``distance`` to its mean, and the cluster means as rows.

    Returns ``None`` if ``features`` has fewer than ``n_clusters`` distinct values.
    """
    batch_size = max(1, MAX_CENTROID_CELLS // max(1, n_clusters * n_features))
    batches = (
        range(n_starts)[offset : offset + batch_size]
        for offset in range(0, n_starts, batch_size)
    )
    inits = (
        _init_centroids(features_df, n_features, n_clusters, restarts, seed)
        for restarts in batches
    )
    valid_inits = takewhile(lambda init: init is not None, inits)
    best = max(
        (run for init in valid_inits for run in _run_restarts(features_df, init)),
        key=_ClusteringResult.merit,
        default=None,
    )
    if best is None:
        return None
    rule, means = best.rule, best.means

    def assign_clusters(features: pa.Array) -> pa.Array:
        rows = to_numpy(features)
        (labels,) = rule.assign(rows)
        return to_struct(
            cluster=labels, distance=np.linalg.norm(rows - means[0, labels], axis=1)
        )

    assigned = features_df.select(
        "subject_id",
        F.arrow_udf(assign_clusters, _MEMBERSHIP_SCHEMA)("features").alias(
            "membership"
        ),
    )
    return assigned.select("subject_id", "membership.*"), means[0]
