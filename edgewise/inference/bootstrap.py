"""Percentile bootstrap of each edge's effect, with resampling at the subject level.

Resamples are represented as per-subject counts, so the data is never copied. Each subject block regenerates
its counts from the seed by sampling the number of draws in the block, then assigning those draws to subjects.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.gram import factorize
from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.inference.tiles import (
    DesignSlice,
    Tiling,
    iter_design_blocks,
    pack_blocks,
)
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import collect_bounded

N_RESAMPLES = 2000


def _count_block_draws(
    block_sizes: np.ndarray, block: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Sample the number of draws in ``block`` for each resample by repeated binomial splitting.

    Each split is seeded by its block range, so blocks that share a split get the same result.
    """
    start = 0
    end = len(block_sizes)
    n_draws = np.full(n_resamples, block_sizes.sum())
    while end - start > 1:
        middle = (start + end) // 2
        left_fraction = block_sizes[start:middle].sum() / block_sizes[start:end].sum()
        n_left_draws = np.random.default_rng([seed, start, end]).binomial(
            n_draws, left_fraction
        )
        if block < middle:
            end, n_draws = middle, n_left_draws
        else:
            start, n_draws = middle, n_draws - n_left_draws
    return n_draws


def resample_counts(
    block_sizes: np.ndarray, block: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the bootstrap counts for ``block``, with one row per resample and one column per subject."""
    n_draws = _count_block_draws(block_sizes, block, n_resamples, seed)
    block_size = block_sizes[block]
    indices = np.random.default_rng([seed, block, block + 1]).integers(
        block_size, size=n_draws.sum()
    )
    indices += np.repeat(np.arange(n_resamples) * block_size, n_draws)
    return (
        np.bincount(indices, minlength=n_resamples * block_size)
        .reshape(n_resamples, block_size)
        .astype(float)
    )


def _compute_contrasts(
    assignments_df: DataFrame,
    block_sizes: np.ndarray,
    n_terms: int,
    n_resamples: int,
    seed: int,
) -> dict[int, list[float]]:
    """Return the last row of ``(X'X)^-1`` for each resample in which the last term is estimable."""

    def compute_weighted_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resample_ids, term_ids = np.divmod(
            np.arange(n_resamples * n_terms, dtype=np.int32), np.int32(n_terms)
        )
        for block, design in iter_design_blocks(batches):
            counts = resample_counts(block_sizes, block, n_resamples, seed)
            columns = {
                f"cell_{k}": (counts @ (design * design[:, [k]])).ravel()
                for k in range(n_terms)
            }
            yield pa.record_batch({"draw": resample_ids, "term": term_ids, **columns})

    gram_columns = [f"cell_{k}" for k in range(n_terms)]
    schema = ", ".join(
        ["draw int", "term int", *(f"{column} double" for column in gram_columns)]
    )
    grams_df = (
        pack_blocks(assignments_df)
        .mapInArrow(compute_weighted_grams, schema)
        .groupBy("draw", "term")
        .agg(
            *aliased_columns(
                line=f"array({', '.join(f'sum({column})' for column in gram_columns)})"
            )
        )
        .groupBy("draw")
        .agg(*aliased_columns(gram="sort_array(collect_list(struct(term, line))).line"))
    )
    last_rows_df = grams_df.select("draw", factorize("gram")).selectExpr(
        "draw", "element_at(factors.whitener, -1)"
    )
    last_rows = sorted(collect_bounded(last_rows_df, n_resamples, "resamples"))
    return {
        resample_id: [row[-1] * value for value in row]
        for resample_id, row in last_rows
        if row[-1] > 0
    }


def percentile_intervals(
    tested_edges: TestedEdges,
    confidence_level: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each edge's ``betas`` with ``ci_low`` and ``ci_high``, excluding resamples that have no estimate."""
    estimates_df = tested_edges.fits.select(*EDGE_KEY, "betas")
    if tested_edges.n_edges == 0:
        return estimates_df.selectExpr(
            "*", "double(NULL) AS ci_low", "double(NULL) AS ci_high"
        )
    tiling = Tiling.of(tested_edges.design.n_rows, tested_edges.n_edges, n_resamples)
    assignments_df = tiling.deal_seats(tested_edges.design.rows, seed)
    block_sizes = tiling.block_sizes()
    contrasts = _compute_contrasts(
        assignments_df, block_sizes, tested_edges.design.width, n_resamples, seed
    )
    valid_resamples = list(contrasts)
    contrast_rows = np.array(list(contrasts.values()))

    def make_block_estimator(
        block: int, design: np.ndarray, _: DesignSlice | None
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the block's contribution to each resample's last coefficient.

        It can use residuals because subtracting the other terms' fitted values leaves that coefficient unchanged.
        """
        weights = resample_counts(block_sizes, block, n_resamples, seed)[
            valid_resamples
        ] * (contrast_rows @ design.T)
        return lambda residuals: (weights @ residuals)[None]

    def compute_ci_bounds(
        roi_i: np.ndarray, roi_j: np.ndarray, sums: np.ndarray
    ) -> dict[str, np.ndarray]:
        low, high = np.quantile(
            sums[0], [(1 - confidence_level) / 2, (1 + confidence_level) / 2], axis=0
        )
        return {"roi_i": roi_i, "roi_j": roi_j, "ci_low": low, "ci_high": high}

    schema = "roi_i int, roi_j int, ci_low double, ci_high double"
    return estimates_df.join(
        tiling.sum_over_tiles(
            tested_edges,
            assignments_df,
            make_block_estimator,
            compute_ci_bounds,
            schema,
        ),
        list(EDGE_KEY),
    )
