"""Permutation tests (Freedman and Lane, 1983): permute the residuals of the model without the group term.

Pairing residuals with permuted design rows gives the same fits as permuting the residuals, so only
the narrow design matrix has to move. A sample that fits in one block is permuted within its task.
Larger samples use a separate keyed permutation of all subject positions for each draw. A task receives
the design rows once, regardless of the number of permutations, and uses the keys to compute which rows
each permutation maps to its own positions. In both cases the permutations are mutually independent.
"""

from collections.abc import Callable
from dataclasses import replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from edgewise.functions.distributions import f_upper_tail
from edgewise.functions.numeric import ROUNDING_TOLERANCE
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.strips import pack_edges
from edgewise.functions.triangle import EDGE_KEY
from edgewise.inference.tiles import DesignSlice, Tiling
from edgewise.operators.graphs import describe_components, measure_stacks
from edgewise.operators.regression import TestedEdges
from edgewise.operators.squares import symmetrize_edges
from edgewise.runtime import join_group_summary, create_local_table, materialize

N_PERMUTATIONS = 1000
FEISTEL_ROUNDS = 8

# Ensures that a permutation tying with the observed statistic is counted despite rounding error.
_TIE_TOLERANCE_FACTOR = "(1 - 1e-9)"

# Maps a band of edges to output columns. Takes ``roi_i``, ``roi_j`` and two (draw, edge) arrays: the
# sum of squares explained by the last term, and the mean squared error.
PermutationSummary = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


def _f_stats(explained: np.ndarray, error: np.ndarray) -> np.ndarray:
    return np.divide(
        explained, error, out=np.where(explained > 0, np.inf, 0.0), where=error > 0
    )


def keyed_permutation(
    positions: np.ndarray, n_positions: int, key: list[int], inverse: bool = False
) -> np.ndarray:
    """Map ``positions`` through a random permutation of ``range(n_positions)`` without computing all of it.

    Uses a Feistel network with cycle walking: out-of-range values are mapped again (Black and Rogaway, 2002).
    With ``inverse``, returns the positions that map to the given ones.
    """
    half_bits = (max(n_positions - 1, 255).bit_length() + 1) // 2
    round_tables = np.random.default_rng(key).integers(
        1 << half_bits, size=(FEISTEL_ROUNDS, 1 << half_bits)
    )
    permuted = np.array(positions)
    pending = np.arange(len(positions))
    while len(pending):
        left, right = np.divmod(permuted[pending], 1 << half_bits)
        for table in round_tables[::-1] if inverse else round_tables:
            left, right = (
                (right ^ table[left], left) if inverse else (right, left ^ table[right])
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= n_positions]
    return permuted


def _plan_tiling(tested: TestedEdges, n_permutations: int) -> Tiling:
    """Plan tiles for one sum per permutation and independent term. Their blocks depend only on the design."""
    fit = tested.fits.select("whitener").first()
    return Tiling.of(
        tested.design.n_rows,
        tested.n_edges,
        n_permutations * sum(map(any, fit.whitener[1:])) if fit else 1,
    )


def fit_permutations(
    tested: TestedEdges,
    n_permutations: int,
    seed: int,
    summary_fn: PermutationSummary,
    schema: str,
    subject_positions: DataFrame | None = None,
) -> DataFrame:
    """Refit every edge under every permutation (``draw``) and apply ``summary_fn`` to each band of edges.

    Pass ``subject_positions`` to reuse an existing result of ``Tiling.deal_seats``.
    """
    if tested.n_edges == 0:
        return create_local_table(tested.spark, [], schema)
    whitener, dof = tested.fits.select("whitener", "df").first()
    # Residuals sum to zero in any order, so the intercept explains nothing and is left out.
    basis = np.array([row for row in whitener[1:] if any(row)])
    tiling = _plan_tiling(tested, n_permutations)
    n_subjects = tiling.n_subjects
    n_blocks = tiling.n_blocks

    def sum_squares(residuals: np.ndarray) -> np.ndarray:
        return np.broadcast_to(
            np.square(residuals).sum(axis=0), (n_permutations, residuals.shape[1])
        )

    def single_block_kernel(
        _block: int, design: np.ndarray, _design_slice: None
    ) -> Callable[[np.ndarray], np.ndarray]:
        permutations = np.random.default_rng(seed).permuted(
            np.tile(np.arange(len(design)), (n_permutations, 1)), axis=1
        )
        columns = basis @ design.T
        return lambda residuals: np.stack(
            [
                sum_squares(residuals),
                *(column.take(permutations) @ residuals for column in columns),
            ]
        )

    def multi_block_kernel(
        block: int, design: np.ndarray, design_slice: DesignSlice
    ) -> Callable[[np.ndarray], np.ndarray]:
        block_positions = block + n_blocks * np.arange(len(design))
        weights = np.empty((len(basis), n_permutations, len(block_positions)))
        for draw in range(n_permutations):
            source_positions = keyed_permutation(
                block_positions, n_subjects, [seed, draw], inverse=True
            )
            weights[:, draw] = basis @ design_slice.rows_of(source_positions).T
        # A tile is paired with every design slice, so count its sum of squares only for the first.
        return lambda residuals: np.stack(
            [
                sum_squares(residuals) * (design_slice.first_seat == 0),
                *weights @ residuals,
            ]
        )

    def summarize(
        roi_i: np.ndarray, roi_j: np.ndarray, sums: np.ndarray
    ) -> dict[str, np.ndarray]:
        explained = np.square(sums[1:])
        return summary_fn(
            roi_i, roi_j, explained[-1], (sums[0] - explained.sum(axis=0)) / dof
        )

    subject_positions = (
        tiling.deal_seats(tested.design.rows, seed)
        if subject_positions is None
        else subject_positions
    )
    kernel = multi_block_kernel if n_blocks > 1 else single_block_kernel
    return tiling.sum_over_tiles(
        tested, subject_positions, kernel, summarize, schema, with_shelves=n_blocks > 1
    )


def _add_fwer_pvalues(
    observed: DataFrame, maxima: DataFrame, statistic: str, n_permutations: int
) -> DataFrame:
    """Add ``p``, based on the number of permutations whose ``maximum`` is at least the observed statistic."""
    exceedance_count = f"size(filter(maxima, maximum -> maximum >= {statistic} * {_TIE_TOLERANCE_FACTOR}))"
    rows = join_group_summary(
        observed, maxima.selectExpr("collect_list(maximum) AS maxima")
    )
    return rows.selectExpr(
        "* EXCEPT (maxima)", f"(1 + {exceedance_count}) / {n_permutations + 1}d AS p"
    )


def max_t_test(
    tested: TestedEdges, n_permutations: int = N_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Return each edge's ``t_stat`` and ``p_fwer``, based on the maximum absolute t of each permutation."""

    def compute_max_f(
        _i: np.ndarray, _j: np.ndarray, explained: np.ndarray, error: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "draw": np.arange(n_permutations),
            "f_stat": _f_stats(explained, error).max(axis=1, initial=0),
        }

    band_maxima = fit_permutations(
        tested, n_permutations, seed, compute_max_f, "draw bigint, f_stat double"
    )
    maxima = band_maxima.groupBy("draw").agg(
        *aliased_columns(maximum="sqrt(max(f_stat))")
    )
    with_pvalues = _add_fwer_pvalues(
        tested.fits.select(*EDGE_KEY, "t_stat"), maxima, "abs(t_stat)", n_permutations
    )
    return with_pvalues.withColumnRenamed("p", "p_fwer")


def component_size_test(
    tested: TestedEdges,
    edge_alpha: float = 0.001,
    n_permutations: int = N_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Compute the network-based statistic (Zalesky et al., 2010) for the edges with p below ``edge_alpha``.

    Each connected component's edge count is compared with that of each permutation's largest component.
    """
    alpha_sql = literal(float(edge_alpha))
    # No t distribution has lighter tails than the normal, so this prefilter avoids most exact p-value computations.
    normal_bound = NormalDist().inv_cdf(1 - edge_alpha / 2) ** 2

    def select_candidates(
        roi_i: np.ndarray, roi_j: np.ndarray, explained: np.ndarray, error: np.ndarray
    ) -> dict[str, np.ndarray]:
        f_stats = _f_stats(explained, error)
        draw, edge = np.nonzero(f_stats > normal_bound)
        return {
            "draw": draw,
            "roi_i": roi_i[edge],
            "roi_j": roi_j[edge],
            "f_stat": f_stats[draw, edge],
        }

    candidates = fit_permutations(
        tested,
        n_permutations,
        seed,
        select_candidates,
        "draw bigint, roi_i int, roi_j int, f_stat double",
    )
    exact_pvalue = f_upper_tail("f_stat", "1", "df")
    permuted_edges = join_group_summary(
        candidates, tested.fits.selectExpr("max(df) AS df")
    ).filter(f"{exact_pvalue} < {alpha_sql}")
    observed_edges = tested.fits.filter(f"pvals < {alpha_sql}").selectExpr(
        "-1 AS draw", *EDGE_KEY
    )
    graphs = materialize(observed_edges.union(permuted_edges.select("draw", *EDGE_KEY)))
    components = materialize(
        describe_components(graphs, ["draw"], tested.n_edges).filter("roi = component")
    )
    maxima = (
        components.filter("draw >= 0")
        .groupBy("draw")
        .agg(*aliased_columns(maximum="max(n_edges)"))
    )
    observed = components.filter("draw = -1").select(
        "component", "n_regions", "n_edges"
    )
    return _add_fwer_pvalues(
        observed, maxima, "n_edges", n_permutations
    ).withColumnRenamed("p", "p_component")


def _standardize_profiles(
    stack: np.ndarray, rois: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Centre each subject's region profiles, scale them to unit norm and pack them as (region, other region) strips."""
    present = ~np.isnan(stack)
    # Subtract one of the profile's own values first, so a constant profile reduces to rounding error.
    offsets = stack - np.take_along_axis(
        stack, present.argmax(axis=2, keepdims=True), axis=2
    )
    centred = (
        offsets
        - (np.nansum(offsets, axis=2) / np.maximum(present.sum(axis=2), 1))[:, :, None]
    )
    has_variance = (np.abs(offsets) > ROUNDING_TOLERANCE * np.abs(stack)).any(axis=2)
    norms = np.where(
        has_variance, np.sqrt(np.nansum(np.square(centred), axis=2)), np.inf
    )
    subject, row, column = np.nonzero(present)
    return pack_edges(
        subject, rois[row], rois[column], centred[present] / norms[subject, row]
    )


def _sum_by_region(
    roi: np.ndarray, _: np.ndarray, explained: np.ndarray, error: np.ndarray
) -> dict[str, np.ndarray]:
    regions = np.unique(roi)
    membership = (roi[:, None] == regions).astype(float)
    draw, region = np.meshgrid(np.arange(len(explained)), regions, indexing="ij")
    columns = {
        "draw": draw,
        "roi": region,
        "explained": explained @ membership,
        "error": error @ membership,
    }
    return {name: values.ravel() for name, values in columns.items()}


def profile_test(
    tested: TestedEdges, n_permutations: int = N_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Run multivariate distance matrix regression (Shehzad et al., 2014) on each region's connectivity profile.

    Correlation distance is Euclidean distance between standardized profiles. The pseudo-F is therefore
    a ratio of sums of squares over the profile, and no subject-by-subject matrix is needed.
    """
    regions = (
        symmetrize_edges(tested.fits)
        .groupBy("roi")
        .agg(*aliased_columns(n_edges="count(*)"))
    )
    strip_types = {
        "roi_i": "int",
        "first_j": "int",
        "means": "array<double>",
        "filled": "int",
    }
    # Profiles are twice the size of the values, so attach subject positions first to avoid shuffling them for a join.
    subject_positions = _plan_tiling(tested, n_permutations).deal_seats(
        tested.design.rows, seed
    )
    with_positions = tested.with_design(replace(tested.design, rows=subject_positions))
    profiles = measure_stacks(
        with_positions.strips(),
        subject_positions.columns,
        _standardize_profiles,
        **strip_types,
    )
    profile_edges = TestedEdges.fit(with_positions.design, materialize(profiles))

    def compute_pseudo_f(fits: DataFrame, *keys: str) -> DataFrame:
        ratio = "CASE WHEN error > 0 THEN explained / error WHEN explained > 0 THEN double('inf') ELSE 0d END"
        totals = fits.groupBy(*keys, "roi").agg(
            *aliased_columns(explained="sum(explained)", error="sum(error)")
        )
        return totals.select(*keys, "roi", "error", *aliased_columns(f=ratio))

    fits = profile_edges.fits.select(
        *aliased_columns(
            roi="roi_i",
            explained="pow(element_at(projections, -1), 2)",
            error="sse / df",
        )
    )
    observed = (
        compute_pseudo_f(fits).filter("error > 0").selectExpr("roi", "f AS pseudo_f")
    )
    schema = "draw bigint, roi int, explained double, error double"
    permuted = compute_pseudo_f(
        fit_permutations(
            profile_edges,
            n_permutations,
            seed,
            _sum_by_region,
            schema,
            subject_positions,
        ),
        "draw",
    )
    return (
        regions.filter("n_edges >= 3")
        .join(observed, "roi")
        .join(permuted, "roi")
        .groupBy("roi", "n_edges", "pseudo_f")
        .agg(
            *aliased_columns(
                p_perm=f"(1 + count_if(f >= pseudo_f * {_TIE_TOLERANCE_FACTOR})) / {n_permutations + 1}d"
            )
        )
    )
