"""False discovery rate control (Benjamini and Hochberg, 1995) for families of any size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns, over, preceding_rows_window
from edgewise.operators import ranking

SIGNIFICANCE_LEVEL = 0.05


def is_significant(qval_col: str = "qval") -> str:
    """Return a SQL predicate for q <= 0.05 that tolerates rounding error in ``m * p / rank`` and is false for null."""
    return f"coalesce(round({qval_col}, 10) <= {literal(SIGNIFICANCE_LEVEL)}, false)"


def _apply_step_up(
    tests: DataFrame, partition_cols: Sequence[str], name: str
) -> DataFrame:
    """Add q-values as the running minimum of ``m * p / rank``, by descending p-value within each window partition.

    Rows must have ``_n_tests`` (the family's test count), ``_top_rank`` (the partition's highest rank) and
    ``_floor`` (the minimum ``p / rank`` in the family's higher partitions).
    """
    descending_order = ["pvals DESC"]
    running_min = f"least(min(_ratio) {over(partition_cols, descending_order, 'ROWS UNBOUNDED PRECEDING')}, _floor)"
    ratios = tests.selectExpr(
        "*",
        f"try_divide(pvals, _top_rank + 1 - rank() {over(partition_cols, descending_order)}) AS _ratio",
    )
    return ratios.selectExpr(
        "* EXCEPT (_n_tests, _top_rank, _floor, _ratio)",
        f"CASE WHEN pvals IS NOT NULL THEN least(_n_tests * {running_min}, 1d) END AS {name}",
    )


def _add_qvalues_single_task(
    tests: DataFrame, family: Sequence[str], name: str
) -> DataFrame:
    partition_cols = [*family, "_untested"]
    n_tests = f"count(*) {over(partition_cols, ['pvals DESC'], 'ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"
    tests_with_counts = tests.selectExpr("*", "pvals IS NULL AS _untested").selectExpr(
        "*",
        f"{n_tests} AS _n_tests",
        f"{n_tests} AS _top_rank",
        "double(NULL) AS _floor",
    )
    return _apply_step_up(tests_with_counts, partition_cols, name).drop("_untested")


def add_qvalues_in_slices(
    tests: DataFrame, key: Sequence[str], family: Sequence[str] = (), name: str = "qval"
) -> DataFrame:
    """Add q-values like ``add_qvalues``, range-partitioning large families so that no task sorts an entire family.

    Tied p-values are also split across slices, by ``key``. The result is still exact: the last tied row
    gets the true rank, and the running minimum propagates its ratio to the others.
    """
    # Keep negative ties in one slice, because there the first tied row would have the lowest ratio.
    order_by = [
        "coalesce(pvals, double('inf'))",
        f"IF(pvals < 0, 0, xxhash64({', '.join(key)}))",
    ]
    sliced_tests = ranking.range_partition_groups(
        tests, family, order_by, uncut="pvals < 0"
    )
    partition_cols = ["_slice", *family]
    slice_stats = sliced_tests.groupBy(*partition_cols).agg(
        *aliased_columns(lowest="min(pvals / (_position + 1))", n="count(pvals)")
    )
    step_up_cols = aliased_columns(
        _n_tests=f"sum(n) {over(family)}",
        _top_rank=f"sum(n) {over(family, ['_slice'])}",
        _floor=f"min(lowest) {preceding_rows_window(family, ['_slice DESC'])}",
    )
    # The window over each slice reuses this join's shuffle.
    tests_with_stats = sliced_tests.join(
        slice_stats.select(*partition_cols, *step_up_cols).hint("shuffle_hash"),
        partition_cols,
    )
    return _apply_step_up(tests_with_stats, partition_cols, name).drop(
        "_slice", "_position", "_total"
    )


def add_qvalues(
    tests: DataFrame,
    key: Sequence[str],
    family: Sequence[str] = (),
    name: str = "qval",
    largest_family: int | None = None,
) -> DataFrame:
    """Add the q-value of ``pvals`` within each family. Null p-values stay null and are not counted.

    ``key`` uniquely identifies a test within its family. Unless ``largest_family`` guarantees that every
    family fits in one task, family sizes are computed first, so ``tests`` should be cheap to read twice.
    """
    small_family_fn = partial(_add_qvalues_single_task, family=family, name=name)
    if largest_family is not None and largest_family <= ranking.MAX_GROUP_ROWS:
        return small_family_fn(tests)
    large_family_fn = partial(add_qvalues_in_slices, key=key, family=family, name=name)
    return ranking.dispatch_by_group_size(
        tests, family, small_family_fn, large_family_fn
    )


def find_cutoffs(
    tests: DataFrame, family: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return a p-value ``cutoff`` per family that controls the FDR at ``alpha``, without sorting the tests.

    The step-up procedure runs on a histogram with 2% wide bins. The largest p-value in each bin has an exact
    rank, so the cutoff is conservative, but includes every discovery the exact procedure makes at 98% of ``alpha``.
    """
    alpha_sql = literal(float(alpha))
    log_bin = f"CASE WHEN pvals <= {alpha_sql} THEN floor(log(1.02, greatest(pvals, 1e-300))) END"
    bins = tests.groupBy(*family, *aliased_columns(bin=log_bin)).agg(
        *aliased_columns(n="count(pvals)", top="max(pvals)")
    )
    ranked_bins = bins.select(
        "*",
        *aliased_columns(
            rank=f"sum(n) {over(family, ['top NULLS LAST'])}",
            n_tests=f"sum(n) {over(family)}",
        ),
    )
    step_up_filter = f"FILTER (WHERE top * n_tests <= {alpha_sql} * rank)"
    return ranked_bins.groupBy(*family).agg(
        *aliased_columns(
            n_tests="sum(n)",
            cutoff=f"CASE WHEN sum(n) > 0 THEN greatest(max(top) {step_up_filter}, 0d) END",
            n_discoveries=f"coalesce(max(rank) {step_up_filter}, 0)",
        )
    )
