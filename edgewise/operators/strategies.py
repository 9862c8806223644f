"""Compare denoising strategies by their significant edges and residual head motion."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.arrays import to_numpy
from edgewise.functions.numeric import pearson
from edgewise.functions.sql import literal_array, aliased_columns
from edgewise.operators.fdr import is_significant
from edgewise.operators.findings import direction_count_aggregates
from edgewise.operators.ranking import exact_median
from edgewise.runtime import materialize
from edgewise.sources.atlas import Atlases


def _compute_agreement_sums(
    effects: np.ndarray, significant: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce (edge, strategy) arrays, NaN where untested, to (strategy, strategy) aggregates over shared edges."""
    is_tested = ~np.isnan(effects)
    tested_flags = is_tested.astype(float)
    values = np.nan_to_num(effects)
    significant_flags = np.nan_to_num(significant)
    marginal_stats = {
        "sum": values.T @ tested_flags,
        "squares": np.square(values).T @ tested_flags,
        "n": significant_flags.T @ tested_flags,
        "low": np.array(
            [np.nanmin(effects[mask], axis=0, initial=np.inf) for mask in is_tested.T]
        ).T,
        "high": np.array(
            [np.nanmax(effects[mask], axis=0, initial=-np.inf) for mask in is_tested.T]
        ).T,
    }
    return (
        {
            "n_edges": tested_flags.T @ tested_flags,
            "products": values.T @ values,
            "n_both": significant_flags.T @ significant_flags,
        }
        | {f"{name}_a": matrix for name, matrix in marginal_stats.items()}
        | {f"{name}_b": matrix.T for name, matrix in marginal_stats.items()}
    )


def compute_pairwise_agreement(
    sweep: DataFrame, strategies: Sequence[str]
) -> DataFrame:
    """Compute the effect correlation and the overlap of findings on shared edges for each pair of ``strategies``.

    Pivoting to one column per strategy turns all the sums into matrix products over batches of edges,
    which avoids a self-join of the sweep.
    """
    strategies_sql = literal_array(sorted(strategies))
    index_a, index_b = np.triu_indices(len(strategies), k=1)
    columns = list(_compute_agreement_sums(np.zeros((1, 1)), np.zeros((1, 1))))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            totals = _compute_agreement_sums(
                to_numpy(batch["effects"]), to_numpy(batch["found"])
            )
            yield pa.record_batch(
                {"a": index_a, "b": index_b}
                | {column: totals[column][index_a, index_b] for column in columns}
            )

    def build_strategy_array(field: str) -> str:
        return f"transform({strategies_sql}, name -> tests[name].{field})"

    test_struct_sql = (
        f"struct(stand_betas AS effect, double({is_significant()}) AS found)"
    )
    test_map_sql = (
        f"map_from_entries(collect_list(struct(strategy, {test_struct_sql})))"
    )
    tests_by_edge = (
        sweep.filter("pvals IS NOT NULL")
        .groupBy("edge_index")
        .agg(*aliased_columns(tests=test_map_sql))
    )
    merge_functions = {"low": "min", "high": "max"}
    pair_stats = (
        tests_by_edge.select(
            *aliased_columns(
                effects=build_strategy_array("effect"),
                found=build_strategy_array("found"),
            )
        )
        .mapInArrow(
            aggregate_batches,
            ", ".join(
                ["a bigint", "b bigint", *(f"{column} double" for column in columns)]
            ),
        )
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                **{
                    column: f"{merge_functions.get(column[:-2], 'sum')}({column})"
                    for column in columns
                }
            )
        )
    )
    variance_product_sql = (
        "(n_edges * squares_a - sum_a * sum_a) * (n_edges * squares_b - sum_b * sum_b)"
    )
    return pair_stats.select(
        *aliased_columns(
            strategy_a=f"{strategies_sql}[int(a)]",
            strategy_b=f"{strategies_sql}[int(b)]",
            n_edges="bigint(n_edges)",
            effect_r=f"""CASE WHEN low_a < high_a AND low_b < high_b
                         THEN try_divide(n_edges * products - sum_a * sum_b, sqrt({variance_product_sql})) END""",
            **{count: f"bigint({count})" for count in ("n_a", "n_b", "n_both")},
            dice="try_divide(2 * n_both, n_a + n_b)",
        )
    )


def compute_edge_consensus(sweep: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the strategies under which each of ``edges`` is significant, and summarize the range of effects."""
    count_aggregates = direction_count_aggregates()
    edge_stats = (
        sweep.filter("pvals IS NOT NULL")
        .groupBy("edge_index")
        .agg(
            *aliased_columns(
                **count_aggregates,
                min_effect="min(stand_betas)",
                median_effect="median(stand_betas)",
                max_effect="max(stand_betas)",
            )
        )
    )
    return edges.join(edge_stats, "edge_index", "left").fillna(
        0, list(count_aggregates)
    )


def compare_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two versions of a sweep and label each edge's finding ``kept``, ``gained``, ``lost`` or ``none``."""
    join_keys = ["strategy", "edge_index"]
    previous_results = before.select(
        *join_keys, *aliased_columns(betas_before="betas", qval_before="qval")
    )
    significant_before = is_significant("qval_before")
    significant_after = is_significant("qval")
    return previous_results.join(
        after.select(*join_keys, "betas", "qval"), join_keys, "full"
    ).selectExpr(
        "*",
        f"IF({significant_before}, IF({significant_after}, 'kept', 'lost'), IF({significant_after}, 'gained', 'none')) AS finding",
    )


def compute_residual_motion(averages: DataFrame, atlases: Atlases) -> DataFrame:
    """Summarize each strategy's edge correlations with ``mean_fd`` across subjects (QC-FC) and their distance dependence.

    Head motion inflates short connections most, so good denoising brings both metrics close to 0.
    """
    correlations = materialize(
        averages.groupBy("strategy", "atlas", "edge_index")
        .agg(*aliased_columns(r=pearson("mean_fd", "value", min_pairs=3)))
        .filter("r IS NOT NULL")
    )
    distance_sql = "sqrt(pow(x_i - x_j, 2) + pow(y_i - y_j, 2) + pow(z_i - z_j, 2))"
    summary = (
        atlases.describe(atlases.locate(correlations), x="x", y="y", z="z")
        .selectExpr("strategy", "r", f"{distance_sql} AS distance")
        .groupBy("strategy")
        .agg(
            *aliased_columns(
                n_edges="count(*)",
                mean_r="avg(r)",
                distance_r=pearson("r", "distance", min_pairs=3),
            )
        )
    )
    medians = exact_median(correlations, "abs(r)", ["edge_index"], by=["strategy"])
    return summary.join(medians.withColumnRenamed("median", "median_abs_r"), "strategy")
