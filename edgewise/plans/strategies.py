"""Jobs that compare denoising strategies and incrementally update a strategy sweep."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.incremental.sweeps import STRATEGIES_PER_BATCH, SweepStore
from edgewise.operators.averaging import sum_member_strips, explode_strips
from edgewise.operators.cohort import aggregate_qc_metrics, select_cohort
from edgewise.operators.strategies import (
    compare_findings,
    compute_edge_consensus,
    compute_pairwise_agreement,
    compute_residual_motion,
)
from edgewise.operators.study import DEFAULT_STUDY, Study
from edgewise.operators.study_batch import StudyBatch
from edgewise.runtime import materialize, resolve_output_folder
from edgewise.sources.archive import (
    DEFAULT_ATLAS,
    Archive,
    open_archive,
    build_scope_predicate,
)
from edgewise.sources.runs import CONNECTOME_KEYS


def resume_sweep(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    strategies_per_batch: int = STRATEGIES_PER_BATCH,
) -> DataFrame:
    """Resume the sweep in ``output_dir``, skipping completed strategies, and return an overview of all strategies."""
    archive = open_archive(spark, source)
    store = SweepStore(spark, resolve_output_folder(spark, output_dir, "sweep"), study)
    store.sync(archive, archive.strategies, strategies_per_batch)
    return store.overview()


def refresh_sweep(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    strategies_per_batch: int = STRATEGIES_PER_BATCH,
) -> DataFrame:
    """Rerun the stored strategies that have new files, and return the findings that were gained or lost."""
    archive = open_archive(spark, source)
    store = SweepStore(spark, resolve_output_folder(spark, output_dir, "sweep"), study)
    previous_results = materialize(store.results())
    store.sync(archive, archive.strategies, strategies_per_batch)
    return compare_findings(previous_results, store.results())


def strategy_agreement(
    spark: SparkSession, source: str | Archive, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise agreement on effects and significant edges between successfully fitted strategies."""
    archive = open_archive(spark, source)
    outcomes, results = StudyBatch(archive, study.across(archive.strategies)).run()
    return compute_pairwise_agreement(
        results,
        [
            variant.strategy
            for variant, outcome in outcomes.items()
            if outcome.status == "ok"
        ],
    )


def strategy_consensus(
    spark: SparkSession, source: str | Archive, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how robust each edge's group difference is to the choice of strategy."""
    archive = open_archive(spark, source)
    edges = archive.atlases.label_edges(archive.atlases.edges(study.atlas)).select(
        "edge_index", "label_i", "label_j"
    )
    return compute_edge_consensus(
        StudyBatch(archive, study.across(archive.strategies)).results(), edges
    )


def strategy_motion_benchmark(
    spark: SparkSession, source: str | Archive, atlas: str = DEFAULT_ATLAS
) -> DataFrame:
    """Measure residual head motion effects in each strategy's connectomes."""
    archive = open_archive(spark, source)
    scope_predicate = build_scope_predicate(archive.strategies, atlas)
    matrices = archive.stored_matrices(scope_predicate)
    qc_metrics = aggregate_qc_metrics(archive.motion(scope_predicate), matrices)
    cohort = materialize(
        select_cohort(archive.phenotype, qc_metrics).select(*CONNECTOME_KEYS, "mean_fd")
    )
    averages = explode_strips(
        sum_member_strips(matrices, cohort, cohort.count(), row_bytes=8)
    )
    return (
        archive.table("strategies")
        .join(
            cohort.groupBy("strategy").agg(*aliased_columns(n_subjects="count(*)")),
            "strategy",
            "left",
        )
        .join(compute_residual_motion(averages, archive.atlases), "strategy", "left")
        .fillna(0, ["n_subjects", "n_edges"])
        .select(
            "strategy", "n_subjects", "n_edges", "median_abs_r", "mean_r", "distance_r"
        )
    )
