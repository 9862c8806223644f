"""Jobs that build analysis-ready cohorts and averaged connectomes from run files."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.incremental.averages import AverageStore
from edgewise.joins import skew_join
from edgewise.operators.averaging import (
    average_edges,
    sum_member_strips,
    pack_vectors,
    sum_strips,
    explode_strips,
)
from edgewise.operators.cohort import (
    DEFAULT_LIMITS,
    MotionLimits,
    count_matrices,
    aggregate_qc_metrics,
    evaluate_motion_qc,
    screen_subjects,
    select_cohort,
    summarize_sample,
)
from edgewise.operators.design import factor, numeric
from edgewise.operators.groups import Comparison
from edgewise.operators.history import (
    MEMBER_STATUS,
    build_status_history,
    get_statuses_as_of,
)
from edgewise.operators.quality import summarize_edge_coverage
from edgewise.operators.ranking import with_positions
from edgewise.operators.study import DEFAULT_STUDY, Study
from edgewise.runtime import (
    create_local_table,
    fits_broadcast,
    materialize,
    resolve_output_folder,
)
from edgewise.sinks.tables import write_table, write_tables
from edgewise.sources.archive import (
    DEFAULT_ATLAS,
    Archive,
    open_archive,
    build_scope_predicate,
)
from edgewise.sources.matrices import run_edges
from edgewise.sources.phenotype import REQUIRED_COLUMNS, get_extra_sheet_columns
from edgewise.sources.runs import CONNECTOME_KEYS

log = logging.getLogger(__name__)


def motion_qc(
    spark: SparkSession, source: str | Archive, limits: MotionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each subject's head motion QC result and mean motion, per strategy and atlas."""
    return evaluate_motion_qc(open_archive(spark, source).motion(), limits)


def average_runs(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Average each subject's runs into one value per edge, ignoring missing values."""
    averages = average_edges(open_archive(spark, source).matrices())
    return averages.select(*CONNECTOME_KEYS, "edge_index", "value", "n_values")


def update_averages(
    spark: SparkSession, source: str | Archive, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of matrices into the stored averages and report the changes per subject."""
    store = AverageStore(spark, resolve_output_folder(spark, output_dir, "averages"))
    previous_version = store.version()
    log.info("merged %d new matrix files", store.merge(open_archive(spark, source)))
    return store.averages(since=previous_version)


def eligible_subjects(
    spark: SparkSession, source: str | Archive, limits: MotionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the cohort members for each strategy and atlas, with their motion covariate."""
    archive = open_archive(spark, source)
    cohorts = select_cohort(
        archive.phenotype,
        aggregate_qc_metrics(archive.motion(), archive.matrix_checks()),
        limits,
    )
    return cohorts.select(*CONNECTOME_KEYS, *REQUIRED_COLUMNS, "mean_fd", "n_matrices")


def _screen_all_strategies(archive: Archive, atlas: str) -> DataFrame:
    scope = build_scope_predicate(archive.strategies, atlas)
    qc_metrics = aggregate_qc_metrics(
        archive.motion(scope), archive.matrix_checks(scope)
    )
    return screen_subjects(archive.phenotype, qc_metrics, archive.strategies, atlas)


def exclusion_report(
    spark: SparkSession, source: str | Archive, atlas: str = DEFAULT_ATLAS
) -> DataFrame:
    """Return the listed subjects excluded from each strategy's cohort, with the first exclusion reason."""
    screened = _screen_all_strategies(open_archive(spark, source), atlas)
    return screened.filter("reason IS NOT NULL").select("strategy", "subject", "reason")


def sample_summary(
    spark: SparkSession, source: str | Archive, atlas: str = DEFAULT_ATLAS
) -> DataFrame:
    """Count the subjects passing QC per strategy and diagnosis, with their mean age and motion."""
    return summarize_sample(
        _screen_all_strategies(open_archive(spark, source), atlas).filter(
            "status = 'ok'"
        )
    )


def _prefilter_and_parse_matrices(
    archive: Archive, scope: str | None, limits: MotionLimits, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the QC metrics of subjects in the participants sheet, and the parsed matrices.

    Matrix cells are only included for subjects who pass the phenotype and motion checks.
    """
    subject_statuses = archive.phenotype.select("subject", "status").hint(
        "shuffle_hash"
    )
    qc_metrics = materialize(
        aggregate_qc_metrics(archive.motion(scope)).join(subject_statuses, "subject")
    )
    matrices = archive.stored_matrices(
        scope,
        keep,
        cells_for=qc_metrics.filter(f"({limits.exclusion_reason()}) IS NULL"),
    )
    return count_matrices(qc_metrics.drop("status"), matrices), matrices


def build_cohort(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the cohort for the study's strategy and atlas, including all diagnoses.

    Writes ``cohort`` with all participants sheet columns, the members' averaged ``edges``, the
    ``exclusions`` with reasons, and a ``report`` whose status is ``failed`` if the cohort is empty.
    """
    archive = open_archive(spark, source)
    scope = build_scope_predicate([study.strategy], study.atlas)
    qc_metrics, matrices = _prefilter_and_parse_matrices(archive, scope, study.limits)
    screened = materialize(
        screen_subjects(
            archive.phenotype, qc_metrics, [study.strategy], study.atlas, study.limits
        )
    )
    members = screened.filter("reason IS NULL")
    n_listed, n_members = screened.selectExpr(
        "count(*)", "count_if(reason IS NULL)"
    ).first()
    if n_members == 0:
        log.error(
            "none of the %d listed subjects is left for %s on %s",
            n_listed,
            study.strategy,
            study.atlas,
        )

    columns = ["subject", *REQUIRED_COLUMNS, "mean_fd", "n_matrices"]
    strips = sum_member_strips(matrices, members.select(*CONNECTOME_KEYS), n_members)
    report = {
        "status": "ok" if n_members else "failed",
        "n_listed": n_listed,
        "n_members": n_members,
    }
    cohort, *_ = write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "cohort"),
        cohort=members.select(
            *columns,
            *get_extra_sheet_columns(archive.table("participants"), taken=columns),
        ),
        edges=archive.atlases.locate(explode_strips(strips)).select(
            "subject", "edge_index", "roi_i", "roi_j", "value"
        ),
        exclusions=screened.filter("reason IS NOT NULL").select(
            "subject", "participant_id", "reason"
        ),
        report=create_local_table(
            spark, [report], "status string, n_listed bigint, n_members bigint"
        ),
    )
    return cohort.select(columns)


def export_cohort_tables(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Export the study's cohort as biobank tables, so the biobank jobs can also run on data from raw files.

    Pass ``output_dir`` to those jobs as ``data_dir``. Subject IDs are assigned in name order, and
    mean motion is written as ``head_motion``. Returns the subjects table.
    """
    archive = open_archive(spark, source)
    scope = build_scope_predicate([study.strategy], study.atlas)
    qc_metrics, matrices = _prefilter_and_parse_matrices(
        archive, scope, study.limits, keep=["modified_at"]
    )
    cohort = select_cohort(archive.phenotype, qc_metrics, study.limits)
    members = materialize(with_positions(materialize(cohort), [], ["subject"]))
    columns = {
        "subject_id": "position",
        "head_motion": "mean_fd",
        **{column: column for column in REQUIRED_COLUMNS},
    }
    extra_columns = get_extra_sheet_columns(
        archive.table("participants"), taken=columns
    )
    subject_ids = members.selectExpr("subject", "position AS id")
    if fits_broadcast(spark, 64 * members.count()):
        runs = matrices.join(subject_ids.hint("broadcast"), "subject")
    else:
        run_counts = (
            matrices.groupBy("subject").count().join(subject_ids, "subject", "left")
        )
        runs = skew_join(matrices, run_counts, ["subject"], "count").filter(
            "id IS NOT NULL"
        )
    tables = {
        "bank_subjects": members.select(*aliased_columns(**columns), *extra_columns),
        "bank_edges": run_edges(runs, keep=["id", "modified_at"]).select(
            *aliased_columns(
                subject_id="id", run_id="xxhash64(path)", scanned_at="modified_at"
            ),
            *EDGE_KEY,
            "correlation",
        ),
        "atlas_files": archive.table("atlas_files"),
        "default_atlas": create_local_table(
            spark, [{"atlas": study.atlas}], "atlas string"
        ),
    }
    folder = resolve_output_folder(spark, output_dir, "biobank")
    subjects, *_ = write_tables(
        spark, folder, **{f"{name}.parquet": df for name, df in tables.items()}
    )
    return subjects.select(*columns)


def stack_subjects(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Return each cohort member's averaged connectome as an ordered vector, per strategy and atlas."""
    archive = open_archive(spark, source)
    qc_metrics, matrices = _prefilter_and_parse_matrices(archive, None, DEFAULT_LIMITS)
    cohorts = select_cohort(archive.phenotype, qc_metrics)
    return (
        pack_vectors(sum_strips(matrices))
        .join(cohorts.hint("shuffle_hash"), list(CONNECTOME_KEYS))
        .select(
            *(*CONNECTOME_KEYS, "participant_id", "mean_fd", "edges"),
            *aliased_columns(
                n_missing="bigint(size(filter(edges, value -> value IS NULL)))"
            ),
        )
    )


def edge_coverage(
    spark: SparkSession, source: str | Archive, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report untestable edges and missing data in the study's groups, per strategy and atlas."""
    archive = open_archive(spark, source)
    qc_metrics, matrices = _prefilter_and_parse_matrices(archive, None, study.limits)
    cohorts = select_cohort(archive.phenotype, qc_metrics, study.limits)
    comparison = Comparison(
        "diagnosis", study.patient, study.control, (numeric("age"), factor("gender"))
    )
    sample = materialize(comparison.sample(cohorts).select(*CONNECTOME_KEYS, "is_case"))
    return summarize_edge_coverage(
        explode_strips(sum_member_strips(matrices, sample, sample.count(), row_bytes=8))
    )


def cohort_history(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    limits: MotionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write every cohort's ``history``: each subject's membership or exclusion reason, with validity intervals."""
    archive = open_archive(spark, source)
    history = build_status_history(
        archive.phenotype, archive.motion(), archive.matrix_checks(), limits
    )
    return write_table(
        history, resolve_output_folder(spark, output_dir, "history"), "history"
    )


def cohort_as_of(spark: SparkSession, history_dir: str, as_of: datetime) -> DataFrame:
    """Return every cohort's members at ``as_of`` and their membership start times, using only the stored history."""
    snapshot = get_statuses_as_of(spark.read.parquet(f"{history_dir}/history"), as_of)
    return snapshot.filter(f"status = '{MEMBER_STATUS}'").selectExpr(
        *CONNECTOME_KEYS, "valid_from AS member_since"
    )
