"""Streaming jobs that process all available data in their input tables and then stop.

Pass the same ``output_dir`` to resume from the previous run. To run a job continuously, instantiate
its class from ``edgewise.streaming`` and call ``start(every=...)``.
"""

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.groups import DEFAULT_COMPARISON, Comparison
from edgewise.runtime import resolve_output_folder
from edgewise.sources.archive import DEFAULT_ATLAS, stream_archive
from edgewise.sources.tables import read_table, stream_table
from edgewise.streaming.files import FilePairing, MatrixIngest
from edgewise.streaming.motion import CohortTracker, SubjectMotionMonitor, SiteMonitor
from edgewise.streaming.results import IncrementalStudy


def stream_ingest_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and ingest matrices as they arrive from sites, and return a monthly summary of all files."""
    job = MatrixIngest(
        stream_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "ingest"),
    )
    job.catch_up()
    return job.monthly_account()


def stream_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each incoming matrix with its sidecar, and flag runs that are still unmatched after one day."""
    job = FilePairing(
        stream_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "pairing"),
    )
    job.catch_up()
    return job.runs()


def stream_motion_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each subject's motion QC status as sidecars arrive."""
    job = SubjectMotionMonitor(
        stream_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "motion"),
    )
    job.catch_up()
    return job.verdicts()


def stream_site_motion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor head motion and failure rates per site and week, counting late-arriving files separately."""
    job = SiteMonitor(
        stream_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "sites"),
    )
    job.catch_up()
    return job.weeks()


def stream_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    atlas: str = DEFAULT_ATLAS,
) -> DataFrame:
    """Update each strategy's cohort as sidecars and matrices arrive independently."""
    job = CohortTracker(
        stream_archive(spark, data_dir),
        resolve_output_folder(spark, output_dir, "cohorts"),
        atlas,
    )
    job.catch_up()
    return job.members()


def stream_edge_glm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    comparison: Comparison = DEFAULT_COMPARISON,
) -> DataFrame:
    """Incrementally update the case-control results as new biobank scans arrive."""
    job = IncrementalStudy(
        stream_table(spark, data_dir, "bank_edges"),
        resolve_output_folder(spark, output_dir, "running-study"),
        read_table(spark, data_dir, "bank_subjects"),
        comparison,
    )
    job.catch_up()
    return job.results()
