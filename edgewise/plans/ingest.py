"""Jobs that ingest and validate an archive's raw files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.operators.quality import audit_file_pairing, profile_motion
from edgewise.runtime import run_concurrently, resolve_output_folder
from edgewise.sinks.tables import write_table
from edgewise.sources.archive import Archive, open_archive
from edgewise.sources.atlas import parse_regions
from edgewise.sources.matrices import malformed_files, run_edges
from edgewise.sources.phenotype import (
    get_rows_with_id,
    get_rejected_rows,
    sheet_number_expr,
    sheet_text_expr,
)


def read_phenotype(
    spark: SparkSession, source: str | Archive, output_dir: str | None = None
) -> DataFrame:
    """Return one typed, validated row per subject. Writes rows that conflict or have no ID to ``quarantine``."""
    archive = open_archive(spark, source)
    rejected = get_rejected_rows(archive.table("participants"), archive.phenotype)
    write_table(
        rejected, resolve_output_folder(spark, output_dir, "phenotype"), "quarantine"
    )
    categorical_exprs = {
        column: sheet_text_expr(column)
        for column in ("site", "machine", "magnetic_field_strength")
    }
    return archive.phenotype.select(
        *(
            "subject",
            "status",
            "n_rows",
            "participant_id",
            "diagnosis",
            "gender",
            "age",
        ),
        *aliased_columns(
            **categorical_exprs, education_years=sheet_number_expr("education_years")
        ),
    )


def read_atlas(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Return each atlas's regions, indexed by their position in its label file."""
    return parse_regions(open_archive(spark, source).table("atlas_files"))


def discover_runs(spark: SparkSession, source: str | Archive) -> DataFrame:
    """List the archive's sidecar and matrix files, keyed by subject, strategy and atlas."""
    return (
        open_archive(spark, source)
        .listing()
        .select("kind", "path", "subject", "strategy", "atlas")
    )


def read_motion(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Return head motion metrics for each run. Unreadable sidecars are flagged rather than dropped."""
    motion = open_archive(spark, source).motion()
    return motion.select(
        "path", "subject", "strategy", "atlas", "readable", "fd_max", "fd_mean"
    )


def validate_matrices(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Validate each matrix against its atlas, and report missing cells, out-of-range values and symmetry."""
    return open_archive(spark, source).matrix_oddities()


def read_matrices(
    spark: SparkSession, source: str | Archive, output_dir: str | None = None
) -> DataFrame:
    """Load all matrices into ``run_edges``, partitioned by strategy and atlas. Malformed files go to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "matrices")
    parsed = open_archive(spark, source).stored_matrices()
    # The data is skewed towards one strategy, so write directly from each task instead of repartitioning.
    edges = run_edges(parsed)
    written_edges, _ = run_concurrently(
        spark,
        partial(
            write_table, edges, folder, "run_edges", divided_by=["strategy", "atlas"]
        ),
        partial(write_table, malformed_files(parsed), folder, "quarantine"),
    )
    return written_edges


def file_pairing_audit(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Report unpaired files, duplicate runs and subjects missing from the sheet, which can silently bias a study."""
    archive = open_archive(spark, source)
    return audit_file_pairing(
        archive.listing(), get_rows_with_id(archive.table("participants"))
    )


def approx_motion_profile(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Estimate subject counts and head motion per site and strategy using sketches, to help choose motion limits."""
    return profile_motion(open_archive(spark, source).motion())
