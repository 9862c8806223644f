"""Precomputed run averages for a biobank, bucketed by subject and shared by all models.

Averaging is the only model step that shuffles the measurements. With precomputed averages, a model reads far fewer
rows and joins them to the design without shuffling them, even if the design is too large to broadcast. A success
marker, written last, records the fingerprint of ``bank_edges``, so stale or incomplete averages are never used.
"""

from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal
from edgewise.joins import get_shuffle_partitions
from edgewise.operators.measurements import compute_mean_strips
from edgewise.runtime import catalog_entry
from edgewise.sources.tables import read_table

TABLE_NAME = "subject_strips"
_STRIPS_SCHEMA = (
    "subject_id bigint, roi_i int, first_j int, means array<double>, filled int"
)


def _fingerprint_prefix(spark: SparkSession, data_dir: str) -> str:
    """Return a marker path prefix that fingerprints the measurement files' metadata, without opening the files."""
    files_df = spark.read.format("binaryFile").load(f"{data_dir}/bank_edges.parquet")
    (fingerprint,) = files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{TABLE_NAME}/_from-{fingerprint}-buckets-"


def write_subject_strips(
    spark: SparkSession, data_dir: str, n_buckets: int | None = None
) -> None:
    """Write each subject's run averages to ``data_dir``, by default with one bucket per shuffle partition."""
    folder = HadoopDirectory(spark, data_dir)
    marker_prefix = _fingerprint_prefix(spark, data_dir)
    strips_df = compute_mean_strips(read_table(spark, data_dir, "bank_edges"))
    n_buckets = n_buckets or get_shuffle_partitions(strips_df)
    folder.claim(TABLE_NAME)
    # Runs are averaged before bucketing, so subjects with many scans do not skew the buckets.
    writer = strips_df.repartition(n_buckets, "subject_id").write.bucketBy(
        n_buckets, "subject_id"
    )
    with catalog_entry(spark) as temp_table:
        writer.saveAsTable(
            temp_table,
            "parquet",
            "overwrite",
            path=f"{folder.qualified_location()}/{TABLE_NAME}",
        )
    folder.touch(f"{marker_prefix}{n_buckets}")


def stored_strips(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the stored averages, or None if they are missing or stale."""
    folder = HadoopDirectory(spark, data_dir)
    if not folder.exists(TABLE_NAME) or not (
        markers := folder.names(f"{_fingerprint_prefix(spark, data_dir)}*")
    ):
        return None
    storage_clause = f"USING parquet CLUSTERED BY (subject_id) INTO {int(markers[0].rpartition('-')[2])} BUCKETS"
    location = literal(f"{folder.qualified_location()}/{TABLE_NAME}")
    with catalog_entry(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({_STRIPS_SCHEMA}) {storage_clause} LOCATION {location}"
        )
        return spark.table(temp_table)
