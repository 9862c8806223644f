"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory

_FILE_SCHEMA = "path string, site string, modified_at timestamp, received_at timestamp, content string"

# The two phenotype tables have no fixed schema: they may have any columns beyond the required ones.
SCHEMAS = {
    "sidecar_files": _FILE_SCHEMA,
    "matrix_files": _FILE_SCHEMA,
    "atlas_files": "atlas string, content string",
    "default_atlas": "atlas string",
    "strategies": "strategy string",
    "study_requests": (
        "request_id bigint, strategy string, atlas string, patient string, control string, "
        "categorical_covariates string, numerical_covariates string"
    ),
    "bank_edges": (
        "subject_id bigint, run_id bigint, scanned_at timestamp, roi_i int, roi_j int, correlation float"
    ),
    "edge_tests": (
        "study_id bigint, atlas string, edge_index bigint, betas double, stand_betas double, pvals double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_default_atlas(spark: SparkSession, data_dir: str) -> str | None:
    """Return the atlas to use for data that does not specify one, or None if the directory records no default."""
    if not HadoopDirectory(spark, data_dir).exists("default_atlas.parquet"):
        return None
    return read_table(spark, data_dir, "default_atlas").first().atlas


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 2**38
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    table_path = f"{name}.parquet"
    if HadoopDirectory(spark, data_dir).is_file(table_path):
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        table_path = f"{{{table_path}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{data_dir}/{table_path}")
