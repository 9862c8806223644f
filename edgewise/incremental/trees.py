"""Incrementally ingest a directory tree into the archive's file tables.

Listing and opening millions of small files is slow, and every job that reads the tree repeats that cost.
Ingestion compacts them into a few large Parquet files, and each load becomes a new batch for the streaming jobs.
"""

from functools import partial

from pyspark.sql import Observation, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal, aliased_columns
from edgewise.runtime import run_concurrently
from edgewise.sources.folders import read_tree
from edgewise.sources.runs import MATRIX, SIDECAR, FileKind
from edgewise.sources.tables import read_table


def load_new_files(
    spark: SparkSession, input_dir: str, data_dir: str
) -> dict[str, int]:
    """Append the run files that are not yet in ``data_dir``, and return the number loaded per file kind.

    Files are keyed by their path relative to ``input_dir``, whose first directory is the site. ``received_at``
    is the load time. An interrupted load is completed by the next one. Concurrent loads are not supported.
    """
    kinds = (SIDECAR, MATRIX)
    counts = run_concurrently(
        spark,
        *(
            partial(_load_files_of_kind, spark, input_dir, data_dir, kind)
            for kind in kinds
        ),
    )
    return {kind.name: count for kind, count in zip(kinds, counts)}


def _load_files_of_kind(
    spark: SparkSession, input_dir: str, data_dir: str, kind: FileKind
) -> int:
    table_name = f"{kind.name}_files"
    root = literal(HadoopDirectory(spark, input_dir).qualified_location())
    ingested_df = None
    if HadoopDirectory(spark, data_dir).exists(f"{table_name}.parquet"):
        ingested_df = read_table(spark, data_dir, table_name).selectExpr(
            f"concat({root}, '/', path) AS path"
        )
    metadata_columns = aliased_columns(
        below=f"substr(path, length({root}) + 2)",
        site="regexp_extract(below, '^([^/]*)/')",
        modified_at="coalesce(modified_at, now())",
        received_at="now()",
    )
    new_files_df = read_tree(spark, input_dir, kind.ending, known=ingested_df).select(
        *metadata_columns, "content"
    )
    observation = Observation()
    new_files_df = (
        new_files_df.withColumnRenamed("below", "path")
        .hint("rebalance")
        .observe(observation, *aliased_columns(n_files="count(*)"))
    )
    new_files_df.write.mode("append").parquet(f"{data_dir}/{table_name}.parquet")
    return observation.get["n_files"]
