"""Write Parquet tables to a job's output directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import identifier
from edgewise.runtime import run_concurrently


def write_table(
    rows: DataFrame, folder: str, name: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` and return a DataFrame that reads it back.

    ``divided_by`` lists the partition columns, which must be non-null strings.
    """
    location = HadoopDirectory(rows.sparkSession, folder).claim(name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*divided_by) if divided_by else writer).parquet(location)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    if not divided_by:
        return stored_df
    # Partition directory names cannot represent an empty string, so Spark reads it back as null.
    return stored_df.fillna("", list(divided_by)).selectExpr(
        *map(identifier, rows.columns)
    )


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Write independent tables concurrently and return DataFrames that read them back."""
    return run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )
