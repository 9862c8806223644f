"""Spark runtime utilities: shared scratch storage, bounded collects and size-checked broadcasts."""

import atexit
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from edgewise.bloom import add_bloom_match_flag
from edgewise.errors import EdgewiseError, SizeLimitExceededError
from edgewise.functions.sql import literal_rows

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_ROWS_FOR_PARTIAL_AGG = 4
# A task joining a bucket holds one row per key in memory.
KEYS_PER_BUCKET = 200_000
MAX_BUCKET_FILES = 20_000

_checkpoint_lock = threading.Lock()


def _create_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="edgewise-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or urlparse(configured_dir).path.strip("./") in current_dir
        ):
            return current_dir
        if not configured_dir and not sc.master.startswith("local"):
            raise EdgewiseError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_folder())
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the requested output folder, defaulting to a unique path under the shared folder."""
    return requested or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # Checkpointing loses single-partition metadata, so grouping even a few rows would otherwise trigger a shuffle.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def store_columns(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so column pruning lets readers skip large columns."""
    path = resolve_output_folder(rows.sparkSession, None, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Drops the table on exit but keeps its files."""
    table_name = f"edgewise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def store_bucketed(rows: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Materialize ``rows`` as Parquet bucketed by ``key`` (``n_keys`` distinct values), so joins on it avoid a shuffle.

    Each task writes one file per bucket. Rows are repartitioned first only if that would produce too many files.
    """
    spark = rows.sparkSession
    n_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_keys / KEYS_PER_BUCKET)
    )
    if (
        n_buckets * int(spark.conf.get("spark.sql.shuffle.partitions"))
        > MAX_BUCKET_FILES
    ):
        rows = rows.repartition(n_buckets, key)
    writer = rows.write.bucketBy(n_buckets, key).sortBy(key)
    with catalog_entry(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=resolve_output_folder(spark, None, "stored")
        )
        return spark.table(table_name)


def collect_bounded(rows: DataFrame, bound: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raises rather than truncating if it exceeds ``bound`` rows."""
    collected = rows.limit(bound + 1).collect()
    if len(collected) > bound:
        raise SizeLimitExceededError(f"more than {bound:,} {description}")
    return collected


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as study outcomes. ``rows`` may be empty."""
    return spark.sql(f"SELECT {literal_rows(rows, schema)}")


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def with_join_hint(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a hint to the smaller side of a join: broadcast if its measured size allows, otherwise shuffle hash.

    Spark's size estimates can be far too high or too low after an explode or a checkpoint.
    """
    return rows.hint(
        "broadcast" if fits_broadcast(rows.sparkSession, n_bytes) else "shuffle_hash"
    )


def flag_matching_keys(
    rows: DataFrame, keys: DataFrame, n_bytes: int, name: str = "_wanted"
) -> DataFrame:
    """Flag the rows that match the distinct join ``keys``, without shuffling the rows.

    If the keys (``n_bytes``) are too large to broadcast, uses a Bloom filter, which may flag false positives.
    """
    if not fits_broadcast(rows.sparkSession, n_bytes):
        return add_bloom_match_flag(rows, keys, name)
    flagged_keys = keys.selectExpr("*", f"true AS {name}")
    return rows.join(flagged_keys.hint("broadcast"), keys.columns, "left").fillna(
        False, [name]
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, n_bytes: int) -> DataFrame:
    """Filter to rows matching ``keys`` before a join, without a shuffle. A few false positives may remain."""
    if not fits_broadcast(rows.sparkSession, n_bytes):
        return (
            add_bloom_match_flag(rows, keys, "_passes")
            .filter("_passes")
            .drop("_passes")
        )
    return rows.join(keys.hint("broadcast"), keys.columns, "semi")


def repartition_small_groups(
    rows: DataFrame, by: Sequence[str], max_group_size: int
) -> DataFrame:
    """Repartition by the grouping keys if the groups are too small to benefit from partial aggregation.

    With about one row per group per task, the partial aggregates would be larger than the input rows.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(*by)
        if max_group_size < MIN_ROWS_FOR_PARTIAL_AGG * n_partitions
        else rows
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join each group's ``summary`` columns to its rows. Without ``by``, ``summary`` must have at most one row."""
    if by:
        return rows.join(summary, list(by), "left")
    with_summary = rows.withColumn("_summary", summary.selectExpr("struct(*)").scalar())
    return with_summary.selectExpr("* EXCEPT (_summary)", "_summary.*")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
