"""Distributed listing and reading of a directory tree, so no single process holds every path or a whole large file."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import literal
from edgewise.joins import get_shuffle_partitions
from edgewise.runtime import materialize
from edgewise.task_files import list_folders, read_lines

# After this many entries, a task defers its unvisited directories to the next iteration.
ENTRIES_PER_TASK = 5_000
FILES_PER_TASK = 5_000
BYTES_PER_TASK = 2**27


def list_files_recursive(spark: SparkSession, root: str, wanted: str) -> DataFrame:
    """List ``path, modified_at, n_bytes`` for the files under ``root`` whose names match ``wanted``.

    Hidden directories are included. Each iteration lists the directories deferred by the previous one. Entries stream
    from the file system's paginated listing into the materialized result, so even a flat directory with millions of
    files is not buffered in memory. Only counts are returned to the driver.
    """
    pending_dirs = spark.sql(f"SELECT {literal(root + '/')} AS path")
    n_pending = 1
    listings = []
    while n_pending:
        partitioned_dirs = pending_dirs.repartition(
            min(n_pending, get_shuffle_partitions(pending_dirs)), "path"
        )
        entries = materialize(list_folders(partitioned_dirs, wanted, ENTRIES_PER_TASK))
        pending_dirs = entries.filter("n_bytes IS NULL")
        n_pending = pending_dirs.count()
        listings.append(entries.filter("n_bytes IS NOT NULL"))
    return reduce(DataFrame.union, listings).selectExpr(
        "path", "timestamp_millis(millis) AS modified_at", "n_bytes"
    )


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file's ``n_bytes`` into ``start, end`` ranges of up to ``range_bytes``, with at least one per file."""
    starts_expr = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0L), {range_bytes}L)) AS start"
    )
    return files.selectExpr("*", starts_expr).selectExpr(
        "*", f"least(start + {range_bytes}, n_bytes) AS end"
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add binary ``content`` with the complete lines that start in each range. Only paths are shuffled, not content."""
    n_ranges, n_bytes = ranges.selectExpr(
        "count(*)", "coalesce(sum(end - start), 0)"
    ).first()
    n_partitions = max(
        min(n_ranges, get_shuffle_partitions(ranges)),
        1 + n_ranges // FILES_PER_TASK,
        1 + n_bytes // BYTES_PER_TASK,
    )
    return read_lines(ranges.repartition(n_partitions, "path", "start"))


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read each listed file as text into ``content``, and drop ``n_bytes``."""
    with_content = read_ranges(
        files.selectExpr("* EXCEPT (n_bytes)", "0L AS start", "n_bytes AS end")
    )
    return with_content.selectExpr(
        "* EXCEPT (start, end, content)", "string(content) AS content"
    )
