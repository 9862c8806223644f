"""Commit protocol for a set of text files with exact names, which Spark's built-in writers cannot produce.

Each job run gets a numbered directory under the job's reports and proceeds as follows:

1. The run writes a start marker. From this point, the output is considered incomplete.
2. Tasks stream the files to a staging directory. Their names, sizes and checksums are committed as the ``files`` table,
   which selects exactly one attempt per task.
3. Tasks rename the staged files to their final paths and archive stale files that only earlier runs wrote.
4. Finally, the run writes ``manifest.json``.

File paths are never collected to the driver, and the next run can identify anything an interrupted run left behind.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import IncompleteOutputError
from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal, aliased_columns
from edgewise.joins import get_shuffle_partitions
from edgewise.runtime import run_concurrently
from edgewise.task_files import add_checksums, move_files, write_staged

MANIFEST_FILE = "manifest.json"
_STARTED = "_STARTED"


@dataclass(frozen=True)
class Destination:
    """An output directory and a job name. The job tracks the files it owns under ``reports/<job>``."""

    folder: str
    job: str

    @classmethod
    def all_in(cls, spark: SparkSession, folder: str) -> list["Destination"]:
        """Return a destination for each job that has started writing files to ``folder``."""
        return [
            cls(folder, name.split("/")[1])
            for name in HadoopDirectory(spark, folder).names("reports/*/runs")
        ]

    @property
    def reports(self) -> str:
        return f"{self.folder}/reports/{self.job}"


class _RunLog:
    """Append-only log of a job's runs for one output directory."""

    def __init__(self, spark: SparkSession, destination: Destination):
        self._spark = spark
        self._folder = HadoopDirectory(spark, f"{destination.reports}/runs")
        self.numbers = [
            name.partition("/")[0] for name in self._folder.names(f"*/{_STARTED}")
        ]

    def start(self) -> str:
        """Start a new run and return its ID. Fails if a concurrent writer has started one since the log was read."""
        run_id = f"{int(self.numbers[-1]) + 1 if self.numbers else 0:06d}"
        self._folder.touch(f"{run_id}/{_STARTED}")
        return run_id

    def finish(self, run_id: str, n_files: int, n_bytes: int) -> None:
        manifest = {"files": "files", "n_files": n_files, "n_bytes": n_bytes}
        self._folder.write_text(
            f"{run_id}/{MANIFEST_FILE}", json.dumps(manifest) + "\n"
        )

    def is_finished(self, run_id: str) -> bool:
        """Return whether the run's manifest exists and is not truncated."""
        manifest_path = f"{run_id}/{MANIFEST_FILE}"
        return self._folder.exists(manifest_path) and self._folder.read_text(
            manifest_path
        ).endswith("}\n")

    def table(self, run_id: str) -> str:
        return f"{self._folder.location}/{run_id}/files"

    def files(self, *numbers: str) -> DataFrame:
        reader = self._spark.read.schema(
            "file string, staged string, n_bytes bigint, crc32 bigint"
        )
        return reader.parquet(*map(self.table, numbers))

    def visible(self) -> list[str]:
        """Return the runs whose files may be published: the last finished run and later ones that reached renaming."""
        run_ids = []
        for run_id in reversed(self.numbers):
            if self._folder.count(f"{run_id}/files/part-*"):
                run_ids.append(run_id)
            if self.is_finished(run_id):
                break
        return run_ids


def _within(folder: str, name: str) -> str:
    return f"concat({literal(folder + '/')}, {name})"


def write_text_files(
    lines: DataFrame, destination: Destination, *reports: Callable[[], object]
) -> None:
    """Publish ``file, position, line`` rows as text files. A file name may be prefixed with a subdirectory.

    ``reports`` are callbacks that write the run's other outputs before it is marked complete. Stale files from the
    job's earlier runs could be mistaken for current results, so they are moved to a new directory under
    ``superseded``. Files the job does not own are left untouched.
    """
    spark = lines.sparkSession
    folder = HadoopDirectory(lines.sparkSession, destination.folder)
    run_log = _RunLog(spark, destination)
    root = folder.qualified_location()
    previous_run_ids = run_log.visible()
    run_id = run_log.start()
    sorted_lines = lines.repartition(
        get_shuffle_partitions(lines), "file"
    ).sortWithinPartitions("file", "position")
    with folder.staging() as staging_dir:
        staged_files = write_staged(
            sorted_lines.selectExpr("file", r"binary(line || '\n') AS content"),
            f"{root}/{staging_dir}",
        )
        run_concurrently(
            spark, partial(staged_files.write.parquet, run_log.table(run_id)), *reports
        )
        files = run_log.files(run_id)
        path_columns = aliased_columns(
            path=_within(f"{root}/{staging_dir}", "staged"),
            target=_within(root, "file"),
        )
        moves = files.select(*path_columns, "n_bytes")
        if previous_run_ids:
            stale_files = (
                run_log.files(*previous_run_ids)
                .select("file")
                .subtract(files.select("file"))
            )
            superseded_dir = f"{root}/superseded/{uuid.uuid4().hex}"
            moves = moves.union(
                stale_files.selectExpr(
                    _within(root, "file"), _within(superseded_dir, "file"), "NULL"
                )
            )
        agg_exprs = (
            "count(n_bytes)",
            "coalesce(sum(n_bytes), 0)",
            "count(n_bytes) FILTER (WHERE NOT arrived)",
        )
        n_files, n_bytes, n_failed = move_files(moves).selectExpr(*agg_exprs).first()
    if n_failed:
        raise IncompleteOutputError(
            f"{n_failed} of {n_files} files could not be put in place in {destination.folder}"
        )
    run_log.finish(run_id, n_files, n_bytes)


def list_published_files(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return ``file, n_bytes, crc32`` per output file. Fails if the latest run did not finish, even if others did."""
    run_log = _RunLog(spark, destination)
    if not run_log.numbers or not run_log.is_finished(run_log.numbers[-1]):
        raise IncompleteOutputError(
            f"{destination.job} has not finished writing its files to {destination.folder}"
        )
    return run_log.files(run_log.numbers[-1]).drop("staged")


def find_damaged_files(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return the files from ``list_published_files`` that are missing or fail checksum verification."""
    files = list_published_files(spark, destination)
    paths = files.select(
        "*",
        *aliased_columns(
            path=_within(
                HadoopDirectory(spark, destination.folder).qualified_location(), "file"
            )
        ),
    )
    checksums = add_checksums(paths.repartition(get_shuffle_partitions(files), "file"))
    return checksums.filter("NOT found_crc32 <=> crc32").select(files.columns)
