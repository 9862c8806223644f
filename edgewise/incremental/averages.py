"""Incrementally update subject averages with new runs, without rereading previously ingested files."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import sum_slots
from edgewise.operators.averaging import sum_strips, explode_strips
from edgewise.runtime import with_join_hint, run_concurrently, materialize
from edgewise.sinks.versioned import TableSpec, VersionedStore
from edgewise.sources.archive import Archive
from edgewise.sources.runs import CONNECTOME_KEYS

_PATH_BYTES = 512


class AverageStore:
    """Running sums and counts per subject and edge strip, with a manifest of ingested files.

    Storing sums weights all runs equally regardless of arrival order. The manifest and the sums are
    committed atomically, so merges are idempotent, even when retried after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedStore(
            spark,
            folder,
            files=TableSpec("path string, status string"),
            sums=TableSpec(
                "strategy string, atlas string, subject string, first_edge int, totals array<double>, "
                "counts array<bigint>, first_merge bigint, last_merge bigint",
                keys=(*CONNECTOME_KEYS, "first_edge"),
                combine={
                    "totals": sum_slots("totals"),
                    "counts": sum_slots("counts"),
                    "first_merge": "min(first_merge)",
                    "last_merge": "max(last_merge)",
                },
            ),
        )

    def version(self) -> int:
        """Return the version of the last merge that changed the store, or -1 if there is none."""
        return self.store.version()

    def merge(self, archive: Archive) -> int:
        """Ingest the new matrix files in ``archive`` and return their count.

        For a directory tree, previously ingested files are never opened, and large new files are read in line ranges.
        """
        paths_df = archive.matrix_paths()
        ingested_df = paths_df.join(self.store.read("files"), "path", "semi")
        n_files, n_ingested = run_concurrently(
            paths_df.sparkSession, paths_df.count, ingested_df.count
        )
        if n_files == n_ingested:
            return 0
        # Most batches are either all new or all duplicates. Comparing paths detects both without shuffling content.
        excluded_df = with_join_hint(ingested_df, _PATH_BYTES * n_ingested)
        parsed_df = (
            archive.matrices_except(excluded_df) if n_ingested else archive.matrices()
        )
        parsed_df = materialize(
            parsed_df.select(
                "path", *CONNECTOME_KEYS, "n_rois", "status", "first_edge", "edges"
            )
        )
        version = self.version() + 1
        version_columns = aliased_columns(
            first_merge=f"{version}L", last_merge=f"{version}L"
        )
        sums_df = sum_strips(parsed_df).drop("n_runs").select("*", *version_columns)
        self.store.commit(
            version,
            add={"files": parsed_df.select("path", "status").dropna(), "sums": sums_df},
        )
        return n_files - n_ingested

    def averages(self, since: int = -1) -> DataFrame:
        """Return the current averages, with each subject's change type after version ``since`` as ``outcome``."""
        outcome_expr = f"""CASE WHEN last_merge <= {int(since)} THEN 'unchanged'
                           WHEN first_merge > {int(since)} THEN 'inserted' ELSE 'updated' END"""
        strips_df = self.store.read("sums").select(
            "*", *aliased_columns(outcome=outcome_expr)
        )
        return explode_strips(strips_df).select(
            *CONNECTOME_KEYS, "edge_index", "value", "n_values", "outcome"
        )
