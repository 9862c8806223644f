"""Streaming jobs that ingest matrices and pair them with their sidecars."""

from pyspark.sql import DataFrame

from edgewise.functions.dates import hours_between, utc_month
from edgewise.functions.sql import literal, aliased_columns
from edgewise.runtime import with_join_hint, join_group_summary, materialize
from edgewise.sinks.versioned import TableSpec
from edgewise.sources.archive import Archive
from edgewise.sources.matrices import run_edges
from edgewise.sources.runs import CONNECTOME_KEYS
from edgewise.streaming.job import StreamJob

_FILE_SCHEMA = "path string, strategy string, atlas string, subject string, month date"
_RUN_SCHEMA = "stem string, status string, sidecar_at timestamp, matrix_at timestamp"


class MatrixIngest(StreamJob):
    """Validates each incoming matrix, and appends its ``edges`` or records it in ``quarantine``."""

    tables = {
        "edges": TableSpec(
            f"{_FILE_SCHEMA}, edge_index bigint, roi_i int, roi_j int, correlation float"
        ),
        "accepted": TableSpec(_FILE_SCHEMA),
        "quarantine": TableSpec(f"{_FILE_SCHEMA}, reason string"),
    }

    def __init__(self, source: Archive, folder: str):
        month = aliased_columns(month=utc_month("received_at"))
        parsed = source.matrices().select(
            "path", *CONNECTOME_KEYS, *month, "status", "n_rois", "first_edge", "edges"
        )
        super().__init__(parsed, folder)

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = materialize(batch)
        file_columns = ["path", *CONNECTOME_KEYS, "month"]
        changes = {
            "edges": run_edges(parsed, keep=["month"]),
            "accepted": parsed.filter("status = 'ok'").select(file_columns),
            "quarantine": parsed.filter("status != 'ok'").selectExpr(
                *file_columns, "status AS reason"
            ),
        }
        self.store.commit(version, add=changes)

    def monthly_account(self) -> DataFrame:
        """Summarize accepted files, rejected files and stored values by strategy, atlas and arrival month."""
        keys = ["strategy", "atlas", "month"]
        entries = (
            self.store.read("edges")
            .selectExpr(*keys, "0 AS accepted", "0 AS rejected", "correlation")
            .union(self.store.read("accepted").selectExpr(*keys, "1", "0", "NULL"))
            .union(self.store.read("quarantine").selectExpr(*keys, "0", "1", "NULL"))
        )
        return entries.groupBy(*keys).agg(
            *aliased_columns(
                n_accepted="sum(accepted)",
                n_rejected="sum(rejected)",
                n_values="count(correlation)",
                mean_value="avg(correlation)",
            )
        )


class FilePairing(StreamJob):
    """Matches the two files of each run, which should arrive within ``hours`` of each other.

    A run is appended to ``settled`` once both files have arrived. Until then its first file is in ``waiting``,
    and moves to ``overdue`` when event time passes its deadline. This limits ``waiting``, which is overwritten
    every batch, to about a day of files, while ``overdue`` is queried only for the runs in each batch.
    Unlike a stream-stream join, this also matches late files that a watermark would drop.
    """

    tables = {
        "settled": TableSpec(_RUN_SCHEMA),
        "overdue": TableSpec(_RUN_SCHEMA),
        "waiting": TableSpec(_RUN_SCHEMA),
    }

    def __init__(self, source: Archive, folder: str, hours: float = 24.0):
        file_events = source.listing().select(
            "stem",
            *aliased_columns(
                sidecar_at="IF(kind = 'sidecar', received_at, NULL)",
                matrix_at="IF(kind = 'matrix', received_at, NULL)",
            ),
        )
        super().__init__(file_events, folder)
        self.hours = literal(float(hours))

    def apply(self, batch: DataFrame, version: int) -> None:
        new_files = materialize(batch)
        n_bytes = new_files.selectExpr(
            "coalesce(sum(32 + octet_length(stem)), 0)"
        ).first()[0]
        overdue_matches = self.store.read(
            "overdue", only=with_join_hint(new_files.select("stem"), n_bytes)
        )
        runs = materialize(
            new_files.unionByName(
                self.store.read("waiting").union(overdue_matches).drop("status")
            )
            .groupBy("stem")
            .agg(
                *aliased_columns(
                    sidecar_at="min(sidecar_at)", matrix_at="min(matrix_at)"
                )
            )
        )
        has_both_files = "sidecar_at IS NOT NULL AND matrix_at IS NOT NULL"
        status_struct = (
            "named_struct('status', '{}', 'sidecar_at', {}, 'matrix_at', {})".format
        )
        pairing_expr = f"""IF(abs({hours_between("sidecar_at", "matrix_at")}) <= {self.hours},
            array({status_struct("paired", "sidecar_at", "matrix_at")}),
            array({status_struct("sidecar_alone", "sidecar_at", "NULL")}, {status_struct("matrix_alone", "NULL", "matrix_at")}))"""
        max_event_time = runs.selectExpr(
            "max(greatest(sidecar_at, matrix_at)) AS latest"
        )
        unmatched = join_group_summary(
            runs.filter(f"NOT ({has_both_files})"), max_event_time
        ).select(
            "*",
            *aliased_columns(
                status="IF(matrix_at IS NULL, 'sidecar_alone', 'matrix_alone')",
                due=f"{hours_between('coalesce(sidecar_at, matrix_at)', 'latest')} > {self.hours}",
            ),
        )
        columns = ["stem", "status", "sidecar_at", "matrix_at"]
        self.store.commit(
            version,
            add={
                "settled": runs.filter(has_both_files).selectExpr(
                    "stem", f"inline({pairing_expr})"
                ),
                "overdue": unmatched.filter("due").select(columns),
            },
            replace={"waiting": unmatched.filter("NOT due").select(columns)},
        )

    def runs(self) -> DataFrame:
        """Return all run files received so far, paired or unmatched. Each file appears in exactly one row."""
        settled = self.store.read("settled")
        return settled.union(
            self.store.read("overdue").join(settled, "stem", "anti")
        ).union(self.store.read("waiting"))
