"""Streaming jobs over sidecars: per-subject motion QC, weekly site metrics and cohort membership."""

from pyspark.sql import DataFrame

from edgewise.functions.dates import hours_between, utc_week
from edgewise.functions.sql import literal, aliased_columns
from edgewise.operators.cohort import (
    DEFAULT_LIMITS,
    MotionLimits,
    aggregate_qc_metrics,
    evaluate_motion_qc,
)
from edgewise.sinks.versioned import TableSpec
from edgewise.sources.archive import Archive, build_scope_predicate
from edgewise.sources.runs import CONNECTOME_KEYS
from edgewise.streaming.job import StreamJob


class SubjectMotionMonitor(StreamJob):
    """Maintains the latest motion QC result per strategy, atlas and subject, so that sites can rescan early."""

    output_mode = "update"
    tables = {
        "verdicts": TableSpec(
            "strategy string, atlas string, subject string, n_runs bigint, passed boolean, "
            "mean_fd double, failed_at timestamp",
            keys=CONNECTOME_KEYS,
        )
    }

    def __init__(
        self, source: Archive, folder: str, limits: MotionLimits = DEFAULT_LIMITS
    ):
        qc_results = evaluate_motion_qc(
            source.motion(),
            limits,
            failed_at=f"min(IF({limits.fails()}, received_at, NULL))",
        )
        super().__init__(
            qc_results.select(
                *CONNECTOME_KEYS, "n_runs", "passed", "mean_fd", "failed_at"
            ),
            folder,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.commit(version, add={"verdicts": batch})

    def verdicts(self) -> DataFrame:
        return self.store.read("verdicts")


class SiteMonitor(StreamJob):
    """Maintains motion metrics and failure counts per site, strategy and scan week.

    A sidecar that arrives more than ``late_after_hours`` after it was written counts only towards ``n_late``.
    """

    output_mode = "update"
    tables = {
        "weeks": TableSpec(
            "site string, strategy string, week_start date, n_runs bigint, n_unreadable bigint, "
            "n_high_motion bigint, n_late bigint, mean_fd double",
            keys=("site", "strategy", "week_start"),
        )
    }

    def __init__(
        self,
        source: Archive,
        folder: str,
        limits: MotionLimits = DEFAULT_LIMITS,
        late_after_hours: float = 168.0,
    ):
        sidecars = source.motion().select(
            "*",
            *aliased_columns(
                week_start=utc_week("modified_at"),
                on_time=f"{hours_between('modified_at', 'received_at')} <= {literal(float(late_after_hours))}",
            ),
        )
        weekly_metrics = sidecars.groupBy("site", "strategy", "week_start").agg(
            *aliased_columns(
                n_runs="count_if(on_time)",
                n_unreadable="count_if(on_time AND NOT readable)",
                n_high_motion=f"count_if(on_time AND {limits.exceeded()})",
                n_late="count_if(NOT on_time)",
                mean_fd="avg(IF(on_time, fd_mean, NULL))",
            )
        )
        super().__init__(weekly_metrics, folder)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.commit(version, add={"weeks": batch})

    def weeks(self) -> DataFrame:
        return self.store.read("weeks")


class CohortTracker(StreamJob):
    """Maintains each strategy's cohort for one atlas as sidecars and matrices arrive.

    Both streams feed a single stateful aggregation. Only subjects whose QC metrics changed are joined
    to the participant sheet and upserted; those who no longer qualify are written as tombstones.
    """

    output_mode = "update"
    tables = {
        "cohort": TableSpec(
            "strategy string, subject string, mean_fd double, n_matrices bigint, ready_at timestamp, deleted boolean",
            keys=("strategy", "subject"),
        )
    }

    def __init__(
        self,
        source: Archive,
        folder: str,
        atlas: str,
        limits: MotionLimits = DEFAULT_LIMITS,
    ):
        scope = build_scope_predicate(source.strategies, atlas)
        ready_at = "greatest(min(IF(kind = 'sidecar', received_at, NULL)), min(IF(status = 'ok', received_at, NULL)))"
        qc_metrics = aggregate_qc_metrics(
            source.motion(scope), source.matrix_checks(scope), ready_at=ready_at
        )
        super().__init__(qc_metrics, folder)
        self.phenotype = source.phenotype
        self.limits = limits

    def apply(self, batch: DataFrame, version: int) -> None:
        changes = batch.join(self.phenotype, "subject").selectExpr(
            "strategy",
            "subject",
            "mean_fd",
            "n_matrices",
            "ready_at",
            f"({self.limits.exclusion_reason()}) IS NOT NULL AS deleted",
        )
        self.store.commit(version, add={"cohort": changes})

    def members(self) -> DataFrame:
        return self.store.read("cohort").filter("NOT deleted").drop("deleted")
