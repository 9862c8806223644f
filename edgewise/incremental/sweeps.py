"""A checkpointed strategy sweep that can be resumed after an interruption and refreshed when new scans arrive."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import aliased_columns
from edgewise.operators.fdr import is_significant
from edgewise.operators.study import DEFAULT_STUDY, Study
from edgewise.operators.study_batch import StudyBatch
from edgewise.runtime import (
    with_join_hint,
    collect_bounded,
    run_concurrently,
    create_local_table,
)
from edgewise.sources.archive import MAX_STRATEGIES, Archive, build_scope_predicate

# A crash loses the work of at most this many strategies. Larger batches better amortize each scan of the archive.
STRATEGIES_PER_BATCH = 4

_SCHEMAS = {
    "results": (
        "fingerprint string, edge_index bigint, n_cases bigint, n_controls bigint, "
        "betas double, stand_betas double, pvals double, qval double, strategy string"
    ),
    "records": "fingerprint string, attempt int, status string, reason string, strategy string",
}


class SweepStore:
    """Sweep output (``results``) and completion records (``records``), both partitioned by strategy.

    Each record is written after its results and holds a fingerprint of their inputs. Resuming and
    refreshing are therefore the same operation: run the strategies whose record is missing or stale.
    """

    def __init__(self, spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY):
        self.spark = spark
        self.folder = HadoopDirectory(spark, folder)
        self.study = study

    def sync(
        self,
        archive: Archive,
        strategies: Sequence[str],
        per_wave: int = STRATEGIES_PER_BATCH,
    ) -> list[str]:
        """Run the missing or stale ``strategies`` and return their names. Other partitions are left untouched.

        Each batch of ``per_wave`` strategies scans the archive once and is checkpointed before the next starts.
        """
        fingerprints, records = run_concurrently(
            self.spark,
            lambda: self._fingerprints(archive, strategies),
            lambda: collect_bounded(self.records(), MAX_STRATEGIES, "strategies"),
        )
        completed = {(record.strategy, record.fingerprint) for record in records}
        pending = sorted(strategy for strategy, _ in fingerprints.items() - completed)
        if pending:
            attempt = len(self.folder.names("attempts/[0-9]*")) + 1
            self.folder.touch(f"attempts/{attempt}")
            for start in range(0, len(pending), per_wave):
                self._run_wave(
                    archive,
                    {
                        name: fingerprints[name]
                        for name in pending[start : start + per_wave]
                    },
                    attempt,
                )
        return pending

    def records(self) -> DataFrame:
        """Return one row per completed strategy, with status ``done``, or ``failed`` and a ``reason``."""
        return self._read("records")

    def results(self) -> DataFrame:
        """Return the results of completed strategies, excluding partial output that has no matching record."""
        results_df = self._read("results").filter("edge_index IS NOT NULL")
        return results_df.join(
            self.records(), ["strategy", "fingerprint"], "semi"
        ).drop("fingerprint")

    def overview(self) -> DataFrame:
        """Return each completed strategy's record, with counts of its stored, tested and significant edges."""
        count_exprs = {
            "n_edges": "count(*)",
            "n_tested": "count(pvals)",
            "n_significant": f"count_if({is_significant()})",
        }
        stats_df = (
            self.results()
            .groupBy("strategy")
            .agg(*aliased_columns(**count_exprs, max_abs_beta="max(abs(betas))"))
        )
        records_df = self.records().select("strategy", "attempt", "status")
        return records_df.join(stats_df, "strategy", "left").fillna(
            0, list(count_exprs)
        )

    def save(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite the table's partitions for the strategies present in ``rows``."""
        writer = (
            rows.hint("rebalance", "strategy")
            .write.partitionBy("strategy")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.claim(table_name)
        )

    def _read(self, table_name: str) -> DataFrame:
        if not self.folder.exists(table_name):
            return create_local_table(self.spark, [], _SCHEMAS[table_name])
        stored_df = self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            f"{self.folder.location}/{table_name}"
        )
        return stored_df.fillna("", ["strategy"])

    def _fingerprints(
        self, archive: Archive, strategies: Sequence[str]
    ) -> dict[str, str]:
        """Hash each strategy's file paths and modification times with the participants, atlas size and study config."""
        hashes_df = (
            archive.narrowed_to(strategies)
            .listing(build_scope_predicate(strategies, self.study.atlas))
            .selectExpr("strategy", "xxhash64(path, modified_at) AS hash")
            .union(
                archive.table("participants").selectExpr(
                    "NULL", "xxhash64(to_json(struct(*)))"
                )
            )
        )
        digests_df = hashes_df.groupBy("strategy").agg(
            *aliased_columns(digest="sum(CAST(hash AS decimal(28, 0)))")
        )
        digests = dict(collect_bounded(digests_df, len(strategies) + 1, "strategies"))
        shared_inputs = (
            digests.get(None),
            archive.atlases.sizes.get(self.study.atlas),
            replace(self.study, strategy=""),
        )
        serialized_inputs = {
            name: repr((digests.get(name), shared_inputs)) for name in strategies
        }
        return {
            name: hashlib.sha256(text.encode()).hexdigest()[:32]
            for name, text in serialized_inputs.items()
        }

    def _run_wave(
        self, archive: Archive, fingerprints: dict[str, str], attempt: int
    ) -> None:
        batch = StudyBatch(
            archive.narrowed_to(fingerprints), self.study.across(fingerprints)
        )
        outcomes, results_df = batch.run()
        records_df = create_local_table(
            self.spark,
            (
                {
                    "strategy": study.strategy,
                    "fingerprint": fingerprints[study.strategy],
                    "attempt": attempt,
                    "status": "done" if outcome.status == "ok" else "failed",
                    "reason": None if outcome.status == "ok" else outcome.status,
                }
                for study, outcome in outcomes.items()
            ),
            _SCHEMAS["records"],
        )
        # Write a placeholder row with a null edge for each failed strategy, so its old partition is overwritten.
        output_df = results_df.join(
            with_join_hint(records_df, 160 * len(outcomes)), "strategy"
        ).unionByName(records_df.filter("status = 'failed'"), allowMissingColumns=True)
        self.save(
            "results",
            output_df.select(
                [field.split()[0] for field in _SCHEMAS["results"].split(",")]
            ),
        )
        self.save("records", records_df)
