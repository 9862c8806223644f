"""Store a parsed archive and its study results in one directory, and erase subjects without the raw files.

A purge first stages every changed table in ``_purged``, so the staging directory never holds an erased subject. It
then writes a commit marker, overwrites the live tables with the staged ones, writes a completion marker, and truncates
the staged tables. No other table versions are retained. A purge interrupted before the commit marker changes nothing;
after it, the store rejects reads until the next purge completes the copy. Concurrent writers are not supported.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import EdgewiseError
from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal, aliased_columns
from edgewise.joins import skew_join
from edgewise.operators.design import Encoding
from edgewise.operators.study import Study, StudyTable
from edgewise.operators.study_batch import StudyBatch
from edgewise.runtime import (
    run_concurrently,
    create_local_table,
    fits_broadcast,
    materialize,
)
from edgewise.sinks.tables import write_tables
from edgewise.sources.archive import (
    PURGE_MARKER_DIR,
    Archive,
    ParsedArchive,
    open_archive,
)
from edgewise.sources.matrices import malformed_files
from edgewise.sources.phenotype import parse_phenotype
from edgewise.sources.runs import CONNECTOME_KEYS
from edgewise.sources.tables import read_table

_SCOPE_COLUMNS = ["strategy", "atlas"]
_PURGE_STAGING_NAME = "_purged"
_RUN_TABLES = ("run_motion", "run_edges")
_STUDY_TABLES = {
    "study_outcomes": (
        "strategy string, atlas string, status string, n_cohort bigint, n_cases bigint, n_controls bigint"
    ),
    "study_results": (
        "strategy string, atlas string, edge_index bigint, roi_i int, roi_j int, df bigint, "
        "betas double, stand_betas double, pvals double, qval double"
    ),
}
_ERASURES_SCHEMA = (
    "purge bigint, strategy string, atlas string, n_subjects bigint, n_files bigint"
)


def _write(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    written_dfs = write_tables(
        spark, folder, **{f"{name}.parquet": df for name, df in tables.items()}
    )
    return dict(zip(tables, written_dfs))


def _build_derived_tables(archive: Archive) -> dict[str, DataFrame]:
    unreadable_df = (
        archive.motion()
        .filter("NOT readable")
        .selectExpr("path", *CONNECTOME_KEYS, "'unreadable_metadata'")
    )
    return {
        "phenotype": archive.phenotype.drop("numbers"),
        "strategies": archive.listing().select("strategy").distinct(),
        "rejected_files": malformed_files(archive.matrices()).union(unreadable_df),
    }


class ArchiveStore:
    """Parsed archive tables stored in ``folder``, which any batch job can use as its ``source``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._staging = f"{self._folder.location}/{_PURGE_STAGING_NAME}"

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder.location, name)

    def open(self) -> Archive:
        return open_archive(self._spark, self._folder.location)

    def _with(self, tables: dict[str, DataFrame]) -> Archive:
        """Return a view of the archive in which ``tables`` override the stored tables of the same name."""
        return ParsedArchive(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def load(self, archive: Archive, study: Study | None = None) -> None:
        """Overwrite the store with the parsed ``archive`` and the results of ``study`` per strategy and atlas."""
        tables = {
            "participants": archive.table("participants"),
            "atlas_files": archive.table("atlas_files"),
            "regions": archive.atlases.regions(),
            "default_atlas": create_local_table(
                self._spark, [{"atlas": archive.default_atlas}], "atlas string"
            ),
            "run_motion": archive.motion(),
            "run_edges": archive.matrices(),
            "erasures": create_local_table(self._spark, [], _ERASURES_SCHEMA),
        }
        self._finish_purge()
        stored_archive = self._with(_write(self._spark, self._folder.location, tables))
        studies = (
            StudyTable.across(study, stored_archive.listing())
            if study
            else StudyTable.of(self._spark, [])
        )
        tables = _build_derived_tables(stored_archive) | self._fit(
            stored_archive, studies
        )
        _write(self._spark, self._folder.location, tables)

    def _fit(self, archive: Archive, studies: StudyTable) -> dict[str, DataFrame]:
        """Fit the studies and return their outcomes and results, plus the parameters needed to rerun them."""
        tables = {
            name: create_local_table(self._spark, [], schema)
            for name, schema in _STUDY_TABLES.items()
        }
        if not studies.rows.isEmpty():
            batch = StudyBatch(archive, studies)
            outcomes_df = studies.rows.join(batch.outcome_table(), "study")
            fitted_tables = {
                "study_outcomes": outcomes_df,
                "study_results": batch.results(),
            }
            tables = {
                name: fitted_tables[name].select(empty_df.columns)
                for name, empty_df in tables.items()
            }
        covariates_json = literal(Encoding(studies.derived).to_json())
        return tables | {
            "studies": studies.rows.select(
                "*", *aliased_columns(derived_covariates=covariates_json)
            )
        }

    def _review(self, participants: DataFrame) -> DataFrame:
        """Compare ``participants`` with the stored participant list.

        Returns ``n_files`` per subject, strategy and atlas, with the change flags ``erases`` and ``alters``.
        """
        if not self._folder.exists("erasures.parquet"):
            raise EdgewiseError(
                f"{self._folder.location} is not a store of parsed files"
            )
        archive = self.open()
        file_counts_df = (
            archive.listing()
            .groupBy(*CONNECTOME_KEYS)
            .agg(*aliased_columns(n_files="count(*)"))
        )
        for name, phenotype_df in {
            "old": archive.phenotype,
            "new": parse_phenotype(participants),
        }.items():
            hashes_df = phenotype_df.select(
                "subject",
                *aliased_columns(**{name: "sha2(to_json(struct(status, sheet)), 256)"}),
            )
            file_counts_df = file_counts_df.join(hashes_df, "subject", "left")
        return materialize(
            file_counts_df.select(
                *CONNECTOME_KEYS,
                "n_files",
                *aliased_columns(erases="new IS NULL", alters="NOT old <=> new"),
            )
        )

    @staticmethod
    def _count_erased(diff_df: DataFrame) -> DataFrame:
        return (
            diff_df.filter("erases")
            .groupBy(_SCOPE_COLUMNS)
            .agg(*aliased_columns(n_subjects="count(*)", n_files="sum(n_files)"))
        )

    def preview_purge(self, participants: DataFrame) -> DataFrame:
        """Dry-run a purge, returning the ``n_subjects`` and ``n_files`` it would erase per strategy and atlas."""
        return self._count_erased(self._review(participants))

    def purge(self, participants: DataFrame) -> None:
        """Replace the participant list, erase subjects missing from ``participants``, and refit affected studies.

        The result equals a fresh load of the remaining subjects' files, except for the ``erasures`` audit table,
        which holds counts but no subject identifiers.
        """
        participants = materialize(participants)
        self._finish_purge()
        diff_df = self._review(participants)
        purge_id = self._folder.count(f"{PURGE_MARKER_DIR}/*") // 2
        tables = {"participants": participants}
        if n_erased := diff_df.filter("erases").select("subject").distinct().count():
            tables |= {
                name: self._without_erased(self.table(name), diff_df, n_erased)
                for name in _RUN_TABLES
            }
            tables["erasures"] = self.table("erasures").union(
                self._count_erased(diff_df).selectExpr(f"{purge_id}L", "*")
            )
        staged_tables = _write(self._spark, self._staging, tables)
        staged_tables |= _write(
            self._spark,
            self._staging,
            self._refit(self._with(staged_tables), diff_df.filter("erases OR alters")),
        )
        self._folder.touch(
            f"{PURGE_MARKER_DIR}/{purge_id:06d}-committed.{'.'.join(staged_tables)}"
        )
        self._finish_purge()

    def _without_erased(
        self, runs_df: DataFrame, diff_df: DataFrame, n_erased: int
    ) -> DataFrame:
        if fits_broadcast(self._spark, 64 * n_erased):
            retained_df = runs_df.join(
                diff_df.filter("erases").select("subject").distinct().hint("broadcast"),
                "subject",
                "anti",
            )
        else:
            subjects_df = diff_df.groupBy("subject", "erases").agg(
                *aliased_columns(n_files="sum(n_files)")
            )
            retained_df = skew_join(
                runs_df, subjects_df, ["subject"], "n_files"
            ).filter("NOT erases")
        return retained_df.select(runs_df.columns)

    def _refit(self, archive: Archive, changed_df: DataFrame) -> dict[str, DataFrame]:
        """Return the study tables with each strategy and atlas in ``changed_df`` refitted, or dropped if it has no files."""
        affected_df = changed_df.select(_SCOPE_COLUMNS).distinct()
        stale_df = self.table("studies").join(affected_df, _SCOPE_COLUMNS, "semi")
        if (first_row := stale_df.first()) is None:
            return {}
        remaining_df = stale_df.join(
            archive.listing().select(_SCOPE_COLUMNS).distinct(), _SCOPE_COLUMNS, "semi"
        )
        derived_covariates = Encoding.from_json(first_row.derived_covariates).covariates
        refitted_tables = self._fit(
            archive,
            StudyTable.from_rows(
                remaining_df.drop("derived_covariates"), derived_covariates
            ),
        )
        return {
            name: self.table(name)
            .join(affected_df, _SCOPE_COLUMNS, "anti")
            .unionByName(df)
            .select(self.table(name).columns)
            for name, df in refitted_tables.items()
        }

    def _finish_purge(self) -> None:
        markers = self._folder.names(f"{PURGE_MARKER_DIR}/*")
        if len(markers) % 2:
            marker, *table_names = markers[-1].split(".")
            staged_tables = {
                name: read_table(self._spark, self._staging, name)
                for name in table_names
            }
            _write(
                self._spark,
                self._folder.location,
                staged_tables | _build_derived_tables(self._with(staged_tables)),
            )
            self._folder.touch(marker.replace("committed", "finished"))
        staged_names = [
            name.removesuffix(".parquet")
            for name in HadoopDirectory(self._spark, self._staging).names("*.parquet")
        ]
        _write(
            self._spark,
            self._staging,
            dict.fromkeys(staged_names, self._spark.range(0)),
        )

    def account(self) -> DataFrame:
        """Summarize stored and erased data, with one row per strategy and atlas that has or had files in the store."""
        table_names = "erasures", "study_outcomes", "study_results"
        archive, *tables = run_concurrently(
            self._spark, self.open, *(partial(self.table, name) for name in table_names)
        )
        erasures_df, outcomes_df, results_df = tables
        files_df = (
            archive.motion()
            .select(*_SCOPE_COLUMNS, "readable")
            .unionByName(
                archive.matrices().selectExpr(
                    *_SCOPE_COLUMNS, "status", "array_compact(edges) AS cells"
                ),
                allowMissingColumns=True,
            )
        )
        file_aggs = aliased_columns(
            n_sidecars="count(readable)",
            n_unreadable="count_if(NOT readable)",
            n_accepted="count_if(status = 'ok')",
            n_rejected="count_if(status != 'ok')",
            n_values="sum(array_size(cells))",
            mean_value="try_divide(sum(aggregate(cells, 0d, (total, cell) -> total + cell)), sum(array_size(cells)))",
        )
        result_aggs = aliased_columns(
            n_tested="count(pvals)",
            max_abs_beta="max(abs(betas)) FILTER (WHERE pvals IS NOT NULL)",
        )
        erasure_aggs = aliased_columns(
            n_erased_subjects="sum(n_subjects)", n_erased_files="sum(n_files)"
        )
        summary_df = (
            files_df.groupBy(_SCOPE_COLUMNS)
            .agg(*file_aggs)
            .join(
                erasures_df.groupBy(_SCOPE_COLUMNS).agg(*erasure_aggs),
                _SCOPE_COLUMNS,
                "full",
            )
            .join(
                outcomes_df.select(*_SCOPE_COLUMNS, "n_cohort"), _SCOPE_COLUMNS, "left"
            )
            .join(
                results_df.groupBy(_SCOPE_COLUMNS).agg(*result_aggs),
                _SCOPE_COLUMNS,
                "left",
            )
        )
        return summary_df.fillna(
            0, [column for column in summary_df.columns if column.startswith("n_")]
        )
