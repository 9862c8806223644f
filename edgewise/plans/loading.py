"""Jobs that load an archive into parsed tables for downstream use and purge withdrawn subjects from them."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.incremental.archive_store import ArchiveStore
from edgewise.operators.study import DEFAULT_STUDY, Study
from edgewise.runtime import resolve_output_folder
from edgewise.sources.archive import Archive, open_archive


def load_archive(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Parse and store the archive so that ``output_dir`` can be used as the ``source`` of any batch job.

    Also stores the results of ``study`` for every strategy and atlas. Returns one summary row per strategy and atlas,
    computed only from the stored tables, with file counts, cohort size and the number of testable edges.
    """
    store = ArchiveStore(spark, resolve_output_folder(spark, output_dir, "archive"))
    store.load(open_archive(spark, source), study)
    file_columns = (
        "n_sidecars",
        "n_unreadable",
        "n_accepted",
        "n_rejected",
        "mean_value",
    )
    return store.account().select(
        "strategy", "atlas", *file_columns, "n_cohort", "n_tested", "max_abs_beta"
    )


def purge_withdrawn(
    spark: SparkSession, store_dir: str, participants: DataFrame
) -> DataFrame:
    """Delete subjects not in ``participants`` from a stored archive and refresh its study results.

    Raw files are not required, and an interrupted purge can be completed by rerunning it. Returns one row per
    strategy and atlas with the counts deleted since the load, the counts retained and the number of testable edges.
    """
    store = ArchiveStore(spark, store_dir)
    store.purge(participants)
    retained_exprs = (
        "n_sidecars + n_accepted + n_rejected AS n_kept_files",
        "n_values AS n_kept_values",
    )
    purge_columns = "n_erased_subjects", "n_erased_files"
    return store.account().selectExpr(
        "strategy", "atlas", *purge_columns, *retained_exprs, "n_tested", "max_abs_beta"
    )
