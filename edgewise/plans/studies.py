"""End-to-end association studies, from raw files to written results: single studies, sweeps and request queues."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import StudyFailedError
from edgewise.functions.sql import literal, literal_array
from edgewise.operators.cohort import MotionLimits
from edgewise.operators.findings import Submissions
from edgewise.operators.replication import (
    get_directional_findings,
    evaluate_replication,
)
from edgewise.operators.study import (
    DEFAULT_STUDY,
    StudyOutcome,
    Study,
    StudyTable,
    parse_requests,
)
from edgewise.operators.study_batch import StudyBatch
from edgewise.runtime import (
    run_concurrently,
    create_local_table,
    materialize,
    resolve_output_folder,
)
from edgewise.sinks.result_files import STATISTICS, write_result_files
from edgewise.sinks.tables import write_tables
from edgewise.sinks.text_files import Destination
from edgewise.sources.archive import Archive, open_archive
from edgewise.sources.matrices import malformed_files
from edgewise.sources.phenotype import REQUIRED_COLUMNS, require_columns
from edgewise.sources.tables import read_table

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "study bigint, name string, strategy string, status string, n_cohort bigint, "
    "n_cases bigint, n_controls bigint, n_edges bigint, df bigint, terms array<string>"
)
# SQL equivalent of ``Study.name``, prefixed with a per-request folder.
_REQUEST_NAME_EXPR = r"""concat('request-', request_id, '/',
    translate(concat(patient, '-', control, '_feature-', strategy, '_atlas-', atlas), '/\\:', '+++'))"""


def _publish_results(
    batch: StudyBatch,
    outcomes: DataFrame,
    results: DataFrame,
    folder: str,
    report_name: str,
) -> None:
    """Write the five result files for each ``name`` in ``results``, and all study outcomes under ``reports``."""
    malformed = malformed_files(batch.matrices)
    reports = {
        "outcomes": outcomes,
        "exclusions": batch.exclusions(),
        "malformed_files": malformed,
    }
    destination = Destination(folder, report_name)
    write_reports = partial(
        write_tables, results.sparkSession, destination.reports, **reports
    )
    write_result_files(
        results, batch.archive.atlases, destination, reports=[write_reports]
    )


def _run_and_publish(
    spark: SparkSession, batch: StudyBatch, folder: str, report_name: str
) -> tuple[dict[Study, StudyOutcome], DataFrame]:
    outcomes, fits = batch.run()
    outcome_rows = [
        {
            "study": index,
            "name": study.name,
            "strategy": study.strategy,
            **asdict(outcome),
        }
        for index, (study, outcome) in enumerate(outcomes.items())
    ]
    results = fits.selectExpr(
        "*", f"{literal_array(study.name for study in outcomes)}[int(study)] AS name"
    )
    _publish_results(
        batch,
        create_local_table(spark, outcome_rows, _OUTCOME_SCHEMA),
        results,
        folder,
        report_name,
    )
    for study, outcome in outcomes.items():
        log.log(
            logging.INFO if outcome.status == "ok" else logging.WARNING,
            "%s: %s",
            study.name,
            outcome,
        )
    return outcomes, results


def _run_single_study(
    spark: SparkSession,
    archive: Archive,
    study: Study,
    output_dir: str | None,
    strict: bool,
    open_rejected: bool,
) -> DataFrame:
    require_columns(
        archive.table("participants"), [*REQUIRED_COLUMNS, *study.sheet_columns]
    )
    folder = resolve_output_folder(spark, output_dir, "study")
    batch = StudyBatch(archive, [study], open_rejected=open_rejected)
    outcomes, results = _run_and_publish(spark, batch, folder, study.name)
    if strict and outcomes[study].status != "ok":
        raise StudyFailedError(
            f"{study.name}: {outcomes[study]}; see {folder}/reports/{study.name}"
        )
    return results


def association_study(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    strict: bool = False,
    open_rejected: bool = True,
) -> DataFrame:
    """Test each edge for a patient-control difference, with covariate adjustment and FDR correction.

    Writes the edge table and four labelled matrices as TSV, and reports the sample, model terms, excluded participants
    and malformed files. A study that cannot be fitted is reported and returns no rows, or raises ``StudyFailedError``
    if ``strict``. A column missing from the participants table always raises. If ``open_rejected`` is false, matrices
    of subjects who are unlisted or fail motion QC are not read, so they are omitted from the malformed files report.
    """
    archive = open_archive(spark, source)
    results = archive.atlases.label_edges(
        _run_single_study(spark, archive, study, output_dir, strict, open_rejected)
    )
    return results.select(
        "edge_index", "roi_i", "roi_j", "label_i", "label_j", *STATISTICS
    )


def study_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    phenotype: str,
    atlas_file: str,
    study: Study,
) -> DataFrame:
    """Run ``association_study`` in strict mode on a directory tree, a participants TSV and an atlas label TSV."""
    archive = Archive.from_files(
        spark, input_dir, phenotype, {study.atlas: atlas_file}, [study.strategy]
    )
    return association_study(spark, archive, output_dir, study, strict=True)


def association_study_covariates(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    categorical: str = "machine, magnetic_field_strength",
    numerical: str = "education_years",
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run a multi-scanner study with extra covariates, given as two comma-separated lists of phenotype columns."""
    adjusted = replace(study, categorical=categorical, numerical=numerical)
    results = _run_single_study(
        spark,
        open_archive(spark, source),
        adjusted,
        output_dir,
        strict=False,
        open_rejected=True,
    )
    return results.select("edge_index", "n_subjects", "df", *STATISTICS)


def strategy_sweep(
    spark: SparkSession,
    source: str | Archive,
    output_dir: str | None = None,
    strategies: Sequence[str] | None = None,
    study: Study = DEFAULT_STUDY,
    open_rejected: bool = True,
) -> DataFrame:
    """Run the study for each denoising strategy (by default, all in the archive) in one pass over the files.

    Writes five result files per fitted strategy and reports a failure reason for the others.
    """
    archive = open_archive(spark, source)
    studies = study.across(archive.strategies if strategies is None else strategies)
    batch = StudyBatch(archive, studies, open_rejected=open_rejected)
    folder = resolve_output_folder(spark, output_dir, "sweep")
    _, results = _run_and_publish(
        spark, batch, folder, replace(study, strategy="sweep").name
    )
    return results.select(
        "strategy", "edge_index", "n_cases", "n_controls", *STATISTICS
    )


def _prepare_request_batch(
    archive: Archive, check_only: bool = False
) -> tuple[DataFrame, StudyBatch, DataFrame]:
    """Return the requests with ``study`` and ``name`` columns, the batch of distinct studies, and their outcomes."""
    parsed = parse_requests(archive.table("study_requests"))
    batch = StudyBatch(
        archive, StudyTable.from_rows(parsed.drop("request_id")), check_only
    )
    requests = parsed.selectExpr(
        "request_id", "study", f"{_REQUEST_NAME_EXPR} AS name", "strategy"
    )
    return requests, batch, requests.join(batch.outcome_table(), "study")


def check_study_requests(spark: SparkSession, source: str | Archive) -> DataFrame:
    """Return each requested study's sample sizes, or the reason it cannot run, without fitting any edges."""
    *_, outcomes = _prepare_request_batch(open_archive(spark, source), check_only=True)
    return outcomes.select("request_id", "status", "n_cohort", "n_cases", "n_controls")


def run_study_requests(
    spark: SparkSession, source: str | Archive, output_dir: str | None = None
) -> DataFrame:
    """Run all queued study requests as one batch, write each to its own folder, and record every outcome."""
    requests, batch, outcomes = _prepare_request_batch(open_archive(spark, source))
    results = materialize(batch.results().join(requests.drop("strategy"), "study"))
    _publish_results(
        batch,
        outcomes,
        results,
        resolve_output_folder(spark, output_dir, "requests"),
        "requests",
    )
    return results.select("request_id", "edge_index", "df", *STATISTICS)


def motion_threshold_sensitivity(
    spark: SparkSession,
    source: str | Archive,
    fd_max_limits: Sequence[float] = (1.5, 3.0, 5.0),
    fd_mean_limits: Sequence[float] = (0.2, 0.3, 0.5),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the study for every combination of motion thresholds to assess the sensitivity of its findings."""
    variants = [
        replace(study, limits=MotionLimits(*limits))
        for limits in product(fd_max_limits, fd_mean_limits)
    ]
    batch = StudyBatch(open_archive(spark, source), variants)
    results = batch.results().join(batch.studies.lookup(batch.studies.rows), "study")
    return results.select(
        "fd_max_limit",
        "fd_mean_limit",
        "edge_index",
        "n_cases",
        "n_controls",
        *STATISTICS,
    )


def external_replication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    open_rejected: bool = True,
    source: str | Archive = "",
) -> DataFrame:
    """Test which external findings in ``data_dir`` replicate in the cohort from ``source`` (default: ``data_dir``).

    Runs ``study`` on every atlas used by an external study. Writes ``findings`` with their replication status, plus
    excluded external test families (``set_aside``), failed atlases (``not_fitted``) and ``malformed_files``, each with
    reasons. If ``open_rejected`` is false, matrices of subjects who are unlisted or fail motion QC are not read.
    """
    archive = open_archive(spark, source or data_dir)
    submissions = Submissions(
        read_table(spark, data_dir, "edge_tests"), archive.atlases
    )
    scopes = submissions.families.selectExpr(
        f"{literal(study.strategy)} AS strategy", "atlas"
    )
    batch = StudyBatch(
        archive, StudyTable.across(study, scopes), open_rejected=open_rejected
    )
    external_findings, cohort_results = run_concurrently(
        spark,
        lambda: materialize(get_directional_findings(submissions.corrected())),
        lambda: materialize(batch.results()),
    )
    failed_studies = batch.studies.rows.join(batch.outcome_table(), "study").filter(
        "status != 'ok'"
    )
    replication_results, *_ = write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "replication"),
        findings=evaluate_replication(
            external_findings, cohort_results, submissions.largest_family
        ),
        set_aside=submissions.left_out(),
        not_fitted=failed_studies.selectExpr(
            "atlas", "status AS reason", "n_cohort", "n_cases", "n_controls"
        ),
        malformed_files=malformed_files(batch.matrices),
    )
    return replication_results
