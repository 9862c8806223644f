"""The command line: a study on raw files, loading and maintaining tables, or any job on those."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgewise import plans
from edgewise.errors import EdgewiseError, IncompleteOutputError, StudyFailedError
from edgewise.incremental.archive_store import ArchiveStore
from edgewise.incremental.subject_strips import write_subject_strips
from edgewise.incremental.trees import load_new_files
from edgewise.operators.cohort import DEFAULT_LIMITS, MotionLimits
from edgewise.operators.design import factor, numeric
from edgewise.operators.study import Study, parse_column_names
from edgewise.plans.cohorts import cohort_as_of
from edgewise.plans.loading import purge_withdrawn
from edgewise.plans.studies import association_study, strategy_sweep
from edgewise.runtime import create_local_table
from edgewise.session import create_session
from edgewise.sinks.tables import write_table, write_tables
from edgewise.sinks.text_files import Destination, find_damaged_files
from edgewise.sources.archive import Archive
from edgewise.sources.sheets import read_sheet

log = logging.getLogger("edgewise")

_COVARIATE_KINDS = {"categorical": factor, "numerical": numeric}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``edgewise.plans`` that run on a folder of tables."""
    found = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in found]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and {"source", "data_dir"} & set(inspect.signature(function).parameters)
    }


def _yes_or_no(text: str) -> bool:
    return bool(["false", "true"].index(text.lower()))


def build_job_arguments(
    job: Callable[..., DataFrame], settings: dict[str, str]
) -> dict[str, Any]:
    """The job's defaults, with the named plain values changed, also inside its study, comparison or limits."""
    known = set()

    def changed(name: str, default: Any) -> Any:
        if is_dataclass(default):
            parts = {
                field.name: changed(field.name, getattr(default, field.name))
                for field in fields(default)
            }
            return replace(default, **parts)
        if name == "covariates":
            known.update(_COVARIATE_KINDS)
            listed = (
                (kind, parse_column_names(settings.get(setting)))
                for setting, kind in _COVARIATE_KINDS.items()
            )
            return (
                *default,
                *(kind(column) for kind, columns in listed for column in columns),
            )
        # A study takes its lists of covariates, which are empty by default, as text too.
        kind = str if default == () else type(default)
        if kind not in (str, int, float, bool):
            return default
        known.add(name)
        try:
            return (
                (_yes_or_no if kind is bool else kind)(settings[name])
                if name in settings
                else default
            )
        except ValueError:
            raise EdgewiseError(
                f"{name} takes a value like {default}, not {settings[name]!r}"
            ) from None

    parameters = inspect.signature(job).parameters.values()
    arguments = {
        each.name: changed(each.name, each.default)
        for each in parameters
        if each.default is not each.empty
    }
    if unknown := sorted(settings.keys() - known):
        raise EdgewiseError(
            f"{job.__name__} has no setting {unknown[0]}; it has: {', '.join(sorted(known)) or 'none'}"
        )
    return arguments


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    strategies = parse_column_names(options.strategy) or (options.strategy,)
    study = Study(
        strategies[0],
        options.atlas,
        options.patient,
        options.control,
        categorical=options.categorical_covariates,
        numerical=options.numerical_covariates,
        derived=[
            numeric(expression, expression) for expression in options.derived_covariate
        ],
        limits=MotionLimits(options.fd_max, options.fd_mean),
    )
    atlas_files = {options.atlas: options.atlas_file}
    archive = Archive.from_files(
        spark,
        options.input_dir,
        options.phenotype,
        atlas_files,
        strategies,
        options.quoted,
    )
    if len(strategies) == 1:
        association_study(
            spark,
            archive,
            options.output_dir,
            study,
            strict=True,
            open_rejected=options.open_rejected,
        )
    elif strategy_sweep(
        spark, archive, options.output_dir, strategies, study, options.open_rejected
    ).isEmpty():
        raise StudyFailedError("no strategy could be fitted")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = (
        options.input_dir,
        options.phenotype,
        dict(options.atlas),
        parse_column_names(options.strategy),
    )
    archive = Archive.from_files(spark, *sources, options.quoted)
    if options.parsed:
        ArchiveStore(spark, options.data_dir).load(archive)
        return
    tables = {
        f"{name}.parquet": archive.table(name)
        for name in ("participants", "atlas_files", "strategies")
    }
    tables["default_atlas.parquet"] = create_local_table(
        spark, [{"atlas": archive.default_atlas}], "atlas string"
    )
    write_tables(spark, options.data_dir, **tables)
    log.info(
        "loaded new files: %s",
        load_new_files(spark, options.input_dir, options.data_dir),
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.name]
    arguments = build_job_arguments(job, dict(options.set))
    if "output_dir" in arguments:
        arguments["output_dir"] = options.output_dir
    if "strict" in arguments:
        arguments["strict"] = True
    write_table(
        job(spark, options.data_dir, **arguments), options.output_dir, options.name
    )


def _run_purge(spark: SparkSession, options: argparse.Namespace) -> None:
    participants = read_sheet(spark, options.phenotype, options.quoted)
    if options.dry_run:
        erased = ArchiveStore(spark, options.data_dir).preview_purge(participants)
        log.info(
            "a purge would erase %d run files",
            erased.selectExpr("coalesce(sum(n_files), 0)").first()[0],
        )
        return
    totals = (f"coalesce(sum(n_{part}_files), 0)" for part in ("erased", "kept"))
    account = purge_withdrawn(spark, options.data_dir, participants)
    log.info(
        "%d run files have been erased since the load, and %d are kept",
        *account.selectExpr(*totals).first(),
    )


def _run_average(spark: SparkSession, options: argparse.Namespace) -> None:
    write_subject_strips(spark, options.data_dir, options.buckets)


def _run_freeze(spark: SparkSession, options: argparse.Namespace) -> None:
    write_table(
        cohort_as_of(spark, options.history_dir, options.at),
        options.output_dir,
        "cohort",
    )


def _run_verify(spark: SparkSession, options: argparse.Namespace) -> None:
    if not (destinations := Destination.all_in(spark, options.output_dir)):
        raise IncompleteOutputError(
            f"no job has written result files to {options.output_dir}"
        )
    for destination in destinations:
        n_damaged, example = (
            find_damaged_files(spark, destination)
            .selectExpr("count(*)", "min(file)")
            .first()
        )
        if n_damaged:
            raise IncompleteOutputError(
                f"{destination.job}: {n_damaged} files are gone or changed, such as {example}"
            )
        log.info("%s is complete", destination.job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgewise", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True)

    sheet = argparse.ArgumentParser(add_help=False)
    sheet.add_argument("--phenotype", required=True, help="participant sheet (TSV)")
    sheet.add_argument(
        "--quoted",
        action="store_true",
        help="the sheet wraps its fields in double quotes",
    )
    raw = argparse.ArgumentParser(add_help=False, parents=[sheet])
    raw.add_argument(
        "input_dir", help="folder with the sidecars and matrices, at any depth"
    )

    study = commands.add_parser(
        "study",
        parents=[raw],
        help="compare patients with controls, from a folder tree",
    )
    study.set_defaults(run=_run_study)
    study.add_argument("output_dir", help="folder for the result files and reports")
    required = {
        "--strategy": "denoising strategy, or several separated by commas",
        "--atlas": "the atlas as the run files name it",
        "--atlas-file": "its region labels (TSV)",
        "--patient": "the patients' diagnosis",
        "--control": "the controls' diagnosis",
    }
    for flag, meaning in required.items():
        study.add_argument(flag, required=True, help=meaning)
    for kind in ("categorical", "numerical"):
        study.add_argument(
            f"--{kind}-covariates",
            metavar="A,B",
            help="further columns of the sheet to adjust for",
        )
    examples = (
        "such as age * mean_fd, or ln(numbers['education_years']) for another column"
    )
    study.add_argument(
        "--derived-covariate", action="append", default=[], metavar="SQL", help=examples
    )
    study.add_argument(
        "--fd-max",
        type=float,
        default=DEFAULT_LIMITS.fd_max,
        help="limit on a run's peak motion",
    )
    study.add_argument(
        "--fd-mean",
        type=float,
        default=DEFAULT_LIMITS.fd_mean,
        help="limit on a run's mean motion",
    )
    meaning = "leave unopened the matrices of subjects who are unlisted or fail motion control"
    study.add_argument(
        "--skip-rejected", dest="open_rejected", action="store_false", help=meaning
    )

    pairs = {"action": "append", "nargs": 2, "default": []}
    load = commands.add_parser(
        "load",
        parents=[raw],
        help="add a folder tree's new run files to a folder of tables",
    )
    load.set_defaults(run=_run_load)
    load.add_argument("data_dir", help="folder for the tables")
    meaning = "an atlas and its labels; files that name no atlas belong to the first"
    load.add_argument(
        "--atlas", **pairs, required=True, metavar=("NAME", "FILE"), help=meaning
    )
    load.add_argument(
        "--strategy", help="the denoising strategies to sweep over, separated by commas"
    )
    load.add_argument(
        "--parsed",
        action="store_true",
        help="store parsed motion and edges, replacing the last load's",
    )

    job = commands.add_parser(
        "job",
        help="run a job on a folder of tables and store its result as a Parquet table",
    )
    job.set_defaults(run=_run_job)
    job.add_argument(
        "name", choices=sorted(find_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data_dir", help="folder with the input tables")
    job.add_argument("output_dir")
    job.add_argument(
        "--set",
        **pairs,
        metavar=("NAME", "VALUE"),
        help="change a default, as in: --set case PSYCH",
    )

    purge = commands.add_parser(
        "purge",
        parents=[sheet],
        help="erase from parsed tables all who are not on a sheet",
    )
    purge.set_defaults(run=_run_purge)
    purge.add_argument("data_dir", help="folder of a parsed load")
    purge.add_argument(
        "--dry-run", action="store_true", help="only say how much would be erased"
    )

    average = commands.add_parser(
        "average", help="store a biobank's averaged runs for all later models"
    )
    average.set_defaults(run=_run_average)
    average.add_argument("data_dir", help="folder with bank_edges")
    average.add_argument(
        "--buckets", type=int, help="how many tasks a model's join may use"
    )

    freeze = commands.add_parser(
        "freeze",
        help="reproduce the cohorts of a past moment from their stored history",
    )
    freeze.set_defaults(run=_run_freeze)
    freeze.add_argument("history_dir", help="output folder of the job cohort_history")
    freeze.add_argument("output_dir")
    freeze.add_argument(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time, by default in UTC",
    )

    verify = commands.add_parser(
        "verify", help="check that a folder's result files are complete and unchanged"
    )
    verify.set_defaults(run=_run_verify)
    verify.add_argument("output_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if the data could not support it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(options.log_level)
    try:
        options.run(SparkSession.getActiveSession() or create_session(), options)
    except EdgewiseError as error:
        log.error("%s", error)
        return 1
    return 0
