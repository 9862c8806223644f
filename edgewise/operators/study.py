"""Specifications and outcomes of studies run on an archive."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import literal, literal_array, literal_rows, aliased_columns
from edgewise.operators.cohort import DEFAULT_LIMITS, MotionLimits
from edgewise.operators.design import Covariate
from edgewise.runtime import with_join_hint, create_local_table, materialize
from edgewise.sources.archive import build_scope_predicate

# Maximum number of (strategy, atlas) pairs to list in the file filter. Above this limit, all files are parsed.
MAX_NAMED_SCOPES = 1_000

_ARGUMENTS_SCHEMA = (
    "patient string, control string, fd_max_limit double, fd_mean_limit double, "
    "categorical array<string>, numerical array<string>, derived array<int>"
)


def parse_column_names(names: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse a list or comma-separated string into deduplicated column names."""
    raw_names = names.split(",") if isinstance(names, str) else names or ()
    return tuple(
        dict.fromkeys(name.strip(" ") for name in raw_names if name.strip(" "))
    )


@dataclass(frozen=True)
class Study:
    """A case-control comparison on one strategy and atlas, adjusted for age, head motion and gender.

    ``categorical`` and ``numerical`` name additional columns of the participant sheet, as lists or as
    comma-separated strings. ``derived`` covariates are expressions over ``age``, ``mean_fd``, ``gender``
    and any other column, read as a string with ``sheet['column']`` or as a number with ``numbers['column']``.
    """

    strategy: str = "Plain"
    atlas: str = "Core12"
    patient: str = "MOOD"
    control: str = "CTRL"
    categorical: str | Sequence[str] | None = ()
    numerical: str | Sequence[str] | None = ()
    derived: Sequence[Covariate] = ()
    limits: MotionLimits = DEFAULT_LIMITS

    def __post_init__(self):
        object.__setattr__(self, "categorical", parse_column_names(self.categorical))
        object.__setattr__(self, "numerical", parse_column_names(self.numerical))
        object.__setattr__(self, "derived", tuple(self.derived))

    @property
    def name(self) -> str:
        """The study's file name prefix, sanitized to prevent path traversal."""
        name = (
            f"{self.patient}-{self.control}_feature-{self.strategy}_atlas-{self.atlas}"
        )
        return name.translate(str.maketrans("/\\:", "+++"))

    def across(self, strategies: Iterable[str]) -> list["Study"]:
        """Return a copy of this study for each distinct strategy in ``strategies``."""
        return [
            replace(self, strategy=strategy) for strategy in dict.fromkeys(strategies)
        ]

    @property
    def sheet_columns(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numerical)


DEFAULT_STUDY = Study()


def _study_to_arguments(study: Study, derived: Sequence[Covariate]) -> dict:
    return {
        "patient": study.patient,
        "control": study.control,
        "fd_max_limit": study.limits.fd_max,
        "fd_mean_limit": study.limits.fd_mean,
        "categorical": [name for name in study.categorical if name != "gender"],
        "numerical": [name for name in study.numerical if name != "age"],
        "derived": [derived.index(covariate) for covariate in study.derived],
    }


def _build_scope_predicate(pairs: Iterable[tuple[str, str]]) -> str:
    strategies_by_atlas: dict[str, list[str]] = {}
    for strategy, atlas in sorted(set(pairs)):
        strategies_by_atlas.setdefault(atlas, []).append(strategy)
    return (
        " OR ".join(
            build_scope_predicate(strategies, atlas)
            for atlas, strategies in strategies_by_atlas.items()
        )
        or "false"
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and the ``StudyTable`` columns. Requests with equal arguments share a ``study`` ID."""

    def parse_covariate_names(column: str, default_covariate: str) -> str:
        trimmed_sql = (
            f"transform(split(coalesce({column}, ''), ','), name -> trim(name))"
        )
        return f"array_except({trimmed_sql}, array('', '{default_covariate}'))"

    limits = {
        f"{name}_limit": literal(float(value))
        for name, value in vars(DEFAULT_LIMITS).items()
    }
    columns = aliased_columns(
        **limits,
        categorical=parse_covariate_names("categorical_covariates", "gender"),
        numerical=parse_covariate_names("numerical_covariates", "age"),
        derived=literal_array([], "int"),
        study="xxhash64(to_json(struct(strategy, atlas, patient, control, categorical, numerical)))",
    )
    return requests.select(
        "request_id", "strategy", "atlas", "patient", "control", *columns
    )


@dataclass(frozen=True)
class StudyTable:
    """A table of distinct studies. ``rows`` holds each ``study`` ID with its strategy, atlas, groups, limits and covariates.

    ``scope`` is a predicate on the run files they may need. The ``derived`` column indexes into the ``derived`` attribute.
    """

    rows: DataFrame
    n_bytes: int
    scope: str
    derived: tuple[Covariate, ...] = ()
    listed: tuple[Study, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, studies: Sequence[Study]) -> "StudyTable":
        """Build a table from the distinct ``studies``, using each one's index in ``listed`` as its ID."""
        unique_studies = tuple(dict.fromkeys(studies))
        derived = tuple(
            dict.fromkeys(
                covariate for study in unique_studies for covariate in study.derived
            )
        )
        rows = [
            {
                "study": study_id,
                "strategy": study.strategy,
                "atlas": study.atlas,
                **_study_to_arguments(study, derived),
            }
            for study_id, study in enumerate(unique_studies)
        ]
        table = create_local_table(
            spark,
            rows,
            f"study bigint, strategy string, atlas string, {_ARGUMENTS_SCHEMA}",
        )
        return cls(
            table,
            2 * len(repr(rows)),
            _build_scope_predicate(
                (study.strategy, study.atlas) for study in unique_studies
            ),
            derived,
            unique_studies,
        )

    @classmethod
    def from_rows(
        cls, rows: DataFrame, derived: Sequence[Covariate] = ()
    ) -> "StudyTable":
        """Build a table from a DataFrame with any number of studies, dropping duplicates."""
        rows = materialize(rows.distinct())
        row_sizes = rows.selectExpr(
            "strategy", "atlas", "2 * octet_length(to_json(struct(*))) AS size"
        )
        scopes = (
            row_sizes.groupBy("strategy", "atlas")
            .sum("size")
            .limit(MAX_NAMED_SCOPES + 1)
            .collect()
        )
        if len(scopes) > MAX_NAMED_SCOPES:
            return cls(
                rows,
                row_sizes.selectExpr("sum(size)").first()[0],
                "true",
                tuple(derived),
            )
        return cls(
            rows,
            sum(row[2] for row in scopes),
            _build_scope_predicate(row[:2] for row in scopes),
            tuple(derived),
        )

    @classmethod
    def across(cls, study: Study, scopes: DataFrame) -> "StudyTable":
        """Build a table that repeats ``study`` for every (strategy, atlas) pair in ``scopes``."""
        arguments = literal_rows(
            [_study_to_arguments(study, study.derived)], _ARGUMENTS_SCHEMA
        )
        pairs = scopes.select("strategy", "atlas").distinct()
        return cls.from_rows(
            pairs.selectExpr("xxhash64(strategy, atlas) AS study", "*", arguments),
            study.derived,
        )

    def lookup(self, per_study: DataFrame) -> DataFrame:
        """Hint a table with one narrow row per study as the smaller side of a join."""
        return with_join_hint(per_study, self.n_bytes)

    def derived_names(self, categorical: bool) -> str:
        """Return a SQL array of the names of a study's derived categorical or numerical covariates."""
        return self._pick(
            [literal(covariate.name) for covariate in self.derived],
            categorical,
            "string",
        )

    def derived_values(self, categorical: bool) -> str:
        """Return a SQL array of a subject's values for the covariates in ``derived_names``."""
        element_type = "string" if categorical else "double"
        return self._pick(
            [covariate.expression for covariate in self.derived],
            categorical,
            element_type,
        )

    def _pick(
        self, expressions: Sequence[str], categorical: bool, element_type: str
    ) -> str:
        empty_array = literal_array([], element_type)
        indices = (
            k
            for k, covariate in enumerate(self.derived)
            if covariate.categorical == categorical
        )
        parts = (
            f"IF(array_contains(derived, {k}), array({expressions[k]}), {empty_array})"
            for k in indices
        )
        return f"concat({', '.join([empty_array, *parts])})"


@dataclass(frozen=True)
class StudyOutcome:
    """A study's validation status, sample sizes and model terms.

    ``status`` is ``ok`` or the first failed check: ``unknown_atlas``, ``unknown_column``, ``same_groups``,
    ``empty_cohort``, ``missing_group`` or ``not_estimable``. A wide design reports a factor's terms as ``<factor>=*``.
    """

    status: str
    n_cohort: int | None = None
    n_cases: int | None = None
    n_controls: int | None = None
    n_edges: int | None = None
    df: int | None = None
    terms: Sequence[str] | None = None

    def __str__(self) -> str:
        parts = [self.status]
        if self.n_cohort is not None:
            parts.append(
                f"{self.n_cases} cases and {self.n_controls} controls in a cohort of {self.n_cohort}"
            )
        if self.terms:
            parts.append(f"{self.n_edges} edges fitted on {' + '.join(self.terms)}")
        return ", ".join(parts)
