"""Design matrices: covariates as SQL expressions, encoded as one array ``x`` per subject."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.numeric import finite_or_null
from edgewise.functions.sql import identifier, literal, literal_array, aliased_columns
from edgewise.joins import get_shuffle_partitions
from edgewise.runtime import with_join_hint, collect_bounded, materialize

MAX_TERMS = 2_000
TERMS_PER_BUNDLE = 1_000
# Estimated size of a design row in a join, excluding its terms.
ROW_BYTES = 128


@dataclass(frozen=True)
class Covariate:
    """A named SQL expression over phenotype columns, null for subjects with a missing value.

    ``centre`` and ``levels`` are learned from a sample by ``encode``.
    """

    name: str
    expression: str
    categorical: bool = False
    centre: float = 0.0
    levels: tuple[str, ...] = ()

    def columns(self, value: str) -> list[tuple[str, str]]:
        """Return the name and expression of each design column. A factor's first level is its baseline."""
        if self.categorical:
            return [
                (f"{self.name}={level}", f"double({value} <=> {literal(level)})")
                for level in self.levels[1:]
            ]
        return [(self.name, f"coalesce({value} - {literal(self.centre)}, 0d)")]


def numeric(name: str, expression: str | None = None) -> Covariate:
    """Create a numeric covariate from the column ``name`` or a SQL expression such as ``ln(age)``."""
    return Covariate(
        name, finite_or_null(f"try_cast({expression or identifier(name)} AS double)")
    )


def factor(name: str, expression: str | None = None) -> Covariate:
    """Create a categorical covariate whose levels are compared as exact strings."""
    return Covariate(
        name, f"string({expression or identifier(name)})", categorical=True
    )


CASE = Covariate("case", "double(is_case)")


def all_present_predicate(covariates: Sequence[Covariate]) -> str:
    """Return a SQL predicate that is true when every covariate is non-null."""
    return (
        " AND ".join(
            f"({covariate.expression}) IS NOT NULL" for covariate in covariates
        )
        or "true"
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted covariates. The first term is the intercept, and the last is the one under test."""

    covariates: tuple[Covariate, ...]

    @classmethod
    def unnamed(cls, width: int) -> "Encoding":
        """Create a positional encoding for existing ``x`` arrays, whose terms may differ between studies."""
        return cls(tuple(Covariate(f"x{k}", f"x[{k}]") for k in range(1, width)))

    @property
    def terms(self) -> list[str]:
        return ["intercept", *(name for name, _ in self._columns())]

    def _columns(self) -> list[tuple[str, str]]:
        return [
            column
            for k, cov in enumerate(self.covariates)
            for column in cov.columns(f"_covariate_{k}")
        ]

    def accepts(self) -> str:
        """Return a SQL predicate for subjects with no null covariates and only levels seen during fitting."""
        level_checks = (
            f"array_contains({literal_array(cov.levels)}, {cov.expression})"
            for cov in self.covariates
            if cov.categorical
        )
        return " AND ".join([all_present_predicate(self.covariates), *level_checks])

    def apply(self, subjects: DataFrame) -> DataFrame:
        """Add the design vector ``x``. Null covariates are encoded as zeros."""
        covariate_exprs = [
            f"{cov.expression} AS _covariate_{k}"
            for k, cov in enumerate(self.covariates)
        ]
        vector = F.expr(
            f"array({', '.join(['1d', *(sql for _, sql in self._columns())])})"
        )
        encoded = subjects.selectExpr("*", *covariate_exprs).withColumn("x", vector)
        return encoded.drop(*(f"_covariate_{k}" for k in range(len(covariate_exprs))))

    def to_json(self) -> str:
        return json.dumps([asdict(covariate) for covariate in self.covariates])

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        return cls(
            tuple(
                Covariate(**{**fields, "levels": tuple(fields["levels"])})
                for fields in json.loads(text)
            )
        )


@dataclass(frozen=True)
class Design:
    """A sample with ``is_case`` and ``x``, a row count for choosing a join strategy, and any ``absorbed`` column."""

    rows: DataFrame
    encoding: Encoding
    n_rows: int
    absorbed: str | None = None

    @property
    def width(self) -> int:
        return len(self.encoding.terms)

    @property
    def n_bytes(self) -> int:
        return self.n_rows * (ROW_BYTES + 8 * self.width)

    def lookup(self) -> DataFrame:
        """Return the rows, hinted as the build side of a join with measurements."""
        return with_join_hint(self.rows, self.n_bytes)

    def with_case_interaction(self, term: str) -> "Design":
        """Append the interaction between case status and ``term``, which becomes the term under test."""
        interaction = f"x[{self.encoding.terms.index(term)}] * double(is_case)"
        rows = self.rows.selectExpr(
            "* EXCEPT (x)", f"array_append(x, {interaction}) AS x"
        )
        return Design(
            rows,
            Encoding(
                (*self.encoding.covariates, Covariate(f"case:{term}", interaction))
            ),
            self.n_rows,
        )


def encode(sample: DataFrame, covariates: Sequence[Covariate]) -> Design:
    """Learn the factor levels from ``sample`` and build its design.

    Numeric covariates are centred on their median. This leaves the slopes unchanged and keeps a covariate
    such as calendar year from being nearly collinear with the intercept.
    """
    stack_args = ", ".join(
        (
            f"{k}, {cov.expression}, double(NULL)"
            if cov.categorical
            else f"{k}, string(NULL), {cov.expression}"
        )
        for k, cov in enumerate(covariates)
    )
    summary = (
        sample.selectExpr(
            f"stack({len(covariates)}, {stack_args}) AS (position, level, value)"
        )
        .groupBy("position", "level")
        .agg(
            *aliased_columns(
                n_rows="count(*)", centre="percentile_approx(value, 0.5, 1000)"
            )
        )
    )
    summary_rows = collect_bounded(summary, MAX_TERMS, "terms in one model")

    def fit_covariate(position: int, covariate: Covariate) -> Covariate:
        rows = [row for row in summary_rows if row.position == position]
        levels = tuple(sorted(row.level for row in rows if row.level is not None))
        centre = next((row.centre for row in rows if row.centre is not None), 0.0)
        return replace(covariate, centre=centre, levels=levels)

    encoding = Encoding(
        tuple(fit_covariate(k, covariate) for k, covariate in enumerate(covariates))
    )
    return Design(
        encoding.apply(sample),
        encoding,
        sum(row.n_rows for row in summary_rows if row.position == 0),
    )


def build_design_cells(
    sample: DataFrame, covariates: Sequence[Covariate], subject: str
) -> DataFrame:
    """Build the uncentred design in long format, one row per subject and term. The last covariate is the contrast.

    Factor levels stay in a DataFrame, so there is no limit on their number. They are joined to the subjects in
    buckets, each of which is replicated to every subject partition.
    """
    factors = [cov for cov in covariates if cov.categorical]
    numeric_terms = [
        Covariate("intercept", "1d"),
        *(cov for cov in covariates if not cov.categorical),
    ]
    stack_args = (
        f"{literal(cov.name)}, {cov.expression}, {cov is covariates[-1]}"
        for cov in numeric_terms
    )
    numeric_cells = sample.selectExpr(
        subject,
        f"stack({len(numeric_terms)}, {', '.join(stack_args)}) AS (term, value, is_contrast)",
    )
    if not factors:
        return numeric_cells

    subject_levels = sample.selectExpr(
        subject, f"array({', '.join(cov.expression for cov in factors)}) AS levels"
    )
    levels = materialize(
        subject_levels.selectExpr("posexplode(levels) AS (factor, level)").distinct()
    )
    baselines = levels.groupBy("factor").agg(*aliased_columns(level="min(level)"))
    n_buckets = max(math.ceil(levels.count() / TERMS_PER_BUNDLE), 1)
    n_partitions = get_shuffle_partitions(sample)
    level_buckets = (
        levels.join(F.broadcast(baselines), ["factor", "level"], "anti")
        .groupBy(*aliased_columns(bundle=f"pmod(hash(level), {n_buckets})"))
        .agg(*aliased_columns(terms="collect_list(struct(factor, level))"))
        .selectExpr("*", f"explode(sequence(0, {n_partitions - 1})) AS share")
    )
    join_keys = (
        f"pmod(hash({subject}), {n_partitions}) AS share",
        f"explode(sequence(0, {n_buckets - 1})) AS bundle",
    )
    partitioned = subject_levels.selectExpr("*", *join_keys).repartition(
        n_partitions, "share", "bundle"
    )
    indicators = partitioned.join(
        level_buckets.hint("shuffle_hash"), ["share", "bundle"]
    ).selectExpr("*", "inline(terms)")
    term = f"{literal_array(cov.name for cov in factors)}[factor] || '=' || level"
    is_contrast = f"{covariates[-1].categorical} AND factor = {len(factors) - 1}"
    return numeric_cells.union(
        indicators.selectExpr(
            subject, term, "double(levels[factor] = level)", is_contrast
        )
    )


def absorb(design: Design, group_col: str) -> Design:
    """Demean every term within ``group_col``, which adjusts for it without an indicator column per level.

    The slopes equal those of the model with group indicators (Frisch-Waugh-Lovell).
    """
    # A term that is constant within a group must become exactly zero, which rounding error in avg() could prevent.
    mean_exprs = [
        f"IF(min(x[{k}]) = max(x[{k}]), min(x[{k}]), avg(x[{k}]))"
        for k in range(1, design.width)
    ]
    group_means = design.rows.groupBy(group_col).agg(
        *aliased_columns(_centre=f"array(0d, {', '.join(mean_exprs)})")
    )
    rows = design.rows.join(group_means, group_col).selectExpr(
        "* EXCEPT (x, _centre)",
        "zip_with(x, _centre, (term, centre) -> term - centre) AS x",
    )
    return replace(design, rows=materialize(rows), absorbed=group_col)
