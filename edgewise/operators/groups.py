"""Select and summarize the subject groups to compare."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgewise.errors import StudyFailedError
from edgewise.functions.numeric import is_constant
from edgewise.functions.sql import (
    identifier,
    is_in,
    literal,
    literal_array,
    aliased_columns,
)
from edgewise.operators.design import (
    CASE,
    Covariate,
    all_present_predicate,
    factor,
    numeric,
)
from edgewise.runtime import collect_bounded
from edgewise.sources.phenotype import require_columns

MAX_GROUPS = 100_000
STANDARD_COVARIATES = (numeric("age"), numeric("head_motion"), factor("gender"))


@dataclass(frozen=True)
class Comparison:
    """A covariate-adjusted case-control comparison on any group column. Group values are compared as strings."""

    group: str = "diagnosis"
    case: str = "MOOD"
    control: str = "CTRL"
    covariates: tuple[Covariate, ...] = STANDARD_COVARIATES

    def __post_init__(self):
        if str(self.case) == str(self.control):
            raise StudyFailedError(f"cases and controls are both {self.case!r}")

    @property
    def terms(self) -> tuple[Covariate, ...]:
        return (*self.covariates, CASE)

    def members(self, subjects: DataFrame) -> DataFrame:
        """Return the subjects in the case or control group, with an ``is_case`` flag."""
        is_case = f"string({identifier(self.group)}) = {literal(str(self.case))}"
        return filter_groups(
            subjects, self.group, [self.case, self.control]
        ).selectExpr("*", f"{is_case} AS is_case")

    def sample(self, subjects: DataFrame) -> DataFrame:
        """Return the cases and controls with no missing covariates."""
        return self.members(subjects).filter(all_present_predicate(self.covariates))


DEFAULT_COMPARISON = Comparison()


def filter_groups(
    subjects: DataFrame, group_col: str, levels: Sequence[str] = ()
) -> DataFrame:
    """Return the subjects whose ``group_col`` is in ``levels``, or is non-null if no levels are given."""
    require_columns(subjects, [group_col])
    group_expr = f"string({identifier(group_col)})"
    return subjects.filter(
        is_in(group_expr, map(str, levels)) if levels else f"{group_expr} IS NOT NULL"
    )


def flag_groups(
    subjects: DataFrame, group_col: str, levels: Sequence[str]
) -> DataFrame:
    """Apply ``filter_groups`` and add an ``is_<level>`` column for each requested level."""
    flags = {
        f"is_{level}": f"string({identifier(group_col)}) = {literal(str(level))}"
        for level in levels
    }
    return filter_groups(subjects, group_col, levels).select(
        "*", *aliased_columns(**flags)
    )


def list_levels(subjects: DataFrame, group_col: str) -> list[str]:
    """Return the sorted, distinct levels of a group column, such as diagnoses or sites, to run one study per level."""
    levels = filter_groups(subjects, group_col).select(group_col).distinct()
    return sorted(
        row[0] for row in collect_bounded(levels, MAX_GROUPS, f"levels of {group_col}")
    )


def count_groups(
    subjects: DataFrame, group_col: str, requested_levels: Sequence[str]
) -> DataFrame:
    """Count the subjects in every observed or requested level, so a misspelt group shows up with a count of zero."""
    observed_rows = filter_groups(subjects, group_col).selectExpr(
        f"string({identifier(group_col)}) AS level", "1L AS n"
    )
    requested_rows = subjects.sparkSession.sql(
        f"SELECT explode({literal_array(requested_levels)}) AS level, 0L AS n"
    )
    return (
        observed_rows.union(requested_rows)
        .groupBy("level")
        .agg(
            *aliased_columns(
                requested=is_in("level", requested_levels),
                available="sum(n) > 0",
                n_subjects="sum(n)",
            )
        )
    )


def compare_covariates(
    members: DataFrame, by: str, covariates: Sequence[Covariate]
) -> DataFrame:
    """Return case and control counts, means and the standardized mean difference per ``by`` value and covariate."""
    stack_args = ", ".join(
        f"{literal(covariate.name)}, {covariate.expression}" for covariate in covariates
    )
    covariate_values = members.filter(f"{by} IS NOT NULL").selectExpr(
        by, "is_case", f"stack({len(covariates)}, {stack_args}) AS (covariate, value)"
    )
    case_value = "IF(is_case, value, NULL)"
    control_value = "IF(is_case, NULL, value)"
    both_constant = " AND ".join(
        is_constant(f"min({expr})", f"max({expr})")
        for expr in (case_value, control_value)
    )
    pooled_std = f"sqrt((var_samp({case_value}) + var_samp({control_value})) / 2)"
    return covariate_values.groupBy(by, "covariate").agg(
        *aliased_columns(
            n_cases=f"count({case_value})",
            n_controls=f"count({control_value})",
            case_mean=f"avg({case_value})",
            control_mean=f"avg({control_value})",
            std_difference=f"IF({both_constant}, NULL, try_divide(avg({case_value}) - avg({control_value}), {pooled_std}))",
        )
    )
