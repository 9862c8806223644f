"""Parsing and validation of the manually maintained participant sheet."""

from collections.abc import Container, Iterable

from pyspark.sql import Column, DataFrame

from edgewise.errors import MissingColumnError
from edgewise.functions.cells import is_missing, parse_number, text
from edgewise.functions.sql import identifier, literal, literal_array, aliased_columns

REQUIRED_COLUMNS = ("participant_id", "diagnosis", "gender", "age")

_PARTICIPANT_ID_EXPR = "string(participant_id)"
SUBJECT_ID_EXPR = f"IF(startswith({_PARTICIPANT_ID_EXPR}, 'sub-'), {_PARTICIPANT_ID_EXPR}, concat('sub-', {_PARTICIPANT_ID_EXPR}))"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any of ``columns`` that are missing from ``df``."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"the phenotype has no column {', '.join(map(repr, missing_columns))}"
        )


def sheet_text_expr(column: str) -> str:
    """Build SQL that reads ``column`` from a subject's ``sheet`` map as text, or null if missing."""
    return text(f"sheet[{literal(column)}]")


def sheet_number_expr(column: str) -> str:
    """Build SQL that reads ``column`` from a subject's ``sheet`` map as a number, or null if non-numeric."""
    return parse_number(f"sheet[{literal(column)}]")


def get_extra_sheet_columns(sheet: DataFrame, taken: Container[str]) -> list[Column]:
    """Return the non-required sheet columns as text. Names that collide with ``taken`` get the prefix ``sheet_``."""
    extra_columns = [
        column for column in sheet.columns if column not in REQUIRED_COLUMNS
    ]
    return aliased_columns(
        **{
            f"sheet_{column}" if column.lower() in taken else column: sheet_text_expr(
                column
            )
            for column in extra_columns
        }
    )


def _cell_array_expr(sheet: DataFrame) -> str:
    return f"array({', '.join(f'string({identifier(column)})' for column in sheet.columns)})"


def _cell_map_expr(sheet: DataFrame, cells: str) -> str:
    return f"map_from_arrays({literal_array(sheet.columns)}, {cells})"


def get_rows_with_id(sheet: DataFrame) -> DataFrame:
    """Return ``subject`` and ``cells`` for rows with an ID, normalized to the ``sub-`` prefix used in file names."""
    require_columns(sheet, REQUIRED_COLUMNS)
    return sheet.filter(f"NOT {is_missing(_PARTICIPANT_ID_EXPR)}").select(
        *aliased_columns(subject=SUBJECT_ID_EXPR, cells=_cell_array_expr(sheet))
    )


def parse_phenotype(sheet: DataFrame) -> DataFrame:
    """Return one row per subject with ``status``, ``n_rows``, the typed required columns, and ``sheet``.

    Identical rows are deduplicated. A subject whose rows differ in any column is marked ``conflict`` and
    has null values, since the correct row cannot be determined. ``sheet`` maps each column name to its
    value, so source columns cannot collide with those added downstream. ``numbers`` is the same map with
    each value parsed as a number, or null if non-numeric.
    """
    subjects = (
        get_rows_with_id(sheet)
        .groupBy("subject")
        .agg(
            *aliased_columns(
                n_rows="count(*)", cells="IF(min(cells) = max(cells), min(cells), NULL)"
            )
        )
    )
    return subjects.select(
        "subject",
        "n_rows",
        *aliased_columns(
            status="IF(cells IS NULL, 'conflict', 'ok')",
            sheet=_cell_map_expr(sheet, "cells"),
            numbers=f"transform_values(sheet, (name, cell) -> {parse_number('cell')})",
            participant_id="sheet['participant_id']",
            diagnosis=sheet_text_expr("diagnosis"),
            gender=sheet_text_expr("gender"),
            age=sheet_number_expr("age"),
        ),
    )


def get_rejected_rows(sheet: DataFrame, phenotype: DataFrame) -> DataFrame:
    """Return ``reason, sheet`` for rows that need manual correction because of a missing ID or a conflict."""
    missing_id_rows = sheet.filter(is_missing(_PARTICIPANT_ID_EXPR)).select(
        *aliased_columns(reason="'no_id'", cells=_cell_array_expr(sheet))
    )
    conflicting_rows = get_rows_with_id(sheet).join(
        phenotype.filter("status = 'conflict'"), "subject", "semi"
    )
    rejected_rows = missing_id_rows.union(
        conflicting_rows.selectExpr("'conflict'", "cells")
    )
    return rejected_rows.select(
        "reason", *aliased_columns(sheet=_cell_map_expr(sheet, "cells"))
    )
