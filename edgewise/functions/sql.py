"""Safe construction of Spark SQL expressions from names and values."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``. In ``select``, an expression may reference earlier aliases."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Strings are escaped to prevent SQL injection."""
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def literal_array(
    values: Iterable[str | int | float], element_type: str = "string"
) -> str:
    """Build a typed array literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def literal_rows(rows: Iterable[Mapping[str, Any]], schema: str) -> str:
    """Build a generator expression that emits literal rows with the given ``name type, ...`` schema."""
    return f"inline(from_json({literal(json.dumps(list(rows)))}, {literal(f'array<struct<{schema}>>')}))"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over literals, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an ``OVER`` clause covering all preceding rows, excluding the current row."""
    return over(
        partition_by, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
