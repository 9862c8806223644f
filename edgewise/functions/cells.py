"""SQL expressions for parsing manually entered and exported text: lines, missing values and numbers."""

from edgewise.functions.numeric import finite_or_null
from edgewise.functions.sql import is_in, literal

# Missing-value markers written by spreadsheets, R and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stricter than a cast, which also accepts "1f", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_missing(cell: str) -> str:
    """Check whether a text cell is null or a missing-value marker."""
    return f"coalesce({is_in(cell, MISSING_TOKENS)}, true)"


def text(cell: str) -> str:
    """Return the cell unchanged, or null if it is missing."""
    return f"IF({is_missing(cell)}, NULL, {cell})"


def parse_number(cell: str, number_type: str = "double") -> str:
    """Parse a decimal string as ``number_type``, returning null if it is invalid or not finite in that type."""
    return f"IF({cell} RLIKE {literal(_DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({cell} AS {number_type})')}, NULL)"


def lines(content: str) -> str:
    """Split text into non-empty lines, removing LF or CRLF line endings."""
    return rf"array_remove(split(replace({content}, '\r\n', '\n'), '\n'), '')"


def split_tsv_line(line: str) -> str:
    """Split a line on tabs, preserving empty fields. Quoting is not supported."""
    return rf"split({line}, '\t')"
