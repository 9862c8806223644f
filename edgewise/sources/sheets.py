r"""Parallel reading of tab-separated sheets, including those with line breaks in quoted fields.

Whether a line break ends a row depends on every preceding quote, so Spark reads such a file in a single task. Here
each range of lines is first scanned for both possible start states: outside and inside a quoted field. Chaining these
state transitions gives each range's actual start state and first row boundary. The file is split there and reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.sql import literal, aliased_columns, over, preceding_rows_window
from edgewise.runtime import materialize
from edgewise.sources.walking import split_into_byte_ranges, read_ranges

RANGE_BYTES = 2**23

_QUOTED_CSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"'}
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
# A quote opens a quoted field only as its first character. Anywhere else, as in 5'11", it is literal text.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^\t\n]*+'
_ROW_PATTERN = rf"{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+"


def _scan_quote_states(ranges: DataFrame) -> DataFrame:
    """Find each range's final quote state for both start states, and its first row boundary if it starts in quotes."""
    whole_rows_pattern = literal(rf"\A(?:{_ROW_PATTERN}\n)*+\z")
    first_row_pattern = literal(rf"\A{_ROW_PATTERN}\n")
    # ISO-8859-1 decodes one character per byte, so string lengths are byte offsets.
    decoded = read_ranges(ranges).selectExpr(
        "*", "decode(content, 'ISO-8859-1') AS text", """'"' || text AS continued"""
    )
    state_columns = aliased_columns(
        size="octet_length(content)",
        opens=f"text NOT RLIKE {whole_rows_pattern}",
        stays_open=f"continued NOT RLIKE {whole_rows_pattern}",
        rest_of_row=f"length(regexp_substr(continued, {first_row_pattern})) - 1",
        is_crlf=r"endswith(substring_index(text, '\n', 1), '\r')",
    )
    return decoded.select("path", "n_bytes", "start", *state_columns)


def _align_ranges_to_rows(quote_states: DataFrame) -> DataFrame:
    """Return ``path, start, end, is_crlf`` for byte ranges aligned to row boundaries.

    A range whose end state is independent of its start state resets the quote state. Any other range preserves or
    flips it, so the state is a running parity since the last reset.
    """
    file_window = over(["path"], ["start"])
    segmented = quote_states.selectExpr(
        "*",
        f"count_if(opens = stays_open) {file_window} AS stretch",
        f"coalesce(sum(size) {preceding_rows_window(['path'], ['start'])}, 0) AS first_byte",
        f"first(is_crlf) {file_window} AS file_is_crlf",
    )
    end_states = segmented.selectExpr(
        "*",
        f"count_if(opens) {over(['path', 'stretch'], ['start'])} % 2 = 1 AS ends_open",
    )
    boundaries = end_states.selectExpr(
        "*", f"first_byte + IF(lag(ends_open) {file_window}, rest_of_row, 0) AS cut"
    )
    end_expr = f"coalesce(lead(cut) {over(['path'], ['cut'])}, n_bytes) AS end"
    ranges = boundaries.filter("cut IS NOT NULL").selectExpr(
        "path", "cut AS start", end_expr, "file_is_crlf AS is_crlf"
    )
    return ranges.filter("start < end")


def _parse_rows(ranges: DataFrame, columns: list[str]) -> DataFrame:
    text_expr = r"IF(is_crlf, replace(string(content), '\r\n', '\n'), string(content))"
    # An unclosed quote consumes the rest of the file.
    row_pattern = literal(rf"\G({_ROW_PATTERN}(?=\n|\z)|(?s:.++))\n?")
    rows = read_ranges(ranges).selectExpr(
        "start",
        f"posexplode(array_remove(regexp_extract_all({text_expr}, {row_pattern}), ''))",
    )
    cells = F.from_csv(
        "col",
        ", ".join(f"cell_{k} string" for k in range(len(columns))),
        _QUOTED_CSV_OPTIONS,
    )
    return (
        rows.filter("start > 0 OR pos > 0")
        .select(F.inline(F.array(cells)))
        .toDF(*columns)
    )


def read_sheet(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """Read a TSV file with a header, or a directory of them. All columns are strings, so IDs keep leading zeros.

    Set ``quoted`` for exports that wrap fields in double quotes.
    """
    if not quoted:
        return spark.read.csv(path, sep="\t", header=True, quote="")
    sheet = spark.read.csv(path, header=True, multiLine=True, **_QUOTED_CSV_OPTIONS)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length AS n_bytes")
    )
    should_split = f"max(n_bytes) > {RANGE_BYTES} AND NOT bool_or(path RLIKE {literal(_COMPRESSED_SUFFIX_PATTERN)})"
    if not files.selectExpr(should_split).first()[0]:
        return sheet
    ranges = _align_ranges_to_rows(
        _scan_quote_states(split_into_byte_ranges(files, RANGE_BYTES))
    )
    return _parse_rows(materialize(ranges), sheet.columns)
