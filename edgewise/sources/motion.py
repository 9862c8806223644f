"""JSON sidecars: each run's head motion as framewise displacement (FD), in millimetres."""

from pyspark.sql import DataFrame

from edgewise.functions.numeric import finite_or_null
from edgewise.functions.sql import aliased_columns

# from_json stops after the first value, so it would accept trailing text. To detect that, parse the
# content as the first element of an array, with its own hash as a sentinel second element.
# Variant fields keep the last value of a duplicate key regardless of type, and distinguish 0.1 from "0.1".
_PARSED_JSON_EXPR = """from_json(
    concat('[', content, ', {"_hash": ', xxhash64(content), '}]'),
    'array<struct<FDMax: variant, FDMean: variant, _hash: variant>>',
    map('allowSingleQuotes', 'false'))"""


def _json_number_expr(field: str) -> str:
    return finite_or_null(f"try_cast(to_json({field}) AS double)")


def parse_motion(sidecars: DataFrame) -> DataFrame:
    """Replace ``content`` with ``readable``, ``fd_max`` and ``fd_mean``.

    A sidecar is readable if it is a single JSON object with finite numbers for ``FDMax`` and
    ``FDMean``. Unreadable sidecars are kept with both values null, so a bad run is not silently dropped.
    """
    parsed = sidecars.select(
        "*",
        *aliased_columns(
            _documents=_PARSED_JSON_EXPR,
            _max=_json_number_expr("get(_documents, 0).FDMax"),
            _mean=_json_number_expr("get(_documents, 0).FDMean"),
            readable="""_max IS NOT NULL AND _mean IS NOT NULL
                        AND to_json(get(_documents, 1)._hash) <=> string(xxhash64(content))""",
            fd_max="IF(readable, _max, NULL)",
            fd_mean="IF(readable, _mean, NULL)",
        ),
    )
    return parsed.drop("content", "_documents", "_max", "_mean")
