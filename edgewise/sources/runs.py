"""Run files: scan metadata parsed from file names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns

# A subject's runs are pooled within these keys and never across them.
CONNECTOME_KEYS = ("strategy", "atlas", "subject")
# Estimated size of these three key columns in a broadcast row.
CONNECTOME_KEY_BYTES = 96

_FILE_NAME_EXPR = "substring_index(path, '/', -1)"


@dataclass(frozen=True)
class FileKind:
    """One of the two file types that preprocessing produces for a run."""

    name: str
    ending: str
    ending_pattern: str


SIDECAR = FileKind("sidecar", "timeseries.json", r"_timeseries\.json")
MATRIX = FileKind(
    "matrix", "desc-correlation_matrix.tsv", r"desc-correlation_matrix\.tsv"
)


def find_run_files(files: DataFrame, kind: FileKind, default_atlas: str) -> DataFrame:
    """Filter to run files of one kind, adding ``kind``, ``subject``, ``strategy``, ``atlas`` and ``stem``.

    File names match ``sub-<id>_*feature-<strategy>_*<ending>``; those without an ``_atlas-`` part use
    ``default_atlas``. The two files of a run share a ``stem``, the path without the suffix.
    """
    pattern = rf"(?s)\Asub-[^_]*+_(?>.*?feature-)[^_]*+_.*{kind.ending_pattern}\z"
    return files.filter(f"{_FILE_NAME_EXPR} RLIKE {literal(pattern)}").select(
        "*",
        *aliased_columns(
            kind=literal(kind.name),
            subject=f"substring_index({_FILE_NAME_EXPR}, '_', 1)",
            strategy=f"regexp_extract({_FILE_NAME_EXPR}, '(?s)_.*?feature-([^_]*)')",
            atlas=f"""IF(contains({_FILE_NAME_EXPR}, '_atlas-'),
                         regexp_extract({_FILE_NAME_EXPR}, '_atlas-([^_]*)'), {literal(default_atlas)})""",
            stem=f"left(path, length(path) - {len(kind.ending)})",
        ),
    )
