"""Read raw files from any Hadoop file system into DataFrames with the same schemas as the input tables."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import EdgewiseError
from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import literal
from edgewise.sources.walking import read_whole_files, list_files_recursive


def read_label_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one label file per atlas as ``atlas, content``. Files are read whole to preserve line order."""
    reader = spark.read.format("binaryFile")
    atlas_dfs = [
        reader.load(path).selectExpr(
            f"{literal(atlas)} AS atlas", "string(content) AS content"
        )
        for atlas, path in paths.items()
    ]
    return reduce(DataFrame.union, atlas_dfs)


def _regex_alternation(alternatives: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, alternatives))})"


def list_tree(
    spark: SparkSession,
    root: str,
    suffixes: Sequence[str],
    strategies: Sequence[str] = (),
) -> DataFrame:
    """List ``path, modified_at, n_bytes`` for subject files matching ``suffixes`` and, if given, ``strategies``."""
    folder = HadoopDirectory(spark, root)
    if not folder.exists(""):
        raise EdgewiseError(f"there is no folder {root}")
    strategy_pattern = (
        f".*feature-{_regex_alternation(strategies)}_" if strategies else ""
    )
    return list_files_recursive(
        spark,
        folder.qualified_location(),
        f"(?s)sub-{strategy_pattern}.*{_regex_alternation(suffixes)}",
    )


def read_tree(
    spark: SparkSession,
    root: str,
    suffix: str,
    strategies: Sequence[str] = (),
    known: DataFrame | None = None,
) -> DataFrame:
    """Read matching subject files as ``path, modified_at, content``. Paths in ``known`` are skipped, not opened."""
    files = list_tree(spark, root, [suffix], strategies)
    return read_whole_files(
        files if known is None else files.join(known.select("path"), "path", "anti")
    )
