"""Versioned Parquet tables with atomic commits, for incremental and streaming jobs.

A commit writes its rows to a new subdirectory and then creates one empty marker file. Readers only
see data that has a marker, so partial commits are never visible, and no path is ever overwritten.
A store supports only one writer at a time.
"""

import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import aliased_columns
from edgewise.runtime import run_concurrently, create_local_table

# Compact this many same-level parts into one, so a row is rewritten only each time its table grows by this factor.
COMPACT_AFTER = 16

_BASE_LEVEL = 99
_MARKER_GLOB = "steps/[0-9]*"
_state_lock = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and merge rules. New rows are upserted on ``keys``, or appended if there are no keys.

    An upsert keeps each column's latest value, unless ``combine`` specifies an aggregate expression for it.
    """

    schema: str
    keys: Sequence[str] = ()
    combine: Mapping[str, str] = field(default_factory=dict)


class _TablePart(NamedTuple):
    """The rows one commit wrote to a table. A part at ``level`` n + 1 was compacted from parts at level n."""

    location: str
    level: int


class VersionedStore:
    """A set of tables in one directory that are committed together atomically."""

    def __init__(self, spark: SparkSession, location: str, **tables: TableSpec):
        self.spark = spark
        self.folder = HadoopDirectory(spark, location)
        self.tables = tables
        self._n_steps = 0
        self._version = -1
        self._parts = {name: [] for name in tables}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        self._refresh()
        return self._version

    def read(
        self, name: str, pending: DataFrame | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit, merging in the uncommitted ``pending`` rows if given.

        If ``only`` is given, stored rows are semi-joined with it first, so unmatched rows skip the merge shuffle.
        """
        self._refresh()
        return self._merge(name, self._parts[name], pending, only)

    def commit(
        self,
        version: int,
        add: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically append or upsert ``add`` (at most one row per key) and overwrite the tables in ``replace``."""
        if version <= self.version():
            raise ValueError(f"step {version} is already in {self.folder.location}")
        outputs = dict(replace or {})
        marker_tags = list(replace or {})
        for name, df in (add or {}).items():
            level, parts = 0, self._parts[name]
            while sum(part.level == level for part in parts) >= COMPACT_AFTER:
                level += 1
            outputs[name] = (
                self._merge(name, [part for part in parts if part.level < level], df)
                if level
                else df
            )
            marker_tags += [f"{name}-{level}"] * (level > 0)
        commit_dir = f"{version:012d}-{uuid.uuid4().hex}"
        writes = [
            partial(
                _with_version(df, version).write.parquet,
                f"{self.folder.location}/data/{commit_dir}/{name}",
            )
            for name, df in outputs.items()
        ]
        run_concurrently(self.spark, *writes)
        marker = ".".join([commit_dir, *marker_tags])
        with _state_lock:
            self.folder.touch(f"steps/{marker}")
            self._follow(marker, {f"data/{commit_dir}/{name}" for name in outputs})

    def _merge(
        self,
        name: str,
        parts: list[_TablePart],
        pending: DataFrame | None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        spec = self.tables[name]
        locations = [part.location for part in parts]
        schema = f"{spec.schema}, _version bigint"
        df = (
            self.spark.read.schema(schema).parquet(*locations)
            if parts
            else create_local_table(self.spark, [], schema)
        )
        if only is not None:
            df = df.join(only, only.columns, "semi").select(df.columns)
        if pending is not None:
            df = df.unionByName(_with_version(pending, self._version + 1))
        if not spec.keys or len(parts) + (pending is not None) <= 1:
            return df.drop("_version")
        agg_exprs = {
            column: spec.combine.get(column, f"max_by({column}, _version)")
            for column in df.columns
            if column not in (*spec.keys, "_version")
        }
        return df.groupBy(*spec.keys).agg(*aliased_columns(**agg_exprs))

    def _refresh(self) -> None:
        """Replay commits this instance has not seen. Marker names are fetched only if there are new commits."""
        with _state_lock:
            if self.folder.count(_MARKER_GLOB) > self._n_steps:
                written_paths = set(self.folder.names("data/*/*"))
                for marker in self.folder.names(_MARKER_GLOB)[self._n_steps :]:
                    self._follow(marker.removeprefix("steps/"), written_paths)

    def _follow(self, marker: str, written_paths: set[str]) -> None:
        """Apply a commit. Its marker lists overwritten tables by name and compacted tables as ``<table>-<level>``."""
        commit_dir, *marker_tags = marker.split(".")
        compaction_levels = dict(tag.split("-") for tag in marker_tags if "-" in tag)
        for name in self.tables:
            if (part_path := f"data/{commit_dir}/{name}") in written_paths:
                level = int(compaction_levels.get(name, 0))
                live_parts = (
                    []
                    if name in marker_tags
                    else [part for part in self._parts[name] if part.level >= level]
                )
                # A table's first part is often a full backfill, which small increments must not repeatedly rewrite.
                self._parts[name] = [
                    *live_parts,
                    _TablePart(
                        f"{self.folder.location}/{part_path}",
                        level if live_parts else _BASE_LEVEL,
                    ),
                ]
        self._n_steps, self._version = self._n_steps + 1, int(commit_dir.split("-")[0])


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.selectExpr("*", f"{version}L AS _version")
