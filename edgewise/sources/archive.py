"""Read an archive of preprocessed scans: a participant sheet, run files and atlases."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.errors import IncompleteOutputError
from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import is_in, literal, literal_array
from edgewise.runtime import (
    collect_bounded,
    flag_matching_keys,
    materialize,
    prefilter_by_keys,
    store_columns,
)
from edgewise.sources import folders
from edgewise.sources.atlas import Atlases
from edgewise.sources.matrices import (
    check_matrices,
    inspect_listed_matrices,
    inspect_matrices,
    parse_listed_matrices,
    parse_matrices,
)
from edgewise.sources.motion import parse_motion
from edgewise.sources.phenotype import parse_phenotype
from edgewise.sources.runs import (
    CONNECTOME_KEYS,
    CONNECTOME_KEY_BYTES,
    MATRIX,
    SIDECAR,
    FileKind,
    find_run_files,
)
from edgewise.sources.sheets import read_sheet
from edgewise.sources.tables import read_table, read_default_atlas, stream_table
from edgewise.sources.walking import read_whole_files

# Atlas for legacy run files whose names lack the ``_atlas-`` entity, unless the archive records its own default.
DEFAULT_ATLAS = "Core12"
MAX_STRATEGIES = 10_000
# Above this many strategies, substring matching on a path is slower than parsing it.
MAX_SEARCHED_STRATEGIES = 16
FILE_TABLES = ("sidecar_files", "matrix_files", "run_motion", "run_edges")
# A purge writes one marker here before modifying a parsed archive's tables, and another on completion.
PURGE_MARKER_DIR = "_purges"

_STORED_COLUMNS = ("path", *CONNECTOME_KEYS, "n_rois", "status", "first_edge", "edges")


def build_scope_predicate(strategies: Sequence[str], atlas: str) -> str:
    """Build a SQL predicate that selects the run files for the given strategies and atlas."""
    return f"(atlas = {literal(atlas)} AND {is_in('strategy', strategies)})"


class Archive:
    """Typed views of an archive stored as either tables or a directory tree.

    ``load_table`` returns an input table by name and is called lazily, only for the tables a job uses.
    A ``scope`` is a SQL predicate on run files; files that do not match are never parsed.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], default_atlas: str = DEFAULT_ATLAS
    ):
        self.table = cache(load_table)
        self.default_atlas = default_atlas

    @staticmethod
    def from_files(
        spark: SparkSession,
        input_dir: str,
        phenotype: str,
        atlas_files: Mapping[str, str],
        strategies: Sequence[str] = (),
        quoted: bool = False,
    ) -> "Archive":
        """Create an archive from a directory tree, a participant TSV and one label TSV per atlas.

        Run files with no atlas in their name default to the first atlas. If ``strategies`` is given, only files for
        those strategies are read.
        """
        get_listing = cache(
            lambda: folders.list_tree(
                spark, input_dir, [SIDECAR.ending, MATRIX.ending], strategies
            )
        )
        readers = {
            "participants": lambda: read_sheet(spark, phenotype, quoted),
            "sidecar_files": get_listing,
            "matrix_files": get_listing,
            "atlas_files": lambda: folders.read_label_files(spark, atlas_files),
            "strategies": lambda: spark.sql(
                f"SELECT explode({literal_array(strategies)}) AS strategy"
            ),
        }
        return TreeArchive(
            lambda name: readers[name](), default_atlas=next(iter(atlas_files))
        )

    def only_files(self, condition: str) -> "Archive":
        """Return this archive filtered to the files matching ``condition``, such as those from one delivery."""

        def load_table(name: str) -> DataFrame:
            return (
                self.table(name).filter(condition)
                if name in FILE_TABLES
                else self.table(name)
            )

        return type(self)(load_table, self.default_atlas)

    def narrowed_to(self, strategies: Collection[str]) -> "Archive":
        """Return this archive prefiltered to paths containing one of ``strategies``, or as is if there are too many.

        The filter is a plain substring match, so a job that scans part of the archive need not parse every file name.
        """
        if len(strategies) > MAX_SEARCHED_STRATEGIES:
            return self
        predicates = (
            f"contains(path, {literal(f'feature-{strategy}_')})"
            for strategy in strategies
        )
        filtered_archive = self.only_files(" OR ".join(predicates) or "false")
        filtered_archive.atlases = self.atlases
        return filtered_archive

    @cached_property
    def atlases(self) -> Atlases:
        return Atlases.from_files(self.table("atlas_files"))

    @cached_property
    def strategies(self) -> list[str]:
        """The distinct denoising strategies to sweep over, sorted by code point."""
        rows = collect_bounded(self.table("strategies"), MAX_STRATEGIES, "strategies")
        return sorted({row.strategy for row in rows})

    @cached_property
    def phenotype(self) -> DataFrame:
        return parse_phenotype(self.table("participants"))

    def _listed(self, kind: FileKind, scope: str | None) -> DataFrame:
        run_files = find_run_files(
            self.table(f"{kind.name}_files"), kind, self.default_atlas
        )
        return run_files.filter(scope) if scope else run_files

    def _restricted(self, files: DataFrame, connectome_keys: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            files, connectome_keys, CONNECTOME_KEY_BYTES * connectome_keys.count()
        )

    def _parsed(self, matrices: DataFrame, wanted: str) -> DataFrame:
        return parse_matrices(matrices, self.atlases, wanted)

    def runs(self, kind: FileKind, scope: str | None = None) -> DataFrame:
        """Return run files of the given kind, including their content."""
        return self._listed(kind, scope)

    def listing(self, scope: str | None = None) -> DataFrame:
        """List sidecar and matrix files, without their content."""
        return (
            self._listed(SIDECAR, scope)
            .unionByName(self._listed(MATRIX, scope))
            .drop("content")
        )

    def matrix_paths(self) -> DataFrame:
        """Return the ``path`` of each matrix file without opening it."""
        return self._listed(MATRIX, None).select("path")

    def motion(self, scope: str | None = None) -> DataFrame:
        return parse_motion(self.runs(SIDECAR, scope))

    def matrix_checks(self, scope: str | None = None) -> DataFrame:
        """Return one row per matrix with its validation ``status``, without cell values."""
        return check_matrices(self.runs(MATRIX, scope), self.atlases)

    def matrix_oddities(self, scope: str | None = None) -> DataFrame:
        """Return data quality metrics per matrix: ``status``, missing and out-of-range edges, and symmetry."""
        return inspect_matrices(self.runs(MATRIX, scope), self.atlases)

    def matrices(self, scope: str | None = None) -> DataFrame:
        """Return the parsed matrices. A large matrix spans several rows, only one of which has its ``status``."""
        return self._parsed(self._listed(MATRIX, scope), "true")

    def matrices_except(self, known: DataFrame) -> DataFrame:
        """Like ``matrices``, but exclude files whose ``path`` is in ``known`` before parsing."""
        return self._parsed(
            self._listed(MATRIX, None).join(known, "path", "anti"), "true"
        )

    def stored_matrices(
        self,
        scope: str | None = None,
        keep: Sequence[str] = (),
        cells_for: DataFrame | None = None,
        only_for: DataFrame | None = None,
    ) -> DataFrame:
        """Parse the matrices once and materialize them, for jobs that need both statuses and edges.

        ``cells_for`` and ``only_for`` hold strategy, atlas and subject keys. Files not in ``cells_for`` are only
        validated, and files not in ``only_for`` are excluded. File content is never shuffled: a key set too large to
        broadcast falls back to a Bloom filter, which allows a few false positives.
        """
        files = self._listed(MATRIX, scope)
        parse_predicate = "true"
        if only_for is not None:
            files = self._restricted(files, only_for.select(*CONNECTOME_KEYS))
        if cells_for is not None:
            parse_predicate = "_wanted"
            keys = cells_for.select(*CONNECTOME_KEYS).distinct()
            files = flag_matching_keys(
                files, keys, CONNECTOME_KEY_BYTES * cells_for.count(), parse_predicate
            )
        return store_columns(
            self._parsed(files, parse_predicate).select(*_STORED_COLUMNS, *keep)
        )


class TreeArchive(Archive):
    """An archive backed by a directory tree. Its file tables hold only a listing, and content is read lazily."""

    def _restricted(self, files: DataFrame, connectome_keys: DataFrame) -> DataFrame:
        return materialize(super()._restricted(files, connectome_keys))

    def _parsed(self, matrices: DataFrame, wanted: str) -> DataFrame:
        return parse_listed_matrices(matrices, self.atlases, wanted)

    def runs(self, kind: FileKind, scope: str | None = None) -> DataFrame:
        return read_whole_files(self._listed(kind, scope))

    def matrix_checks(self, scope: str | None = None) -> DataFrame:
        return self._parsed(self._listed(MATRIX, scope), "false").drop(
            "first_edge", "edges"
        )

    def matrix_oddities(self, scope: str | None = None) -> DataFrame:
        return inspect_listed_matrices(self._listed(MATRIX, scope), self.atlases)


class ParsedArchive(Archive):
    """An archive whose run files have already been parsed into the ``run_motion`` and ``run_edges`` tables."""

    def _listed(self, kind: FileKind, scope: str | None) -> DataFrame:
        return self.table("run_motion" if kind == SIDECAR else "run_edges").filter(
            scope or "true"
        )

    def _parsed(self, matrices: DataFrame, wanted: str) -> DataFrame:
        return matrices

    def listing(self, scope: str | None = None) -> DataFrame:
        sidecars = self.motion(scope)
        matrices = self.matrix_checks(scope)
        common_columns = [
            column for column in sidecars.columns if column in matrices.columns
        ]
        return sidecars.select(common_columns).union(matrices.select(common_columns))

    def motion(self, scope: str | None = None) -> DataFrame:
        return self.runs(SIDECAR, scope)

    def matrix_checks(self, scope: str | None = None) -> DataFrame:
        return (
            self.matrices(scope)
            .filter("status IS NOT NULL")
            .drop("first_edge", "edges")
        )

    def matrix_paths(self) -> DataFrame:
        return self.matrix_checks().select("path")

    def stored_matrices(
        self,
        scope: str | None = None,
        keep: Sequence[str] = (),
        cells_for: DataFrame | None = None,
        only_for: DataFrame | None = None,
    ) -> DataFrame:
        return self.matrices(scope).select(*_STORED_COLUMNS, *keep)


def open_archive(spark: SparkSession, source: str | Archive) -> Archive:
    """Open the raw or parsed archive tables in the ``source`` directory. An ``Archive`` is returned unchanged."""
    if isinstance(source, Archive):
        return source
    folder = HadoopDirectory(spark, source)
    if folder.count(f"{PURGE_MARKER_DIR}/*") % 2:
        raise IncompleteOutputError(f"a purge of {source} stopped midway; run it again")
    archive_cls = ParsedArchive if folder.exists("run_edges.parquet") else Archive
    return archive_cls(
        partial(read_table, spark, source),
        read_default_atlas(spark, source) or DEFAULT_ATLAS,
    )


def stream_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Open the archive tables in ``data_dir``, reading the run file tables as streaming DataFrames."""

    def load_table(name: str) -> DataFrame:
        return (stream_table if name in FILE_TABLES else read_table)(
            spark, data_dir, name
        )

    return Archive(load_table, read_default_atlas(spark, data_dir) or DEFAULT_ATLAS)
