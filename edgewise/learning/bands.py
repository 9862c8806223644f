"""Distributed linear algebra on edge vectors, partitioned into bands so that no process holds a full block of vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.arrays import to_arrow, to_numpy
from edgewise.functions.sql import aliased_columns
from edgewise.runtime import with_join_hint, materialize
from edgewise.totals import sum_over_partitions

BAND_EDGES = 1_024
BLOCK_SUBJECTS = 512


def _matrix_column(func: Callable[..., np.ndarray], *columns: str) -> Column:
    """Return a matrix column computed by applying ``func`` to each row's ``columns``."""

    def apply_rowwise(*arrays: pa.Array) -> pa.Array:
        rows = (
            [to_numpy(column[i : i + 1])[0] for column in arrays]
            for i in range(len(arrays[0]))
        )
        return pa.concat_arrays([to_arrow(func(*row)[None]) for row in rows])

    return F.arrow_udf(apply_rowwise, "array<array<double>>")(*columns)


def _sum_matrices(rows: DataFrame, key: str, matrix: Column) -> DataFrame:
    """Sum the matrices for each ``key`` into ``vectors``. Cells are aggregated separately to avoid key skew."""
    cells = rows.select(key, F.posexplode(matrix)).select(
        key, "pos", F.posexplode("col").alias("slot", "cell")
    )
    sums = (
        cells.groupBy(key, "pos", "slot")
        .agg(*aliased_columns(cell="sum(cell)"))
        .repartition(key)
    )
    matrix_rows = sums.groupBy(key, "pos").agg(
        *aliased_columns(line="sort_array(collect_list(struct(slot, cell))).cell")
    )
    return matrix_rows.groupBy(key).agg(
        *aliased_columns(vectors="sort_array(collect_list(struct(pos, line))).line")
    )


@dataclass(frozen=True)
class Bands:
    """``height`` vectors over all edges. ``table`` has one row per ``band`` with its segment of the ``vectors``."""

    table: DataFrame
    height: int

    def mixed(self, weights: np.ndarray) -> "Bands":
        """Return one linear combination of the vectors for each row of ``weights``."""
        vectors = _matrix_column(lambda segment: weights @ segment, "vectors")
        return Bands(self.table.withColumn("vectors", vectors), len(weights))

    def stored_with(self, other: "Bands") -> "Bands":
        """Append the vectors of ``other`` to these and materialize the result."""
        joined = self.table.join(
            other.table.toDF("band", "more").hint("shuffle_hash"), "band"
        )
        stacked = joined.select(
            "band", *aliased_columns(vectors="concat(vectors, more)")
        )
        return Bands(materialize(stacked), self.height + other.height)

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix of the vectors (all pairwise inner products)."""
        shape = self.height, self.height

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            segments = (
                segment
                for batch in filter(len, batches)
                for segment in to_numpy(batch["vectors"])
            )
            return sum((segment @ segment.T for segment in segments), np.zeros(shape))

        return sum_over_partitions(self.table.select("vectors"), sum_partition, shape)

    def cells(self) -> DataFrame:
        """Return the vectors in long format: ``vector`` (numbered from 0), ``position`` and ``value``."""
        segments = self.table.selectExpr(
            "band * size(vectors[0]) AS start", "posexplode(vectors) AS (vector, part)"
        )
        cells = segments.selectExpr("vector", "start", "posexplode(part)")
        return cells.selectExpr("vector", "start + pos AS position", "col AS value")


@dataclass(frozen=True)
class TiledMatrix:
    """The subjects-by-edges matrix ``X``, stored as one ``tile`` per ``block`` of ``subjects`` and ``band`` of edges."""

    tiles: DataFrame
    n_subjects: int
    n_bands: int
    width: int

    @classmethod
    def cut(
        cls, features_df: DataFrame, n_subjects: int, n_edges: int
    ) -> "TiledMatrix":
        """Build the tiles by splitting each subject's ``features`` into zero-padded bands of equal width."""
        n_bands = -(-n_edges // BAND_EDGES)
        n_blocks = -(-n_subjects // BLOCK_SUBJECTS)
        width = -(-n_edges // n_bands)
        segments = features_df.selectExpr(
            "subject_id",
            f"pmod(xxhash64(subject_id), {n_blocks}) AS block",
            f"posexplode(transform(sequence(1, {n_edges}, {width}), at -> slice(features, at, {width})))",
        ).selectExpr(
            "subject_id",
            "block",
            "pos AS band",
            f"col || array_repeat(0d, {width} - size(col)) AS part",
        )
        packed = segments.groupBy("block", "band").agg(
            *aliased_columns(own="sort_array(collect_list(struct(subject_id, part)))")
        )
        tiles = packed.selectExpr(
            "block", "band", "own.subject_id AS subjects", "own.part AS tile"
        )
        return cls(materialize(tiles), n_subjects, n_bands, width)

    def random_vectors(self, height: int) -> Bands:
        """Generate standard normal vectors, seeded by band for reproducibility."""
        shape = (height, self.width)
        bands = self.tiles.sparkSession.range(self.n_bands).selectExpr(
            "int(id) AS band"
        )
        noise = _matrix_column(
            lambda band: np.random.default_rng(band).standard_normal(shape), "band"
        )
        return Bands(bands.withColumn("vectors", noise), height)

    def times_scatter(self, vectors: Bands) -> Bands:
        """Compute ``V X'X`` for the row vectors ``V``."""
        scored = self.tiles.join(self._project(vectors), "block")
        return Bands(
            _sum_matrices(scored, "band", _matrix_column(np.matmul, "vectors", "tile")),
            vectors.height,
        )

    def scores(self, vectors: Bands) -> DataFrame:
        """Return the inner product of each subject's row with each ``vector``, as ``value``."""
        blocks = self.tiles.filter("band = 0").join(self._project(vectors), "block")
        block_scores = blocks.selectExpr(
            "subjects", "posexplode(vectors) AS (vector, part)"
        )
        return block_scores.selectExpr(
            "vector", "inline(arrays_zip(subjects, part)) AS (subject_id, value)"
        )

    def _project(self, vectors: Bands) -> DataFrame:
        """Compute ``V X'`` for each block of subjects, with a size-based join hint."""
        joined = self.tiles.join(
            with_join_hint(
                vectors.table, 8 * vectors.height * self.n_bands * self.width
            ),
            "band",
        )
        sums = _sum_matrices(
            joined,
            "block",
            _matrix_column(lambda segment, tile: segment @ tile.T, "vectors", "tile"),
        )
        return with_join_hint(sums, 8 * vectors.height * self.n_subjects)
