"""Tile the subjects-by-edges matrix into fixed-size pieces for methods that refit it thousands of times.

A tile is a block of subjects by a band of edges. All refits of a tile are a single matrix product,
and their results are sums over subjects. Each task processes its blocks sequentially and accumulates
partial sums, which are then merged by tree aggregation. The task that holds a band's final totals
summarizes them, so a row per refit and edge is never materialized. Nothing is broadcast, and task
memory is bounded regardless of the number of subjects and edges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgewise.functions.arrays import to_arrow, to_numpy
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import STRIP_WIDTH
from edgewise.functions.triangle import EDGE_KEY
from edgewise.joins import get_shuffle_partitions
from edgewise.operators.least_squares import NUISANCE_COEFFICIENTS
from edgewise.operators.measurements import compute_mean_strips
from edgewise.operators.ranking import with_positions
from edgewise.operators.regression import TestedEdges, join_design
from edgewise.runtime import materialize

BLOCK_SUBJECTS = 4096
BAND_EDGES = 128
BLOCK_FAN_IN = 16
BANDS_PER_TASK = 16
TASKS_PER_CORE = 3
# Per-task cell limit for a block's weights across all refits, and for the sums of the task's bands.
MAX_CELLS_PER_TASK = 2**24
# Per-task cell limit for a design slice, which holds design rows from other blocks.
SHELF_CELLS = 2**24


class DesignSlice(NamedTuple):
    """Design rows for consecutive subject positions starting at ``first_seat``, padded with a zero row at each end."""

    first_seat: int
    padded: np.ndarray

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the design rows at ``positions``, with zeros for positions outside this slice."""
        return self.padded.take(positions + (1 - self.first_seat), axis=0, mode="clip")


# Takes a block index, its design rows (slot, term) and an optional design slice. Returns a function that maps a
# tile's residuals (slot, edge) to partial sums (sum, draw, edge).
TileKernel = Callable[
    [int, np.ndarray, DesignSlice | None], Callable[[np.ndarray], np.ndarray]
]
# Takes a band's ``roi_i`` and ``roi_j`` in edge order and its total sums. Returns the output columns.
SummaryFn = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]

# Takes a (part, band) key, its edges and its sums. Returns the rows that a stage emits.
_OutputFn = Callable[[tuple[int, int], np.ndarray, np.ndarray], pa.Table]
# Sentinel block index for design slice rows, so that they sort before all tiles in a task.
_DESIGN_SLICE_MARKER = -1
_PARTIAL_SUMS_SCHEMA = "part int, band int, edge bigint, sums array<array<double>>"


def pack_blocks(assignments: DataFrame) -> DataFrame:
    """Return one row per ``block`` with its ``design`` rows ordered by slot, partitioned by block."""
    partitioned = assignments.repartition(get_shuffle_partitions(assignments), "block")
    return partitioned.groupBy("block").agg(
        *aliased_columns(design="sort_array(collect_list(struct(slot, x))).x")
    )


def iter_design_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and design rows of each packed block in a partition."""
    for batch in batches:
        yield from (
            (block.as_py(), to_numpy(design.values))
            for block, design in zip(batch["block"], batch["design"])
        )


def _compute_tile_residuals(
    tile: pa.Table, design: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's tested edges (``roi_i`` and ``roi_j`` packed into one integer) and its residuals (slot, edge).

    Rows with a negative slot hold the coefficients of the design terms, which exist only for tested edges.
    """
    n_slots, n_terms = design.shape
    starts, strip_idx = np.unique(tile["start"].to_numpy(), return_inverse=True)
    cells = np.full((n_slots + n_terms, len(starts), STRIP_WIDTH), np.nan)
    cells[tile["slot"].to_numpy(), strip_idx] = to_numpy(tile["means"]).reshape(
        -1, STRIP_WIDTH
    )
    is_tested = ~np.isnan(cells[-1])
    values, coefficients = np.split(
        np.ascontiguousarray(cells[:, is_tested]), [n_slots]
    )
    return (starts[:, None] + np.arange(STRIP_WIDTH))[
        is_tested
    ], values - design @ coefficients


def _emit_partial_sums(key: tuple, edges: np.ndarray, sums: np.ndarray) -> pa.Table:
    part, band = (np.full(len(edges), value, np.int32) for value in key)
    sums_by_edge = to_arrow(sums.transpose(2, 0, 1))
    return pa.table(
        {
            "part": part // BLOCK_FAN_IN,
            "band": band,
            "edge": edges,
            "sums": sums_by_edge,
        }
    )


def _emit_summary(
    summary: SummaryFn, _: tuple, edges: np.ndarray, sums: np.ndarray
) -> pa.Table:
    return pa.table(
        summary((edges >> 32).astype(np.int32), edges.astype(np.int32), sums)
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each block's index and rows. The input must be sorted by ``block``."""

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        starts = np.unique(batch["block"].to_numpy(), return_index=True)[1]
        return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    for block, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
        yield block, pa.Table.from_batches(block_chunks)


def _assemble_design_slice(
    chunks: pa.Table, n_blocks: int, n_slots: int, n_terms: int
) -> DesignSlice:
    """Interleave ``n_slots`` design rows from each block. Each chunk stores its block index in ``slot``."""
    padded = np.zeros((n_slots * n_blocks + 2, n_terms))
    for block, design in zip(chunks["slot"].to_pylist(), chunks["design"]):
        padded[1 + block :: n_blocks][: len(design)] = to_numpy(design.values).reshape(
            -1, n_terms
        )
    return DesignSlice(chunks["shelf"][0].as_py() * n_slots * n_blocks, padded)


def _merge_partial_sums(
    sums: DataFrame, output_fn: _OutputFn, schema: str
) -> DataFrame:
    def merge_group(key: tuple, partial_sums: pa.Table) -> pa.Table:
        sorted_sums = partial_sums.sort_by("edge")
        edges, starts = np.unique(sorted_sums["edge"].to_numpy(), return_index=True)
        totals = np.add.reduceat(to_numpy(sorted_sums["sums"]), starts).transpose(
            1, 2, 0
        )
        return output_fn((key[0].as_py(), key[1].as_py()), edges, totals)

    return sums.groupBy("part", "band").applyInArrow(merge_group, schema)


@dataclass(frozen=True)
class Tiling:
    """The partitioning of a matrix into blocks of subjects and bands of edges."""

    n_subjects: int
    n_blocks: int
    n_bands: int
    bands_per_task: int

    @classmethod
    def of(cls, n_subjects: int, n_edges: int, n_sums: int) -> "Tiling":
        """Choose a tiling for a kernel that computes ``n_sums`` sums per edge, and so has as many weights per subject."""
        capacity = max(MAX_CELLS_PER_TASK // n_sums, 1)
        block_size = (
            BLOCK_SUBJECTS
            if n_subjects <= BLOCK_SUBJECTS
            else min(BLOCK_SUBJECTS, capacity)
        )
        n_blocks = max(1, math.ceil(n_subjects / block_size))
        n_bands = max(1, math.ceil(n_edges / BAND_EDGES))
        return cls(
            n_subjects,
            n_blocks,
            n_bands,
            max(min(BANDS_PER_TASK, capacity // BAND_EDGES), 1),
        )

    def block_sizes(self) -> np.ndarray:
        base_size, remainder = divmod(self.n_subjects, self.n_blocks)
        return base_size + (np.arange(self.n_blocks) < remainder)

    def deal_seats(self, subjects: DataFrame, seed: int) -> DataFrame:
        """Assign subjects to blocks round-robin, in random order.

        Position ``k`` maps to ``block`` ``k % n_blocks`` and ``slot`` ``k // n_blocks``. The order comes from a hash
        of the subject IDs, so it does not depend on how the input is partitioned.
        """
        order_by = [f"xxhash64(subject_id, 0, {int(seed)})", "subject_id"]
        block_cols = aliased_columns(
            block=f"int(position % {self.n_blocks})",
            slot=f"int(position DIV {self.n_blocks})",
        )
        return materialize(
            with_positions(subjects, [], order_by).select(
                "subject_id", "is_case", "x", *block_cols
            )
        )

    def _tiles(self, tested: TestedEdges, assignments: DataFrame) -> DataFrame:
        """Return each subject's strips with their block and slot, plus a copy of the coefficients for each block."""
        assigned_design = replace(
            tested.design, rows=assignments.select("subject_id", "block", "slot")
        )
        terms = tested.fits.selectExpr(
            *EDGE_KEY, f"posexplode({NUISANCE_COEFFICIENTS}) AS (term, correlation)"
        )
        coefficients = compute_mean_strips(
            terms.repartition(get_shuffle_partitions(terms), "roi_i"), ["term"]
        ).selectExpr(
            "*",
            f"explode(sequence(0, {self.n_blocks - 1})) AS block",
            f"term - {tested.design.width} AS slot",
        )
        values = join_design(assigned_design, tested.stored_strips)
        return values.unionByName(coefficients, allowMissingColumns=True).select(
            "block",
            *aliased_columns(
                band=f"int(pmod(xxhash64(roi_i, first_j), {self.n_bands}))",
                slot="slot",
                start="shiftleft(bigint(roi_i), 32) + first_j",
                means="means",
            ),
        )

    def sum_over_tiles(
        self,
        tested: TestedEdges,
        assignments: DataFrame,
        kernel: TileKernel,
        summary: SummaryFn,
        schema: str,
        with_shelves: bool = False,
    ) -> DataFrame:
        """Sum the kernel's output over all tiles and apply ``summary`` to each band's totals.

        The kernel receives the residuals of the model without its last term. Each task processes one group of blocks
        (``crew``) and one group of bands (``lane``). If ``with_shelves`` is set, the kernel runs on every tile once per
        design slice (``shelf``), and the results are also summed over slices. A slice is replicated per task, not per
        block or refit.
        """
        n_cores = tested.spark.sparkContext.defaultParallelism
        n_blocks = self.n_blocks
        n_terms = tested.design.width
        n_block_groups = min(n_blocks, TASKS_PER_CORE * n_cores)
        n_band_groups = max(
            min(self.n_bands, n_cores // n_block_groups),
            math.ceil(self.n_bands / self.bands_per_task),
        )
        slots_per_block = math.ceil(self.n_subjects / n_blocks)
        slots_per_slice = min(
            slots_per_block, max(SHELF_CELLS // (n_terms * n_blocks), 1)
        )
        n_slices = math.ceil(slots_per_block / slots_per_slice) if with_shelves else 1

        def explode_range(name: str, count: int) -> str:
            return f"explode(sequence(0, {count - 1})) AS {name}"

        def get_stage_output(n_parts: int) -> tuple[_OutputFn, str]:
            """Return the output function and schema for a stage that produces ``n_parts`` partial sums per band."""
            return (
                (partial(_emit_summary, summary), schema)
                if n_parts == 1
                else (_emit_partial_sums, _PARTIAL_SUMS_SCHEMA)
            )

        designs = pack_blocks(assignments).selectExpr(
            "*", explode_range("lane", n_band_groups)
        )
        tiles = self._tiles(tested, assignments).selectExpr(
            "*", f"band % {n_band_groups} AS lane"
        )
        rows = tiles.unionByName(designs, allowMissingColumns=True).selectExpr(
            "*", f"block % {n_block_groups} AS crew", explode_range("shelf", n_slices)
        )
        if with_shelves:
            slice_expr = (
                f"slice(design, shelf * {slots_per_slice} + 1, {slots_per_slice})"
            )
            chunks = designs.selectExpr(
                "block AS slot", "design", "lane", explode_range("shelf", n_slices)
            ).selectExpr(
                "* EXCEPT (design)",
                f"{slice_expr} AS design",
                f"{_DESIGN_SLICE_MARKER} AS block",
            )
            rows = rows.unionByName(
                chunks.selectExpr("*", explode_range("crew", n_block_groups)),
                allowMissingColumns=True,
            )
        n_parts = n_slices * n_block_groups
        output_fn, first_stage_schema = get_stage_output(n_parts)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            design_slice, edges, totals = None, {}, {}
            for block, block_rows in _group_by_block(batches):
                if block == _DESIGN_SLICE_MARKER:
                    design_slice = _assemble_design_slice(
                        block_rows, n_blocks, slots_per_slice, n_terms
                    )
                    continue
                (design,) = to_numpy(block_rows["design"].drop_null())
                refit = kernel(block, design, design_slice)
                part = block_rows["task"][0].as_py() // n_band_groups
                for band in block_rows["band"].unique().drop_null().to_pylist():
                    edges[band], residuals = _compute_tile_residuals(
                        block_rows.filter(pc.equal(block_rows["band"], band)), design
                    )
                    totals[part, band] = totals.get((part, band), 0) + refit(residuals)
            for (part, band), total in totals.items():
                yield from output_fn((part, band), edges[band], total).to_batches()

        tasks = rows.selectExpr(
            "* EXCEPT (crew, lane)",
            f"(shelf * {n_block_groups} + crew) * {n_band_groups} + lane AS task",
        )
        partitioned = tasks.repartitionById(
            n_parts * n_band_groups, "task"
        ).sortWithinPartitions("block")
        sums = partitioned.mapInArrow(process_partition, first_stage_schema)
        while n_parts > 1:
            n_parts = math.ceil(n_parts / BLOCK_FAN_IN)
            sums = _merge_partial_sums(sums, *get_stage_output(n_parts))
        return sums
