"""Helpers for strips, which pack adjacent edges into one row with one array slot per edge.

A subject has only a few values per edge, so one row per subject and edge would consist mostly of keys.
Strips reduce the cost of hashing, sorting and shuffling keys by a factor of the strip width. They are still narrow
enough to use one built-in aggregate per slot, so a skewed subject with a third of all runs is combined map-side.
"""

import numpy as np

STRIP_WIDTH = 8

# A strip is keyed by its matrix row and first column. The expressions map an edge to its slot and strip.
STRIP_KEY = ("roi_i", "first_j")
SLOT_EXPR = f"pmod(roi_j, {STRIP_WIDTH})"
FIRST_J_EXPR = f"roi_j - {SLOT_EXPR}"

# Per-slot means from a strip's running ``totals`` and ``counts``. An empty slot has a null total.
MEANS_EXPR = "zip_with(totals, counts, (total, n) -> total / n)"


def map_slots(template: str) -> str:
    """Build an array expression by substituting each slot index for ``{slot}`` in ``template``."""
    return (
        f"array({', '.join(template.format(slot=slot) for slot in range(STRIP_WIDTH))})"
    )


def sum_slots(column: str) -> str:
    """Aggregate strips into an elementwise sum. The last strip of a matrix may be shorter than ``STRIP_WIDTH``."""
    return (
        f"slice({map_slots(f'sum(get({column}, {{slot}}))')}, 1, max(size({column})))"
    )


def pack_edges(
    subject: np.ndarray, roi_i: np.ndarray, roi_j: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pack sorted edges of zero-indexed subjects into strips: ``subject, roi_i, first_j, means`` and ``filled``."""
    slot = roi_j % STRIP_WIDTH
    keys = subject, roi_i, roi_j - slot
    is_strip_start = np.diff(keys, prepend=-1).any(axis=0)
    strip_index = np.cumsum(is_strip_start) - 1
    means = np.full((is_strip_start.sum(), STRIP_WIDTH), np.nan)
    means[strip_index, slot] = values
    return (
        *(key[is_strip_start] for key in keys),
        means,
        np.bincount(strip_index, 1 << slot).astype(np.int32),
    )
