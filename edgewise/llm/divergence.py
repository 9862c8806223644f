"""Audit the divergence in word usage between the sources of each language, and find each source's distinctive terms.

Each source is modeled as a distribution over its language's vocabulary. Sources are compared by triangular
discrimination, the sum of ``(p - q)^2 / (p + q)``. Probabilities are fixed-point integers scaled by 10^9, so results do
not depend on summation order.

Counts are stored sparsely. Sources are compared in blocks: one vocabulary band and two tiles of sources are expanded
into a small dense matrix, so the work per task does not grow with the vocabulary or the number of sources.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns, over
from edgewise.joins import broadcast_or_skew_join
from edgewise.llm.packed_terms import count_terms
from edgewise.runtime import materialize

FIXED_POINT_SCALE = 1_000_000_000
TILE_SOURCES = 128
BAND_CELLS = 2**19

_GROUP_KEY = ["lang", "source"]
_BLOCK_KEY = ["lang", "low_tile", "high_tile", "band"]


def smoothed_probability(count: str, total: str, smoothing: int) -> str:
    """Build the SQL expression for a smoothed, nonzero probability. Uses a decimal to avoid 64-bit overflow."""
    numerator = f"CAST({count} + {smoothing:d} AS decimal(20, 0)) * {FIXED_POINT_SCALE}"
    return f"1 + {numerator} DIV greatest({total} + {smoothing:d} * n_terms, 1)"


def _compute_group_stats(
    texts: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's size, language size, unseen-term probability and tile assignment."""
    group_sizes = counts.groupBy(_GROUP_KEY).agg(
        *aliased_columns(group_size="sum(count)", n_counts="count(*)")
    )
    vocab_sizes = counts.groupBy("lang").agg(
        *aliased_columns(n_terms="count(DISTINCT term)")
    )
    groups = (
        texts.select(_GROUP_KEY)
        .distinct()
        .join(group_sizes, _GROUP_KEY, "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
    )
    group_stats = groups.selectExpr(
        "*",
        f"sum(group_size) {over(['lang'])} AS lang_size",
        f"count(*) {over(['lang'])} AS n_sources",
    )
    derived_columns = aliased_columns(
        unseen=f"IF(n_terms = 0, 1, {smoothed_probability('0', 'group_size', smoothing)})",
        n_tiles=f"int(ceil(n_sources / {TILE_SOURCES}))",
        tile="int(pmod(xxhash64(source), n_tiles))",
        n_bands=f"1 + int(n_terms * least(n_sources, {2 * TILE_SOURCES}) DIV {BAND_CELLS})",
    )
    return group_stats.select("*", *derived_columns)


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // (p + q)


def _compute_block_distances(
    key: tuple, shares: pa.Table, members: pa.Table
) -> pa.Table:
    """Compute one vocabulary band's contribution to the pairwise distances between two tiles of sources.

    Band 0 adds a baseline that treats all terms as unseen in both sources. Each band corrects it for its observed terms.
    """
    _, low_tile, high_tile, band = (part.as_py() for part in key)
    sources = members["source"].combine_chunks()
    tiles = members["tile"].to_numpy()
    unseen_probs = members["unseen"].to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    prob_matrix = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    prob_matrix[
        pc.index_in(shares["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = shares["p"].to_numpy()

    pair_mask = np.outer(tiles == low_tile, tiles == high_tile)
    pair_mask = np.triu(pair_mask, 1) if low_tile == high_tile else pair_mask
    first, second = np.nonzero(pair_mask)
    seen_distances = [
        _triangular_discrimination(probs, prob_matrix[mask]).sum(axis=1)
        for probs, mask in zip(prob_matrix, pair_mask)
    ]
    n_unseen = members["n_terms"][0].as_py() * (band == 0) - prob_matrix.shape[1]
    distances = np.concatenate(seen_distances) + n_unseen * _triangular_discrimination(
        unseen_probs[first], unseen_probs[second]
    )
    pairs = {
        "lang": members["lang"].take(first),
        "first": sources.take(first),
        "second": sources.take(second),
    }
    return pa.table({**pairs, "value": distances})


def _compute_pairwise_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (lang, source, item, value) for every pair of sources within a language, in both directions."""

    def replicate_to_blocks(
        rows: DataFrame, band_expr: str, *columns: str
    ) -> DataFrame:
        replicated = rows.selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
        tile_exprs = (
            "least(tile, other) AS low_tile",
            "greatest(tile, other) AS high_tile",
        )
        return replicated.selectExpr(
            "lang AS lang", *tile_exprs, f"{band_expr} AS band", *columns
        )

    block_probs = replicate_to_blocks(
        shares, "int(pmod(xxhash64(term), n_bands))", "source", "term", "p"
    )
    block_members = replicate_to_blocks(
        groups,
        "explode(sequence(0, n_bands - 1))",
        "source",
        "tile",
        "unseen",
        "n_terms",
    )
    partial_distances = (
        block_probs.groupBy(_BLOCK_KEY)
        .cogroup(block_members.groupBy(_BLOCK_KEY))
        .applyInArrow(
            _compute_block_distances,
            "lang string, first string, second string, value long",
        )
    )
    symmetric_distances = partial_distances.selectExpr(
        "lang", "stack(2, first, second, second, first) AS (source, item)", "value"
    )
    return symmetric_distances.groupBy(*_GROUP_KEY, "item").agg(
        *aliased_columns(value="sum(value)")
    )


def _rank_within_group(rows: DataFrame, part: str) -> DataFrame:
    rank_expr = f"row_number() {over(_GROUP_KEY, ['value DESC', 'item'])} AS rank"
    return rows.selectExpr(*_GROUP_KEY, f"'{part}' AS part", "item", "value", rank_expr)


def audit_sources(
    docs: DataFrame, min_docs: int = 10, smoothing: int = 2, n_terms: int = 10
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for each ``lang`` and ``source`` group in ``docs``.

    Terms are runs of ASCII letters and non-ASCII characters in the untruncated ``text``, with A to Z lowercased. A
    language's vocabulary is the ``V`` terms that occur in at least ``min_docs`` of its documents. In a group or a whole
    language, a vocabulary term with ``count`` of the ``N`` occurrences has probability
    ``p = 1 + 10^9 (count + smoothing) div (N + smoothing V)``.

    - Part ``pair`` lists each other source of the language, with ``(p - q)^2 div (p + q)`` summed over the vocabulary.
    - Part ``term`` lists the group's ``n_terms`` most overrepresented terms relative to its language, by that measure.

    Ranks are by descending value, with ties broken by the items' UTF-8 order. A null ``lang``, ``source`` or ``text`` is
    treated as an empty string. Groups without terms are still compared, and all distances are 0 if the vocabulary is
    empty. Rows are not deduplicated, other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in (*_GROUP_KEY, "text"))
    )
    counts = materialize(count_terms(texts, min_docs))
    groups = materialize(_compute_group_stats(texts, counts, smoothing))
    (n_bytes,) = groups.selectExpr(
        "coalesce(sum(160 + octet_length(lang || source)), 0)"
    ).first()
    p = smoothed_probability("count", "group_size", smoothing)
    q = smoothed_probability("total", "lang_size", smoothing)
    term_probs = broadcast_or_skew_join(
        counts, groups, _GROUP_KEY, "n_counts", n_bytes
    ).select("*", *aliased_columns(p=p, q=q))
    score_expr = "(p - q) * (p - q) DIV (p + q) AS value"
    ranked_terms = _rank_within_group(
        term_probs.filter("p > q").selectExpr(
            *_GROUP_KEY, "string(term) AS item", score_expr
        ),
        "term",
    )
    return _rank_within_group(
        _compute_pairwise_distances(term_probs, groups), "pair"
    ).union(ranked_terms.filter(f"rank <= {n_terms:d}"))
