"""Near-duplicate detection with SimHash, using exact tile-by-tile comparison to find every matching fingerprint pair.

Fingerprints are deduplicated, ordered by popcount and split into tiles. The Hamming distance between two fingerprints
is at least the difference of their popcounts, so a tile is only compared with tiles whose popcounts are within the
radius of its own. Each pair of tiles is compared with XOR and popcount in NumPy.

This alone is quadratic, so a large corpus is first partitioned into buckets (the ``shelf`` column) by blocking on
subsets of the bits, and each bucket is tiled. Enough masks are used that any two matching fingerprints share a bucket,
so blocking affects only the cost, never the result.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.errors import EdgewiseError
from edgewise.functions.sql import identifier
from edgewise.joins import skew_join, get_shuffle_partitions
from edgewise.llm.components import connected_components, reduce_to_star_edges
from edgewise.llm.text import STRETCH_CHARS, map_texts
from edgewise.runtime import with_join_hint, materialize

BITS = 64
SEED = 42
MAX_BLOCKING_MASKS = 128
SHINGLE_BATCH_SIZE = 2**14
PAIR_BATCH_SIZE = 2**16
LINK_BATCH_SIZE = 2**20

_WORD_END = re.compile(rb"\s|\Z")


def _iter_shingle_batches(
    text: str, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles one segment at a time, to avoid holding all words of a very long text in memory."""
    encoded, start, words, n_words = text.encode(), 0, [], 0
    while start < len(encoded):
        end = _WORD_END.search(encoded, start + STRETCH_CHARS).start()
        # bytes.lower() and bytes.split() only handle ASCII case and whitespace.
        new_words = encoded[start:end].lower().split()
        words, n_words, start = (
            words[max(len(words) - shingle_words + 1, 0) :] + new_words,
            n_words + len(new_words),
            end,
        )
        yield zip(*(islice(words, offset, None) for offset in range(shingle_words)))
    if 0 < n_words < shingle_words:
        yield [words]


def _compute_simhash(text: str, shingle_words: int) -> bytes:
    bit_counts = np.zeros(BITS, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
            np.uint64,
        )
        n_shingles += len(hashes)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > n_shingles // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text shorter than a shingle counts as one shingle.
    A null text or a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts),
                np.int64,
            )
        )

    return map_texts(text, compute_fingerprints, "long")


def build_blocking_masks(
    n_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within the radius agree under at least one.

    If the bits are split into ``radius + k`` blocks, at least ``k`` blocks must be identical. ``k`` is the smallest
    value that reduces a bucket to about ``bucket_size``; ``k = 0`` gives one empty mask, and so a single bucket.
    """
    masks = [0]
    for n_key_blocks in range(1, BITS - radius + 1):
        if n_fingerprints >> masks[0].bit_count() <= bucket_size:
            break
        blocks = [
            sum(1 << bit for bit in range(first_bit, BITS, radius + n_key_blocks))
            for first_bit in range(radius + n_key_blocks)
        ]
        candidate_masks = [
            sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)
        ]
        if len(candidate_masks) > MAX_BLOCKING_MASKS:
            break
        masks = candidate_masks
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tiles(
    distinct_df: DataFrame, masks: list[int], radius: int, tile_size: int
) -> DataFrame:
    """Return (shelf, tile, last_partner, members). Tiles after ``last_partner`` have too high a popcount to match."""
    bucketed_df = distinct_df.select(
        "node", "bits", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    ).selectExpr(
        "node",
        "bits",
        "xxhash64(mask, bits & mask) AS shelf",
        "bit_count(bits) AS ones",
    )
    popcount_window = Window.partitionBy("shelf").orderBy("ones")

    def cumulative_count(popcount_offset: int) -> Column:
        return F.sum("count").over(
            popcount_window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        )

    histogram_df = bucketed_df.groupBy("shelf", "ones").count()
    histogram_df = histogram_df.withColumns(
        {
            "before": cumulative_count(0) - F.col("count"),
            "reach": cumulative_count(radius),
            "asked": F.col("count"),
        }
    )
    tiled_df = skew_join(
        bucketed_df, materialize(histogram_df), ["shelf", "ones"], "asked"
    ).withColumn(
        "tile", F.expr(f"(before + pmod(xxhash64(bits), count)) div {tile_size}")
    )
    return tiled_df.groupBy("shelf", "tile").agg(
        F.expr(f"(max(reach) - 1) div {tile_size}").alias("last_partner"),
        F.collect_list(F.struct("node", "bits")).alias("members"),
    )


def _compare_tiles(
    left: pa.StructArray, right: pa.StructArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges between two tiles, reduced to at most one per member regardless of how many pairs match."""
    (left_nodes, left_bits), (right_nodes, right_bits) = (
        (tile.field("node").to_numpy(), tile.field("bits").to_numpy().view(np.uint64))
        for tile in (left, right)
    )
    batch_size = max(PAIR_BATCH_SIZE // len(right_bits), 1)
    edges = [(left_nodes[:0], right_nodes[:0])]
    n_pending = 0
    for start in range(0, len(left_bits), batch_size):
        distances = np.bitwise_count(
            left_bits[start : start + batch_size, None] ^ right_bits
        )
        if distances.min() > radius:
            continue
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right_bits))
        edges.append((left_nodes[start + rows], right_nodes[columns]))
        n_pending += len(rows)
        if n_pending > LINK_BATCH_SIZE:
            edges = [reduce_to_star_edges(*np.concatenate(edges, axis=1))]
            n_pending = 0
    return reduce_to_star_edges(*np.concatenate(edges, axis=1))


def _find_similarity_links(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return enough (node, target) edges to connect all fingerprints that are within the radius of each other."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _compare_tiles(left.values, right.values, radius)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(reduce_to_star_edges(*np.concatenate(edges, axis=1))),
                ["node", "target"],
            )

    # Tiles are small but expensive to compare, so fix the partition count rather than let data size determine it.
    join_keys = ["shelf", "tile"]
    n_partitions = get_shuffle_partitions(tiles_df)
    probe_df = tiles_df.selectExpr(
        "shelf", "explode(sequence(tile, last_partner)) AS tile", "members AS visitors"
    )
    pairs_df = probe_df.repartition(n_partitions, *join_keys).join(
        tiles_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs_df.select("visitors", "members").mapInArrow(
        compare_pairs, "node long, target long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = 4,
    tile_size: int = 4_096,
    bucket_size: int = 2**19,
) -> DataFrame:
    """Add ``component_id`` to (id, bits) rows: the smallest id in the row's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``. ``tile_size`` and ``bucket_size``
    only control how the work is partitioned. The input is read twice.
    """
    if not 0 <= radius < BITS:
        raise EdgewiseError(f"the radius must be from 0 to {BITS - 1}")
    distinct_df = fingerprints.groupBy("bits").agg(
        F.min("id").alias("node"), F.count("*").alias("n_rows")
    )
    distinct_df = materialize(distinct_df.filter("node IS NOT NULL"))
    masks = build_blocking_masks(distinct_df.count(), radius, bucket_size)
    roots_df = connected_components(
        _find_similarity_links(
            materialize(_tiles(distinct_df, masks, radius, tile_size)), radius
        )
    )
    components_df = distinct_df.join(roots_df, "node", "left").selectExpr(
        "bits", "n_rows", "coalesce(root, node) AS component_id"
    )
    return skew_join(fingerprints, components_df, ["bits"], "n_rows")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in its cluster).

    Null and empty texts have fingerprint 0 and are matched normally. Texts are never truncated, and duplicate rows are
    preserved. A row with a null id creates no edges: it joins the cluster of a row with an id and the same fingerprint
    if there is one, and otherwise has no cluster. Other columns are ignored, and empty input gives an empty result.
    """
    bits = fingerprint(text_column, shingle_words)
    fingerprints_df = materialize(
        docs.select(F.col(id_column).cast("long").alias("id"), bits.alias("bits"))
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("bits")), BITS // 4, "0")
    clustered_df = cluster_fingerprints(fingerprints_df, radius)
    return clustered_df.select(
        F.col("id").alias(id_column),
        hex_fingerprint.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``near_duplicates`` cluster.

    All columns are preserved. Rows with a null id are dropped. Among rows that share an id, the one whose text sorts
    first is kept.
    """
    renamed_df = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    clusters_df = near_duplicates(renamed_df, shingle_words, radius).filter(
        "doc_id IS NOT NULL"
    )
    id_stats_df = clusters_df.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS stays"), F.expr("count(*) AS n_rows")
    )
    affected_df = materialize(id_stats_df.filter("NOT stays OR n_rows > 1"))
    n_affected, n_duplicate_ids = affected_df.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()

    def select_ids_with_hint(df: DataFrame, n_rows: int) -> DataFrame:
        return with_join_hint(df.select(F.col("doc_id").alias(id_column)), 8 * n_rows)

    deduplicated_df = docs.filter(F.col(id_column).isNotNull()).join(
        select_ids_with_hint(affected_df, n_affected), id_column, "anti"
    )
    if n_duplicate_ids:
        duplicate_ids_df = docs.join(
            select_ids_with_hint(affected_df.filter("stays"), n_duplicate_ids),
            id_column,
            "semi",
        )
        first_row = F.min_by(F.struct("*"), F.coalesce(text_column, F.lit("")))
        deduplicated_df = deduplicated_df.unionByName(
            duplicate_ids_df.groupBy(id_column)
            .agg(first_row.alias("_first"))
            .select("_first.*")
        )
    return deduplicated_df.selectExpr(*map(identifier, docs.columns))
