"""Test that bit-sliced top-k search exactly matches brute-force ranking by inner product."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.errors import SizeLimitExceededError
from edgewise.llm import bit_slices
from edgewise.llm.top_k import BitSlicedIndex, quantise
from tests.llm import corpus

VECTOR_SCHEMA = "id long, vector array<long>"


def reference_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        neg_scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), id)
            for id, vector in vectors.items()
            if id != query_id
        ]
        results += [
            (query_id, rank, id, -neg_score)
            for rank, (neg_score, id) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [0, 1, 40, 10**8])
def test_bit_sliced_sums_and_top_k_match_numpy(largest):
    rng = np.random.default_rng(largest)
    rows, weights = (
        rng.integers(-largest, largest + 1, (count, 9)) for count in (150, 12)
    )
    expected = weights @ rows.T
    bit_width = bit_slices.signed_bit_width(np.abs(expected).max())
    sums = bit_slices.weighted_sums(
        bit_slices.to_bit_slices(rows.T), weights, bit_width
    )
    query_indices, row_indices, scores = bit_slices.top_k_rows(
        sums, bit_slices.to_bitmap(np.ones(expected.shape, bool)), 7
    )
    assert (scores == expected[query_indices, row_indices]).all()
    assert (
        row_indices.reshape(12, 7)
        == np.sort(np.argsort(-expected, kind="stable")[:, :7])
    ).all()


@pytest.mark.parametrize("block_rows, block_queries", [(4096, 512), (40, 7)])
def test_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, block_rows, block_queries
):
    rng = np.random.default_rng(1)
    vectors = {
        id: [2] * 6 if id % 3 == 0 else rng.integers(-2, 3, 6).tolist()
        for id in range(-50, 250)
    }
    vectors_df = corpus.table(spark, list(vectors.items()), VECTOR_SCHEMA)
    result_df = BitSlicedIndex.build(vectors_df, block_rows).search(
        vectors_df.filter("id % 10 = 0"), 20, block_queries=block_queries
    )
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        vectors, range(-50, 250, 10), 20
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    edge_case_rows += [
        (5, [0.5, -0.01]),
        (5, [0.5, -0.01]),
        (6, []),
        (7, [1.0]),
        (8, [-1.0] * 500),
    ]
    vectors_df = corpus.table(
        spark, edge_case_rows, "id long, vector array<double>"
    ).withColumn("vector", quantise("vector", 64))
    vectors_df = corpus.with_conflicting_columns(
        vectors_df, ["score", "rank", "row_block"]
    )
    valid_vectors = {5: [32, -1], 6: [], 7: [64], 8: [-64] * 500}
    assert sorted(
        map(tuple, BitSlicedIndex.build(vectors_df).search(vectors_df, 20).collect())
    ) == reference_top_k(valid_vectors, valid_vectors, 20)


def test_handles_empty_tables_and_rejects_score_overflow(spark):
    vectors_df = corpus.table(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    empty_df = vectors_df.filter(F.lit(False))
    index = BitSlicedIndex.build(vectors_df)
    assert (
        index.search(empty_df, 3).collect()
        == BitSlicedIndex.build(empty_df).search(vectors_df, 3).collect()
        == []
    )
    with pytest.raises(SizeLimitExceededError):
        index.search(vectors_df, 3)
