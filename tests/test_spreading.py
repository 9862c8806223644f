"""Test the helpers that distribute work across partitions."""

from collections import Counter

import numpy as np

from edgewise.inference.permutation import keyed_permutation
from edgewise.joins import skew_join
from edgewise.operators.graphs import leading_eigenvectors
from edgewise.totals import sum_over_partitions
from tests.jobs import settings


def test_skew_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(6_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    lookup_df = (
        skewed_df.filter("key != 1")
        .groupBy("key")
        .count()
        .selectExpr("*", "2 * key AS twice")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "8"}):
        rows = (
            skew_join(skewed_df, lookup_df, ["key"], "count")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len(rows) == 6_000 and all(
        row.twice == (None if row.key == 1 else 2 * row.key) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1_000


def test_arrays_are_summed_across_partitions(spark):
    def count_by_bucket(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 35, minlength=35) for batch in batches
        )

    assert (
        sum_over_partitions(spark.range(0, 700, 1, 5), count_by_bucket, (5, 7)) == 20
    ).all()
    assert not sum_over_partitions(spark.range(0), count_by_bucket, (5, 7)).any()


def test_keyed_permutations_are_bijective_consistent_on_subsets_and_uniform():
    permutations = np.array(
        [keyed_permutation(np.arange(150), 150, [0, draw]) for draw in range(600)]
    )
    assert (np.sort(permutations) == np.arange(150)).all()
    assert (
        keyed_permutation(np.arange(3, 150, 7), 150, [0, 5]) == permutations[5, 3::7]
    ).all()
    # The number of the first 50 indices that remain in the first 50 positions follows a hypergeometric distribution.
    overlap = (permutations[:, :50] < 50).sum(axis=1)
    assert (
        abs(overlap.mean() - 50 / 3) < 0.4
        and abs(overlap.var() - 50 * 2 / 9 * 100 / 149) < 1.5
    )


def test_leading_eigenvectors_match_numpy_for_nearly_disconnected_graph():
    block_weights = np.kron([[2.0, 0.001], [0.001, 1.999]], np.ones((3, 3)))
    weights = np.stack([block_weights, block_weights + 1]) * (1 - np.eye(6))
    np.testing.assert_allclose(
        leading_eigenvectors(weights),
        np.abs(np.linalg.eigh(weights).eigenvectors[:, :, -1]),
    )
