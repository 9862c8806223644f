"""Tests that bucketing preserves rows and avoids shuffling the bucketed side of a join."""

from collections import Counter

import pytest

from edgewise import runtime
from tests.jobs import settings


@pytest.fixture
def rows(spark):
    return spark.range(0, 600, 1, 3).selectExpr(
        "nullif(id % 100, 0) AS key", "id % 200 AS value"
    )


def test_bucketing_preserves_null_keys_and_duplicates_on_remote_filesystem(
    spark, rows, remote, monkeypatch
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: remote)
    tables_before = spark.catalog.listTables()
    bucketed_df = runtime.store_bucketed(rows, "key", 100)
    assert Counter(bucketed_df.collect()) == Counter(rows.collect())
    assert all(path.startswith(remote) for path in bucketed_df.inputFiles())
    assert spark.catalog.listTables() == tables_before


def test_join_shuffles_only_unbucketed_side(spark, rows):
    unbucketed_df = spark.range(100).selectExpr("id AS key").hint("shuffle_hash")
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        joined_df = runtime.store_bucketed(rows, "key", 100).join(unbucketed_df, "key")
        assert (
            joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert joined_df.count() == 594


def test_bucket_count_scales_with_key_count_within_file_limit(spark, rows, monkeypatch):
    n_buckets = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(runtime, "MAX_BUCKET_FILES", n_buckets)
    bucketed_df = runtime.store_bucketed(
        rows, "key", n_buckets * runtime.KEYS_PER_BUCKET
    )
    assert bucketed_df.groupBy("key").count().rdd.getNumPartitions() == n_buckets
    assert len(bucketed_df.inputFiles()) <= n_buckets
    assert Counter(bucketed_df.collect()) == Counter(rows.collect())
