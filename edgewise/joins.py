"""Skew-resistant joins and block-wise cross joins that distribute work evenly across the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.runtime import fits_broadcast

MAX_HOT_KEYS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key and the number of matching ``df`` rows in ``count_col``.

    The ``MAX_HOT_KEYS`` most frequent keys are broadcast, and their matching rows are salted to spread them evenly
    across the shuffle join. No other key can account for more than ``1 / MAX_HOT_KEYS`` of the rows. The result
    excludes ``count_col``.
    """
    value_cols = [name for name in lookup_df.columns if name not in (*keys, count_col)]
    value_struct = F.struct(*value_cols)
    hot_df = (
        lookup_df.orderBy(F.desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, value_struct.alias("_hot"))
    )
    fallback_df = lookup_df.select(
        *keys, F.lit(0).cast("long").alias("_salt"), value_struct.alias("_rest")
    )
    salt = F.when(F.col("_hot").isNotNull(), F.xxhash64(*df.columns)).otherwise(0)
    salted_df = df.join(F.broadcast(hot_df), list(keys), "left").withColumn(
        "_key", F.struct(*keys, salt.alias("_salt"))
    )
    # Join on a struct: as a separate column, the constant salt would be folded into a filter and dropped from the shuffle key.
    joined_df = salted_df.join(
        fallback_df.select(F.struct(*keys, "_salt").alias("_key"), "_rest"),
        "_key",
        "left",
    )
    return joined_df.select(
        *df.columns,
        *(F.coalesce("_hot", "_rest")[name].alias(name) for name in value_cols),
    )


def broadcast_or_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    n_bytes: int,
) -> DataFrame:
    """Broadcast-join ``lookup_df`` to avoid a shuffle if its size ``n_bytes`` allows, otherwise use ``skew_join``."""
    if fits_broadcast(df.sparkSession, n_bytes):
        return df.join(F.broadcast(lookup_df.drop(count_col)), list(keys), "left")
    return skew_join(df, lookup_df, keys, count_col)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Inner-join on ``key``, salting the ``left`` rows of hot keys and replicating their ``right`` rows for each salt.

    ``hot_keys`` lists at most ``MAX_HOT_KEYS`` values of ``key``. Unlike in ``skew_join``, a key may match many rows
    on the right.
    """
    n_salts = get_shuffle_partitions(left)
    hot_flags = F.broadcast(hot_keys.selectExpr(key, "true AS _hot"))
    salt = F.when(
        F.col("_hot"), F.pmod(F.hash(*left.columns), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.expr(f"explode(sequence(0, IF(_hot, {n_salts - 1}, 0)))")
    salted_df = (
        left.join(hot_flags, key, "left").withColumn("_share", salt).drop("_hot")
    )
    replicated_df = (
        right.join(hot_flags, key, "left").withColumn("_share", all_salts).drop("_hot")
    )
    return salted_df.join(replicated_df, [key, "_share"]).drop("_share")


def cross_join_blocks(
    queries: DataFrame, n_query_blocks: int, rows: DataFrame, n_row_blocks: int
) -> DataFrame:
    """Cross-join the packed blocks of ``queries`` and ``rows``, distributing the pairs across partitions.

    Blocks are numbered from 0 in ``query_block`` and ``row_block``. Neither side is broadcast, so both can be large.
    """
    keys = ["query_block", "row_block"]
    n_partitions = min(4 * get_shuffle_partitions(rows), n_query_blocks * n_row_blocks)

    def replicate(blocks: DataFrame, key: str, n_copies: int) -> DataFrame:
        return blocks.withColumn(
            key, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        ).repartition(n_partitions, *keys)

    left = replicate(queries, "row_block", n_row_blocks)
    right = replicate(rows, "query_block", n_query_blocks)
    return left.join(right.hint("merge"), keys)


def self_join_stored_blocks(blocks: DataFrame, key: str) -> DataFrame:
    """Return each unordered pair of materialized ``blocks`` once, including self-pairs.

    The second block's columns are prefixed with ``other_``. Each task reads two stored partitions directly and holds
    one in memory, so no copy of a block is written to disk.
    """
    other_blocks = blocks.toDF(*(f"other_{name}" for name in blocks.columns))
    return blocks.crossJoin(other_blocks.hint("shuffle_replicate_nl")).filter(
        f"{key} <= other_{key}"
    )
