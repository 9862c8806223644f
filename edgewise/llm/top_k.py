"""Exact top-k search by integer inner product, over a bit-sliced index.

Vectors are hash-partitioned into blocks, and each block is stored as one bitmap per bit of each component. Query blocks
are cross-joined with index blocks. For each pair, bitmap arithmetic computes all scores, and a scan from the most
significant bit down selects each query's top rows. Only those candidates are shuffled and ranked per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.errors import SizeLimitExceededError
from edgewise.joins import cross_join_blocks
from edgewise.llm import bit_slices
from edgewise.runtime import materialize

MAX_SCORE = 2**63 - 1


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``.

    Return null if the vector is null, or if any component is null or not finite.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(scaled, lambda x: F.floor(x)))


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Drop rows with nulls and deduplicate by id. Return the rows, their count and the maximum L2 norm."""
    valid_df = vectors.selectExpr(
        "bigint(id) AS id", "cast(vector AS array<long>) AS vector"
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduped_df = materialize(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    count, max_squared_norm = deduped_df.selectExpr(
        "count(*)", "max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    ).first()
    return deduped_df, count, math.sqrt(max_squared_norm or 0)


def _group_into_blocks(df: DataFrame, n_blocks: int, key: str) -> DataFrame:
    """Hash rows into blocks. Return (key, members), where members is an array of (id, vector) sorted by id."""
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias(key)
    return df.groupBy(block_id).agg(
        F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("members")
    )


def _unpack_block(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and its vectors as a zero-padded matrix with one row per vector."""
    vectors = members.field("vector")
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return members.field("id").to_numpy(), matrix


def _bit_slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, members in enumerate(batch["members"]):
            ids, matrix = _unpack_block(members.values)
            slices = bit_slices.to_bit_slices(matrix.T)
            columns = {
                "ids": [ids],
                "shape": [slices.shape],
                "slices": [slices.tobytes()],
            }
            yield pa.record_batch(
                {"row_block": batch["row_block"][i : i + 1], **columns}
            )


def _search_block(
    pair: pa.StructScalar, k: int, bit_width: int, exclude_self: bool
) -> pa.RecordBatch:
    ids, (query_ids, weights) = pair["ids"].values.to_numpy(), _unpack_block(
        pair["members"].values
    )
    slices = np.frombuffer(pair["slices"].as_py(), np.uint64).reshape(
        pair["shape"].as_py()
    )
    eligible = bit_slices.to_bitmap((query_ids[:, None] != ids) | (not exclude_self))
    query_idx, row_idx, scores = bit_slices.top_k_rows(
        bit_slices.weighted_sums(slices, weights, bit_width), eligible, k
    )
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "id": ids[row_idx], "score": scores}
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A bit-sliced index of integer vectors.

    ``blocks`` has the columns (row_block, ids, shape, slices). ``reach`` is the maximum L2 norm of the indexed vectors.
    """

    blocks: DataFrame
    n_blocks: int
    reach: float

    @classmethod
    def build(cls, vectors: DataFrame, block_rows: int = 4_096) -> "BitSlicedIndex":
        """Build an index from (id, vector) rows, where vectors are integer arrays. Other columns are ignored.

        Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically largest vector
        is kept. Shorter vectors are zero-padded.
        """
        vectors_df, count, max_norm = _prepare_vectors(vectors)
        n_blocks = max(math.ceil(count / block_rows), 1)
        schema = "row_block int, ids array<long>, shape array<long>, slices binary"
        return cls(
            materialize(
                _group_into_blocks(vectors_df, n_blocks, "row_block").mapInArrow(
                    _bit_slice_blocks, schema
                )
            ),
            n_blocks,
            max_norm,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_queries: int = 512,
    ) -> DataFrame:
        """Return (query_id, rank, id, score) for up to ``k`` rows with the highest inner products per query.

        ``queries`` has the same schema and preprocessing as the indexed rows. Ties are broken by ascending id, and
        ``exclude_self`` excludes the row with the query's id. The result is empty if the index or ``queries`` is empty.
        Raises ``SizeLimitExceededError`` if the norms are so large that a score could overflow 64 bits.
        """
        queries_df, count, max_norm = _prepare_vectors(queries)
        # The Cauchy-Schwarz inequality bounds every score. Partial sums may exceed the bound, but overflows cancel out.
        score_bound = math.ceil(max_norm * self.reach * (1 + 1e-9))
        if max(score_bound, max_norm, self.reach) > MAX_SCORE:
            raise SizeLimitExceededError(
                "inner products of these vectors may not fit 64 bits"
            )
        bit_width = bit_slices.signed_bit_width(score_bound)
        n_blocks = max(math.ceil(count / block_queries), 1)

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _search_block(pair, k, bit_width, exclude_self)
                    for pair in batch.to_struct_array()
                )

        pairs_df = cross_join_blocks(
            _group_into_blocks(queries_df, n_blocks, "query_block"),
            n_blocks,
            self.blocks,
            self.n_blocks,
        )
        candidates_df = pairs_df.mapInArrow(
            search_blocks, "query_id long, id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "id", "score"
        ).filter(F.col("rank") <= k)
