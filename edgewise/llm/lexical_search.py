"""Exact top-k BM25 search using integer scores.

Documents are indexed into shards of term counts in one pass, without a shuffle. Corpus statistics are aggregated over
the shards. Each document is then a sparse vector of saturated term frequencies, each query a vector of term weights,
and the score their inner product. A task builds a ball tree for each of its shards and runs a best-first search. Hits
from earlier shards prune the search in later ones, and only each task's top k are shuffled for the final ranking.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from edgewise.errors import EdgewiseError
from edgewise.functions.sql import aliased_columns
from edgewise.joins import broadcast_or_skew_join, cross_join_blocks
from edgewise.llm.ball_tree import LEAF_ROWS, BallTree, TopKCollector, SparseRows
from edgewise.llm.byte_terms import LETTERS_AND_DIGITS, rebatch, scan_terms
from edgewise.llm.text import count_runs, lengths_to_offsets
from edgewise.runtime import fits_broadcast, materialize

SHARD_BYTES = 2**23
# A document's index within its shard must fit in 16 bits.
SHARD_DOCS = 4_096
BLOCK_TERMS = 20_000

_SHARD_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "terms": pa.list_(pa.binary()),
        "n_holders": pa.list_(pa.int32()),
        "holders": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESULT_SCHEMA = "query_id long, id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise EdgewiseError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )


DEFAULT_BM25_PARAMS = BM25Params()


@dataclass(frozen=True)
class _ScoringContext:
    """Search parameters and corpus statistics sent to each task. ``n_docs`` excludes documents with no terms."""

    saturation: BM25Params
    n_docs: int
    n_terms: int
    k: int
    leaf_rows: int

    def saturate(self, postings: SparseRows, lengths: list[int]) -> SparseRows:
        """Apply BM25 saturation and document length normalisation to the term frequencies in ``postings``."""
        b = self.saturation.b_percent
        # Use Python integers: the intermediate product can overflow 64 bits even though the quotient cannot.
        length_norms = np.array(
            [100 - b + b * length * self.n_docs // self.n_terms for length in lengths],
            np.int64,
        )
        term_freqs = postings.values.astype(np.int64)
        damping = self.saturation.k1_tenths * length_norms[postings.columns]
        return postings._replace(
            values=1_000_000_000 * term_freqs // (1000 * term_freqs + damping)
        )


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for spans in scan_terms(batch["text"], LETTERS_AND_DIGITS):
            yield pa.record_batch(
                {"query_id": batch["id"].take(spans.rows), "term": spans.to_arrow()}
            )


def _build_index_shard(docs: pa.Table, vocabulary: pa.Array | None) -> pa.RecordBatch:
    """Build an inverted index as one row: document lengths, and each term's posting list with term frequencies."""
    windows = [
        (spans.to_arrow(), spans.rows)
        for spans in scan_terms(docs["text"], LETTERS_AND_DIGITS)
    ]
    rows = np.concatenate([rows for _, rows in windows])
    encoded = pa.concat_arrays([terms for terms, _ in windows]).dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    term_doc_keys = term_ids.astype(np.int64) << 16 | rows
    if vocabulary is not None:
        term_doc_keys = term_doc_keys[
            pc.is_in(encoded.dictionary, vocabulary).to_numpy(zero_copy_only=False)[
                term_ids
            ]
        ]
    term_doc_keys, term_freqs = count_runs(np.sort(term_doc_keys))
    term_ids, doc_freqs = count_runs(term_doc_keys >> 16)
    shard = {
        "ids": docs["id"].to_numpy(),
        "lengths": np.bincount(rows, minlength=len(docs)),
        "terms": encoded.dictionary.take(term_ids).to_pylist(),
        "n_holders": doc_freqs.astype(np.int32),
        "holders": term_doc_keys.astype(np.uint16).tobytes(),
        "counts": term_freqs.astype(np.uint32).tobytes(),
    }
    return pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _build_index_shards(
    vocabulary: pa.Array | None,
    n_bytes: int,
    n_docs: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _build_index_shard(docs, vocabulary)
        for docs in rebatch(batches, n_bytes, n_docs)
    )


class _QueryBlock:
    """A block of queries, built from sorted (query_id, term, weight) rows, with each query's running top k."""

    def __init__(self, entries: pa.StructArray, context: _ScoringContext):
        encoded = entries.field("term").dictionary_encode()
        self._query_ids, lengths = count_runs(entries.field("query_id").to_numpy())
        split_points = np.cumsum(lengths)[:-1]
        self._columns = np.split(encoded.indices.to_numpy(), split_points)
        self._weights = np.split(entries.field("weight").to_numpy(), split_points)
        self._vocabulary = encoded.dictionary
        self._scoring = context
        self._best = [TopKCollector(context.k) for _ in self._query_ids]

    def _tree(self, shard: pa.StructScalar) -> BallTree:
        """Build the shard's ball tree on this block's terms only. Other terms would only loosen the score bounds."""
        ids = shard["ids"].values.to_numpy()
        doc_freqs = shard["n_holders"].values.to_numpy()
        doc_indices = np.frombuffer(shard["holders"].as_buffer(), np.uint16)
        term_freqs = np.frombuffer(shard["counts"].as_buffer(), np.uint32)
        # Terms missing from the shard map to an extra, empty posting list.
        term_indices = (
            pc.index_in(self._vocabulary, shard["terms"].values)
            .fill_null(len(doc_freqs))
            .to_numpy()
        )
        postings = SparseRows(
            lengths_to_offsets(np.append(doc_freqs, 0)), doc_indices, term_freqs
        ).take(term_indices)
        vectors = self._scoring.saturate(postings, shard["lengths"].as_py()).transposed(
            len(ids)
        )
        return BallTree(ids, vectors, len(self._vocabulary), self._scoring.leaf_rows)

    def search(self, shard: pa.StructScalar) -> None:
        tree = self._tree(shard)
        for columns, weights, top_k in zip(self._columns, self._weights, self._best):
            tree.search(columns, weights, top_k)

    def found(self) -> pa.RecordBatch:
        rows = [
            (query_id, *hit)
            for query_id, top_k in zip(self._query_ids, self._best)
            for hit in top_k.ranking()
        ]
        columns = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        return pa.record_batch(list(columns), ["query_id", "id", "score"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _search_shards(
    blocks: list[_QueryBlock], shards: Iterable[pa.StructScalar]
) -> Iterator[pa.RecordBatch]:
    for shard in shards:
        for block in blocks:
            block.search(shard)
    return (block.found() for block in blocks)


def _search_with_broadcast(
    blocks: DataFrame, shards: DataFrame, context: _ScoringContext
) -> DataFrame:
    """Broadcast a small query set to every task to avoid shuffling the shards."""
    block_entries = blocks.toArrow()["entries"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(
            [_QueryBlock(entries.values, context) for entries in block_entries],
            _rows(batches),
        )

    return shards.mapInArrow(search_partition, _RESULT_SCHEMA)


def _search_with_shuffle(
    blocks: DataFrame, n_blocks: int, shards: DataFrame, context: _ScoringContext
) -> DataFrame:
    """Cross join query blocks with shards using a shuffle, so that neither side has to fit in memory."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs in groupby(
            _rows(batches), key=lambda pair: pair["query_block"].as_py()
        ):
            first = next(pairs)
            yield from _search_shards(
                [_QueryBlock(first["entries"].values, context)], chain([first], pairs)
            )

    n_shards = max(shards.count(), 1)
    bucketed_shards = shards.selectExpr(
        "*", f"int(pmod(xxhash64(ids), {n_shards})) AS row_block"
    )
    return cross_join_blocks(blocks, n_blocks, bucketed_shards, n_shards).mapInArrow(
        search_partition, _RESULT_SCHEMA
    )


def _compute_term_weights(
    asked: DataFrame, n_bytes: int, shards: DataFrame, n_docs: int
) -> DataFrame:
    """Add the IDF ``weight`` to the query terms in ``asked``, dropping terms whose weight is not positive."""
    doc_freqs = shards.selectExpr(
        "inline(arrays_zip(terms, n_holders)) AS (term, n_holders)"
    )
    all_terms = doc_freqs.unionByName(asked, allowMissingColumns=True)
    idf_sql = f"floor(1000 * ln(double({2 * n_docs + 2}) / (2 * sum(n_holders) + 1)))"
    weights = (
        all_terms.groupBy("term")
        .agg(*aliased_columns(n_asking="count(query_id)", weight=idf_sql))
        .where("n_asking > 0")
    )
    return broadcast_or_skew_join(asked, weights, ["term"], "n_asking", n_bytes).where(
        "weight > 0"
    )


def _select_id_and_text(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("bigint(id) AS id", "string(text) AS text").where(
        "id IS NOT NULL"
    )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    saturation: BM25Params = DEFAULT_BM25_PARAMS,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score as (query_id, rank, id, score).

    Ties go to the smaller id. Both inputs have the schema (id, text); other columns are ignored. Texts are never
    truncated. Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given ``N``
    documents with ``L`` terms in total, a term with document frequency ``df`` that occurs ``tf`` times in a document
    of length ``n`` contributes

        floor(1000 ln((2 N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + k1 (100 - b + b n N div L)))

    to that document's score. Repeated query terms count once. Null and empty texts have no terms: such documents are
    excluded from ``N``, and such queries return no rows. Rows with a null id are dropped. ``docs`` is not deduplicated,
    whereas rows of ``queries`` with the same id are merged into one query. If either input is empty, so is the result.
    """
    if k < 1:
        raise EdgewiseError("a search must return at least one document per query")
    query_terms = materialize(
        _select_id_and_text(queries)
        .mapInArrow(_tokenize_queries, "query_id long, term binary")
        .distinct()
    )
    n_query_terms, n_bytes = query_terms.selectExpr(
        "count(*)", "coalesce(sum(48 + octet_length(term)), 0)"
    ).first()
    can_broadcast = fits_broadcast(docs.sparkSession, n_bytes)

    vocabulary = (
        pc.unique(query_terms.select("term").toArrow()["term"])
        if can_broadcast
        else None
    )
    build_shards = partial(_build_index_shards, vocabulary, SHARD_BYTES, SHARD_DOCS)
    shards = materialize(
        _select_id_and_text(docs).mapInArrow(
            build_shards, from_arrow_schema(_SHARD_SCHEMA)
        )
    )
    totals = (
        shards.selectExpr("explode(lengths) AS n")
        .selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)")
        .first()
    )
    context = _ScoringContext(saturation, *totals, k, LEAF_ROWS)

    n_blocks = max(math.ceil(n_query_terms / BLOCK_TERMS), 1)
    blocks = (
        _compute_term_weights(query_terms, n_bytes, shards, context.n_docs)
        .groupBy(
            *aliased_columns(query_block=f"int(pmod(xxhash64(query_id), {n_blocks}))")
        )
        .agg(
            *aliased_columns(
                entries="sort_array(collect_list(struct(query_id, term, weight)))"
            )
        )
    )
    if can_broadcast:
        candidates = _search_with_broadcast(blocks, shards, context)
    else:
        candidates = _search_with_shuffle(blocks, n_blocks, shards, context)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
