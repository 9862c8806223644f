"""Join-based search for benchmarks too large to broadcast, using cells of the latent space as the join key.

Documents are split into windows in a single pass. Each window is assigned to the cell with the nearest centroid, and
each benchmark passage is replicated to several cells, so recall does not require replicating the larger side. Cells are
salted so that windows and passages are compared in groups of bounded size, even under skew. Verbatim matches are found
by joining on n-gram hashes. Only documents returned by either join are verified, each against its own candidate items.

With at most ``CellSettings.min_reach`` cells, every passage is in every cell and the result equals the broadcast search.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.joins import skew_join, get_shuffle_partitions
from edgewise.llm import item_search, latent
from edgewise.llm.item_search import (
    COSINES_PER_BATCH,
    LEAK_SCHEMA,
    LEAK_LIST_TYPE,
    BenchmarkItem,
    ItemSearchIndex,
    Matcher,
    TargetPassages,
)
from edgewise.llm.text import (
    TokenizedTexts,
    iter_text_chunks,
    list_array,
    offsets_to_row_indices,
)
from edgewise.runtime import with_join_hint, materialize, store_columns

# Centroids are sent to every task, so their number is capped. Beyond it, cells grow and are split into more groups.
MAX_CELLS = 4_096
# The Bloom filter drops most document n-grams before the shuffle and uses at most 32 MB.
FILTER_BITS_PER_NGRAM = 256
MAX_FILTER_WORDS = 2**22
GROUPS_PER_TASK = 32

_CELL_KEY = ["stride", "cell"]
# Each row is either a window with its cell, or an n-gram ("run") with its length and its text's word hash ("wording").
_SEGMENTS_SCHEMA = "owner long, stride int, cell int, terms array<int>, run long, length int, wording long"
_SEGMENT_ARROW_TYPES = {
    "owner": pa.int64(),
    "stride": pa.int32(),
    "cell": pa.int32(),
    "terms": pa.list_(pa.int32()),
    "run": pa.int64(),
    "length": pa.int32(),
    "wording": pa.int64(),
}


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning the latent space. A ``reach`` of 1 compares every window with every passage."""

    passages_per_centre: int = 640
    # Each passage is replicated to this fraction of the cells, nearest first, and to at least ``min_reach`` cells.
    reach: float = 0.125
    min_reach: int = 32
    # Approximate maximum number of windows, and of passages, that a task holds in memory at once.
    group_rows: int = 50_000


def _pieces(owner_ids: np.ndarray, **arrays: np.ndarray | pa.Array) -> pa.RecordBatch:
    arrays["owner"] = owner_ids
    columns = {
        name: arrays.get(name, pa.nulls(len(owner_ids)))
        for name in _SEGMENT_ARROW_TYPES
    }
    return pa.record_batch(columns).cast(pa.schema(_SEGMENT_ARROW_TYPES))


def _build_window_batch(
    owner_ids: np.ndarray, stride: int, cells: np.ndarray, terms: np.ndarray
) -> pa.RecordBatch:
    term_lists = list_array(
        np.arange(len(terms) + 1) * terms.shape[1], terms.reshape(-1)
    )
    return _pieces(
        owner_ids, stride=np.full(len(owner_ids), stride), cell=cells, terms=term_lists
    )


def _to_term_matrix(table: pa.Table) -> np.ndarray:
    return table["terms"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _segment_texts(
    texts: DataFrame,
    segment_fn: Callable[[np.ndarray, list[str]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``segment_fn`` to (owner, text) rows in chunks and return the resulting segments."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_ids = batch["owner"].to_numpy()
            for chunk in iter_text_chunks(batch["text"]):
                yield from segment_fn(remaining_ids[: len(chunk)], chunk)
                remaining_ids = remaining_ids[len(chunk) :]

    return texts.select("owner", "text").mapInArrow(segment_batches, _SEGMENTS_SCHEMA)


def _nearest_centroids(
    embeddings: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest centroids for each embedding, in arbitrary order."""
    cells = np.empty((len(embeddings), k), np.int32)
    batch_size = max(COSINES_PER_BATCH // len(centroids), 1)
    for start in range(0, len(embeddings), batch_size):
        cosines = embeddings[start : start + batch_size] @ centroids.T
        cells[start : start + batch_size] = (
            cosines.argmax(1)[:, None] if k == 1 else cosines.argpartition(-k)[:, -k:]
        )
    return cells


def _sample_centroids(
    items: DataFrame, matcher: Matcher, settings: CellSettings
) -> np.ndarray:
    """Sample passage embeddings as centroids, so that cells are smaller where the benchmark is dense."""

    def segment_chunk(
        owner_ids: np.ndarray, texts: list[str]
    ) -> Iterator[pa.RecordBatch]:
        passages = latent.split_passages(matcher.read(texts))
        yield _build_window_batch(
            owner_ids[passages.text],
            latent.STRIDE,
            np.zeros_like(passages.text),
            passages.terms(),
        )

    passages = materialize(
        _segment_texts(items, segment_chunk).select("terms").distinct()
    )
    n_cells = min(math.ceil(passages.count() / settings.passages_per_centre), MAX_CELLS)
    return matcher.space.embed_rows(
        _to_term_matrix(passages.orderBy(F.xxhash64("terms")).limit(n_cells).toArrow())
    )


def _segment_items(
    items: DataFrame, matcher: Matcher, centroids: np.ndarray, settings: CellSettings
) -> DataFrame:
    cells_per_passage = min(
        max(settings.min_reach, math.ceil(settings.reach * len(centroids))),
        len(centroids),
    )

    def segment_chunk(
        owner_ids: np.ndarray, texts: list[str]
    ) -> Iterator[pa.RecordBatch]:
        words = matcher.read(texts)
        passages = latent.split_passages(words)
        cells = _nearest_centroids(
            matcher.space.embed(passages), centroids, cells_per_passage
        )
        terms = passages.terms()
        for stride, passage_idx in item_search.targets_by_stride(
            np.diff(words.offsets)[passages.text]
        ).items():
            for cell_ids in cells[passage_idx].T:
                yield _build_window_batch(
                    owner_ids[passages.text[passage_idx]],
                    stride,
                    cell_ids,
                    terms[passage_idx],
                )
        text_only_items = [BenchmarkItem(None, text, None) for text in texts]
        ngrams, lengths, item_idx, _ = item_search.extract_item_ngrams(
            text_only_items, words, matcher.read
        )
        text_hashes = item_search.hash_word_sequences(words).view(np.int64)[item_idx]
        yield _pieces(
            owner_ids[item_idx],
            run=ngrams.view(np.int64),
            length=lengths,
            wording=text_hashes,
        )

    return store_columns(_segment_texts(items, segment_chunk))


class _NgramBloomFilter:
    """A single-hash Bloom filter over the benchmark's n-grams, with no false negatives and few false positives."""

    def __init__(self, ngrams: DataFrame):
        n_ngrams, lengths = ngrams.agg(F.count("*"), F.collect_set("length")).first()
        n_words = min(
            1 << (n_ngrams * FILTER_BITS_PER_NGRAM // 64).bit_length(), MAX_FILTER_WORDS
        )
        by_word = ngrams.groupBy(F.expr(f"shiftright(run, 6) & {n_words - 1} AS word"))
        bitmasks = by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(run & 63))) AS bits")
        ).toArrow()
        self._lengths = np.array(lengths, int)
        self._bits = np.zeros(n_words, np.int64)
        self._bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()

    def __call__(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of the n-grams that pass the filter."""
        text_idx = offsets_to_row_indices(words.offsets)
        for length, hashes in item_search.ngram_hashes(words, self._lengths):
            ngrams = hashes.view(np.int64)
            starts = np.flatnonzero(
                self._bits[(ngrams >> 6) & (len(self._bits) - 1)] >> (ngrams & 63) & 1
            )
            starts = starts[starts + length <= words.offsets[text_idx[starts] + 1]]
            yield text_idx[starts], ngrams[starts]


def _skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join ``right`` to the materialized ``left``, keeping partitions balanced even if ``key`` is heavily skewed."""
    key_counts = left.groupBy(key).agg(F.count("*").alias("asked"))
    return skew_join(left, materialize(right.join(key_counts, key)), [key], "asked")


def _find_similar_pairs(
    windows: DataFrame, passages: DataFrame, matcher: Matcher, group_rows: int
) -> DataFrame:
    """Return (doc, item) pairs for the windows that are similar to a passage in the same cell."""

    def count_salt_buckets(df: DataFrame, salt_column: str) -> DataFrame:
        return df.groupBy(_CELL_KEY).agg(
            F.ceil(F.count("*") / group_rows).alias(f"n_{salt_column}s")
        )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64(owner, terms), n_{salt_column}s) AS {salt_column}"
        replicate_expr = (
            f"explode(sequence(0L, n_{other_salt_column}s - 1)) AS {other_salt_column}"
        )
        salted = df.join(F.broadcast(bucket_counts), _CELL_KEY).selectExpr(
            *_CELL_KEY, "owner", "terms", salt_expr, replicate_expr
        )
        return salted.repartition(n_tasks, *group_keys).distinct()

    def match_group(windows: pa.Table, passages: pa.Table) -> pa.Table:
        pairs = [np.empty((0, 2), np.int64)]
        if len(windows) and len(passages):
            window_terms = _to_term_matrix(windows)
            passage_terms = _to_term_matrix(passages)
            doc_ids = windows["owner"].to_numpy()
            item_ids = passages["owner"].to_numpy()
            targets = TargetPassages(
                matcher.space.embed_rows(passage_terms),
                latent.deduplicate_terms(passage_terms),
            )
            matches = matcher.close_pairs(
                matcher.space.embed_rows(window_terms),
                lambda rows: window_terms[rows],
                targets,
            )
            pairs += [
                np.column_stack([doc_ids[rows], item_ids[columns]])
                for rows, columns, _ in matches
            ]
        return pa.table(list(np.unique(np.vstack(pairs), axis=0).T), ["doc", "item"])

    group_keys = [*_CELL_KEY, "window_share", "passage_share"]
    # Small enough to broadcast: at most one row per stride and centroid.
    bucket_counts = materialize(
        count_salt_buckets(windows, "window_share").join(
            count_salt_buckets(passages, "passage_share"), _CELL_KEY
        )
    )
    n_full_groups = bucket_counts.selectExpr(
        "coalesce(sum(n_window_shares * n_passage_shares - 1), 0)"
    ).first()[0]
    n_tasks = max(get_shuffle_partitions(windows), n_full_groups // GROUPS_PER_TASK)
    left = salt_and_replicate(windows, "window_share", "passage_share")
    right = salt_and_replicate(passages, "passage_share", "window_share")
    return (
        left.groupBy(group_keys)
        .cogroup(right.groupBy(group_keys))
        .applyInArrow(match_group, "doc long, item long")
    )


def _verify_candidates(
    text_column: str, candidates_column: str, matcher: Matcher
) -> Column:
    def verify_batch(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidates.is_valid()).tolist():
            search_index = ItemSearchIndex(
                [BenchmarkItem(**item) for item in candidates[row].as_py()], matcher
            )
            [leaks[row]] = search_index.leaks(
                matcher.read(next(iter_text_chunks(texts[row : row + 1])))
            )
        return pa.array(leaks, LEAK_LIST_TYPE)

    return F.arrow_udf(verify_batch, f"array<struct<{LEAK_SCHEMA}>>")(
        F.when(F.isnotnull(candidates_column), F.col(text_column)), candidates_column
    )


class ItemJoinIndex:
    """A distributed index of distinct items (item_id, text, answer), stored as passages and n-grams.

    At least one item must contain words. Documents and items are keyed by 64-bit hashes. A collision would only add a
    false candidate, which verification rejects.
    """

    def __init__(self, items: DataFrame, matcher: Matcher, settings: CellSettings):
        items = items.select(
            F.xxhash64("item_id", "text", "answer").alias("owner"),
            "item_id",
            "text",
            "answer",
        )
        self._matcher = matcher
        self._settings = settings
        self._centres = _sample_centroids(items, matcher, settings)
        segments = _segment_items(items, matcher, self._centres, settings)
        self._passages = segments.filter("cell IS NOT NULL")
        ngrams = segments.filter("run IS NOT NULL")
        distinct_text_counts = ngrams.groupBy("run").agg(
            F.count_distinct("wording").alias("n_wordings")
        )
        ngrams = materialize(
            _skew_safe_left_join(
                ngrams.select("owner", "run", "length"), distinct_text_counts, "run"
            )
        )
        is_boilerplate = F.col("n_wordings") >= item_search.BOILERPLATE_ITEM_THRESHOLD
        self._filter = _NgramBloomFilter(ngrams.filter(~is_boilerplate))
        self._runs = (
            ngrams.filter(~is_boilerplate)
            .groupBy("run")
            .agg(F.collect_set("owner").alias("items"))
        )
        boilerplate_ngrams = (
            ngrams.filter(is_boilerplate)
            .groupBy("owner")
            .agg(F.collect_set("run").alias("runs"))
        )
        entry_expr = "struct(item_id, text, answer, coalesce(runs, array()) AS boilerplate) AS entry"
        self._items = items.join(boilerplate_ngrams, "owner", "left").selectExpr(
            "owner AS item", entry_expr
        )

    def _cut_documents(self, docs: DataFrame) -> DataFrame:
        matcher = self._matcher
        centroids = self._centres
        ngram_filter = self._filter
        strides = self._passages.agg(F.collect_set("stride")).first()[0]

        def segment_chunk(
            owner_ids: np.ndarray, texts: list[str]
        ) -> Iterator[pa.RecordBatch]:
            words = matcher.read(texts)
            for stride in strides:
                windows = latent.split_passages(words, stride)
                cells = _nearest_centroids(matcher.space.embed(windows), centroids, 1)[
                    :, 0
                ]
                yield _build_window_batch(
                    owner_ids[windows.text], stride, cells, windows.terms()
                )
            for text_idx, ngrams in ngram_filter(words):
                yield _pieces(owner_ids[text_idx], run=ngrams)

        return store_columns(_segment_texts(docs, segment_chunk))

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return (doc, items) for the (owner, text) rows that have at least one candidate item."""
        segments = self._cut_documents(docs)
        windows = segments.filter("cell IS NOT NULL")
        similar_pairs = _find_similar_pairs(
            windows, self._passages, self._matcher, self._settings.group_rows
        )
        ngram_matches = _skew_safe_left_join(
            segments.filter("run IS NOT NULL").select("owner", "run"), self._runs, "run"
        )
        candidate_pairs = materialize(
            similar_pairs.union(
                ngram_matches.select("owner", F.explode("items"))
            ).distinct()
        )
        by_doc = _skew_safe_left_join(candidate_pairs, self._items, "item").groupBy(
            "doc"
        )
        return materialize(by_doc.agg(F.collect_list("entry").alias("items")))

    def search(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> tuple[DataFrame, Column]:
        """Return ``docs`` joined with their candidate items, and a column expression for each row's array of ``Leak``."""
        # Hashing the id spreads duplicate texts across tasks, and hashing the text distinguishes rows that share an id.
        join_key = F.xxhash64(id_column, text_column)
        prefix = "_" * max(map(len, docs.columns))
        candidates = self._candidates(
            docs.select(join_key.alias("owner"), F.col(text_column).alias("text"))
        )
        n_bytes = candidates.selectExpr(
            "coalesce(sum(64 + octet_length(to_json(items))), 0)"
        ).first()[0]
        lookup = with_join_hint(
            candidates.toDF(f"{prefix}doc", f"{prefix}items"), n_bytes
        )
        joined = docs.join(lookup, join_key == F.col(f"{prefix}doc"), "left")
        return joined, _verify_candidates(text_column, f"{prefix}items", self._matcher)
