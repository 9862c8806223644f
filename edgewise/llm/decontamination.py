"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Compute IDF term weights over all documents.
2. Fit a latent space to the passages of the benchmark and of all documents.
3. Embed every document passage and compare it with the benchmark passages by cosine similarity. Short items are also
   compared with windows of about their own length, and verbatim copies are looked up regardless of similarity.
4. Verify the candidates. A candidate is a leak if its context covers the item's rare words and either follows the
   item's word order (longest common subsequence) or follows it loosely and contains the answer. Partial matches also
   count: most of one passage in order, an n-gram of ``NGRAM_WORDS`` words, or the whole question. In every case, the
   shared words must be unlikely to co-occur by chance. Items that can never meet this threshold are only reported.

A single latent space is used regardless of benchmark size. A small benchmark is broadcast to avoid shuffling any text.
A large one stays distributed and is joined with the documents on cells of the latent space.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.sql import identifier
from edgewise.joins import get_shuffle_partitions
from edgewise.llm import latent
from edgewise.llm.item_join import CellSettings, ItemJoinIndex
from edgewise.llm.item_search import (
    LEAK_SCHEMA,
    LEAK_LIST_TYPE,
    BenchmarkItem,
    ItemSearchIndex,
    Matcher,
    Thresholds,
    evidence,
)
from edgewise.llm.text import WordTokenizer, map_texts
from edgewise.runtime import materialize

log = logging.getLogger(__name__)

# The vocabulary is the benchmark's terms plus this many top corpus terms. Other terms cannot contribute to a match.
N_COMMON_TERMS = 2_048
ITEM_CHARS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over a whole benchmark.

    ``search`` takes documents and the names of their id and text columns. It returns the documents, possibly with extra
    columns, and a column expression for each row's array of ``Leak``. ``unjudged`` holds (item_id, text, evidence) for
    items whose words are too few or too common to detect a leak. ``is_joined`` is true if the benchmark was too large
    to broadcast.
    """

    search: Callable[[DataFrame, str, str], tuple[DataFrame, Column]]
    unjudged: DataFrame
    is_joined: bool = False


def _search_empty_benchmark(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, Column]:
    return docs, F.array().cast(f"array<struct<{LEAK_SCHEMA}>>")


def _search_broadcast(
    items: ItemSearchIndex, docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, Column]:
    tokenizer = WordTokenizer()
    return_type = f"array<struct<{LEAK_SCHEMA}>>"
    return docs, map_texts(
        text_column,
        lambda texts: pa.array(items.leaks(tokenizer(texts)), LEAK_LIST_TYPE),
        return_type,
    )


def _evidence_score(text_column: str, idf: np.ndarray) -> Column:
    def compute_scores(texts: list[str]) -> pa.Array:
        words = WordTokenizer()(texts)
        hashes_by_text = (
            words.hashes[start:end] for start, end in pairwise(words.offsets)
        )
        return pa.array(
            [evidence(hashes, idf) for hashes in hashes_by_text], pa.float64()
        )

    return map_texts(text_column, compute_scores, "double")


def _fit_latent_space(
    texts: DataFrame,
    items: DataFrame,
    n_items: int,
    n_chars: int,
    term_counts: np.ndarray,
    rank: int,
) -> latent.LatentSpace:
    """Fit a latent space to ``items`` and ``texts``, giving both equal total weight. The texts are not shuffled."""
    common_terms = np.argsort(-term_counts[:-1], kind="stable")[:N_COMMON_TERMS]
    vocabulary = np.union1d(
        common_terms, np.flatnonzero(latent.count_terms(items)[:-1])
    )
    # Each task emits one value per term and dimension, so it should read about as many passages to amortize that cost.
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * (
        1 + int(term_counts[latent.PADDING_TERM]) // (n_cores * len(vocabulary) * rank)
    )
    corpus = texts.select(
        "text", F.lit(1 / max(texts.count(), 1)).alias("weight")
    ).coalesce(n_tasks)
    partitioned_items = items.repartition(
        min(1 + n_chars // ITEM_CHARS_PER_TASK, get_shuffle_partitions(items))
    )
    weighted_texts = corpus.union(partitioned_items.select("text", F.lit(1 / n_items)))
    return latent.fit_latent_space(
        weighted_texts, latent.compute_idf(term_counts), vocabulary, rank
    )


def build_benchmark_index(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 192,
    broadcast_chars: int = 2_000_000,
    thresholds: Thresholds = Thresholds(),
    text_column: str = "text",
    answer_column: str | None = None,
    cells: CellSettings = CellSettings(),
) -> BenchmarkIndex:
    """Build an index to search ``docs`` for the items of ``benchmark`` (item_id, text and optionally an answer).

    The latent space is fitted on all documents, with the corpus and the benchmark given equal total weight.
    A benchmark of more than ``broadcast_chars`` characters is searched by joining on ``cells``. Items are deduplicated.
    Null items, empty items and items that could appear in any text by chance, such as "The", match nothing and are
    listed in ``unjudged``. An empty benchmark yields no leaks.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    answer = (F.col(answer_column) if answer_column else F.lit(None)).cast("string")
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.alias("answer")
    )
    term_counts = latent.count_terms(texts)
    idf = latent.compute_idf(term_counts)
    scored_items = materialize(
        items.distinct().withColumn("evidence", _evidence_score("text", idf))
    )
    is_searchable = (F.col("evidence") >= thresholds.evidence) & (F.col("evidence") > 0)
    items, unjudged = scored_items.filter(is_searchable).drop(
        "evidence"
    ), scored_items.filter(~is_searchable).drop("answer")
    item_length = F.when(is_searchable, F.length(F.concat_ws("", "text", "answer")))
    n_items, n_unjudged, n_chars = scored_items.agg(
        F.count_if(is_searchable), F.count_if(~is_searchable), F.sum(item_length)
    ).first()
    if n_unjudged:
        log.warning(
            "%d benchmark items are too short or too ordinary to be searched for",
            n_unjudged,
        )
    if not n_items:
        return BenchmarkIndex(_search_empty_benchmark, unjudged)

    matcher = Matcher(
        _fit_latent_space(texts, items, n_items, n_chars, term_counts, rank),
        idf,
        thresholds,
    )
    if n_chars > broadcast_chars:
        return BenchmarkIndex(
            ItemJoinIndex(items, matcher, cells).search, unjudged, is_joined=True
        )
    search_index = ItemSearchIndex(
        [BenchmarkItem(*row) for row in items.collect()], matcher
    )
    return BenchmarkIndex(partial(_search_broadcast, search_index), unjudged)


def flag_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated``, the ``item_id`` and ``overlap`` of its top leak, and ``leaks``.

    ``leaks`` holds one ``Leak`` per item, sorted by descending overlap and then by id. Null and empty texts are clean,
    with overlap 0. Long texts are not truncated. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input gives an empty result.
    """
    searched_docs, leaks = index.search(
        docs.select(id_column, text_column), id_column, text_column
    )
    sortable_leaks = F.transform(
        leaks,
        lambda leak: F.struct((-leak["overlap"]).alias("lead"), leak.alias("leak")),
    )
    doc_leaks = searched_docs.select(
        id_column, F.array_sort(sortable_leaks).getField("leak").alias("leaks")
    )
    top_leak = F.get("leaks", 0)
    return doc_leaks.select(
        id_column,
        top_leak.isNotNull().alias("contaminated"),
        top_leak["item_id"].alias("item_id"),
        F.coalesce(top_leak["overlap"], F.lit(0.0)).alias("overlap"),
        "leaks",
    )


def drop_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` flags, keeping all columns. Each row is checked on its own text."""
    searched_docs, leaks = index.search(docs, id_column, text_column)
    return searched_docs.filter(F.size(leaks) == 0).selectExpr(
        *map(identifier, docs.columns)
    )
