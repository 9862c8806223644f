"""Test BM25 search against brute-force scoring and check that ball tree pruning never drops a top-k result."""

import math
import random
import re
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from edgewise.errors import EdgewiseError
from edgewise.llm import byte_terms, lexical_search
from edgewise.llm.ball_tree import BallTree, TopKCollector, SparseRows
from edgewise.llm.lexical_search import BM25Params, search_documents
from edgewise.llm.text import lengths_to_offsets
from tests.jobs import settings
from tests.llm import corpus

TEXT_SCHEMA = "id long, text string"


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_search(docs, queries, k, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id].update(extract_terms(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    rows = []
    for query_id in query_terms.keys() - {None}:
        ranking = sorted(
            (-score(query_terms[query_id], counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking, start=1)
            if neg_score
        ]
    return sorted(rows)


def search(spark, docs, queries, *args):
    tables = (corpus.table(spark, rows, TEXT_SCHEMA) for rows in (docs, queries))
    tables = (
        corpus.with_conflicting_columns(
            df, ["term", "score", "rank", "query_id", "weight"]
        )
        for df in tables
    )
    return sorted(map(tuple, search_documents(*tables, *args).collect()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    docs = [
        corpus.generate_prose(
            rng, rng.choice([3, 30, 300]), rng.choice(list(corpus.SYLLABLES))
        )
        for _ in range(300)
    ]
    docs += ["Kaki TONA Äpfel r2d2_x"] * 150 + [
        None,
        "",
        " !? ",
        corpus.LONG_TEXT,
        "äpfel\0İ😀 漢字",
    ]
    queries = [
        corpus.generate_prose(rng, 12, language)
        for language in corpus.SYLLABLES
        for _ in range(6)
    ]
    queries += [None, "", "unheardof", "Äpfel Äpfel R2D2", "İ😀 漢字", corpus.LONG_TEXT]
    docs = [(7 * k % 455 - 20, text) for k, text in enumerate(docs)] + [
        (None, "kaki"),
        (900, "mo"),
        (900, "mo"),
    ]
    return docs, [*enumerate(queries), (0, queries[0]), (1, "mo"), (None, "kaki")]


def test_search_matches_brute_force(spark, texts):
    assert search(spark, *texts) == reference_bm25_search(*texts, 10)


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_search_matches_brute_force_with_small_shards_and_query_blocks(
    spark, texts, monkeypatch, limit
):
    for name, size in {
        "SHARD_DOCS": 60,
        "SHARD_BYTES": 30_000,
        "BLOCK_TERMS": 4_000,
        "LEAF_ROWS": 4,
    }.items():
        monkeypatch.setattr(lexical_search, name, size)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, spark_conf):
        assert search(spark, *texts, 3, BM25Params(12, 75)) == reference_bm25_search(
            *texts, 3, k1=12, b=75
        )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "ka")]), ([(1, "ka")], []), ([(1, ""), (2, None)], [(1, "ka")])],
)
def test_empty_documents_or_queries_return_no_results(spark, docs, queries):
    assert search(spark, docs, queries) == []


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    assert search(spark, [(doc_id, "ka") for doc_id in range(600)], [(1, "ka")]) == []


def test_rejects_out_of_range_bm25_params():
    with pytest.raises(EdgewiseError, match="between 0 and 100"):
        BM25Params(b_percent=150)


def build_ball_tree(matrix, leaf_rows):
    rows, columns = np.nonzero(matrix)
    vectors = SparseRows(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        columns,
        matrix[rows, columns],
    )
    return BallTree(np.arange(len(matrix)), vectors, matrix.shape[1], leaf_rows)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.integers(0, 2**32), st.integers(1, 90), st.sampled_from([0, 10**6, 2**50])
)
def test_rounding_drops_no_results_for_large_nearly_equal_scores(seed, n_rows, base):
    rng = np.random.default_rng(seed)
    matrix = (base + rng.integers(0, 3, (n_rows, 6))) * (rng.random((n_rows, 6)) < 0.8)
    weights = rng.integers(1, 1000, 6)
    top_k = TopKCollector(5)
    build_ball_tree(matrix, leaf_rows=2).search(np.arange(6), weights, top_k)
    expected = sorted(
        (-score, row) for row, score in enumerate((matrix @ weights).tolist()) if score
    )[:5]
    assert top_k.ranking() == [(row, -neg_score) for neg_score, row in expected]


def test_prunes_subtrees_for_unrelated_topics():
    rng = np.random.default_rng(0)
    matrix = np.zeros((1024, 80), np.int64)
    for row, topic in enumerate(rng.permutation(1024) % 8):
        matrix[row, 10 * topic : 10 * topic + 10] = rng.integers(900, 1000, 10)
    top_k = TopKCollector(10)
    n_scored = build_ball_tree(matrix, leaf_rows=16).search(
        np.arange(10), np.full(10, 7), top_k
    )
    assert [score for _, score in top_k.ranking()] == sorted(
        7 * matrix[:, :10].sum(axis=1), reverse=True
    )[:10]
    assert n_scored <= 400


def test_rare_term_scans_only_matching_leaves_despite_large_radii():
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 1000, (1024, 200)) * (rng.random((1024, 200)) < 0.3)
    matrix[:, 0] = 0
    matrix[[5, 700], 0] = 3, 4
    top_k = TopKCollector(10)
    n_scored = build_ball_tree(matrix, leaf_rows=16).search(
        np.array([0]), np.array([7]), top_k
    )
    assert top_k.ranking() == [(700, 28), (5, 21)] and n_scored <= 32


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.none() | st.text("aZ9 _É\0😀", max_size=30), min_size=1),
    st.integers(1, 20),
)
def test_scanned_terms_are_independent_of_window_boundaries(texts, window_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_terms, "WINDOW_BYTES", window_bytes)
        windows = list(
            byte_terms.scan_terms(
                pa.array(texts, pa.string()), byte_terms.LETTERS_AND_DIGITS
            )
        )
    actual = [
        (row, term.decode())
        for spans in windows
        for row, term in zip(spans.rows, spans.to_arrow().to_pylist())
    ]
    assert actual == [
        (row, term) for row, text in enumerate(texts) for term in extract_terms(text)
    ]
