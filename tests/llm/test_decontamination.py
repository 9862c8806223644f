"""Test that verbatim and paraphrased benchmark items are detected and clean documents are not flagged."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgewise.llm import latent
from edgewise.llm.decontamination import (
    drop_leaks,
    flag_contamination,
    build_benchmark_index,
)
from edgewise.llm.item_join import CellSettings
from edgewise.llm.item_search import Thresholds, lcs_length
from edgewise.llm.text import WordTokenizer
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, text string"


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for k, right_word in enumerate(right):
            row.append(
                prev_row[k] + 1
                if left_word == right_word
                else max(prev_row[k + 1], row[k])
            )
    return row[-1]


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_reference(first, second):
    assert lcs_length(first, second) == reference_lcs_length(first, second)


def pad_with_random_words(rng, words):
    return " ".join(
        corpus.words(rng, rng.randint(0, 90))
        + words
        + corpus.words(rng, rng.randint(0, 90))
    )


def replace_random_words(rng, words, fraction):
    replaced_indices = set(rng.sample(range(len(words)), int(fraction * len(words))))
    return [
        corpus.words(rng, 1)[0] if k in replaced_indices else word
        for k, word in enumerate(words)
    ]


@pytest.mark.parametrize("n_items, broadcast_chars", [(40, 5_000), (1_500, 2_000_000)])
def test_recall_of_copies_and_paraphrases(spark, n_items, broadcast_chars):
    rng = random.Random(n_items)
    items = [corpus.words(rng, rng.randint(15, 60)) for _ in range(n_items)]
    item_by_doc = {k: rng.randrange(n_items) for k in range(200)}
    texts = [
        pad_with_random_words(
            rng, replace_random_words(rng, items[item_id], 0.25 * (k % 2))
        ).upper()
        for k, item_id in item_by_doc.items()
    ]
    docs_df = corpus.documents(
        spark, texts + [corpus.generate_prose(rng, 300) for _ in range(200)]
    )
    benchmark_df = corpus.table(
        spark, [(k, " ".join(words)) for k, words in enumerate(items)], ITEM_SCHEMA
    )
    index = build_benchmark_index(
        docs_df, benchmark_df, broadcast_chars=broadcast_chars
    )
    flagged = {
        k: row
        for k, row in corpus.collect_by_id(flag_contamination(docs_df, index)).items()
        if row.contaminated
    }
    assert index.is_joined == (broadcast_chars == 5_000)
    assert all(item_by_doc.get(k) == row.item_id for k, row in flagged.items())
    assert all(k in flagged and flagged[k].overlap == 1 for k in range(0, 200, 2))
    assert sum(k in flagged for k in range(1, 200, 2)) >= 90


def test_retrieval_recall_against_exhaustive_passage_search(spark):
    rng = random.Random(7)
    items = [corpus.words(rng, rng.randint(15, 60)) for _ in range(200)]
    texts = [
        pad_with_random_words(rng, replace_random_words(rng, words, 0.1 * (k % 4)))
        for k, words in enumerate(items)
    ]
    docs_df = corpus.documents(
        spark, texts + [corpus.generate_prose(rng, 100) for _ in range(100)]
    )
    benchmark_df = corpus.table(
        spark, [(k, " ".join(words)) for k, words in enumerate(items)], ITEM_SCHEMA
    )

    def find_leak_pairs(thresholds):
        results = flag_contamination(
            docs_df, build_benchmark_index(docs_df, benchmark_df, thresholds=thresholds)
        ).collect()
        return {(row.doc_id, leak.item_id) for row in results for leak in row.leaks}

    retrieved = find_leak_pairs(Thresholds())
    exhaustive = find_leak_pairs(Thresholds(cosine=-np.inf))
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(
        exhaustive
    ) >= 0.9 * len(items)


def test_short_item_detection_in_large_benchmark_matches_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(8_000)]
    short_items = [rng.choices(vocabulary, k=3 + k % 18) for k in range(360)]
    items = [
        " ".join(words)
        for words in short_items + [rng.choices(vocabulary, k=55) for _ in range(6_000)]
    ]
    paraphrased_items = {
        k: [*words[:3], "other", *words[4:]]
        for k, words in enumerate(short_items)
        if len(words) >= 6
    }
    texts = [
        " ".join(
            rng.choices(vocabulary, k=rng.randint(0, 60))
            + words
            + rng.choices(vocabulary, k=rng.randint(0, 60))
        )
        for words in [*short_items, *paraphrased_items.values(), *[[]] * 100]
    ]
    docs_df = corpus.documents(spark, texts)
    index = build_benchmark_index(
        docs_df, corpus.table(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    actual = {
        (row.doc_id, leak.item_id)
        for row in flag_contamination(docs_df, index).collect()
        for leak in row.leaks
    }
    copies = {
        (k, item)
        for k, text in enumerate(texts)
        for item in range(360)
        if f" {items[item]} " in f" {text} "
    }
    paraphrases = set(enumerate(paraphrased_items, start=len(short_items)))
    assert not index.is_joined and sum(map(len, items)) > 1_900_000
    assert (len(actual & copies), len(actual - copies - paraphrases)) == (
        len(short_items),
        0,
    )
    assert len(actual & paraphrases) >= 0.95 * len(paraphrases)


def test_exact_match_ignores_cosine_threshold_and_cannot_span_documents(spark):
    docs_df = corpus.documents(
        spark, ["mi kaki", "tona su", "mi Kaki, tona!"]
    ).coalesce(1)
    benchmark_df = corpus.table(
        spark, [(1, "kaki tona"), (2, "KAKI TONA"), (3, "su")], ITEM_SCHEMA
    )
    index = build_benchmark_index(
        docs_df, benchmark_df, thresholds=Thresholds(cosine=np.inf, evidence=0)
    )
    results = flag_contamination(docs_df, index).collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in results} == {
        0: [],
        1: [3],
        2: [1, 2],
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_join_search_evaluates_rows_with_duplicate_or_null_ids_independently(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr("edgewise.runtime.fits_broadcast", lambda *_: broadcast)
    rng = random.Random(8)
    items = [" ".join(corpus.words(rng, 30)) for _ in range(3)]
    clean_text = corpus.generate_prose(rng, 200)
    rows = [
        (1, " ".join(items)),
        (2, items[0]),
        (2, items[0]),
        (2, clean_text),
        (None, items[1]),
        (3, None),
        (None, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, "doc_id long, text string"), ["key", "leaks", "col"]
    )
    index = build_benchmark_index(
        docs_df,
        corpus.table(spark, list(enumerate(items)), ITEM_SCHEMA),
        broadcast_chars=100,
    )
    clean_df = drop_leaks(docs_df, index)
    assert index.is_joined and clean_df.columns == docs_df.columns
    assert (
        clean_df._jdf.queryExecution().optimizedPlan().toString().count("confirm(") == 1
    )
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [(2, clean_text), (3, None), (None, None)]
    )
    flagged = flag_contamination(docs_df, index).filter("contaminated").collect()
    leak_counts = Counter(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in flagged
    )
    assert leak_counts == {(1, 0, 1, 2): 1, (2, 0): 2, (None, 1): 1}


def test_answers_long_item_excerpts_and_reordered_words(spark):
    rng = random.Random(5)
    question = corpus.words(rng, 40)
    answer = corpus.words(rng, 3, "ol")
    essay = corpus.words(rng, 600)
    items = [(1, " ".join([*question, "Answer:", *answer])), (2, " ".join(essay))]
    rotated = question[20:] + question[:20]
    texts = [
        pad_with_random_words(rng, words)
        for words in (
            rotated + answer,
            rotated,
            essay[300:380],
            rng.sample(question, 40),
        )
    ]
    reordered_spans = question[24:36] + question[12:24] + question[:12]
    texts += [
        pad_with_random_words(rng, reordered_spans + answer),
        pad_with_random_words(rng, reordered_spans),
    ]
    docs_df = corpus.documents(
        spark, texts + [corpus.generate_prose(rng, 300) for _ in range(30)]
    )
    results = corpus.collect_by_id(
        flag_contamination(
            docs_df,
            build_benchmark_index(docs_df, corpus.table(spark, items, ITEM_SCHEMA)),
        )
    )
    assert {k: row.item_id for k, row in results.items() if row.contaminated} == {
        0: 1,
        1: 1,
        2: 2,
        4: 1,
    }
    assert results[4].leaks[0].answer_found and not results[1].leaks[0].answer_found
    leak = results[0].leaks[0]
    assert (
        leak.answer_found
        and leak.overlap < 0.6
        and " ".join(question[:20]) in texts[0][leak.start : leak.end]
    )


def test_detects_partial_items_without_answers(spark):
    rng = random.Random(10)
    items = [corpus.words(rng, 58) for _ in range(46)]
    question = corpus.words(rng, 9)
    ngrams = [words[k : k + 13] for k, words in enumerate(items)]
    passages = [
        ["other" if k % 8 == 7 else word for k, word in enumerate(words[:32])]
        for words in items
    ]
    short_ngrams = [["other", *words[:12], "other"] for words in ngrams]
    docs_df = corpus.documents(
        spark,
        [
            pad_with_random_words(rng, words)
            for words in [*ngrams, *passages, question, *short_ngrams]
        ],
    )
    items.append(["Question:", *question, "Answer:", *corpus.words(rng, 45)])
    benchmark_df = corpus.table(
        spark, [(k, " ".join(words)) for k, words in enumerate(items)], ITEM_SCHEMA
    )
    flagged = (
        flag_contamination(docs_df, build_benchmark_index(docs_df, benchmark_df))
        .filter("contaminated")
        .collect()
    )
    assert len(flagged) == 93
    assert {row.doc_id: row.item_id for row in flagged} == dict(
        enumerate([*range(46), *range(47)])
    )


def test_common_words_and_shared_instructions_are_not_flagged(spark):
    rng = random.Random(11)
    instructions = corpus.words(rng, 14, "ol")
    items = [instructions + corpus.words(rng, 45) for _ in range(8)]
    texts = [
        pad_with_random_words(rng, words)
        for words in (items[0], items[1][20:33], instructions)
    ]
    docs_df = corpus.documents(
        spark, texts + [corpus.generate_prose(rng, 300) for _ in range(60)]
    )
    duplicate_items = [(20 + k, " ".join(items[1])) for k in range(6)]
    trivial_items = [
        (10, "Ka"),
        (11, "ka, ki"),
        (12, "ka " * 20),
        (13, "?!"),
        (14, None),
    ]
    rows = [
        *((k, " ".join(words)) for k, words in enumerate(items)),
        *duplicate_items,
        *trivial_items,
    ]
    index = build_benchmark_index(docs_df, corpus.table(spark, rows, ITEM_SCHEMA))
    flagged = flag_contamination(docs_df, index).filter("contaminated").collect()
    assert {row.doc_id: row.item_id for row in flagged} == {0: 0, 1: 1}
    assert sorted(row[:2] for row in index.unjudged.collect()) == trivial_items


def test_join_search_matches_broadcast_search(spark):
    rng = random.Random(13)
    instructions = corpus.words(rng, 14, "ol")
    items = [corpus.words(rng, rng.randint(4, 90)) for _ in range(50)]
    items += [instructions + corpus.words(rng, 45) for _ in range(6)]
    texts = [
        pad_with_random_words(rng, replace_random_words(rng, words, 0.1 * (k % 4)))
        for k, words in enumerate(items)
    ]
    texts += [
        pad_with_random_words(rng, instructions),
        " ".join(items[0] + items[1]),
        *[texts[0]] * 40,
        None,
        "",
        "?!",
    ]
    docs_df = corpus.documents(
        spark, texts + [corpus.generate_prose(rng, 200) for _ in range(20)]
    )
    benchmark_df = corpus.table(
        spark,
        [(k or None, " ".join(words)) for k, words in enumerate(items)],
        ITEM_SCHEMA,
    )

    def collect_leaks(index):
        leak_rows = (
            flag_contamination(docs_df, index)
            .selectExpr("doc_id", "inline(leaks)")
            .collect()
        )
        return {(*row[:3], *row[4:]): row.cosine for row in leak_rows}

    # The small group size forces both the windows and the passages of every cell to be split.
    join_index = build_benchmark_index(
        docs_df, benchmark_df, broadcast_chars=0, cells=CellSettings(40, group_rows=100)
    )
    broadcast_leaks = collect_leaks(build_benchmark_index(docs_df, benchmark_df))
    assert (
        collect_leaks(join_index) == pytest.approx(broadcast_leaks, abs=2e-4)
        and len(broadcast_leaks) > 90
    )
    assert flag_contamination(corpus.documents(spark, []), join_index).collect() == []


@pytest.mark.parametrize("is_large", [False, True])
def test_latent_only_search_recall_against_brute_force(spark, monkeypatch, is_large):
    rng = random.Random(12)
    items = [
        corpus.words(rng, rng.randint(20, 50)) for _ in range(1_500 if is_large else 60)
    ]
    leaked_items = items[:150]
    # Replace every fifth word so that no n-gram remains for the exact lookup to match.
    paraphrased_items = [
        [
            f"x{rng.randrange(999)}" if k % 5 == 2 else word
            for k, word in enumerate(item)
        ]
        for item in leaked_items
    ]
    texts = [
        pad_with_random_words(rng, words) for words in [*paraphrased_items, *[[]] * 30]
    ]
    expected = {
        (k, item_id)
        for k, doc_words in enumerate(set(text.split()) for text in texts)
        for item_id, item in enumerate(items)
        if sum(word in doc_words for word in item) >= 0.6 * len(item)
        and reference_lcs_length(item, texts[k].split()) >= 0.6 * len(item)
    }
    docs_df = corpus.documents(spark, texts)
    benchmark_df = corpus.table(
        spark, [(k, " ".join(words)) for k, words in enumerate(items)], ITEM_SCHEMA
    )
    options = {}
    if is_large:
        # Simulate a very large benchmark: rare terms share directions and each passage is in an eighth of the cells.
        monkeypatch.setattr(latent, "MAX_DIRECTIONS", 8_192)
        options = {"broadcast_chars": 0, "cells": CellSettings(passages_per_centre=8)}
    index = build_benchmark_index(docs_df, benchmark_df, **options)
    actual = {
        (row.doc_id, leak.item_id)
        for row in flag_contamination(docs_df, index).collect()
        for leak in row.leaks
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) >= 0.9 * len(
        leaked_items
    )


def test_truncated_svd_matches_dense_svd(spark):
    rng = random.Random(6)
    texts = [
        corpus.generate_prose(rng, 30, language)
        for language in [*corpus.SYLLABLES] * 20
    ]
    terms = latent.split_passages(WordTokenizer()(texts)).terms()
    texts_df = corpus.table(
        spark, [(text, 1.0) for text in texts], "text string, weight double"
    )
    idf = latent.compute_idf(latent.count_terms(texts_df))
    vocabulary = np.unique(terms)[:-1]
    tfidf = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    expected = np.linalg.svd(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)).S[:3]
    latent_space = latent.fit_latent_space(
        texts_df, idf, vocabulary, rank=3, n_iterations=5
    )
    assert latent_space.singular_values == pytest.approx(expected, rel=0.02)


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    rng = random.Random(14)
    texts = [corpus.generate_prose(rng, 12) for _ in range(1_500)]
    item = " ".join(corpus.words(rng, 30))
    monkeypatch.setattr(
        latent, "fit_latent_space", fit_spy := Mock(side_effect=latent.fit_latent_space)
    )
    build_benchmark_index(
        corpus.documents(spark, texts), corpus.table(spark, [(1, item)], ITEM_SCHEMA)
    )
    training_rows = Counter(map(tuple, fit_spy.call_args.args[0].collect()))
    assert training_rows == Counter([(item, 1), *((text, 1 / 1_500) for text in texts)])


def test_full_rank_svd_of_long_weighted_texts_is_exact(spark, monkeypatch):
    monkeypatch.setattr(latent, "PASSAGES_AT_ONCE", 50)
    rng = random.Random(15)
    texts = [
        " ".join(f"w{rng.randrange(60)}" for _ in range(length))
        for length in (3, 0, 900, 40, 17, 1_500)
    ]
    weights = np.arange(1.0, 7.0)
    passages = latent.split_passages(WordTokenizer()(texts))
    texts_df = corpus.table(
        spark, list(zip(texts, weights.tolist())), "text string, weight double"
    ).coalesce(1)
    idf = latent.compute_idf(latent.count_terms(texts_df))
    terms = np.unique(passages.terms())[:-1]
    tfidf = (passages.terms()[:, :, None] == terms).sum(axis=1) * idf[terms]
    passage_weights = weights[passages.text] / np.bincount(passages.text)[passages.text]
    tfidf *= (np.sqrt(passage_weights) / np.linalg.norm(tfidf, axis=1))[:, None]
    latent_space = latent.fit_latent_space(texts_df, idf, terms[:40], rank=40)
    assert latent_space.singular_values == pytest.approx(
        np.linalg.svd(tfidf[:, :40]).S, rel=1e-3
    )


def test_edge_case_rows(spark):
    suffix = " ".join(corpus.LONG_TEXT.split()[-25:])
    benchmark_df = corpus.table(
        spark,
        [(7, suffix), (7, suffix), (3, suffix), (8, None), (9, "?!"), (None, "zu zu")],
        ITEM_SCHEMA,
    )
    docs_df = corpus.make_edge_case_documents(spark)
    results = flag_contamination(
        docs_df,
        build_benchmark_index(docs_df, corpus.with_conflicting_columns(benchmark_df)),
    ).collect()
    assert len(results) == len(corpus.EDGE_CASE_ROWS)
    assert [
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in results
        if row.contaminated
    ] == [(9004, [3, 7])]


def test_empty_tables(spark):
    text = " ".join(corpus.SYLLABLES["ka"])
    docs_df = corpus.documents(spark, [text])
    empty_df = corpus.documents(spark, [])
    assert (
        drop_leaks(
            docs_df,
            build_benchmark_index(docs_df, corpus.table(spark, [], ITEM_SCHEMA)),
        ).count()
        == 1
    )
    index = build_benchmark_index(
        empty_df, corpus.table(spark, [(1, text)], ITEM_SCHEMA)
    )
    assert flag_contamination(empty_df, index).collect() == []
    assert drop_leaks(docs_df, index).count() == 0
