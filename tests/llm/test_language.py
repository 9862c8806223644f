"""Test the accuracy and calibration of the language identification model on held-out texts."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from edgewise.errors import EdgewiseError
from edgewise.llm import jobs
from edgewise.llm.ftrl import FtrlOptimizer, SparseRows, fit_temperature, softmax
from edgewise.llm.language import NgramCounter, fit_language_model
from tests.llm import corpus


def mixed(spark, seed, docs_per_language):
    rng = random.Random(seed)
    languages = [*corpus.SYLLABLES] * docs_per_language
    return corpus.documents(
        spark,
        [corpus.generate_prose(rng, rng.randint(3, 80), lang) for lang in languages],
        languages,
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = mixed(spark, 1, 60).unionByName(
        corpus.make_edge_case_documents(spark), allowMissingColumns=True
    )
    return fit_language_model(train_df, texts_per_language=40)


def predictions(docs, model):
    return docs.select("doc_id", "lang", model.predict("text").alias("guess")).select(
        "doc_id", "lang", "guess.*"
    )


def test_classifies_unseen_texts_with_sparse_weights(spark, model):
    rows = predictions(mixed(spark, 2, 40), model).collect()
    assert all(row.lang_pred == row.lang and 1 / 3 < row.score <= 1 for row in rows)
    assert (model.weights == 0).mean() > 0.9


def test_handles_edge_case_rows(spark, model):
    edge_case_df = corpus.make_edge_case_documents(spark)
    actual = corpus.collect_by_id(predictions(edge_case_df, model))
    assert {
        (actual[doc_id].lang_pred, actual[doc_id].score)
        for doc_id in (9001, 9002, 9003, None)
    } == {("und", 0.0)}
    assert sorted(
        row.doc_id for row in edge_case_df.filter(model.accepts("text")).collect()
    ) == [9004, 9005, 9005]
    assert edge_case_df.filter(model.accepts("text", wanted=["ol"])).count() == 0


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_language_model(empty_df)
    assert predictions(empty_df, model).collect() == []
    assert {
        row.lang_pred for row in predictions(mixed(spark, 3, 1), model).collect()
    } == {"und"}


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = corpus.documents(spark, ["kaki tona", "12", None], [None] * 3).selectExpr(
        "text", "string(lang) AS lang"
    )
    model = fit_language_model(docs)
    assert [row.text for row in docs.filter(model.accepts("text")).collect()] == [
        "kaki tona"
    ]
    with pytest.raises(EdgewiseError, match="no labelled text"):
        model.accepts("text", wanted=["ka"])


def test_scales_to_three_hundred_languages(spark):
    rng = random.Random(4)
    alphabets = {
        f"l{k}": [chr(0x4E00 + 3 * k + n) for n in range(3)] for k in range(300)
    }

    def generate_documents(docs_per_language):
        languages = [*alphabets] * docs_per_language
        return corpus.documents(
            spark,
            ["".join(rng.choices(alphabets[lang], k=30)) for lang in languages],
            languages,
        )

    model = fit_language_model(generate_documents(8), n_passes=1, max_weights=2**20)
    assert len(model.languages) == 300 and model.weights.size <= 2**20
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions(generate_documents(1), model).collect()
            ]
        )
        >= 0.98
    )


def reference_probabilities(text, model):
    def hash_to_feature_index(ngram):
        hash_value = 1
        for character in ngram.replace(" ", "\0"):
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        return hash_value * len(model.idf) >> 32

    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    ngrams = (padded[k : k + n] for n in (1, 2, 3) for k in range(len(padded) - n + 1))
    counts = Counter(hash_to_feature_index(ngram) for ngram in ngrams if ngram != " ")
    tfidf = {
        index: (1 + math.log(count)) * model.idf[index]
        for index, count in counts.items()
    }
    logits = sum(
        model.weights[:, index] * value for index, value in tfidf.items()
    ) / math.hypot(*tfidf.values())
    exp_logits = np.exp(logits.astype(float) / model.temperature)
    return dict(zip(model.languages, exp_logits / exp_logits.sum()))


def test_predictions_match_reference(spark, model):
    rng = random.Random(5)
    texts = [
        " ".join(
            corpus.generate_prose(rng, rng.randint(1, 4), lang)
            for lang in corpus.SYLLABLES
        )
        for _ in range(40)
    ]
    for row in predictions(corpus.documents(spark, texts), model).collect():
        probabilities = reference_probabilities(texts[row.doc_id], model)
        assert row.lang_pred == max(probabilities, key=probabilities.get)
        assert row.score == pytest.approx(probabilities[row.lang_pred], rel=1e-4)


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_model = replace(model, weights=np.zeros_like(model.weights))
    assert {
        row.lang_pred
        for row in predictions(mixed(spark, 6, 1), uniform_model).collect()
    } == {min(model.languages)}


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    single = NgramCounter()(["Ab, ab"])
    batched = NgramCounter()(["x", "", "ab AB!", "y"]).part(2, 3)
    assert (
        single.columns.tolist() == batched.columns.tolist()
        and single.values.tolist() == batched.values.tolist()
    )
    assert single.values.sum() == 4 + 6 + 5


def test_l1_penalty_zeroes_uninformative_feature():
    labels = np.arange(200) % 2
    columns = np.column_stack([labels, np.full(200, 2)]).reshape(-1)
    optimizer = FtrlOptimizer(l1=1.0)
    state = optimizer.learn(
        np.zeros((2, 2, 3)),
        SparseRows(np.arange(201) * 2, columns, np.ones(400)),
        labels,
    )
    assert np.sign(optimizer.weights(state)).tolist() == [[1, -1, 0], [-1, 1, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        jobs.document_languages(spark, sample_dir)
        .join(labelled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy >= 0.98 and np.mean([row.score for row in rows]) == pytest.approx(
        accuracy, abs=0.02
    )
