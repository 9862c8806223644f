"""Test that each pipeline stage drops only the documents it targets and the final stage tokenizes the rest."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm import corpus

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of tokenizers",
)


def write_tables(spark, folder, docs, labels, benchmark_items):
    docs.write.parquet(f"{folder}/documents.parquet")
    corpus.table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus.table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # The abusive terms and the benchmark item are made up for the test.
    rng = random.Random(1)
    languages = [*corpus.SYLLABLES] * 60
    texts = [corpus.generate_prose(rng, 100, language) for language in languages]
    benchmark_text = corpus.generate_prose(rng, 30)
    for doc_id in range(20):
        texts[doc_id] += " grubwit blorf grubwit"
    texts[33], texts[36], texts[60] = (
        texts[30],
        texts[30].upper(),
        f"{texts[60]}\n{benchmark_text}",
    )
    docs = corpus.documents(spark, texts, languages).unionByName(
        corpus.make_edge_case_documents(spark), allowMissingColumns=True
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id < 20)) for doc_id in range(5, 180)],
        [(1, benchmark_text)],
    )

    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    remaining_ids = set(corpus.collect_by_id(docs))
    dropped_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs.dtypes
        dropped_by_stage[name], remaining_ids = remaining_ids - set(
            corpus.collect_by_id(stage_df)
        ), set(corpus.collect_by_id(stage_df))
    assert dropped_by_stage == {
        "toxicity": set(range(20)),
        "language_id": {9001, 9002, 9003, None},
        "near_duplicates": {33, 36},
        "decontamination": {60},
    }
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(remaining_ids) and all(
        row.round_trip and row.n_tokens for row in rows
    )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, corpus.documents(spark, []), [], [])
        ).count()
        == 0
    )


def test_language_filter_keeps_texts_when_crawl_has_no_labels(spark, caplog):
    crawl_df = corpus.make_edge_case_documents(spark).selectExpr(
        "* EXCEPT (lang)", "string(NULL) AS lang"
    )
    assert set(
        corpus.collect_by_id(corpus_pipeline.drop_unidentified(spark, crawl_df, ""))
    ) == {9004, 9005}
    assert "no text was labelled" in caplog.text
