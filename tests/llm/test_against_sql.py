"""Test that jobs match their equivalent SQL queries on the sample tables."""

import duckdb
import pytest

from edgewise.llm import jobs, jobs_sql
from edgewise.llm.chat import digest_conversations


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for table_name in (
            "documents",
            "benchmark",
            "pages",
            "embeddings",
            "conversations",
        ):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield lambda query: sorted(connection.sql(query).fetchall())


def rows_of(df):
    rows = sorted(map(tuple, df.collect()))
    assert rows
    return rows


def test_nearest_vectors(spark, sample_dir, sql):
    assert rows_of(jobs.nearest_vectors(spark, sample_dir)) == sql(
        jobs_sql.TOP_INNER_PRODUCTS_SQL
    )


def test_url_verdicts(spark, sample_dir, sql):
    matched_df = (
        jobs.url_verdicts(spark, sample_dir)
        .filter("rule IS NOT NULL")
        .drop("template", "purity")
    )
    assert rows_of(matched_df) == sql(jobs_sql.URL_VERDICTS_SQL)


def test_benchmark_leaks(spark, sample_dir, sql):
    leaks_df = jobs.benchmark_leaks(spark, sample_dir).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert rows_of(leaks_df) == sql(jobs_sql.VERBATIM_LEAKS_SQL)


def test_ranked_documents(spark, sample_dir, sql):
    assert rows_of(jobs.ranked_documents(spark, sample_dir)) == sql(
        jobs_sql.BM25_TOP_DOCUMENTS_SQL
    )


def test_source_divergence(spark, sample_dir, sql):
    assert rows_of(jobs.source_divergence(spark, sample_dir)) == sql(
        jobs_sql.SOURCE_DIVERGENCE_SQL
    )


def test_chat_texts(spark, sample_dir, sql):
    assert rows_of(digest_conversations(jobs.chat_texts(spark, sample_dir))) == sql(
        jobs_sql.CONVERSATION_DIGESTS_SQL
    )
