"""Jobs that apply each operator, with its production settings, to a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id,
turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.chat import format_conversations
from edgewise.llm.decontamination import flag_contamination, build_benchmark_index
from edgewise.llm.divergence import audit_sources
from edgewise.llm.language import fit_language_model
from edgewise.llm.lexical_search import search_documents
from edgewise.llm.licences import scan_licences
from edgewise.llm.main_text import extract_main_text
from edgewise.llm.quality import score_quality
from edgewise.llm.simhash import near_duplicates
from edgewise.llm.tokenization import PieceTokenizer, tokenize
from edgewise.llm.top_k import BitSlicedIndex, quantise
from edgewise.llm.toxicity import fit_toxicity_model
from edgewise.llm.url_filter import ALLOW, BLOCK, filter_urls
from edgewise.runtime import create_local_table
from edgewise.sources.tables import read_table

SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4

URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold, which is excluded from training and used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _select_predictions(
    docs: DataFrame, held_out: Column, prediction: Column
) -> DataFrame:
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document leaks a benchmark item, and which one, to prevent evaluation contamination."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(
        docs, build_benchmark_index(docs, read_table(spark, data_dir, "benchmark"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    return _select_predictions(docs, held_out, prediction)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and assign it to a group of exact and near duplicates."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs, and decode them to verify that the round trip is lossless."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, PieceTokenizer(model_path)).drop("text")


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` neighbours of every ``query_every``-th vector by inner product, after quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantise("embedding", scale).alias("vector")
    )
    neighbours = BitSlicedIndex.build(vectors).search(
        vectors.filter(F.col("id") % query_every == 0), k
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and report how restrictive the strictest one is."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. The pages are unlabelled, so templates are learned from the rules."""
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    prediction = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).predict("text")
    return _select_predictions(docs, held_out, prediction)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training.

    The metadata features are source, language, character and line counts, and the title line's length and
    percentages of uppercase letters and symbols.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    title = F.substring_index("text", "\n", 1)
    n_upper, n_symbols = (
        F.regexp_count(title, F.lit(pattern))
        for pattern in (r"\p{Lu}", r"[^\p{L}\p{N} .,]")
    )
    pct_per_char = 100 / (1 + F.length(title))
    numeric_features = [
        "n_chars",
        F.size(F.split("text", "\n")),
        F.length(title),
        n_upper * pct_per_char,
        n_symbols * pct_per_char,
    ]
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(docs, labels, ["source", "lang"], numeric_features).withColumn(
        "held_out", held_out
    )


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Retrieve the top ``k`` documents for each benchmark item by BM25, as candidates to review for leaks."""
    docs = read_table(spark, data_dir, "documents").selectExpr("doc_id AS id", "text")
    items = read_table(spark, data_dir, "benchmark").selectExpr("item_id AS id", "text")
    return search_documents(docs, items, k).withColumnsRenamed(
        {"query_id": "item_id", "id": "doc_id"}
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure term distribution divergence between sources per language, and list each source's distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with a loss mask that selects the assistant's turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
