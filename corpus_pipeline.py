"""Pipeline that turns raw documents into tokenized training data.

Each stage reads the output of the previous stage. Results are written as Parquet to the shared directory and read
back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from edgewise.llm.decontamination import drop_leaks, build_benchmark_index
from edgewise.llm.jobs import SHINGLE_WORDS, SIMHASH_RADIUS
from edgewise.llm.language import LanguageModel, fit_language_model
from edgewise.llm.simhash import drop_near_duplicates
from edgewise.llm.tokenization import PieceTokenizer, tokenize
from edgewise.llm.toxicity import fit_toxicity_model
from edgewise.runtime import resolve_output_folder
from edgewise.sinks.tables import write_table
from edgewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are non-toxic."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.predict("text")["predicted"] == 0)


def drop_unidentified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language the model cannot confidently identify, including all those without letters.

    By default the model is trained on documents with a non-null ``lang`` and applied to all documents. If none are
    labeled, as in a raw crawl, a warning is issued and only documents without letters are dropped.
    """
    return docs.filter((model or fit_language_model(docs)).accepts("text"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a ``benchmark`` item. Null and empty texts are kept."""
    return drop_leaks(
        docs, build_benchmark_index(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` to every document. Null and empty texts have no tokens."""
    return tokenize(docs, PieceTokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Every stage processes the full text, passes extra columns through, and returns an empty table for empty input.
    Duplicate rows are treated identically until the near-duplicate stage deduplicates them.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = resolve_output_folder(spark, output_dir, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs
