"""Small test corpora. All words, languages and pages are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ra shi".split(),
    "ol": "ol ver ung sch ein bä hof lö den zu".split(),
    "ри": "ри ло ва ск ий не то му жа чё".split(),
}


def words(rng: random.Random, n_words: int, language: str = "ka") -> list[str]:
    """Generate words of one to five syllables, so that a few are frequent and most are rare."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate a text of ``n_words`` words with random punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + separator
        for word, separator in zip(words(rng, n_words, language), separators)
    ).strip()


def table(spark, rows, schema: str):
    """Create a DataFrame with multiple partitions from tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*rows))), column_names), schema
    )


def documents(spark, texts, languages=None):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    languages = languages or ["ka"] * len(texts)
    rows = [
        (k, text, languages[k], f"site{k % 3}", len(text or ""))
        for k, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


LONG_TEXT = generate_prose(random.Random(0), 60_000)

# Null text, empty text, text without letters, very long text, a duplicate row, and an all-null row.
EDGE_CASE_ROWS = [
    (9001, None, "ka", "site0", None),
    (9002, "", None, None, 0),
    (9003, " 12 \n\t!? ", "ka", "site0", 9),
    (9004, LONG_TEXT, "ka", "site0", len(LONG_TEXT)),
    (9005, "kaki tona mora shiku", "ka", "site1", 20),
    (9005, "kaki tona mora shiku", "ka", "site1", 20),
    (None, None, None, None, None),
]

CONFLICTING_COLUMNS = "id label score bits fingerprint component_id draw fold leaks lines token_ids predicted count _key".split()


def with_conflicting_columns(df, column_names=CONFLICTING_COLUMNS):
    """Add extra columns whose names collide with those the operators use."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in column_names))


def make_edge_case_documents(spark):
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


def collect_by_id(df, key: str = "doc_id"):
    return {row[key]: row for row in df.collect()}
