"""Test the source audit against a pure-Python reference and check that packing never merges or splits terms."""

import random
import re
from collections import Counter, defaultdict

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from edgewise.llm import divergence, packed_terms
from edgewise.llm.divergence import audit_sources
from tests.jobs import settings
from tests.llm import corpus

DOCUMENT_SCHEMA = "lang string, source string, text string"


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_language_audit(texts_by_source, min_docs, smoothing, n_terms):
    doc_freqs = Counter(
        term
        for texts in texts_by_source.values()
        for text in texts
        for term in set(extract_terms(text))
    )
    vocab = [term for term, count in doc_freqs.items() if count >= min_docs]
    counts = {
        source: Counter(extract_terms(" ".join(texts)))
        for source, texts in texts_by_source.items()
    }

    def smoothed_distribution(counts):
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    def term_divergence(p, q, term):
        return (p[term] - q[term]) ** 2 // (p[term] + q[term])

    source_probs = {
        source: smoothed_distribution(source_counts)
        for source, source_counts in counts.items()
    }
    pooled_probs = smoothed_distribution(sum(counts.values(), Counter()))
    for source, p in source_probs.items():
        pairs = {
            other: sum(term_divergence(p, q, term) for term in vocab)
            for other, q in source_probs.items()
            if other != source
        }
        terms = {
            term: term_divergence(p, pooled_probs, term)
            for term in vocab
            if counts[source][term] and p[term] > pooled_probs[term]
        }
        for part, values, limit in (("pair", pairs, None), ("term", terms, n_terms)):
            ranking = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            yield from (
                (source, part, item, values[item], rank)
                for rank, item in enumerate(ranking, start=1)
            )


def reference_audit(rows, min_docs=10, smoothing=2, n_terms=10):
    texts_by_lang = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        texts_by_lang[lang or ""][source or ""].append(text or "")
    options = min_docs, smoothing, n_terms
    return sorted(
        (lang, *row)
        for lang, sources in texts_by_lang.items()
        for row in reference_language_audit(sources, *options)
    )


def run_audit(spark, rows, **options):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, DOCUMENT_SCHEMA),
        ["term", "count", "part", "item", "value"],
    )
    return sorted(map(tuple, audit_sources(docs, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "￿", "", None]
    rows = [
        (lang, rng.choice(sources), corpus.generate_prose(rng, 60, lang))
        for lang in corpus.SYLLABLES
        for _ in range(90)
    ]
    varied_length_terms = " ".join(
        "Xy" * (n // 2) + "z" * (n % 2) for n in (7, 8, 9, 16, 17, 32, 33, 500)
    )
    rows += [("ka", "lengths", f"{varied_length_terms} ￿ 😀 É é")] * 10 + [
        ("ka", "silent", None),
        ("ka", "digits", "12 3"),
    ]
    rows += [
        (None, "a", "ka ka"),
        ("", None, "ka"),
        ("alone", "a", "ka"),
        ("ka", "long", corpus.LONG_TEXT),
    ]
    return rows + [("ol", "nine", "rare " * 50)] * 9


def test_audit_matches_reference(spark, rows):
    assert run_audit(spark, rows) == reference_audit(rows)


def test_audit_matches_reference_with_small_batches_tiles_and_bands(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(packed_terms, "TALLY_BYTES", 5_000)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "BAND_CELLS", 700)
    options = {"min_docs": 3, "smoothing": 1, "n_terms": 25}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_audit(spark, rows, **options) == reference_audit(rows, **options)


@pytest.mark.parametrize("rows", [[], [("ka", "a", ""), ("ka", "b", None)]])
def test_handles_input_without_documents_or_terms(spark, rows):
    assert run_audit(spark, rows) == reference_audit(rows)


def test_smoothed_probability_is_exact_for_trillions_of_terms(spark):
    count = 7 * 10**12 + 1
    total = 9 * 10**13 + 7
    n_terms = 10**9
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, {n_terms}L AS n_terms"
    )
    (probability,) = counts_df.selectExpr(
        divergence.smoothed_probability("count", "total", 2)
    ).first()
    assert probability == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.sampled_from("xy"),
            st.sampled_from("abc"),
            st.lists(st.tuples(st.integers(0, 40), st.text("bÉ1", max_size=2))),
        ),
        min_size=1,
    )
)
def test_terms_differing_only_in_trailing_bytes_are_counted_separately(doc_specs):
    docs = [
        (lang, source, " ".join("A" * n + suffix for n, suffix in words))
        for lang, source, words in doc_specs
    ]
    table = pa.table(list(zip(*docs)), ["lang", "source", "text"])
    actual = [
        row
        for batch in packed_terms.count_batch_terms(table)
        for row in batch.to_pylist()
    ]
    by_source = [
        (row["lang"], row["term"].decode(), *entry.values())
        for row in actual
        for entry in row["sources"]
    ]
    counts = Counter(
        (lang, term, source)
        for lang, source, text in docs
        for term in extract_terms(text)
    )
    doc_freqs = Counter(
        (lang, term) for lang, _, text in docs for term in set(extract_terms(text))
    )
    assert sorted(by_source) == sorted((*key, count) for key, count in counts.items())
    assert sorted(
        ((row["lang"], row["term"].decode()), row["n_docs"]) for row in actual
    ) == sorted(doc_freqs.items())
