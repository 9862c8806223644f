"""Tests for fuzzy term matching, quotation handling and lexicon learning. All insults are synthetic."""

import math
import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.llm import jobs
from edgewise.llm.levenshtein import NO_MATCH, TermTrie, allowed_edits
from edgewise.llm.lexicon import Lexicon
from edgewise.llm.text import WordTokenizer
from edgewise.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubwit", "snarglepuss", "blorf"]
LONG_INSULT = "grumble" * 6


def edit_distance(source, target):
    """Return the edit distance, counting insertions, deletions, substitutions and adjacent transpositions."""
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source, start=1):
        prev_row, row = rows[-1], [i]
        for k, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[k] + (source_char != target_char),
                    prev_row[k + 1] + 1,
                    row[k] + 1,
                )
            )
            if (
                i > 1
                and k > 0
                and (source[i - 2], source_char) == (target_char, target[k - 1])
            ):
                row[-1] = min(row[-1], rows[-2][k - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(deadline=None, max_examples=300)
@given(
    *[
        st.lists(
            st.text("abé", min_size=min_len, max_size=11), max_size=20, unique=True
        )
        for min_len in (3, 1)
    ]
)
def test_trie_finds_nearest_term(terms, spellings):
    spellings = [
        *spellings,
        *(term[1:] + "a" for term in terms),
        *(term[:2] + term[3:] for term in terms),
    ]
    tokens = WordTokenizer()(spellings)
    for spelling, *actual in zip(
        spellings, *TermTrie(terms).nearest(tokens.folded, tokens.starts, tokens.ends)
    ):
        matches = [
            (d, k)
            for k, term in enumerate(terms)
            if (d := edit_distance(term, spelling)) <= allowed_edits(term)
        ]
        assert tuple(actual[::-1]) == min(matches) if matches else actual[0] == NO_MATCH


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abé", min_size=1, max_size=6), max_size=8, unique=True))
def test_short_terms_allow_only_obfuscation_edits(terms):
    def generate_edits(term, inserts):
        return {
            term[:k] + chars + term[k + skip :]
            for k in range(len(term) + 1)
            for chars in inserts
            for skip in (0, 1)
        }

    def is_match(term, spelling):
        obfuscations = generate_edits(term, "1") | {
            term[: k + 1] + term[k:] for k in range(len(term))
        }
        return edit_distance(term, spelling) <= allowed_edits(term) or (
            len(term) >= 3 and spelling in obfuscations
        )

    spellings = sorted(
        {
            spelling
            for term in terms
            for spelling in generate_edits(term, ["", "a", "1", "11"])
            if spelling
        }
    )
    tokens = WordTokenizer()(spellings)
    for spelling, *actual in zip(
        spellings,
        *TermTrie(terms, "1").nearest(tokens.folded, tokens.starts, tokens.ends),
    ):
        matches = [
            (edit_distance(term, spelling), k)
            for k, term in enumerate(terms)
            if is_match(term, spelling)
        ]
        assert tuple(actual[::-1]) == min(matches) if matches else actual[0] == NO_MATCH


@pytest.mark.parametrize("length", [28, 29, 40, 700])
def test_trie_matches_terms_of_any_length(length):
    term = "".join(random.Random(length).choices("abcdefgh", k=length - 2)) + "yz"
    tokens = WordTokenizer()([term, f"x{term}x", term[:-2] + "zy", term[3:], "grubwit"])
    trie = pickle.loads(pickle.dumps(TermTrie([term, "grubwit"])))
    term_indices, distances = trie.nearest(tokens.folded, tokens.starts, tokens.ends)
    assert term_indices.tolist() == [0, 0, 0, NO_MATCH, 1] and distances[
        :3
    ].tolist() == [0, 2, 1]


def verdicts(docs_df, model):
    return docs_df.select("doc_id", model.predict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def test_seed_lexicon_handles_context_and_misspellings_without_labels(spark):
    expected = {
        "You are a GRUBWIT.": 1,
        "you grubw1t": 1,
        "what a snarrglepus": 1,
        "such a gr*bwit, isn't that so": 1,
        '"Hello" you grubwit "bye"': 1,
        'The sign read "go home, grubwit" in red.': 0,
        "Le panneau : « rentre, grubwit » en rouge.": 0,
        "The word grubwit is rare.": 0,
        "a grub with a wit": 0,
        f"you {LONG_INSULT}s": 1,
    }
    docs_df = corpus.documents(spark, list(expected))
    model = fit_toxicity_model(
        docs_df,
        corpus.table(spark, [], LABEL_SCHEMA),
        seed_terms=[*INSULTS, LONG_INSULT],
    )
    actual = corpus.collect_by_id(verdicts(docs_df, model))
    assert {text: actual[k].predicted for k, text in enumerate(expected)} == expected
    assert (actual[5].n_terms, actual[5].n_abusive) == (1, 0)


def test_flags_obfuscated_short_term_unless_learned_as_benign(spark):
    # The insult and its obfuscated spellings are synthetic.
    expected = {
        "zorf": 1,
        "z*rf": 1,
        "z0rf": 1,
        "zorff": 1,
        "zo*rf": 1,
        "zoorf": 0,
        "zarf": 0,
        "orf": 0,
        "zorfa": 0,
    }
    train_df = corpus.documents(
        spark,
        ["a fine zoorf", *(f"{syllable} zorf" for syllable in corpus.SYLLABLES["ka"])],
    )
    labels_df = corpus.table(spark, list(enumerate([0] + [1] * 10)), LABEL_SCHEMA)
    model = fit_toxicity_model(train_df, labels_df, seed_terms=["zorf"])
    actual = corpus.collect_by_id(
        verdicts(corpus.documents(spark, [f"you {word}" for word in expected]), model)
    )
    assert {word: actual[k].predicted for k, word in enumerate(expected)} == expected


def make_text(rng, is_toxic):
    words = (
        corpus.words(rng, rng.randint(20, 150))
        + ["blorb"]
        + (rng.choices(INSULTS, k=3) if is_toxic else [])
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(k % 8 == 0) for k in range(400)]
    texts = [make_text(rng, is_toxic) for is_toxic in labels]
    duplicate_text = " ".join(corpus.words(rng, 200, "ol") + INSULTS)
    texts, labels = (
        texts + [f"{duplicate_text} {k}" for k in range(150)],
        labels + [1] * 150,
    )
    docs_df = corpus.documents(spark, texts).unionByName(
        corpus.make_edge_case_documents(spark), allowMissingColumns=True
    )
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (None, 1),
        (9005, 0),
        (9005, 0),
        (9003, 0),
        (9003, 1),
        (777_777, 1),
    ]
    labels_df = corpus.table(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        docs_df, corpus.with_conflicting_columns(labels_df), sample_size=500
    )


def test_near_duplicates_add_no_lexicon_terms(model):
    assert set(model.lexicon.terms[:3]) == set(INSULTS)
    assert not any(
        syllable in term
        for term in model.lexicon.terms
        for syllable in corpus.SYLLABLES["ol"]
    )


def test_classifies_unseen_texts_and_benign_near_match(spark, model):
    rng = random.Random(2)
    texts = [make_text(rng, k % 2) for k in range(100)] + [
        "blorb blorb blorb",
        "grubwitt snarglepus grubvit",
    ]
    actual = corpus.collect_by_id(verdicts(corpus.documents(spark, texts), model))
    assert [actual[k].predicted for k in range(102)] == [0, 1] * 51


def test_fitted_model_handles_obfuscation_and_quotation(spark, model):
    expected = {
        "you $narglepuss": 1,
        "you grbuwit": 1,
        "The word grubwit is rare.": 0,
        'It read "blorf" in red.': 0,
    }
    actual = corpus.collect_by_id(
        verdicts(corpus.documents(spark, list(expected)), model)
    )
    assert {text: actual[k].predicted for k, text in enumerate(expected)} == expected


def reference_score(words, weights):
    """Compute the expected toxicity score, assuming no quotation marks and a lexicon of INSULTS with weight 1."""
    abuse_scores, direct_abuse_total = [], 0
    for k, word in enumerate(words):
        distances = [
            d
            for term in INSULTS
            if (d := edit_distance(term, word)) <= allowed_edits(term)
        ]
        context = words[max(k - 3, 0) : k + 4]
        log_odds = (
            2.5
            - 4.5 * ("said" in context)
            - 2 * ("never" in context)
            + ("you" in context)
        )
        abuse_scores.append(
            (0 if not distances else 0.8 if min(distances) else 1)
            / (1 + math.exp(-log_odds))
        )
        direct_abuse_total += abuse_scores[-1] * (log_odds >= 0)
    max_window_sum = max(sum(abuse_scores[k : k + 250]) for k in range(len(words)))
    return 1 / (
        1
        + math.exp(
            -weights
            @ [
                1,
                math.log1p(max_window_sum),
                math.log1p(100 * direct_abuse_total / len(words)),
            ]
        )
    )


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(3)
    vocab = [
        *INSULTS,
        "grubwti",
        "snarglpus",
        "said",
        "never",
        "you",
        *["kaki", "tona"] * 25,
    ]
    texts = [rng.choices(vocab, k=rng.choice([2, 10, 60, 400])) for _ in range(40)]
    fixed_lexicon_model = ToxicityModel(
        Lexicon(dict.fromkeys(INSULTS, 1.0)), model.weights
    )
    for row in verdicts(
        corpus.documents(spark, list(map(" ".join, texts))), fixed_lexicon_model
    ).collect():
        assert row.score == pytest.approx(
            reference_score(texts[row.doc_id], model.weights), rel=1e-9
        )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = verdicts(corpus.make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(corpus.EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in rows
    )
    empty_df = corpus.documents(spark, [])
    assert (
        verdicts(
            empty_df,
            fit_toxicity_model(empty_df, corpus.table(spark, [(1, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        jobs.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.93
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.5
