"""Learn a weighted lexicon of abusive terms from labelled documents and match its terms in texts."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.levenshtein import NO_MATCH, TermTrie
from edgewise.llm.text import (
    WordTokenizer,
    TokenizedTexts,
    iter_text_chunks,
    count_runs,
    map_texts,
    offsets_to_row_indices,
)
from edgewise.runtime import materialize

# Symbols used to obfuscate letters, as in "id!ot", and the subset that can also start a word.
OBFUSCATION_SYMBOLS = "*@$!"
LEADING_OBFUSCATION_SYMBOLS = "@$"
SUBSTITUTE_CHARS = OBFUSCATION_SYMBOLS + "0123456789"
# Each distinct word is matched once per chunk, so larger chunks reduce repeated work.
CHUNK_BYTES = 2**21
N_FOLDS = 4

# Priors: the expected number of abusive terms, and the fraction of their occurrences that are in toxic texts.
EXPECTED_TERMS = 200
TERM_PURITY = 0.97
MIN_TERM_WEIGHT = 0.25
# Prior probability that an unknown word one or two edits from a term is a misspelling of it.
MISSPELLING_PRIOR = 0.8


def make_obfuscation_tokenizer() -> WordTokenizer:
    """Create a tokenizer that treats obfuscation symbols as part of a word."""
    return WordTokenizer(OBFUSCATION_SYMBOLS, LEADING_OBFUSCATION_SYMBOLS)


def _distinct_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate words by hash. Return each token's word ID, and the index of one sample token per word ID."""
    word_ids, hashes = pd.factorize(words.hashes)
    examples = np.empty(len(hashes), np.int64)
    examples[word_ids] = np.arange(len(word_ids))
    return word_ids, examples


class Lexicon:
    """Lowercase terms with weights from 0 to 1, and an allowlist of harmless words excluded from fuzzy matching.

    ``misspelling_probs`` maps a term to the fraction of its weight that its misspellings receive.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        allowlist: Sequence[str] = (),
        misspelling_probs: Mapping[str, float] | None = None,
    ):
        self.terms = sorted(weights, key=lambda term: (-weights[term], term))
        self._trie = TermTrie(self.terms, SUBSTITUTE_CHARS)
        self._exact = np.array([weights[term] for term in self.terms])
        self._inexact = self._exact * [
            (misspelling_probs or {}).get(term, MISSPELLING_PRIOR)
            for term in self.terms
        ]
        self._harmless = make_obfuscation_tokenizer()(allowlist).hashes

    def weigh(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's weight as an exact or fuzzy match of a term, or 0 if it matches none."""
        word_ids, examples = _distinct_words(words)
        terms, distances = self._trie.nearest(
            words.folded, words.starts[examples], words.ends[examples]
        )
        matched = np.flatnonzero(terms != NO_MATCH)
        weights = np.zeros(len(examples))
        not_allowlisted = ~np.isin(words.hashes[examples[matched]], self._harmless)
        exact_weights = self._exact[terms[matched]]
        fuzzy_weights = self._inexact[terms[matched]] * not_allowlisted
        weights[matched] = np.where(
            distances[matched] == 0, exact_weights, fuzzy_weights
        )
        return weights[word_ids]


def _count_words(sample: DataFrame) -> DataFrame:
    """Return (word, clean, toxic): each word's document frequency per label, as arrays indexed by fold."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = make_obfuscation_tokenizer()
        for batch in batches:
            col_indices = batch["label"].to_numpy() * N_FOLDS + batch["fold"].to_numpy()
            for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                words = tokenizer(texts)
                word_ids, examples = _distinct_words(words)
                word_doc_keys, _ = count_runs(
                    np.sort(
                        word_ids * len(texts) + offsets_to_row_indices(words.offsets)
                    )
                )
                bins = col_indices[word_doc_keys % len(texts)] * len(
                    examples
                ) + word_doc_keys // len(texts)
                counts = np.bincount(
                    bins, minlength=len(count_cols) * len(examples)
                ).reshape(len(count_cols), -1)
                yield pa.record_batch(
                    [pa.array(words.spell(examples), pa.string()), *counts],
                    ["word", *count_cols],
                )
                col_indices = col_indices[len(texts) :]

    partial_counts = sample.mapInArrow(
        count_partition,
        ", ".join(["word string", *(f"{name} long" for name in count_cols)]),
    )
    return partial_counts.groupBy("word").agg(
        F.array(*map(F.sum, count_cols[:N_FOLDS])).alias("clean"),
        F.array(*map(F.sum, count_cols[N_FOLDS:])).alias("toxic"),
    )


def _outside(counts_col: str, fold: int) -> str:
    """Build SQL that sums a word's counts over all folds except ``fold``. Pass ``N_FOLDS`` to include every fold."""
    return (
        "("
        + " + ".join(
            f"{counts_col}[{other}]" for other in range(N_FOLDS) if other != fold
        )
        + ")"
    )


def _term_weights(counts: DataFrame) -> Column:
    """Return the posterior probability that a word is abusive rather than neutral, as an array by held-out fold."""
    clean_sql = _outside("clean", N_FOLDS)
    toxic_sql = _outside("toxic", N_FOLDS)
    n_words, n_clean, n_toxic = counts.selectExpr(
        "count(*)", f"sum{clean_sql}", f"sum{toxic_sql}"
    ).first()
    base_rate = min(
        ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2), TERM_PURITY
    )
    prior_log_odds = math.log(EXPECTED_TERMS / (n_words + 10 * EXPECTED_TERMS))
    toxic_llr = math.log(TERM_PURITY / base_rate)
    clean_llr = math.log((1 - TERM_PURITY) / (1 - base_rate))

    def compute_posterior(fold: int) -> Column:
        log_odds = f"{prior_log_odds}D + {toxic_llr}D * {_outside('toxic', fold)} + {clean_llr}D * {_outside('clean', fold)}"
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    return F.array(*map(compute_posterior, range(N_FOLDS + 1)))


def _nearest_term(terms: list[str]) -> Column:
    trie = TermTrie(terms, SUBSTITUTE_CHARS)
    term_lookup = pa.array([None, *terms], pa.string())
    tokenizer = make_obfuscation_tokenizer()

    def match_terms(texts: list[str]) -> pa.Array:
        words = tokenizer(texts)
        ends = words.origins + np.array([len(text) for text in texts], np.int64)
        return term_lookup.take(
            trie.nearest(words.codes, words.origins, ends)[0] - NO_MATCH
        )

    return map_texts("word", match_terms, "string", CHUNK_BYTES)


@dataclass(frozen=True)
class LearnedLexicons:
    """The lexicon trained on all texts, plus one per fold trained with that fold held out."""

    whole: Lexicon
    without_fold: tuple[Lexicon, ...]


def learn_lexicons(
    sample: DataFrame, seed_terms: Sequence[str], max_words: int
) -> LearnedLexicons:
    """Learn abusive terms and an allowlist of harmless fuzzy matches from (text, label, fold) rows.

    Words in ``seed_terms`` are always included as terms. A term with many harmless fuzzy matches gives little weight
    to unseen ones. The model keeps up to ``max_words`` each of the likeliest terms and the most frequent matches.
    """
    seeds = make_obfuscation_tokenizer()(seed_terms)
    seed_weights = dict.fromkeys(seeds.spell(np.arange(len(seeds.starts))), 1.0)
    counts = materialize(_count_words(sample))
    weighted = counts.select("word", _term_weights(counts).alias("weights"))
    max_weight = F.array_max("weights")
    top_terms = (
        weighted.where(max_weight >= MIN_TERM_WEIGHT)
        .orderBy(-max_weight, "word")
        .take(max_words)
    )
    ranked_terms = [
        *seed_weights,
        *(
            row.word
            for row in sorted(top_terms, key=lambda row: (-row.weights[-1], row.word))
        ),
    ]
    with_nearest_term = counts.withColumn(
        "term", _nearest_term(list(dict.fromkeys(ranked_terms)))
    )
    doc_freq = F.expr(f"{_outside('clean', N_FOLDS)} + {_outside('toxic', N_FOLDS)}")
    fuzzy_matches = (
        materialize(with_nearest_term)
        .where("term IS NOT NULL")
        .orderBy(-doc_freq, "word")
        .take(max_words)
    )

    def build_lexicon(held_out: int) -> Lexicon:
        weights = {
            row.word: row.weights[held_out]
            for row in top_terms
            if row.weights[held_out] >= MIN_TERM_WEIGHT
        } | seed_weights
        allowlist = []
        outcomes_by_term = {term: [MISSPELLING_PRIOR] for term in ranked_terms}
        for row in fuzzy_matches:
            n_clean, n_toxic = (
                sum(by_fold[:held_out] + by_fold[held_out + 1 :])
                for by_fold in (row.clean, row.toxic)
            )
            if row.word not in weights and n_clean + n_toxic:
                outcomes_by_term[row.term].append(n_toxic > n_clean)
                if n_toxic <= n_clean:
                    allowlist.append(row.word)
        return Lexicon(
            weights,
            allowlist,
            {term: np.mean(outcomes) for term, outcomes in outcomes_by_term.items()},
        )

    return LearnedLexicons(
        build_lexicon(N_FOLDS), tuple(map(build_lexicon, range(N_FOLDS)))
    )
