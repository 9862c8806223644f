"""Toxicity scoring with fuzzy lexicon matching, where each match is weighted by its context.

Every word is matched against the lexicon with Levenshtein automata. The words and quotation marks around a match
indicate whether it is abusive or only quoted, reported or negated. Logistic regression converts two features into a
probability: the maximum abuse score over a sliding window, and the density of abuse in the whole text. It is fitted on
out-of-fold features, so the weights reflect how well the lexicon generalises to unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.lexicon import (
    CHUNK_BYTES,
    N_FOLDS,
    Lexicon,
    make_obfuscation_tokenizer,
    learn_lexicons,
)
from edgewise.llm.logistic import (
    fit_logistic,
    sample_labelled_rows,
    log_odds,
    matrix,
    sigmoid,
)
from edgewise.llm.text import (
    WordTokenizer,
    TokenizedTexts,
    iter_text_chunks,
    list_array,
    map_texts,
    lengths_to_offsets,
    mix_hash,
    struct_array,
)
from edgewise.runtime import materialize

QUOTE_WINDOW = 12
CUE_WINDOW = 3
# Abuse scores are summed over a sliding window of this many words, so false positives do not accumulate in long texts.
SEGMENT_WORDS = 250

# Context cue words in English, German, French and Spanish, mapped to each group's effect on the log odds of abuse.
CUES = {
    "said says wrote called calling quoted quote word term slur insult sagte nannte wort begriff "
    "traité terme insulte llamó palabra término insulto": -4.5,
    "not never isn aren niemals jamais nunca": -2.0,
    "you your yourself dich dein toi vous eres usted": 1.0,
}
UNMARKED_LOG_ODDS = 2.5
QUOTED_LOG_ODDS = -4.5

QUOTATION_MARKS = [ord(mark) for mark in "\"'‘’“”„«»"]
SIGNATURE_WORDS = 5
N_SIGNATURES = 3

# Priors for the intercept, the maximum window score and the density. They are used unchanged if there are no labels.
PRIOR_WEIGHTS = np.array([-4.0, 3.0, 1.5])
PRIOR_STRENGTH = 0.5


def _is_quoted(
    words: TokenizedTexts, hits: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of hits whose nearest quotes are an opening one before and a closing one after, in the window."""
    quotes = np.flatnonzero(np.isin(words.codes, QUOTATION_MARKS, kind="sort"))
    after_word = words.folded[quotes - 1] > 0
    before_word = words.folded[quotes + 1] > 0
    is_opening = before_word | ((words.codes[quotes] == ord("«")) & ~after_word)
    is_quote = ~(after_word & before_word)
    quotes = np.concatenate([[-1], quotes[is_quote], [len(words.codes)]])
    is_opening = np.concatenate([[False], is_opening[is_quote], [True]])
    bounds = np.append(words.origins, len(words.codes))
    left_word = hits - QUOTE_WINDOW - 1
    right_word = hits + QUOTE_WINDOW + 1
    low = np.where(
        left_word < words.offsets[text_idx],
        bounds[text_idx],
        words.ends.take(left_word, mode="clip"),
    )
    high = np.where(
        right_word >= words.offsets[text_idx + 1],
        bounds[text_idx + 1],
        words.starts.take(right_word, mode="clip"),
    )
    next_quote = np.searchsorted(quotes, words.starts[hits])
    return (
        is_opening[next_quote - 1]
        & (quotes[next_quote - 1] >= low)
        & ~is_opening[next_quote]
        & (quotes[next_quote] < high)
    )


class AbuseDetector:
    """Extracts abuse features from texts using a single lexicon."""

    def __init__(self, lexicon: Lexicon, tokenizer: WordTokenizer | None = None):
        self._lexicon = lexicon
        self._read = tokenizer or make_obfuscation_tokenizer()

    def __call__(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's model features, number of matched terms and number of matches classified as abusive."""
        offsets, hits, weights, abuse_probs = self._find(texts)
        text_idx = np.searchsorted(offsets, hits, side="right") - 1
        abuse_scores = weights * abuse_probs
        # Even a harmless mention would give a short text a high density, so only abusive matches count towards it.
        abusive_totals = np.bincount(
            text_idx, abuse_scores * (abuse_probs >= 0.5), len(texts)
        )
        per_hundred_words = 100 * abusive_totals / np.maximum(np.diff(offsets), 1)
        prefix_sums = np.append(0, abuse_scores.cumsum())
        max_window_scores = np.zeros(len(texts))
        window_ends = np.searchsorted(
            hits, np.minimum(hits + SEGMENT_WORDS, offsets[text_idx + 1])
        )
        np.maximum.at(
            max_window_scores, text_idx, prefix_sums[window_ends] - prefix_sums[:-1]
        )
        n_terms, n_abusive = (
            np.bincount(idx, minlength=len(texts))
            for idx in (text_idx, text_idx[abuse_probs >= 0.5])
        )
        return (
            np.log1p(np.column_stack([max_window_scores, per_hundred_words])),
            n_terms,
            n_abusive,
        )

    def _find(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the word offsets of the texts, and the word index, weight and context score of each lexicon match."""
        matches = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
        n_words = np.zeros(len(texts), np.int64)
        for first_text, words, core_slice in self._read.stretches(
            texts, QUOTE_WINDOW + 1
        ):
            weights = self._lexicon.weigh(words)
            hits = core_slice.start + np.flatnonzero(weights[core_slice])
            scores = self._context_scores(
                words, hits, np.searchsorted(words.offsets, hits, side="right") - 1
            )
            matches.append(
                (n_words.sum() + hits - core_slice.start, weights[hits], scores)
            )
            n_words[first_text : first_text + len(words.origins)] += np.diff(
                words.offsets.clip(core_slice.start, core_slice.stop)
            )
        return lengths_to_offsets(n_words), *map(np.concatenate, zip(*matches))

    def _context_scores(
        self, words: TokenizedTexts, hits: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each hit is abusive, given its context within the same text."""
        window = hits[:, None] + np.arange(-CUE_WINDOW, CUE_WINDOW + 1)
        context_hashes = words.hashes[
            np.clip(
                window,
                words.offsets[text_idx, None],
                words.offsets[text_idx + 1, None] - 1,
            )
        ]
        logits = UNMARKED_LOG_ODDS + QUOTED_LOG_ODDS * _is_quoted(words, hits, text_idx)
        for cues, effect in CUES.items():
            logits += effect * np.isin(context_hashes, self._read([cues]).hashes).any(
                axis=1
            )
        return sigmoid(logits)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its abuse features."""

    lexicon: Lexicon
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Score the full text and return a struct of ``score``, ``predicted``, ``n_terms`` and ``n_abusive``.

        ``predicted`` is 1 if ``score`` is at least 0.5. Null or empty text scores the same as text with no matches.
        """
        detector = AbuseDetector(self.lexicon)

        def predict_batch(texts: list[str]) -> pa.Array:
            features, n_terms, n_abusive = detector(texts)
            score = sigmoid(log_odds(features, self.weights))
            predicted = (score >= 0.5).astype(np.int32)
            return struct_array(
                score=score, predicted=predicted, n_terms=n_terms, n_abusive=n_abusive
            )

        return map_texts(
            text,
            predict_batch,
            "score double, predicted int, n_terms long, n_abusive long",
            CHUNK_BYTES,
        )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove exact and near duplicates with MinHash, since their rare words would otherwise look like toxic terms."""
    tokenizer = WordTokenizer()

    def compute_minhashes(texts: list[str]) -> pa.Array:
        # Repeat texts that are too short to form a shingle.
        padded = [
            text if text.count(" ") >= SIGNATURE_WORDS else f"{text} " * SIGNATURE_WORDS
            for text in texts
        ]
        shingles, text_idx = tokenizer(padded).phrases(SIGNATURE_WORDS)
        signatures = np.full((N_SIGNATURES, len(texts)), np.iinfo(np.int64).max)
        for minhashes in signatures:
            shingles = mix_hash(shingles)
            np.minimum.at(minhashes, text_idx, shingles.view(np.int64))
        return list_array(
            np.arange(len(texts) + 1) * N_SIGNATURES, signatures.T.reshape(-1)
        )

    deduped_df = sample_df.select(
        "draw",
        "label",
        map_texts("text", compute_minhashes, "array<long>").alias("signatures"),
    )
    for k in range(N_SIGNATURES):
        deduped_df = deduped_df.groupBy("label", F.col("signatures")[k]).agg(
            F.min("draw").alias("draw"),
            F.min_by("signatures", "draw").alias("signatures"),
        )
    # Safe to broadcast: this is no larger than the sample's ids, which were already broadcast during sampling.
    return sample_df.join(
        F.broadcast(materialize(deduped_df.select("draw"))), "draw", "semi"
    )


def _compute_out_of_fold_features(
    sample_df: DataFrame, lexicons: Sequence[Lexicon]
) -> pa.Table:
    """Return (label, features), computing each text's features with the lexicon trained without its fold."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = make_obfuscation_tokenizer()
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                held_out, detector = batch.filter(
                    pc.equal(batch["fold"], fold)
                ), AbuseDetector(lexicon, tokenizer)
                features = np.concatenate(
                    [
                        detector(texts)[0]
                        for texts in iter_text_chunks(held_out["text"], CHUNK_BYTES)
                    ]
                )
                offsets = np.arange(len(held_out) + 1) * features.shape[1]
                yield pa.record_batch(
                    {
                        "label": held_out["label"],
                        "features": list_array(offsets, features.reshape(-1)),
                    }
                )

    return sample_df.mapInArrow(
        extract_features, "label int, features array<double>"
    ).toArrow()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    seed_terms: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    lexicon_size: int = 200_000,
) -> ToxicityModel:
    """Fit a lexicon of up to ``lexicon_size`` terms and the weights on at most ``sample_size`` labelled documents.

    Labels that are null, conflicting or have no matching document are ignored, as are other columns. Duplicate texts
    count once. If there are no labels, the model uses ``seed_terms`` as its lexicon and ``PRIOR_WEIGHTS`` as weights.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sample_df = _deduplicate_sample(
        materialize(
            sample_labelled_rows(texts_df, labels_df, sample_size).dropDuplicates(
                ["id"]
            )
        )
    )
    sample_df = sample_df.selectExpr(
        "text", "label", f"int(pmod(draw, {N_FOLDS})) AS fold"
    )
    lexicons = learn_lexicons(sample_df, seed_terms, lexicon_size)
    out_of_fold = _compute_out_of_fold_features(sample_df, lexicons.without_fold)
    features = matrix(out_of_fold["features"], len(PRIOR_WEIGHTS) - 1)
    weights = fit_logistic(
        features, out_of_fold["label"].to_numpy(), PRIOR_WEIGHTS, PRIOR_STRENGTH
    )
    return ToxicityModel(lexicons.whole, weights)
