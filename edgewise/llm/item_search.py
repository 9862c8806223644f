"""Search texts for a bounded set of benchmark items within a single task, and verify candidate leaks."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgewise.llm import latent
from edgewise.llm.latent import PASSAGE_WORDS, STRIDE, LatentSpace
from edgewise.llm.text import (
    WordTokenizer,
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix_hash,
)

# Items are compared in spans of this many words, so that partial leaks of long items are also detected.
SPAN_WORDS = 2 * PASSAGE_WORDS
# Surrounding words dominate a short item in a full passage, so use narrower windows. Maps stride to item lengths.
NARROW_STRIDES = {2: range(1, 6), 4: range(6, 12), 8: range(12, PASSAGE_WORDS)}
# This many consecutive words are unlikely to match by chance. Fewer suffice if they are the item's whole question.
NGRAM_WORDS = 13
MIN_QUESTION_WORDS = 8
# An n-gram shared by this many distinct items is instruction boilerplate and does not identify any of them.
BOILERPLATE_ITEM_THRESHOLD = 5
NGRAM_HASH_SLOTS = 2**22
FALLBACK_ANSWER_WORDS = 5
COSINES_PER_BATCH = 2**20

QUESTION_LABEL_PATTERN = re.compile(r"^\s*(?:question|q)\s*:", re.IGNORECASE)
ANSWER_LABEL_PATTERN = re.compile(
    r"(?:\banswer\s*:|\bthe answer is\b|^A:)", re.IGNORECASE | re.MULTILINE
)

LEAK_SCHEMA = "item_id long, overlap double, cosine double, answer_found boolean, start long, end long"
_LEAK_FIELD_TYPES = [
    pa.int64(),
    pa.float64(),
    pa.float64(),
    pa.bool_(),
    pa.int64(),
    pa.int64(),
]
# (text index, window start word, window end word, item passage index, cosine similarity, is verbatim match)
_Candidate = tuple[int, int, int, int, float, bool]


class BenchmarkItem(NamedTuple):
    """A benchmark item. ``boilerplate`` holds hashes of its n-grams shared by many items outside this search."""

    item_id: int | None
    text: str
    answer: str | None
    boilerplate: Sequence[int] = ()


class Leak(NamedTuple):
    """A benchmark item found in a text. ``start`` and ``end`` are the character offsets of the compared span."""

    item_id: int | None
    overlap: float
    cosine: float
    answer_found: bool
    start: int
    end: int


LEAK_LIST_TYPE = pa.list_(pa.struct(zip(Leak._fields, _LEAK_FIELD_TYPES)))


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for selecting candidates and confirming them as leaks."""

    cosine: float = 0.5
    # Minimum fraction of the term weight of the item, or of one of its passages, that must be present in any order.
    coverage: float = 0.45
    # Minimum fraction of its words that must be present in order, without and with the item's answer.
    overlap: float = 0.6
    overlap_with_answer: float = 0.3
    # Minimum surprisal of the shared words: the negative log of the product of their frequencies.
    evidence: float = 24.0


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP that stores one row in an integer."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = row = (1 << len(first)) - 1
    for word in second:
        matched = row & position_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def evidence(words: np.ndarray, idf: np.ndarray) -> float:
    """Return the total surprisal of the distinct words. IDF is measured per stride and converted to per word."""
    return float(
        (idf[latent.hashes_to_term_ids(np.unique(words))] + math.log(STRIDE)).sum()
    )


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    if not 0 < len(phrase) <= len(words):
        return False
    return bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase)
        .all(axis=1)
        .any()
    )


def _extract_answer(item: BenchmarkItem) -> str:
    """Return the explicit answer, falling back to the text after a label like ``Answer:``, then to the last words."""
    if item.answer is not None:
        return item.answer
    *question_parts, suffix = ANSWER_LABEL_PATTERN.split(item.text)
    return (
        suffix if question_parts else " ".join(suffix.split()[-FALLBACK_ANSWER_WORDS:])
    )


def _extract_question(item: BenchmarkItem) -> str:
    """Return the text before any label like ``Answer:``, stripping a leading label like ``Question:``."""
    return QUESTION_LABEL_PATTERN.sub("", ANSWER_LABEL_PATTERN.split(item.text)[0])


def ngram_hashes(
    words: TokenizedTexts, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``lengths`` with the hashes of all n-grams of that length, including those spanning texts."""
    hashes = words.hashes
    for length in range(1, lengths.max(initial=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = mix_hash(hashes[:-1]) + words.hashes[length:]


def _extract_ngrams(
    words: TokenizedTexts, min_words: int, max_words: float
) -> tuple[np.ndarray, ...]:
    """Return the hash, length, text index and position of each n-gram in texts of ``min_words`` to ``max_words``.

    N-grams are ``NGRAM_WORDS`` long. A shorter text is treated as a single n-gram.
    """
    text_idx = offsets_to_row_indices(words.offsets)
    position = np.arange(len(text_idx)) - words.offsets[text_idx]
    n_words = np.diff(words.offsets)[text_idx]
    lengths = np.minimum(n_words, NGRAM_WORDS)
    hashes = np.zeros(len(text_idx), np.uint64)
    starts = np.flatnonzero(
        (position + lengths <= n_words)
        & (n_words >= min_words)
        & (n_words <= max_words)
    )
    for length, ngrams in ngram_hashes(words, np.unique(lengths[starts])):
        selected = starts[lengths[starts] == length]
        hashes[selected] = ngrams[selected]
    return hashes[starts], lengths[starts], text_idx[starts], position[starts]


def extract_item_ngrams(
    items: Sequence[BenchmarkItem], words: TokenizedTexts, tokenizer: WordTokenizer
) -> tuple[np.ndarray, ...]:
    """Return the hash, length, item index and position of item n-grams. ``words`` holds the tokenized item texts."""
    questions = tokenizer(list(map(_extract_question, items)))
    ngrams = zip(
        _extract_ngrams(words, 1, math.inf),
        _extract_ngrams(questions, MIN_QUESTION_WORDS, NGRAM_WORDS - 1),
    )
    return tuple(map(np.concatenate, ngrams))


def hash_word_sequences(items: TokenizedTexts) -> np.ndarray:
    """Return one hash per item. Items with the same words, in any order, have the same hash."""
    sums = np.zeros(len(items.offsets) - 1, np.uint64)
    np.add.at(sums, offsets_to_row_indices(items.offsets), items.hashes)
    return sums


def targets_by_stride(n_words: np.ndarray) -> dict[int, np.ndarray]:
    """Map each window stride to its target passage indices, given the word count of each passage's item."""
    narrow = {
        stride: np.flatnonzero(np.isin(n_words, lengths))
        for stride, lengths in NARROW_STRIDES.items()
    }
    return {STRIDE: np.arange(len(n_words))} | {
        stride: indices for stride, indices in narrow.items() if len(indices)
    }


def _is_boilerplate(
    ngrams: np.ndarray, item: np.ndarray, items: TokenizedTexts
) -> np.ndarray:
    """Return a mask of the n-grams that occur in at least ``BOILERPLATE_ITEM_THRESHOLD`` distinct items."""
    _, unique_idx = np.unique(
        mix_hash(ngrams) + hash_word_sequences(items)[item], return_index=True
    )
    unique_ngrams, n_items = np.unique(ngrams[unique_idx], return_counts=True)
    return np.isin(ngrams, unique_ngrams[n_items >= BOILERPLATE_ITEM_THRESHOLD])


class _NgramIndex:
    """An exact-match index of item n-grams of ``NGRAM_WORDS`` words. Shorter items and questions are indexed whole."""

    def __init__(
        self,
        items: Sequence[BenchmarkItem],
        words: TokenizedTexts,
        tokenizer: WordTokenizer,
    ):
        hashes, lengths, item_idx, position = extract_item_ngrams(
            items, words, tokenizer
        )
        boilerplate = np.fromiter(
            chain.from_iterable(item.boilerplate for item in items), np.int64
        ).view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self._lengths = np.unique(lengths)
        order = order[
            ~(_is_boilerplate(hashes, item_idx, words) | np.isin(hashes, boilerplate))[
                order
            ]
        ]
        self._hashes = hashes[order]
        self._item = item_idx[order]
        self._position = position[order]
        self._taken = np.zeros(NGRAM_HASH_SLOTS, bool)
        self._taken[self._hashes & np.uint64(NGRAM_HASH_SLOTS - 1)] = True

    def find(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield n-gram matches by length, as (length, text index, start word, item index, position in item)."""
        for length, ngrams in ngram_hashes(words, self._lengths):
            start = np.flatnonzero(
                self._taken[ngrams & np.uint64(NGRAM_HASH_SLOTS - 1)]
            )
            text_idx = np.searchsorted(words.offsets, start, side="right") - 1
            low, high = (
                np.searchsorted(self._hashes, ngrams[start], side=side)
                for side in ("left", "right")
            )
            offsets = lengths_to_offsets(
                (high - low) * (start + length <= words.offsets[text_idx + 1])
            )
            hit_idx = offsets_to_row_indices(offsets)
            entry_idx = low[hit_idx] + np.arange(len(hit_idx)) - offsets[hit_idx]
            yield length, text_idx[hit_idx], start[hit_idx], self._item[
                entry_idx
            ], self._position[entry_idx]


class TargetPassages(NamedTuple):
    """Item passages, represented as latent embeddings and rows of distinct term IDs."""

    points: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class Matcher:
    """The latent space, term weights and thresholds shared by all searches for one benchmark."""

    space: LatentSpace
    idf: np.ndarray
    thresholds: Thresholds
    read: WordTokenizer = field(default_factory=WordTokenizer)

    def close_pairs(
        self,
        embeddings: np.ndarray,
        get_terms: Callable[[np.ndarray], np.ndarray],
        targets: TargetPassages,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (window, target, cosine) for pairs with enough cosine similarity and shared term weight."""
        batch_size = max(COSINES_PER_BATCH // len(targets.points), 1)
        for offset in range(0, len(embeddings), batch_size):
            cosines = (
                embeddings[offset : offset + batch_size] @ targets.points.T
            ).reshape(-1)
            similar_idx = np.flatnonzero(cosines >= self.thresholds.cosine)
            rows = offset + similar_idx // len(targets.points)
            columns = similar_idx % len(targets.points)
            target_terms = targets.terms[columns]
            pair_terms = np.sort(
                np.hstack([latent.deduplicate_terms(get_terms(rows)), target_terms])
            )
            shared_weight = (
                self.idf[pair_terms[:, 1:]] * (pair_terms[:, 1:] == pair_terms[:, :-1])
            ).sum(axis=1)
            # Passage boundaries differ between the item and the document, so require only half the coverage here.
            mask = shared_weight >= self.thresholds.coverage / 2 * self.idf[
                target_terms
            ].sum(axis=1)
            yield rows[mask], columns[mask], cosines[similar_idx[mask]]


class ItemSearchIndex:
    """An index of benchmark items embedded in a latent space. Results for one item are independent of the others."""

    def __init__(self, items: Sequence[BenchmarkItem], matcher: Matcher):
        self._matcher = matcher
        self._space = matcher.space
        self._idf = matcher.idf
        self._ids = [item.item_id for item in items]
        words = matcher.read([item.text for item in items])
        answers = matcher.read(list(map(_extract_answer, items)))
        self._words = np.split(words.hashes, words.offsets[1:-1])
        self._answers = np.split(answers.hashes, answers.offsets[1:-1])
        passages = latent.split_passages(words)
        self._item = passages.text
        self._start = passages.start - words.offsets[passages.text]
        self._points = self._space.embed(passages)
        self._terms = latent.deduplicate_terms(passages.terms())
        self._targets = targets_by_stride(np.diff(words.offsets)[self._item])
        self._runs = _NgramIndex(items, words, matcher.read)

    def leaks(self, words: TokenizedTexts) -> list[list[Leak]]:
        """Return, for each text, the best match for every item it leaks."""
        best_leaks: list[dict[int, Leak]] = [{} for _ in words.offsets[1:]]
        similar = (
            self._similar(words, stride, targets)
            for stride, targets in self._targets.items()
        )
        for text_idx, start, end, target, cosine, is_verbatim in chain(
            *similar, self._verbatim(words)
        ):
            item = self._item[target]
            leak = self._check(words, text_idx, start, end, target, cosine, is_verbatim)
            if leak and (
                item not in best_leaks[text_idx]
                or leak[1:] > best_leaks[text_idx][item][1:]
            ):
                best_leaks[text_idx][item] = leak
        return [list(leaks_by_item.values()) for leaks_by_item in best_leaks]

    def _similar(
        self, words: TokenizedTexts, stride: int, target_idx: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield two-stride windows that are similar to a passage in ``target_idx`` and share enough term weight."""
        windows = latent.split_passages(words, stride)
        targets = TargetPassages(self._points[target_idx], self._terms[target_idx])
        for rows, columns, cosines in self._matcher.close_pairs(
            self._space.embed(windows), windows.terms, targets
        ):
            text_idx = windows.text[rows]
            start = windows.start[rows]
            yield from zip(
                text_idx,
                start,
                start + 2 * stride,
                target_idx[columns],
                cosines.tolist(),
                repeat(False),
            )

    def _verbatim(self, words: TokenizedTexts) -> Iterator[_Candidate]:
        """Yield windows aligned to an item passage by an exact n-gram match, regardless of cosine similarity."""
        for length, text_indices, start, item, position in self._runs.find(words):
            low, high = (
                np.searchsorted(self._item, item, side=side)
                for side in ("left", "right")
            )
            targets = np.minimum(low + position // STRIDE, high - 1)
            alignments = np.column_stack(
                [text_indices, start - position + self._start[targets], targets]
            )
            for text_idx, begin, target in np.unique(alignments, axis=0).tolist():
                end = min(
                    begin + (length if length < NGRAM_WORDS else PASSAGE_WORDS),
                    words.offsets[text_idx + 1],
                )
                begin = max(begin, words.offsets[text_idx])
                embedding = self._space.embed_terms(
                    latent.hashes_to_term_ids(words.hashes[begin:end])
                )
                yield text_idx, begin, end, target, float(
                    embedding @ self._points[target]
                ), True

    def _check(
        self,
        words: TokenizedTexts,
        text_idx: int,
        start: int,
        end: int,
        target: int,
        cosine: float,
        is_verbatim: bool,
    ) -> Leak | None:
        item = self._item[target]
        thresholds = self._matcher.thresholds
        span_start = max(
            min(self._start[target] - STRIDE, len(self._words[item]) - SPAN_WORDS), 0
        )
        span = self._words[item][span_start : span_start + SPAN_WORDS]
        context_start = max(start - len(span), words.offsets[text_idx])
        context_end = min(end + len(span), words.offsets[text_idx + 1])
        context = words.hashes[context_start:context_end]
        weights = self._idf[latent.hashes_to_term_ids(span)]
        matched_weights = weights * (span[:, None] == context).any(axis=1)
        passage = slice(
            self._start[target] - span_start,
            self._start[target] - span_start + PASSAGE_WORDS,
        )
        is_covered = matched_weights.sum() >= thresholds.coverage * weights.sum()
        is_partial_match = is_verbatim or (
            matched_weights[passage].sum()
            >= thresholds.coverage * weights[passage].sum()
            and lcs_length(span[passage].tolist(), context.tolist())
            / len(span[passage])
            >= thresholds.overlap
        )
        if (
            not (is_covered or is_partial_match)
            or evidence(span[matched_weights > 0], self._idf) < thresholds.evidence
        ):
            return None
        overlap = lcs_length(span.tolist(), context.tolist()) / len(span)
        answer = self._answers[item]
        answer_found = _contains_phrase(
            words.hashes[
                context_start : min(
                    context_end + len(answer), words.offsets[text_idx + 1]
                )
            ],
            answer,
        )
        if not is_partial_match and overlap < (
            thresholds.overlap_with_answer if answer_found else thresholds.overlap
        ):
            return None
        origin = words.origins[text_idx]
        char_offsets = int(words.starts[context_start] - origin), int(
            words.ends[context_end - 1] - origin
        )
        return Leak(
            self._ids[item],
            overlap,
            min(round(cosine, 4), 1.0),
            answer_found,
            *char_offsets
        )
