"""Feature extraction for the two views used by the quality classifiers: text content and document metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgewise.llm.text import (
    CharacterMap,
    WordTokenizer,
    TokenizedTexts,
    count_runs,
    list_array,
    map_texts,
    offsets_to_row_indices,
    struct_array,
)
from edgewise.llm.word_bags import pack_bags

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line break",
    "full stop",
    "comma",
    "exclamation",
    "symbol",
)
WORD_LENGTHS = (3, 4, 6, 9, 16)
NGRAM_LENGTHS = (1, 2, 4)
N_STYLE_FEATURES = (
    len(CHARACTER_CLASSES) + len(WORD_LENGTHS) + 1 + 2 * len(NGRAM_LENGTHS) + 2
)

CATEGORY_BUCKETS = 64

_PUNCTUATION = {
    "\n": "line break",
    ".": "full stop",
    "。": "full stop",
    ",": "comma",
    "!": "exclamation",
}
_TEXT_SHIFT = np.uint64(48)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CHARACTER_CLASSES.index("upper" if character.isupper() else "lower")
    default_class = (
        "digit" if character.isdigit() else "space" if character.isspace() else "symbol"
    )
    return CHARACTER_CLASSES.index(_PUNCTUATION.get(character, default_class))


def _class_proportions(
    text_indices: np.ndarray, class_ids: np.ndarray, n_texts: int, n_classes: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * n_classes + class_ids, minlength=n_texts * n_classes
    ).reshape(n_texts, n_classes)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_ratios(words: TokenizedTexts, ngram_length: int) -> np.ndarray:
    """Return two ratios per text, relative to word count: all n-gram repeats, and repeats of the top n-gram."""
    (hashes, text_indices), n_texts = (
        words.phrases(ngram_length),
        len(words.offsets) - 1,
    )
    keys, counts = count_runs(
        np.sort(
            text_indices.astype(np.uint64) << _TEXT_SHIFT | hashes >> (64 - _TEXT_SHIFT)
        )
    )
    text_indices = (keys >> _TEXT_SHIFT).astype(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    repeats = np.column_stack(
        [np.bincount(text_indices, counts - 1, n_texts), max_repeats]
    )
    return repeats / np.maximum(np.diff(words.offsets), 1)[:, None]


def extract_content_features(text: Column | str) -> Column:
    """Extract ``style`` (character classes, word lengths, repetition, size) and a bag of ``words`` from the full text."""
    tokenizer = WordTokenizer()
    char_class_map = CharacterMap(_classify_character)

    def compute_features(texts: list[str]) -> pa.Array:
        words, n_texts = tokenizer(texts), len(texts)
        char_text_indices = offsets_to_row_indices(
            np.append(words.origins - 1, len(words.codes))
        )
        length_buckets = np.searchsorted(
            WORD_LENGTHS, words.ends - words.starts, side="right"
        )
        ratios = [
            _class_proportions(
                char_text_indices,
                char_class_map(words.codes),
                n_texts,
                len(CHARACTER_CLASSES),
            ),
            _class_proportions(
                offsets_to_row_indices(words.offsets),
                length_buckets,
                n_texts,
                len(WORD_LENGTHS) + 1,
            ),
            *(
                _repetition_ratios(words, ngram_length)
                for ngram_length in NGRAM_LENGTHS
            ),
        ]
        log_word_count = np.log1p(np.diff(words.offsets))
        features = np.column_stack(
            [np.sqrt(np.hstack(ratios)), log_word_count, np.exp(-log_word_count / 2)]
        ).astype(np.float32)
        style = list_array(
            np.arange(n_texts + 1) * N_STYLE_FEATURES, features.reshape(-1)
        )
        return struct_array(style=style, words=pack_bags(words))

    return map_texts(
        text, compute_features, "struct<style: array<float>, words: binary>"
    )


def hash_categories(categorical_columns: Sequence[Column | str]) -> Column:
    """Return an array with the hash bucket index of each categorical column. Null is treated as a regular category."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(k), value), F.lit(CATEGORY_BUCKETS))
        for k, value in enumerate(categorical_columns)
    ]
    return F.array(
        *(bucket + k * CATEGORY_BUCKETS for k, bucket in enumerate(buckets))
    ).cast("array<int>")


def magnitudes(numeric_columns: Sequence[Column | str]) -> Column:
    """Return an array of the numeric columns on a log-like (asinh) scale, with 0 for null or non-finite values."""
    scaled = map(F.asinh, numeric_columns)
    return F.array(
        *(F.when(F.abs(value) < float("inf"), value).otherwise(0) for value in scaled)
    ).cast("array<float>")
