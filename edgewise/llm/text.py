"""Vectorised text processing on NumPy arrays of characters and words, which avoids a Python call per word."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
CHUNK_BYTES = 2**18
# Per-row overhead added to the size of each text, which bounds the number of texts in a chunk.
ROW_BYTES = 64
# Intermediate arrays take dozens of bytes per character, so longer texts are processed in segments of this size.
STRETCH_CHARS = 2**21

# Kana and ideographs are written without spaces, so each one is treated as a word.
CJK_CODE_POINTS = range(0x3040, 0xA000)

_HASH_BASE = 0x9E3779B97F4A7C15


def limit_batch_size() -> None:
    """Limit the size of the Arrow batches that the session sends to Python, unless the user has already set one.

    Executors keep buffers several times the size of the largest batch, both off-heap and in every Python worker.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_text_chunks(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about ``n_bytes``. Nulls become empty strings."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy() + ROW_BYTES
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(encoded)]):
        yield [text.decode(errors="replace") for text in encoded[start:end].to_pylist()]
    # An idle worker would otherwise retain the memory of its last batches.
    pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    n_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column chunk by chunk in an Arrow UDF, returning a column of type ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, n_bytes)]
        )

    limit_batch_size()
    return F.arrow_udf(apply_in_chunks, return_type)(text)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``k`` is ``values[offsets[k]:offsets[k + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more ``count_runs`` results, summing the counts of equal values."""
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = values.argsort(kind="stable")
    distinct_values, run_lengths = count_runs(values.take(order))
    return distinct_values, np.add.reduceat(
        counts.take(order), lengths_to_offsets(run_lengths)[:-1]
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each padded with a newline on both sides, and the text offsets."""
    joined = "".join(f"\n{text}\n" for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), lengths_to_offsets(
        [len(text) + 2 for text in texts]
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that any subset of their bits can be used as a hash."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


class CharacterMap:
    """A memoised function from a character to a non-negative integer, applied to arrays of code points."""

    def __init__(self, func: Callable[[str], int]):
        self._function = func
        self._table = np.empty(0, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        n_missing = int(codes.max(initial=0)) + 1 - len(self._table)
        if n_missing > 0:
            self._table = np.concatenate(
                [self._table, np.full(n_missing, -1, np.int32)]
            )
        mapped = self._table.take(codes)
        if mapped.min(initial=0) >= 0:
            return mapped
        uncached_codes = np.unique(codes[mapped < 0])
        self._table[uncached_codes] = [
            self._function(chr(code)) for code in uncached_codes
        ]
        return self._table.take(codes)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Text ``k`` has the word indices ``offsets[k]:offsets[k + 1]``.

    ``codes`` holds all code points, and ``folded`` holds them lower-cased with 0 between words. ``origins`` (text
    starts), ``starts`` and ``ends`` (word boundaries) are positions in these arrays.
    """

    codes: np.ndarray
    folded: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def spell(self, selection: np.ndarray) -> list[str]:
        """Return the selected words as lower-case strings."""
        folded_text = self.folded.tobytes().decode("utf-32-le")
        return [
            folded_text[start:end]
            for start, end in zip(
                self.starts[selection].tolist(), self.ends[selection].tolist()
            )
        ]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every n-gram of ``length`` words that lies within a single text."""
        n_ngrams = max(len(self.hashes) - length + 1, 0)
        text_indices = offsets_to_row_indices(self.offsets)
        hashes = self.hashes[:n_ngrams]
        for offset in range(1, length):
            hashes = mix_hash(hashes) + self.hashes[offset : offset + n_ngrams]
        in_same_text = text_indices[:n_ngrams] == text_indices[length - 1 :]
        return hashes[in_same_text], text_indices[:n_ngrams][in_same_text]


def _fold(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class WordTokenizer:
    """Splits texts into words (runs of letters and digits) and computes a case-insensitive 64-bit hash of each.

    A character in ``infix_chars`` is part of a word when it appears between two word characters. A character in
    ``prefix_chars`` may also start a word.
    """

    def __init__(self, infix_chars: str = "", prefix_chars: str = ""):
        self._fold = CharacterMap(_fold)
        self._joiners = {
            ord(character): character in prefix_chars
            for character in infix_chars + prefix_chars
        }
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> TokenizedTexts:
        codes, text_offsets = to_code_points(texts)
        folded = self._fold(codes)
        for joiner, can_start_word in self._joiners.items():
            positions = np.flatnonzero(codes == joiner)
            folded[
                positions[
                    ((folded[positions - 1] > 0) | can_start_word)
                    & (folded[positions + 1] > 0)
                ]
            ] = joiner
        is_word_char = folded > 0
        is_non_cjk_word_char = is_word_char & (
            (folded < CJK_CODE_POINTS.start) | (folded >= CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_non_cjk_word_char[:-1] & is_non_cjk_word_char[1:])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        hashes = self._hash(folded, starts, ends)
        return TokenizedTexts(
            codes,
            folded,
            text_offsets[:-1] + 1,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    def stretches(
        self, texts: Sequence[str], margin: int
    ) -> Iterator[tuple[int, TokenizedTexts, slice]]:
        """Tokenise texts in segments, yielding each segment's first text index, its words and the slice that it owns.

        Every word is owned by exactly one segment. Where a long text is split, ``margin`` extra words provide context.
        """
        text_index = 0
        for is_long, group in groupby(texts, lambda text: len(text) > STRETCH_CHARS):
            if is_long:
                for text in group:
                    yield from (
                        (text_index, *segment)
                        for segment in self._overlapping(text, margin + 1)
                    )
                    text_index += 1
            else:
                words = self(list(group))
                yield text_index, words, slice(0, len(words.starts))
                text_index += len(words.origins)

    def _overlapping(
        self, text: str, overlap: int
    ) -> Iterator[tuple[TokenizedTexts, slice]]:
        """Tokenise a long text in overlapping segments. The outermost word of an overlap may be truncated."""
        start = processed_until = 0
        for end in range(STRETCH_CHARS, len(text) + STRETCH_CHARS, STRETCH_CHARS):
            words = self([text[start:end]])
            positions = words.starts - words.origins[0] + start
            owned_start = int(positions.searchsorted(processed_until))
            owned_end = len(positions) - overlap
            if end >= len(text):
                yield words, slice(owned_start, len(positions))
            elif owned_start < owned_end:
                yield words, slice(owned_start, owned_end)
                start = (
                    positions[owned_end - overlap] if owned_end >= overlap else start
                )
                processed_until = positions[owned_end]

    def _hash(
        self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash words one segment at a time to bound memory, since hashing needs several 64-bit values per character."""
        hashes = np.empty(len(starts), np.uint64)
        boundaries = np.unique(
            np.searchsorted(
                starts, np.arange(0, len(folded) + CHUNK_BYTES, CHUNK_BYTES)
            )
        )
        for start_index, end_index in pairwise(boundaries):
            word_slice = slice(start_index, end_index)
            char_offset = starts[start_index]
            segment = folded[char_offset - 1 : ends[end_index - 1]]
            hashes[word_slice] = self._hash_stretch(
                segment,
                starts[word_slice] - char_offset + 1,
                ends[word_slice] - char_offset + 1,
            )
        return hashes

    def _hash_stretch(
        self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial word hashes as differences of prefix sums over all characters."""
        if len(self._powers) < len(folded):
            size = len(folded) + CHUNK_BYTES
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = folded.astype(np.uint64)
        prefix_sums *= self._powers[: len(folded)]
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix_hash(
            (prefix_sums.take(ends - 1) - prefix_sums.take(starts - 1))
            * self._inverses.take(starts)
        )
