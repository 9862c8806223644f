"""Compute exact term counts by language and source, using fixed-width packed terms bucketed by length.

Terms of up to 8 bytes are packed into one 64-bit word, and terms of up to 16 bytes into two. These are radix-sorted so
that equal terms form runs, which are then counted. Longer terms are bucketed by power-of-two width and sorted as byte
strings. Terms never contain a zero byte, so zero padding is lossless and cannot cause collisions.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns, over
from edgewise.llm.byte_terms import (
    LETTERS,
    TermSpans,
    to_binary_array,
    rebatch,
    scan_terms,
)
from edgewise.llm.text import list_array, struct_array

# Bytes of text counted per batch. Larger batches use more memory but produce fewer partial counts to shuffle.
TALLY_BYTES = 2**24
MAX_DOCS_PER_BATCH = 2**16

WORD_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(WORD_BYTES + 1)], np.uint64
)
_TERM_COUNTS_SCHEMA = "lang string, term binary, n_docs long, total long, sources array<struct<source: string, count: long>>"


def pack_terms(spans: TermSpans) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width in bytes, packed terms, document indices) for each length bucket.

    Terms are packed as rows of 64-bit words, or as byte strings in the wider buckets.
    """
    lengths = spans.ends - spans.starts
    word_view = np.ndarray(
        len(spans.data) - WORD_BYTES + 1, "<u8", spans.data, strides=(1,)
    )
    previous_width, width, max_length = 0, WORD_BYTES, lengths.max(initial=0)
    while previous_width < max_length:
        term_indices = np.flatnonzero((lengths > previous_width) & (lengths <= width))
        starts, ends = spans.starts[term_indices], spans.ends[term_indices]
        if width <= 2 * WORD_BYTES:
            packed = np.column_stack(
                [word_view[starts + offset] for offset in range(0, width, WORD_BYTES)]
            )
            packed[:, -1] &= _LOW_BYTE_MASKS[lengths[term_indices] - previous_width]
        else:
            data = spans.data.tobytes()
            packed = np.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                f"S{width}",
            )
        if len(term_indices):
            yield width, packed, spans.rows[term_indices].astype(np.int32)
        previous_width, width = width, 2 * width


def unpack_terms(packed: np.ndarray) -> pa.BinaryArray:
    """Convert one bucket of packed terms back to their original bytes."""
    data = np.ascontiguousarray(packed).view(np.uint8).reshape(len(packed), -1)
    return to_binary_array(np.count_nonzero(data, axis=1), data[data > 0])


def radix_argsort(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Stably sort the indices in ``order`` so that equal rows of ``words`` are adjacent.

    This is a least-significant-digit radix sort. NumPy's stable sort uses counting, not comparisons, for 16-bit digits.
    """
    for digits in words.view(np.uint16).T:
        order = order.take(
            np.argsort(np.ascontiguousarray(digits).take(order), kind="stable")
        )
    return order


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    differs = values[1:] != values[:-1]
    return np.concatenate(
        [
            [True],
            differs if differs.ndim == 1 else np.logical_or.reduce(list(differs.T)),
        ]
    )


class _LanguageSourceGroups:
    """The ``lang`` and ``source`` of each document in a batch, with group numbers that are contiguous per language."""

    def __init__(self, docs: pa.Table):
        self.lang = docs["lang"].combine_chunks()
        self.source = docs["source"].combine_chunks()
        self.lang_number, source_number = (
            column.dictionary_encode().indices.to_numpy()
            for column in (self.lang, self.source)
        )
        _, group_indices = np.unique(
            self.lang_number.astype(np.int64) << 32 | source_number, return_inverse=True
        )
        self.group_number = group_indices.astype(np.min_scalar_type(len(docs) - 1))


def _count_bucket(
    packed: np.ndarray, doc_indices: np.ndarray, groups: _LanguageSourceGroups
) -> pa.RecordBatch:
    """Sort occurrences by term, language, source and document, then derive counts from the run lengths."""
    order = np.argsort(groups.group_number.take(doc_indices), kind="stable")
    if packed.dtype.kind == "S":
        order = order.take(np.argsort(packed.take(order), kind="stable"))
    else:
        order = radix_argsort(packed, order)
    packed = packed.take(order, axis=0)
    doc_indices = doc_indices.take(order)
    is_new_term = _differs_from_previous(packed) | _differs_from_previous(
        groups.lang_number.take(doc_indices)
    )
    term_starts = np.flatnonzero(is_new_term)
    source_starts = np.flatnonzero(
        is_new_term | _differs_from_previous(groups.group_number.take(doc_indices))
    )
    source_counts = struct_array(
        source=groups.source.take(doc_indices[source_starts]),
        count=np.diff(source_starts, append=len(doc_indices)),
    )
    return pa.record_batch(
        {
            "lang": groups.lang.take(doc_indices[term_starts]),
            "term": unpack_terms(packed[term_starts]),
            "n_docs": np.add.reduceat(
                is_new_term | _differs_from_previous(doc_indices),
                term_starts,
                dtype=np.int64,
            ),
            "total": np.diff(term_starts, append=len(doc_indices)),
            "sources": list_array(
                np.append(
                    np.flatnonzero(is_new_term[source_starts]), len(source_starts)
                ),
                source_counts,
            ),
        }
    )


def count_batch_terms(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count terms per language in (lang, source, text) rows, yielding ``n_docs``, ``total`` and counts by ``sources``."""
    buckets = defaultdict(list)
    groups = _LanguageSourceGroups(docs)
    for spans in scan_terms(docs["text"], LETTERS):
        for width, packed, doc_indices in pack_terms(spans):
            buckets[width].append((packed, doc_indices))
    while buckets:
        packed, doc_indices = map(np.concatenate, zip(*buckets.popitem()[1]))
        yield _count_bucket(packed, doc_indices, groups)


def count_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return (lang, term, total, source, count) for terms that appear in at least ``min_docs`` documents of a language.

    ``texts`` has non-null columns (lang, source, text). ``term`` is UTF-8 encoded, and ``total`` is its count across the
    language. Counts are pre-aggregated before the single shuffle, so even a very frequent term contributes only one row
    per ``TALLY_BYTES`` of text.
    """
    batch_limits = TALLY_BYTES, MAX_DOCS_PER_BATCH

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            counts
            for docs in rebatch(batches, *batch_limits)
            for counts in count_batch_terms(docs)
        )

    term_window = over(["lang", "term"])
    totals_df = texts.mapInArrow(count_partition_terms, _TERM_COUNTS_SCHEMA).selectExpr(
        "lang",
        "term",
        "sources",
        f"sum(n_docs) {term_window} AS n_docs",
        f"sum(total) {term_window} AS total",
    )
    frequent_terms_df = totals_df.filter(f"n_docs >= {min_docs:d}").selectExpr(
        "lang", "term", "total", "inline(sources)"
    )
    return frequent_terms_df.groupBy("lang", "term", "total", "source").agg(
        *aliased_columns(count="sum(count)")
    )
