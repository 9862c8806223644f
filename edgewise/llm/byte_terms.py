"""Tokenization of texts into terms directly on their UTF-8 bytes, without decoding.

A term is a run of allowed ASCII characters and any non-ASCII characters. Only A to Z are lower-cased. Every byte of a
multi-byte character is above 127, so a single byte translation table handles both delimiting and case folding.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgewise.llm.text import lengths_to_offsets, offsets_to_row_indices

WINDOW_BYTES = 2**20
# Zero padding after a window's last term, so that two machine words can be read at the start of any term.
PADDING_BYTES = 16


def _build_folding_table(allowed_ascii: str) -> bytes:
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_ascii else 0 for byte in range(256)
    ).lower()


LETTERS = _build_folding_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_folding_table(string.ascii_letters + string.digits)


class TermSpans(NamedTuple):
    """Term ``k`` is ``data[starts[k]:ends[k]]``, from the text at index ``rows[k]``. All other bytes are zero."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def to_arrow(self) -> pa.BinaryArray:
        return to_binary_array(self.ends - self.starts, self.data[self.data > 0])


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from consecutive slices of ``data`` with the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def scan_terms(
    texts: pa.Array | pa.ChunkedArray, folding_table: bytes
) -> Iterator[TermSpans]:
    """Yield all terms in order, one window at a time. Windows may split a text but never a term. Nulls are skipped."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    text_offsets = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)
    folded = b"\0".join([b"", *raw.to_pylist()]).translate(folding_table)
    begin = 0
    while begin < len(folded):
        end = folded.find(0, begin + WINDOW_BYTES)
        end = len(folded) if end < 0 else end
        data = np.frombuffer(folded[begin:end] + bytes(PADDING_BYTES), np.uint8)
        boundaries = np.flatnonzero(np.diff(data > 0)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        yield TermSpans(
            data,
            starts,
            ends,
            offsets_to_row_indices(np.searchsorted(starts, text_offsets - begin)),
        )
        begin = end


def rebatch(
    batches: Iterable[pa.RecordBatch], n_bytes: int, n_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, flushing each once it reaches ``n_bytes`` of ``text`` or ``n_rows`` rows."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
            -(-n_bytes // n_rows),
        )
        offsets, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.Table.from_batches(pending)
    pa.default_memory_pool().release_unused()
