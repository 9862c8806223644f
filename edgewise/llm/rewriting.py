"""Deterministic finite automata for a SentencePiece model: piece tries and character normalisation rules.

Matching is vectorised: an automaton starts at every position in a chunk of texts, and all active runs advance together.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

CODE_BITS = 21
NO_PIECE = -1
# This byte never occurs in UTF-8, so no rule can match across it.
TEXT_TERMINATOR = b"\xff"


class Matches(NamedTuple):
    """The start positions and output labels of all matches that are ``length`` symbols long."""

    length: int
    starts: np.ndarray
    labels: np.ndarray


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    ends = counts.cumsum()
    return (starts - ends + counts).repeat(counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def select_non_overlapping_matches(
    candidates: Iterable[Matches], input_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily select non-overlapping matches from left to right, and return their starts, ends and labels.

    If several matches start at the same position, the last one in ``candidates`` takes precedence.
    """
    lengths, labels = np.zeros((2, input_length), np.int32)
    for matches in candidates:
        lengths[matches.starts], labels[matches.starts] = matches.length, matches.labels
    starts = np.flatnonzero(lengths)
    next_match = np.append(starts.searchsorted(starts + lengths[starts]), len(starts))
    is_selected = np.arange(len(next_match)) == 0
    while next_match[0] < len(starts):
        is_selected[next_match[is_selected]] = True
        next_match = next_match[next_match]
    starts = starts[is_selected[:-1]]
    return starts, starts + lengths[starts], labels[starts]


class Trie:
    """A trie that maps words, given as sequences of code points or bytes, to integer labels."""

    def __init__(self, words: Iterable[tuple[Iterable[int], int]]):
        arcs, final_labels = {}, {}
        for word, label in words:
            state = 0
            for code in word:
                state = arcs.setdefault(state << CODE_BITS | code, len(arcs) + 1)
            final_labels[state] = label
        self._arcs = pd.Index(list(arcs), np.int64)
        self._finals = np.full(len(arcs) + 1, NO_PIECE, np.int32)
        self._finals[list(final_labels)] = list(final_labels.values())

    def find(self, codes: np.ndarray) -> Iterator[Matches]:
        """Yield all word matches, shortest first. ``codes`` must end with a sentinel that occurs in no word."""
        starts = np.flatnonzero(codes >= 0)
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            states = (
                self._arcs.get_indexer(
                    states << CODE_BITS | codes.take(starts + length)
                )
                + 1
            )
            labels = self._finals.take(states)
            length = length + 1
            matched = np.flatnonzero(labels != NO_PIECE)
            active = np.flatnonzero(states > 0)
            yield Matches(length, starts.take(matched), labels.take(matched))
            starts = starts.take(active)
            states = states.take(active)


class Rewriter:
    """Applies normalisation rules by leftmost-longest match, leaving ``protected`` strings unchanged.

    ``rules`` is a model's precompiled character map, such as NFKC. It holds the size of a byte-level double-array
    trie, the trie itself, and the null-terminated replacement strings. With no rules, texts are returned unchanged.
    """

    def __init__(self, rules: bytes, protected: Iterable[str] = ()):
        trie_size = int.from_bytes(rules[:4], "little")
        self._units = np.frombuffer(rules[4 : 4 + trie_size], "<u4")
        self._outputs = np.frombuffer(rules[4 + trie_size :], np.uint8)
        self._protected = Trie(
            (text.encode(), len(self._outputs)) for text in protected
        )

    def __call__(self, texts: Sequence[str]) -> Sequence[str]:
        if len(self._units) == 0:
            return texts
        input_bytes = np.frombuffer(
            b"".join(text.encode() + TEXT_TERMINATOR for text in texts), np.uint8
        )
        matches = select_non_overlapping_matches(
            [*self._find(input_bytes), *self._protected.find(input_bytes)],
            len(input_bytes),
        )
        starts, ends, replacement_offsets = (
            column[matches[-1] < len(self._outputs)] for column in matches
        )
        terminators = np.flatnonzero(self._outputs == 0)
        # Unchanged input spans alternate with replacements, which are stored after the input in a combined buffer.
        span_starts, span_ends = np.empty((2, 2 * len(starts) + 1), np.int64)
        span_starts[::2], span_ends[::2] = np.append(0, ends), np.append(
            starts, len(input_bytes)
        )
        span_starts[1::2], span_ends[1::2] = (
            len(input_bytes) + replacement_offsets,
            len(input_bytes)
            + terminators[terminators.searchsorted(replacement_offsets)],
        )
        output_bytes = np.concatenate([input_bytes, self._outputs]).take(
            ranges(span_starts, span_ends - span_starts)
        )
        return [
            text.decode() for text in output_bytes.tobytes().split(TEXT_TERMINATOR)[:-1]
        ]

    def _find(self, input_bytes: np.ndarray) -> Iterator[Matches]:
        """Yield all rule matches, shortest first, each labelled with the offset of its replacement.

        A unit stores its arc's byte in bits 0-7, an end-of-rule flag in bit 8, and the offset to the next state's
        units from bit 9 up. A unit with bit 31 set is a leaf, which stores the offset of a replacement instead.
        """

        def decode_offset(units: np.ndarray) -> np.ndarray:
            return units >> 10 << ((units & 1 << 9) >> 6)

        starts = np.arange(len(input_bytes))
        states = decode_offset(self._units[:1]).repeat(len(input_bytes))
        length = 0
        while len(starts):
            next_bytes = input_bytes.take(starts + length)
            active = np.flatnonzero(
                self._units.take(states ^ next_bytes) & 0x800000FF == next_bytes
            )
            starts = starts.take(active)
            arcs = (states ^ next_bytes).take(active)
            length = length + 1
            units = self._units.take(arcs)
            states = arcs ^ decode_offset(units)
            is_final = units & 1 << 8 > 0
            yield Matches(
                length,
                starts[is_final],
                self._units.take(states[is_final]) & 0x7FFFFFFF,
            )
