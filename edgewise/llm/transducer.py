"""A SentencePiece model implemented as weighted finite-state transducers.

A text is encoded by composing it with three transducers and taking the shortest path in the tropical semiring, where
weights are summed along a path and the minimum total is chosen:

- the **normaliser** applies the model's character rules, maps spaces to the word boundary marker and prepends one;
- the **lexicon**, a trie whose final states lead back to its root, maps characters to pieces, with byte fallback for
  out-of-vocabulary characters;
- the **grammar**, whose state is the previous piece, assigns each piece its weight.

A unigram grammar has one state, and a piece's weight is its negative log probability. The scores of a BPE model are
merge ranks, which cannot meaningfully be summed. However, a sequence of pieces is the BPE encoding if and only if no
two adjacent pieces would have merged across their boundary (Berglund and van der Merwe, 2023). The BPE grammar
therefore gives such transitions infinite weight and all others 0, leaving the BPE encoding as the only finite path.

User-defined pieces are never rewritten. A unigram grammar favours them, and in BPE they are never merged.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from edgewise.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from edgewise.llm.rewriting import (
    NO_PIECE,
    Matches,
    Rewriter,
    Trie,
    ranges,
    select_non_overlapping_matches,
)
from edgewise.llm.text import STRETCH_CHARS, list_array, lengths_to_offsets, mix_hash

FALLBACK_PENALTY = 10.0
# Unigram score bonus for each byte of a user-defined piece after the first.
USER_PIECE_BONUS = 0.1
BRIDGE_SLOTS = 2**20
STEP_CACHE_SIZE = 2**21
SWEEP_STEP_CACHE_SIZE = 2**17
# Approximate cost of vectorised relaxation per character of the longest segment, relative to sweeping one character.
RELAXATION_COST = 32
SHORT_SEGMENT_LENGTH = 64

# Normaliser states: before any output, after a character, and after spaces that have not been emitted yet.
AT_START, IN_TEXT, IN_SPACES = range(3)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _build_trie(pieces: Iterable[str], model: PieceModel) -> Trie:
    return Trie((map(ord, piece), model.ids[piece]) for piece in pieces)


class Normaliser:
    """For each rewritten character, emits any word boundary markers and then the character, unless it is a space."""

    def __init__(self, model: PieceModel):
        adds_prefix = model.adds_prefix
        collapses_spaces = model.squeezes_spaces
        self._rewrite = Rewriter(model.input_rules, model.user_pieces)
        self._trailing = f" {WORD_BOUNDARY_MARKER}" if collapses_spaces else ""
        self._marks_erased_text = adds_prefix and not collapses_spaces
        # Any non-space character transitions to IN_TEXT. Consecutive spaces stay in the state reached by the first.
        self._after_space = (
            [AT_START, IN_SPACES] if collapses_spaces else [IN_TEXT, IN_TEXT]
        )
        markers_on_character = [adds_prefix, 0, 1]
        markers_on_space = [0, 0, 0] if collapses_spaces else [adds_prefix + 1, 1, 1]
        self._marks = np.array([markers_on_character, markers_on_space], np.int8)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the normalised texts, and the offset of each text."""
        codes, offsets = self._mark_words(
            [text.rstrip(self._trailing) for text in self._rewrite(texts)]
        )
        became_empty = (np.diff(offsets) == 0) & np.array(
            [bool(text) for text in texts], bool
        )
        if self._marks_erased_text and became_empty.any():
            return np.insert(
                codes, offsets[:-1][became_empty], ord(WORD_BOUNDARY_MARKER)
            ), offsets + lengths_to_offsets(became_empty)
        return codes, offsets

    def _mark_words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = _to_code_points("".join(texts))
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_space = codes == ord(" ")
        states = np.where(
            np.roll(is_space, 1), np.int8(self._after_space[IN_TEXT]), np.int8(IN_TEXT)
        )
        for start, text in zip(offsets.tolist(), texts):
            text_states = states[start : start + len(text)]
            text_states[: 1 + len(text) - len(text.lstrip(" "))] = self._after_space[
                AT_START
            ]
            text_states[:1] = AT_START
        n_emitted = self._marks.ravel()[is_space * np.int8(3) + states] + ~is_space
        output_offsets = np.zeros_like(offsets)
        output = np.full(
            n_emitted.sum(dtype=np.int64) + 1, ord(WORD_BOUNDARY_MARKER), np.int32
        )
        for chunk_start in range(0, len(codes), STRETCH_CHARS):
            chunk = slice(chunk_start, chunk_start + STRETCH_CHARS)
            chunk_offsets = lengths_to_offsets(n_emitted[chunk])
            output[(output_offsets[-1] + chunk_offsets[1:]) * ~is_space[chunk]] = codes[
                chunk
            ]
            output_offsets += chunk_offsets.take(offsets - chunk_start, mode="clip")
        return output[1:], output_offsets


class Lattice(NamedTuple):
    """A text composed with the lexicon. The outgoing arcs of position ``p`` are ``first[p]:first[p + 1]``."""

    first: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    labels: np.ndarray


class Lexicon:
    """A trie of the pieces. An arc's label is a piece id, or ``n_ids`` plus an out-of-vocabulary code point."""

    def __init__(self, model: PieceModel):
        self._trie = _build_trie(model.ids, model)
        self._n_ids = len(model.surfaces)
        self._bridges = np.zeros(BRIDGE_SLOTS, bool)
        within_piece = (
            np.diff(np.repeat(np.arange(len(model.ids)), list(map(len, model.ids))))
            == 0
        )
        self._bridges[
            self._bridge_slots(_to_code_points("".join(model.ids)))[within_piece]
        ] = True

    @staticmethod
    def _bridge_slots(codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] * 1021 + codes[1:]) & (BRIDGE_SLOTS - 1)

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of split points: positions, including the end, that are guaranteed not to be inside a piece."""
        is_split = np.ones(len(codes) + 1, bool)
        for chunk_start in range(0, len(codes), STRETCH_CHARS):
            may_span = self._bridges.take(
                self._bridge_slots(codes[chunk_start : chunk_start + STRETCH_CHARS + 1])
            )
            is_split[chunk_start + 1 : chunk_start + 1 + len(may_span)] = ~may_span
        return is_split

    def compose(self, codes: np.ndarray) -> Lattice:
        """Build the lattice of all piece matches in ``codes``, where each segment ends with a negative sentinel."""
        sources = np.flatnonzero(codes >= 0)
        trie_matches = list(self._trie.find(codes))
        char_labels = self._n_ids + codes
        for _, positions, labels in trie_matches[:1]:
            char_labels[positions] = labels
        by_length = [Matches(1, sources, char_labels.take(sources)), *trie_matches[1:]]
        counts = np.zeros(len(codes), np.int32)
        for matches in by_length:
            counts[matches.starts] += 1
        arc_offsets = lengths_to_offsets(counts)
        lattice = Lattice(arc_offsets, *np.empty((3, arc_offsets[-1]), np.int32))
        next_slot = arc_offsets.copy()
        for length, sources, labels in by_length:
            slots = next_slot.take(sources)
            lattice.sources[slots], lattice.targets[slots], lattice.labels[slots] = (
                sources,
                sources + length,
                labels,
            )
            next_slot[sources] = slots + 1
        return lattice


class UnigramGrammar:
    """A grammar in which a piece's weight is independent of the previous piece."""

    def __init__(self, model: PieceModel):
        self._weights = np.full(
            len(model.surfaces) + 1, FALLBACK_PENALTY - min(model.scores.values())
        )
        scores = model.scores | {
            piece: USER_PIECE_BONUS * (len(piece.encode()) - 1)
            for piece in model.user_pieces
        }
        self._weights[list(model.ids.values())] = [
            -scores[piece] for piece in model.ids
        ]

    def weights(self, previous: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._weights.take(labels, mode="clip")

    def weight(self, previous: int, label: int) -> float:
        return self._weights.item(min(label, len(self._weights) - 1))


class MergeGrammar:
    """A grammar of the valid piece transitions in a BPE encoding. There are many, so they are evaluated lazily."""

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        self._n_ids = len(model.surfaces)
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._histories = {
            model.ids[piece]: [(-math.inf, piece, piece)] for piece in model.user_pieces
        }
        self._steps = self._allowed = None

    def weights(self, previous: np.ndarray, labels: np.ndarray) -> np.ndarray:
        if self._steps is None:
            self._steps, self._allowed = np.full(STEP_CACHE_SIZE, -1), np.zeros(
                STEP_CACHE_SIZE, bool
            )
        keys = previous.astype(np.int64) << 32 | labels
        slots = mix_hash(keys.view(np.uint64)).view(np.int64) & (STEP_CACHE_SIZE - 1)
        allowed = self._allowed.take(slots)
        misses = np.flatnonzero(self._steps.take(slots) != keys)
        if len(misses):
            inverse, unique_keys = pd.factorize(keys[misses])
            allowed[misses] = np.array(
                [self._allows(*divmod(key, 2**32)) for key in unique_keys.tolist()]
            )[inverse]
            self._steps[slots[misses]], self._allowed[slots[misses]] = (
                keys[misses],
                allowed[misses],
            )
        return np.where(allowed, 0.0, np.inf)

    def weight(self, previous: int, label: int) -> float:
        return 0.0 if self._allows(previous, label) else math.inf

    def _history(self, label: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge history: each merge's score, with the first and last symbols before that merge.

        The history is empty if merging the piece's characters never produces the piece.
        """
        if label not in self._histories:
            symbols = list(self._pieces.get(label) or chr(label - self._n_ids))
            steps = []
            while True:
                pair_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                steps.append(
                    (max(pair_scores, default=-math.inf), symbols[0], symbols[-1])
                )
                if steps[-1][0] == -math.inf:
                    break
                i = pair_scores.index(steps[-1][0])
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[label] = steps if len(symbols) == 1 else []
        return self._histories[label]

    def _allows(self, previous: int, label: int) -> bool:
        """Replay both merge histories by score, leftmost first, and check that no merge crosses the boundary."""
        history = self._history(label)
        if previous == NO_PIECE or not history:
            return bool(history)
        left_steps = iter(self._history(previous))
        right_steps = iter(history)
        (left_score, _, last), (right_score, first, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, first, _ = next(right_steps)
            elif left_score > -math.inf:
                left_score, _, last = next(left_steps)
            else:
                return True


def shortest_paths(
    lattice: Lattice, grammar: UnigramGrammar | MergeGrammar, starts: np.ndarray
) -> np.ndarray:
    """Return each position's backpointer: the last arc of its shortest path from a start. Ties go to the longest arc.

    Each iteration relaxes the outgoing arcs of all positions whose distance decreased, until convergence. A position
    fully identifies a state of the composition with the grammar: a unigram grammar has one state, and only one state
    of a BPE grammar is reachable with finite weight, because every prefix of a text has exactly one encoding.
    """
    arc_offsets, sources, targets, labels = lattice
    no_arc = len(labels)
    padded_labels = np.append(labels, NO_PIECE)
    distances = np.full(len(arc_offsets), np.inf)
    backpointers = np.full(len(arc_offsets), no_arc)
    distances[starts], frontier = 0, starts
    while len(frontier):
        arcs = ranges(
            arc_offsets.take(frontier),
            arc_offsets.take(frontier + 1) - arc_offsets.take(frontier),
        )
        arc_sources = sources.take(arcs)
        previous = padded_labels.take(backpointers.take(arc_sources))
        new_distances = distances.take(arc_sources) + grammar.weights(
            previous, labels.take(arcs)
        )
        finite = np.flatnonzero(new_distances < np.inf)
        arcs = arcs.take(finite)
        new_distances = new_distances.take(finite)
        arc_targets = targets.take(arcs)
        improved = new_distances < distances.take(arc_targets)
        np.minimum.at(distances, arc_targets, new_distances)
        is_best = new_distances == distances.take(arc_targets)
        backpointers[arc_targets[improved]] = no_arc
        np.minimum.at(backpointers, arc_targets[is_best], arcs[is_best])
        frontier = arc_targets[improved & (backpointers.take(arc_targets) == arcs)]
    return backpointers


def sweep(
    lattice: Lattice,
    grammar: UnigramGrammar | MergeGrammar,
    spans: Iterable[tuple[int, int]],
) -> Iterator[int]:
    """Yield the arcs of the same paths as ``shortest_paths``, using one sequential Viterbi pass per span."""
    arc_offsets, sources, targets, labels = map(memoryview, lattice)
    weight = lru_cache(SWEEP_STEP_CACHE_SIZE)(grammar.weight)
    for start, end in spans:
        distances, backpointers = (
            memoryview(np.full(end - start + 1, initial)) for initial in (np.inf, 0)
        )
        distances[0] = 0.0
        for source_idx, position in enumerate(range(start, end)):
            distance = distances[source_idx]
            previous = labels[backpointers[source_idx]] if source_idx else NO_PIECE
            for arc in range(arc_offsets[position], arc_offsets[position + 1]):
                new_distance = distance + weight(previous, labels[arc])
                target_idx = targets[arc] - start
                if new_distance < distances[target_idx]:
                    distances[target_idx], backpointers[target_idx] = new_distance, arc
        while end > start:
            yield backpointers[end - start]
            end = sources[backpointers[end - start]]


def select_segments_to_sweep(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the few long segments, such as gene sequences, that would be stragglers during relaxation."""
    thresholds = np.append(
        np.sort(lengths[lengths > SHORT_SEGMENT_LENGTH])[::-1], SHORT_SEGMENT_LENGTH
    )
    return (
        lengths
        > thresholds[
            np.argmin(
                lengths_to_offsets(thresholds[:-1]) + RELAXATION_COST * thresholds
            )
        ]
    )


class PieceTransducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: PieceModel):
        self.model, self._lexicon = model, Lexicon(model)
        self._normalise = Normaliser(model)
        self._user_pieces = _build_trie(model.user_pieces, model)
        self._grammar = MergeGrammar(model) if model.is_bpe else UnigramGrammar(model)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids on each text's shortest path.

        Every path passes through the split points, so the segments between them are encoded independently, and
        duplicate segments are encoded only once.
        """
        codes, text_offsets = self._normalise(texts)
        splits = self._cuts(codes, text_offsets)
        chunk_bounds = np.unique(
            splits.searchsorted(np.arange(STRETCH_CHARS, len(codes), STRETCH_CHARS))
        )
        id_chunks = []
        offsets = np.zeros_like(text_offsets)
        for first, last in pairwise(
            [0, *chunk_bounds[chunk_bounds < len(splits) - 1], len(splits) - 1]
        ):
            ids, segment_offsets = self._encode_segments(
                codes, splits[first : last + 1]
            )
            id_chunks.append(ids)
            offsets += segment_offsets.take(
                splits.searchsorted(text_offsets) - first, mode="clip"
            )
        ids = np.concatenate(id_chunks)
        if not self.model.byte_ids:
            offsets, ids = self._merge_unknowns(offsets, ids)
        return list_array(offsets, ids)

    def _encode_segments(
        self, codes: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the segments between consecutive split points. Return the token ids and each segment's offset."""
        buffers = [None, pa.py_buffer(splits * codes.itemsize), pa.py_buffer(codes)]
        segment_keys = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        unique_idx = np.empty(len(segment_keys.dictionary), np.int64)
        segment_keys = segment_keys.indices.to_numpy()
        unique_idx[segment_keys] = np.arange(len(segment_keys))
        ids, offsets = self._solve(
            codes, splits[unique_idx], np.diff(splits)[unique_idx]
        )
        counts = np.diff(offsets).take(segment_keys)
        return ids.take(ranges(offsets.take(segment_keys), counts)), lengths_to_offsets(
            counts
        )

    def _cuts(self, codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the split points. In BPE, a user-defined piece gets its own segment and wins as the longest arc."""
        is_split = self._lexicon.cuts(codes)
        is_split[text_offsets] = True
        if self.model.is_bpe and self.model.user_pieces:
            delimited = np.insert(codes, text_offsets[1:], -1)
            starts, ends, _ = select_non_overlapping_matches(
                self._user_pieces.find(delimited), len(delimited)
            )
            bounds = np.concatenate([starts, ends])
            is_split[bounds - np.flatnonzero(delimited < 0).searchsorted(bounds)] = True
        return np.flatnonzero(is_split)

    def _solve(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest path of each given segment. Return the token ids and each segment's offset."""
        offsets = lengths_to_offsets(lengths + 1)
        packed = codes.take(ranges(starts, lengths + 1), mode="clip")
        packed[offsets[1:] - 1] = -1
        lattice = self._lexicon.compose(packed)
        on_path = self._on_paths(lattice, offsets[:-1], offsets[1:] - 1)
        ids, label_offsets = self._fall_back(lattice.labels[on_path])
        return ids, label_offsets[lattice.sources[on_path].searchsorted(offsets)]

    def _on_paths(
        self, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the arcs that lie on their segment's shortest path."""
        on_path = np.zeros(len(lattice.labels), bool)
        use_sweep = select_segments_to_sweep(ends - starts)
        spans = zip(starts[use_sweep].tolist(), ends[use_sweep].tolist())
        on_path[np.fromiter(sweep(lattice, self._grammar, spans), np.int64)] = True
        backpointers = shortest_paths(lattice, self._grammar, starts[~use_sweep])
        arcs = backpointers[ends[~use_sweep]]
        while len(arcs):
            on_path[arcs] = True
            arcs = backpointers.take(lattice.sources.take(arcs))
            arcs = arcs[arcs < len(on_path)]
        return on_path

    def _fall_back(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert arc labels to token ids. Return the ids and each label's offset.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces.
        """
        model = self.model
        code_points = labels - len(self.model.surfaces)
        if not model.byte_ids:
            return np.where(code_points < 0, labels, model.unknown_id), np.arange(
                len(labels) + 1
            )
        n_ids = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        utf8_bytes = (
            code_points[code_points >= 0].tobytes().decode("utf-32-le").encode()
        )
        ids = labels.repeat(n_ids)
        ids[ids >= len(model.surfaces)] = np.take(
            model.byte_ids, np.frombuffer(utf8_bytes, np.uint8)
        )
        return ids, lengths_to_offsets(n_ids)

    def _merge_unknowns(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of unknown ids within a text into a single unknown piece."""
        keep_mask = (ids != self.model.unknown_id) | (np.roll(ids, 1) != ids)
        keep_mask[offsets[offsets < len(ids)]] = True
        return lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]
