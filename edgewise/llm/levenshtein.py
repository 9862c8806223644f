"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie of terms.

A word's automaton has a state for each pair of characters consumed and edits used (Wu and Manber, 1992), stored as one
bitmask per edit count. A depth-first traversal of the trie advances the automata of all active words in one vectorised
operation per character, and prunes a branch when none remain. Transposing two adjacent characters counts as one edit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# For terms up to this length, the states of any candidate word fit in 32 bits. Longer terms use Python integers.
MAX_PACKED_LENGTH = 28
# Obfuscating a shorter term would leave only one letter to match on.
MIN_OBFUSCATED_LENGTH = 3
MAX_EDITS = 2
NO_MATCH = -1


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 for short terms, where almost any edit gives another valid word."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int = NO_MATCH
    # Pruning bounds for the terms in this subtree: the maximum edit distance and the length range of a matching word.
    edits: int = 0
    shortest: float = math.inf
    longest: int = 0


class TermTrie:
    """A trie of terms of any length, indexed in input order.

    If ``substitute_chars`` (characters used to obfuscate letters) is given, short terms also allow one restricted edit:
    a substitute replacing or next to a letter, or a repeated letter. These terms use a separate root and automata.
    """

    def __init__(self, terms: Sequence[str], substitute_chars: str = ""):
        self._terms = terms
        self._stand_ins = set(substitute_chars)
        self._root = _Node()
        self._short_root = _Node()
        self._long_root = _Node()
        self._edits = [allowed_edits(term) for term in terms]
        for term_id, term in enumerate(terms):
            path = [self._root if len(term) <= MAX_PACKED_LENGTH else self._long_root]
            edits = self._edits[term_id]
            if (
                substitute_chars
                and not edits
                and len(term) >= MIN_OBFUSCATED_LENGTH
                and self._stand_ins.isdisjoint(term)
            ):
                path, edits = [self._short_root], 1
                self._edits[term_id] = edits
            for letter in term:
                path.append(path[-1].children.setdefault(ord(letter), _Node()))
            path[-1].term = term_id
            for node in path:
                node.edits = max(node.edits, edits)
                node.shortest = min(node.shortest, len(term) - edits)
                node.longest = max(node.longest, len(term) + edits)

    def __reduce__(self) -> tuple:
        """Rebuild the trie from its terms when unpickling, since a deep trie would exceed the recursion limit."""
        return TermTrie, (self._terms, "".join(self._stand_ins))

    def nearest(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word ``codes[start:end]``, return the nearest term within that term's edit limit, and its distance.

        Ties go to the lowest term index. Unmatched words get ``NO_MATCH``.
        """
        lengths = ends - starts
        terms = np.full(len(starts), NO_MATCH)
        distances = np.full(len(starts), MAX_EDITS + 1)
        for root in (self._root, self._short_root, self._long_root):
            words = np.flatnonzero(
                (lengths >= root.shortest) & (lengths <= root.longest)
            )
            for term, n_edits, matched in (
                self._walk(root, codes, starts[words], lengths[words])
                if len(words)
                else ()
            ):
                hits = words[matched]
                hits = hits[
                    (n_edits < distances[hits])
                    | ((n_edits == distances[hits]) & (term < terms[hits]))
                ]
                terms[hits], distances[hits] = term, n_edits
        return terms, distances

    def _walk(
        self, root: _Node, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (term index, allowed edit count, indices of words within that distance) for terms under ``root``."""
        kind = object if root is self._long_root else np.uint32
        letter_masks = _LetterMasks(codes, starts, lengths, root.longest, kind)
        states = [
            np.full(len(starts), (2 << n_edits) - 1, kind)
            for n_edits in range(root.edits + 1)
        ]
        if obfuscation_only := root is self._short_root:
            substitute_mask = sum(
                letter_masks.of(ord(character)) for character in self._stand_ins
            )
            states[1] = substitute_mask & 2
        stack = [(root, np.arange(len(starts)), states, [])]
        while stack:
            node, active, states, swaps = stack.pop()
            active_lengths = lengths.take(active)
            if node.term != NO_MATCH:
                for n_edits in range(self._edits[node.term] + 1):
                    yield node.term, n_edits, active[
                        (states[n_edits] >> active_lengths) & 1 == 1
                    ]
            for letter, child in node.children.items():
                match_mask = letter_masks.of(letter).take(active)
                if obfuscation_only:
                    next_states = _advance_obfuscated_states(
                        states, match_mask, substitute_mask.take(active)
                    )
                else:
                    next_states = _advance_states(
                        states[: child.edits + 1], swaps, match_mask
                    )
                length_in_range = (active_lengths >= child.shortest) & (
                    active_lengths <= child.longest
                )
                viable = np.flatnonzero(length_in_range & (next_states[-1] > 0))
                if len(viable):
                    # If the word has this letter one position later, the term's next letter may complete a swap.
                    next_swaps = [
                        (state.take(viable) << 2) & match_mask.take(viable)
                        for state in states[: child.edits]
                    ]
                    stack.append(
                        (
                            child,
                            active.take(viable),
                            [state.take(viable) for state in next_states],
                            next_swaps,
                        )
                    )


class _LetterMasks:
    """Cached per-letter bitmasks of the states that each word's automaton can reach by matching that letter."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_length: int,
        kind: type,
    ):
        self._nowhere = np.zeros(len(starts), kind)
        self._masks = {}
        self._letters = [
            np.where(pos < lengths, codes.take(starts + pos, mode="clip"), 0)
            for pos in range(max_length)
        ]

    def of(self, letter: int) -> np.ndarray:
        if letter not in self._masks:
            mask = self._masks[letter] = self._nowhere.copy()
            for pos, letters in enumerate(self._letters):
                mask[letters == letter] |= 2 << pos
        return self._masks[letter]


def _advance_states(
    states: list[np.ndarray], swaps: list[np.ndarray], match_mask: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one letter of a term, allowing a match, deletion, substitution or insertion.

    A match one position earlier in the word completes a transposition in ``swaps``, started by the previous letter.
    """
    next_states = [(states[0] << 1) & match_mask]
    for n_edits, (state, fewer_edits) in enumerate(zip(states[1:], states)):
        swapped = swaps[n_edits] & (match_mask << 1) if swaps else 0
        next_states.append(
            (state << 1) & match_mask
            | fewer_edits
            | (fewer_edits | next_states[-1]) << 1
            | swapped
        )
    return next_states


def _advance_obfuscated_states(
    states: list[np.ndarray], match_mask: np.ndarray, substitute_mask: np.ndarray
) -> list[np.ndarray]:
    """Like ``_advance_states``, but an edit may only replace the letter with a substitute, insert one, or repeat it."""
    exact, obfuscated = (state << 1 for state in states)
    matched = exact & match_mask
    return [
        matched,
        matched
        | obfuscated & match_mask
        | exact & substitute_mask
        | (matched << 1) & (match_mask | substitute_mask),
    ]
