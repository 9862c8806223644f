"""A chat template defined as a grammar, with a renderer and the canonical parser for formatted text.

    conversation = turn*
    turn         = opening role separator text closing

A role ends at the first separator and a text at the first closing, and neither may contain a control string. Ambiguous
content is escaped by writing the first character of each conflicting string as a reference: ``&#60;|im_end|>``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from edgewise.errors import EdgewiseError


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn. Its text spans offsets ``start`` to ``end``, and the next turn begins at ``after``."""

    turn: Turn
    start: int
    end: int
    after: int


class RenderedConversation(NamedTuple):
    """A formatted text, its parsed turns, and the number of turns that required escaping."""

    text: str
    turns: list[ParsedTurn]
    n_escaped: int


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters, and the ``controls``: strings that a tokenizer would treat as special tokens."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def __post_init__(self):
        tokens = (*self._reserved, self.separator)
        if not all(tokens):
            raise EdgewiseError(
                "a template's marks and control strings cannot be empty"
            )
        for token in tokens:
            if (
                "&" in token
                or ";" in token
                or any(token in reference for reference in self._references)
            ):
                raise EdgewiseError(
                    f"{token!r} could not be told from an escaped character"
                )

    @cached_property
    def _reserved(self) -> tuple[str, ...]:
        return (self.opening, self.closing, *self.controls)

    @cached_property
    def _references(self) -> dict[str, str]:
        """The character references that the parser resolves. All others are treated as literal text."""
        return {
            _to_char_reference(token[0]): token[0]
            for token in (*self._reserved, self.separator, "&")
        }

    @cached_property
    def _reference_pattern(self) -> re.Pattern:
        return re.compile(_regex_alternation(list(self._references)))

    def unescape(self, escaped_text: str) -> str:
        """Resolve the character references in a formatted role or text."""
        return self._reference_pattern.sub(
            lambda match: self._references[match[0]], escaped_text
        )

    def _escape(self, content: str, delimiter: str) -> str:
        """Escape conflicting strings, including any that start in ``content`` and end in the trailing ``delimiter``."""
        conflict_pattern = f"(?s)(?={_regex_alternation([*self._reserved, delimiter, *self._references])})."

        def escape_match(match: re.Match) -> str:
            return (
                _to_char_reference(match[0])
                if match.start() < len(content)
                else match[0]
            )

        return re.sub(conflict_pattern, escape_match, content + delimiter).removesuffix(
            delimiter
        )

    def _write(self, turn: Turn, should_escape: bool) -> str:
        role = self._escape(turn.role, self.separator) if should_escape else turn.role
        text = self._escape(turn.text, self.closing) if should_escape else turn.text
        return f"{self.opening}{role}{self.separator}{text}{self.closing}"

    def _parse_turn(self, text: str, position: int) -> ParsedTurn | None:
        """Parse the turn that begins at ``position``, or return None if it is malformed."""
        if not text.startswith(self.opening, position):
            return None
        role_start = position + len(self.opening)
        if (role_end := text.find(self.separator, role_start)) < 0:
            return None
        start = role_end + len(self.separator)
        if (end := text.find(self.closing, start)) < 0:
            return None
        fields = text[role_start:role_end], text[start:end]
        if any(token in field for field in fields for token in self._reserved):
            return None
        return ParsedTurn(
            Turn(*map(self.unescape, fields)), start, end, end + len(self.closing)
        )

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse a formatted text into turns without backtracking. Raises ``EdgewiseError`` on malformed text."""
        turns, position = [], 0
        while position < len(text):
            if (parsed := self._parse_turn(text, position)) is None:
                raise EdgewiseError(
                    f"no well-formed turn begins at character {position}"
                )
            turns.append(parsed)
            position = parsed.after
        return turns

    def render(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render text that parses back to exactly ``turns``, escaping only the turns that would not round-trip.

        After a conflict the parser restarts at the next turn, so a single pass finds all conflicts.
        """
        escaped_indices: set[int] = set()
        while True:
            rendered_turns = [
                self._write(turn, index in escaped_indices)
                for index, turn in enumerate(turns)
            ]
            text, offsets = "".join(rendered_turns), list(
                accumulate(map(len, rendered_turns), initial=0)
            )
            parsed_turns = [self._parse_turn(text, offset) for offset in offsets[:-1]]
            conflicts = {
                index
                for index, parsed in enumerate(parsed_turns)
                if parsed is None
                or (parsed.turn, parsed.after) != (turns[index], offsets[index + 1])
            }
            if not conflicts:
                return RenderedConversation(text, parsed_turns, len(escaped_indices))
            if conflicts <= escaped_indices:
                raise EdgewiseError(
                    f"the template cannot express the turn {turns[min(conflicts)]!r:.200}"
                )
            escaped_indices |= conflicts


CHAT_ML = ChatTemplate()
