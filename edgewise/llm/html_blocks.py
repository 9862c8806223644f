"""Parse HTML into text blocks in document order, each with its tag path. Single-pass and tolerant of malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Matches, in order: comments, elements whose content is not page text, declarations, and ordinary tags.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*(?:>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe an element's state or topic rather than its purpose, such as "has-sidebar".
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Layout containers group parts of a page, whereas other block elements structure text.
CONTAINER_TAGS = frozenset("article body center div form main section".split())
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Implicit in every page, even if omitted from the markup.
DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}


@dataclass(eq=False)
class TagPath:
    """The path from the root to a block element. ``names`` holds the tokens of its class, id and role attributes."""

    tag: str = "body"
    names: frozenset[str] = frozenset()
    parent: "TagPath | None" = None
    container: "TagPath | None" = None
    depth: int = 0

    def child(self, tag: str, names: frozenset[str]) -> "TagPath":
        return TagPath(
            tag,
            names,
            self,
            self if self.tag in CONTAINER_TAGS else self.container,
            self.depth + 1,
        )


class TextBlock(NamedTuple):
    """A run of text between block boundaries. Inline markup belongs to the enclosing block."""

    path: TagPath
    text: str
    n_linked: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    linked: bool
    silent: bool


def _words(attribute_value: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_value)
        )
    )


def _parse_element_attributes(
    tag: str, attributes: str, layout_names: frozenset[str]
) -> tuple[frozenset[str], bool, str | None]:
    """Return an element's name tokens, whether it is hidden, and its link target.

    A heading or section id is usually a slug of its title, so it is used only if all its tokens are in ``layout_names``.
    """
    if not attributes:
        return frozenset(), False, None
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _words(f"{attrs.get('class', '')} {attrs.get('role', '')}")
    id_names = _words(attrs.get("id", ""))
    is_anchor = (
        tag in HEADING_TAGS or "section" in (tag, *names)
    ) and not id_names <= layout_names
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return (
        names if is_anchor else names | id_names,
        bool(is_hidden),
        attrs.get("href") if tag == "a" else None,
    )


class _PageParser:
    def __init__(self, ignored_names: frozenset[str], layout_names: frozenset[str]):
        root = TagPath()
        self.paths = {(None, "body", root.names): root}
        self.blocks = []
        self._silent_names = ignored_names
        self._layout_names = layout_names
        self._open = [_OpenElement("body", root, False, False)]
        self._n_open = Counter()
        self._pieces, self._n_linked = [], 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].silent:
            self._pieces.append(decode_char_references(raw_text))
            self._n_linked += len(self._pieces[-1].strip()) * self._open[-1].linked

    def end_block(self) -> None:
        if self._pieces and not self._open[-1].silent:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(
                    TextBlock(self._open[-1].path, text, min(self._n_linked, len(text)))
                )
            self._pieces, self._n_linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open[-1].path.tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.end(open_tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/"))
        ):
            return
        names, is_hidden, href = _parse_element_attributes(
            tag, attributes, self._layout_names
        )
        _, path, in_link, is_ignored = self._open[-1]
        if tag in BLOCK_TAGS:
            path = self.paths.setdefault((path, tag, names), path.child(tag, names))
        elif tag in IGNORED_TAGS or names & self._silent_names:
            is_ignored = True
        is_link = href is not None and not (
            href.startswith("#") and path.tag in HEADING_TAGS
        )
        self._open.append(
            _OpenElement(tag, path, in_link or is_link, is_ignored or is_hidden)
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. An inline tag cannot close a block."""
        while self._n_open[tag] and (
            tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
        ):
            if self._close() == tag:
                return

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close()
        self.end_block()

    def _close(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag


def decode_char_references(raw_text: str) -> str:
    """Decode HTML character references. Out-of-range code points become U+FFFD."""
    if "&" not in raw_text:
        return raw_text
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))


def extract_blocks(
    page: str,
    ignored_names: frozenset[str] = frozenset(),
    layout_names: frozenset[str] = frozenset(),
) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (parents first) and visible blocks, skipping inline elements matching ``ignored_names``."""
    parser = _PageParser(ignored_names, layout_names)
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.finish()
    return list(parser.paths.values()), parser.blocks
