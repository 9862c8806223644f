"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article paragraphs share a tag path and, unlike menus and notices, are long and heavily punctuated. Each path is scored
on its text length and punctuation count, both in total and per block. Smoothing propagates scores to nearby paths in
related containers, which retains headings, lists and tables, and a threshold then selects the content paths.
The top-scoring path also identifies the article container, whose other blocks are kept unless clearly unrelated.
Boilerplate class names such as "widget" downweight the paths below them, but enough body text offsets the penalty.

Each page is processed independently, so there is no shuffle and large sites do not cause skew.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    TagPath,
    extract_blocks,
)
from edgewise.llm.text import map_texts

# Tags, and tokens in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended "
    "related share sharing sidebar signup social subscribe toolbar widget".split()
)
# Tokens that indicate article content, and tokens that describe an element's position rather than its topic.
ARTICLE_NAMES = frozenset("article content entry post story".split())
POSITION_NAMES = frozenset(
    "area articles bar block bottom box buttons container form icons left links list main panel posts reader right "
    "section site slot stories top user wrapper".split()
)
LAYOUT_NAMES = BOILERPLATE_NAMES | COMMENT_NAMES | ARTICLE_NAMES | POSITION_NAMES
DISPLAY_TAGS = frozenset("blockquote figure pre table".split())

SCORE_THRESHOLD = 0.3
MAX_LINK_DENSITY = 0.5
SMOOTHING_RADIUS = 6
SMOOTHING_WIDTH = 4.0
# Decay factors applied during smoothing when exiting a container, entering one, or passing through one that is just
# a section of the article or lies between the text and its headline.
CONTAINER_EXIT_DECAY = 0.1
CONTAINER_ENTRY_DECAY = 0.2
PASS_THROUGH_DECAY = 0.8
# Score multipliers for paths outside the page's article markup, and outside the headline's container.
OUTSIDE_ARTICLE_WEIGHT = 0.02
OUTSIDE_HEADLINE_WEIGHT = 0.2
# Score multipliers for paths under a layout-only name like "social-links", and under a partial match like "social-impact".
BOILERPLATE_NAME_WEIGHT = 0.05
PARTIAL_BOILERPLATE_NAME_WEIGHT = 0.5
# Roughly the score of a long paragraph. Minimum baseline for boilerplate-named paths, even on a page with no other text.
BODY_TEXT_THRESHOLD = 5_000

_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？،।]")
_KERNEL = [
    math.exp(-((distance / SMOOTHING_WIDTH) ** 2) / 2)
    for distance in range(SMOOTHING_RADIUS + 1)
]


def _with_descendants(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all their descendants."""
    result = set(roots)
    for path in paths:
        if path.parent in result:
            result.add(path)
    return result


def _with_ancestors(paths: list[TagPath], targets: set[TagPath]) -> set[TagPath]:
    """Return ``targets`` and all their ancestors."""
    result = set(targets)
    for path in reversed(paths[1:]):
        if path in result:
            result.add(path.parent)
    return result


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main") or path.names == {"main"}


def _find_boilerplate(
    paths: list[TagPath], blocks: list[TextBlock]
) -> tuple[set[TagPath], set[TagPath]]:
    """The paths that the markup declares to be no article, and the elements that are only named like furniture.

    What merely wraps the article is neither. Reader comments count as declared, since no ratio tells them from it.
    """
    has_headline = _with_ancestors(paths, {path for path in paths if path.tag == "h1"})
    lengths = Counter()
    has_landmark = has_headline | _with_ancestors(
        paths, set(filter(_is_article, paths))
    )
    for block in blocks:
        lengths[block.path] += len(block.text)
    for path in reversed(paths[1:]):
        lengths[path.parent] += lengths[path]
    in_article = _with_descendants(paths, set(filter(_is_article, paths)))
    headers = set()
    boilerplate = set()
    named_boilerplate = set()
    for path in paths:
        is_header = path.tag == "header" or path.names & (
            BOILERPLATE_NAMES | COMMENT_NAMES
        ) == {"header"}
        if is_header and (path.parent in in_article or path.names & ARTICLE_NAMES):
            headers.add(path)
        elif path.tag in BOILERPLATE_TAGS:
            boilerplate.add(path)
        elif path.tag == "form" or path.names & BOILERPLATE_NAMES:
            if path not in has_landmark or 2 * lengths[path] <= lengths[paths[0]]:
                (boilerplate if path.tag == "form" else named_boilerplate).add(path)
        if path.names & COMMENT_NAMES and path not in has_headline:
            boilerplate.add(path)
    # Within an article's own header, keep only the headings.
    return (
        _with_descendants(paths, boilerplate)
        | {
            path
            for path in _with_descendants(paths, headers)
            if path.tag not in HEADING_TAGS
        },
        named_boilerplate,
    )


def _score_paths(blocks: list[TextBlock]) -> dict[TagPath, float]:
    """Score each path as the square root of the product of its four features, skipping link-heavy paths except ``<h1>``."""
    blocks_by_path, scores = defaultdict(list), {}
    for block in blocks:
        blocks_by_path[block.path].append(block)
    for path, path_blocks in blocks_by_path.items():
        length = sum(len(block.text) for block in path_blocks)
        link_length = sum(block.n_linked for block in path_blocks)
        punctuation = 1 + sum(
            len(_PUNCTUATION.findall(block.text)) for block in path_blocks
        )
        if link_length <= MAX_LINK_DENSITY * length or path.tag == "h1":
            scores[path] = math.sqrt(
                length
                * (length / len(path_blocks))
                * punctuation
                * (punctuation / len(path_blocks))
            )
    return scores


def _downweight_outside_article(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Downweight paths outside the article markup and outside the headline's container, if that region has body text."""
    articles = {path for path in paths if path.tag == "article"}
    headline_containers = {path.container for path in scores if path.tag == "h1"}
    headline_articles = articles & headline_containers
    for roots, weight in (
        (headline_articles or set(filter(_is_article, paths)), OUTSIDE_ARTICLE_WEIGHT),
        (headline_containers, OUTSIDE_HEADLINE_WEIGHT),
    ):
        region = _with_descendants(paths, roots)
        if any(path in region and path.tag not in HEADING_TAGS for path in scores):
            scores = {
                path: score * (1 if path in region else weight)
                for path, score in scores.items()
            }
    return scores


def _filter_named_boilerplate(
    paths: list[TagPath], scores: dict[TagPath, float], named_boilerplate: set[TagPath]
) -> dict[TagPath, float]:
    """Drop each ``named_boilerplate`` element unless one of its paths still meets the threshold after downweighting."""
    weights = {}
    for path in paths:
        weight = (
            1
            if path not in named_boilerplate
            else (
                BOILERPLATE_NAME_WEIGHT
                if path.names <= LAYOUT_NAMES
                else PARTIAL_BOILERPLATE_NAME_WEIGHT
            )
        )
        weights[path] = min(weight, weights.get(path.parent, 1))
    baseline = max(
        [
            BODY_TEXT_THRESHOLD,
            *(score for path, score in scores.items() if weights[path] == 1),
        ]
    )
    weighted_scores = _downweight_outside_article(
        paths, {path: weights[path] * score for path, score in scores.items()}
    )
    retained = _with_ancestors(
        paths,
        {
            path
            for path, score in weighted_scores.items()
            if score >= SCORE_THRESHOLD * baseline
        },
    )
    dropped = _with_descendants(paths, named_boilerplate - retained)
    return {path: score for path, score in scores.items() if path not in dropped}


def _container_proximity(source: TagPath, target: TagPath) -> float:
    """Return 1 if ``target`` is directly in the container of ``source``, decaying with each container in between."""
    source_node = source.container or source
    target_node = target.container or target
    proximity = CONTAINER_ENTRY_DECAY if target.tag in CONTAINER_TAGS else 1.0
    while (
        source_node is not target_node
        and source_node is not target
        and proximity > CONTAINER_EXIT_DECAY**2
    ):
        if source_node.depth >= target_node.depth:
            crossed = source_node
            source_node = source_node.container
            decay = CONTAINER_EXIT_DECAY
        else:
            crossed = target_node
            target_node = target_node.container
            decay = CONTAINER_ENTRY_DECAY
        is_article_section = (
            crossed.tag == "section" and crossed.parent.tag == "article"
        )
        proximity *= (
            PASS_THROUGH_DECAY if is_article_section or target.tag == "h1" else decay
        )
    return 1.0 if source.container is target else proximity


def _smooth_scores(
    runs: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Smooth path scores with a Gaussian kernel. ``runs`` holds the path of each run of consecutive blocks.

    Each path gets the greater of its own score and the best combined contribution from both sides of any of its runs.
    """

    def max_contribution(target: TagPath, neighbours: list[TagPath]) -> float:
        weighted_neighbours = (
            (weight, path)
            for weight, path in zip(_KERNEL[1:], neighbours)
            if path is not target
        )
        return max(
            (
                weight * _container_proximity(path, target) * scores[path]
                for weight, path in weighted_neighbours
            ),
            default=0,
        )

    smoothed = dict(scores)
    for i, path in enumerate(runs):
        before = runs[max(i - SMOOTHING_RADIUS, 0) : i][::-1]
        after = runs[i + 1 : i + 1 + SMOOTHING_RADIUS]
        smoothed[path] = max(
            smoothed[path],
            max_contribution(path, before) + max_contribution(path, after),
        )
    return smoothed


def _collect_article_blocks(
    paths: list[TagPath],
    blocks: list[TextBlock],
    selected: set[TagPath],
    best_path: TagPath,
) -> list[TextBlock]:
    """Return the blocks on the ``selected`` paths, plus the other blocks of the article that contains ``best_path``.

    An ``<article>`` is included in full, except for nested articles. A generic container may also hold unrelated
    content, so only the gaps between selected blocks are filled, and any later code, tables and quotations are added.
    """
    ancestors = _with_ancestors(paths, {best_path})
    articles = [path for path in paths if path.tag == "article"]
    enclosing_article = [path for path in articles if path in ancestors][-1:]
    headline_containers = [
        path.container
        for path in paths
        if path.tag == "h1" and path in selected and path.container in ancestors
    ]
    region = _with_descendants(
        paths,
        {
            (
                enclosing_article
                or headline_containers
                or [best_path.container or best_path]
            )[0]
        },
    ) - _with_descendants(paths, set(articles) - ancestors)
    display_paths = _with_descendants(
        paths,
        {path for path in region if path.tag in DISPLAY_TAGS and path not in ancestors},
    )
    selected_indices = [i for i, block in enumerate(blocks) if block.path in selected]
    first = selected_indices[0]
    last = selected_indices[-1]

    def is_article_block(index: int, path: TagPath) -> bool:
        return path in region and (
            bool(enclosing_article)
            or first < index < last
            or (first < index and path in display_paths)
        )

    return [
        block
        for i, block in enumerate(blocks)
        if block.path in selected or is_article_block(i, block.path)
    ]


def _extract_article_text(page: str) -> str:
    paths, blocks = extract_blocks(page, ADVERT_NAMES, LAYOUT_NAMES)
    boilerplate, named_boilerplate = _find_boilerplate(paths, blocks)
    raw_scores = _score_paths(
        [block for block in blocks if block.path not in boilerplate]
    )
    if not (
        scores := _downweight_outside_article(
            paths, _filter_named_boilerplate(paths, raw_scores, named_boilerplate)
        )
    ):
        return ""
    blocks = [block for block in blocks if block.path in scores]
    smoothed = _smooth_scores(
        [path for path, _ in groupby(block.path for block in blocks)], scores
    )
    best_path = max(scores, key=scores.get)
    selected = {
        path
        for path, score in smoothed.items()
        if score >= SCORE_THRESHOLD * scores[best_path]
    }
    return "\n".join(
        block.text
        for block in _collect_article_blocks(paths, blocks, selected, best_path)
    )


def main_text(html: Column | str) -> Column:
    """Extract the article text from a full HTML page, one block per line in document order.

    Entities are decoded, whitespace is collapsed, and a ``<br>`` ends a block. Returns an empty string if the page is
    null, empty or has no article.
    """
    return map_texts(
        html,
        lambda pages: pa.array(map(_extract_article_text, pages), pa.string()),
        "string",
    )


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column with the extracted ``text`` and its length, ``n_chars``.

    Existing columns with those names are overwritten. Other columns, their nulls and duplicate rows are preserved.
    Empty input returns an empty DataFrame.
    """
    extracted_df = pages.withColumn("text", main_text(html_column)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return extracted_df if html_column == "text" else extracted_df.drop(html_column)
