"""Test that full article text is extracted without boilerplate across page layouts. All pages are synthetic."""

import html
import random
import re

import pandas as pd
import pytest

from edgewise.llm import jobs
from edgewise.llm.main_text import extract_main_text
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"

RNG = random.Random(1)
ONE, TWO, THREE, OTHER = (
    " ".join(corpus.generate_prose(RNG, 60).split()) for _ in range(4)
)
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
TEXT = f"{ONE}\n{TWO}\nYes.\n{THREE}"
LINK_LIST_HTML = (
    "<ul>"
    + '<li><a href="/x">Another story, with a long title.</a></li>' * 12
    + "</ul>"
)

CASES = {
    "semantic markup": (
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>"
        "<header><h1>Title</h1><p>By someone</p></header>"
        f"{PARAGRAPHS}<aside><p>{OTHER}</p></aside></article></main><footer><p>{OTHER}</p></footer>",
        f"Title\n{TEXT}",
    ),
    "meaningless class names": (
        f'<div class="a">{LINK_LIST_HTML}</div><div class="b"><p>We use cookies, as all do.</p></div>'
        f'<div class="c"><h1>Title</h1><div class="d">{PARAGRAPHS}</div></div>'
        f'<div class="e">{f"<div><p>{OTHER}</p></div>" * 3}</div><div class="f">© 2020, someone.</div>',
        f"Title\n{TEXT}",
    ),
    "comments longer than the article": (
        '<div class="post"><p>Short.</p></div>'
        f'<div id="readerComments">{f"<article><p>{OTHER}</p></article>" * 9}</div>',
        "Short.",
    ),
    "an article that is open for comments": (
        f'<article class="comments-open"><h1>Title</h1>{PARAGRAPHS}<div class="comments"><p>{OTHER}</div></article>',
        f"Title\n{TEXT}",
    ),
    "lists, tables, quotations and adverts in the text": (
        f"<article><p>{ONE}</p><h2>Part</h2><ul><li>a<li>b</ul><div class='ad-slot'><p>{OTHER}</p></div>"
        f"<table><tr><th>c<td>d<tr><td>e</table><blockquote><p>f</blockquote><form><p>Sign up, now!</form><p>{TWO}",
        f"{ONE}\nPart\na\nb\nc\nd\ne\nf\n{TWO}",
    ),
    "sections": (
        f"<article><h1>Title</h1><p>Lead</p><section><h2>Part</h2>{PARAGRAPHS}</section></article>",
        f"Title\nLead\nPart\n{TEXT}",
    ),
    "chapters whose titles sound like furniture": (
        f'<article><h1>Title</h1>{PARAGRAPHS}<section id="social-impact"><h2>Impact</h2><p>Large.</p></section>'
        f'<h2 id="related-work">Related work</h2><p>None.</p><section id="social-links"><p>Follow us!</p></section>'
        f'<section id="reader-comments"><p>{OTHER}</p></section></article>',
        f"Title\n{TEXT}\nImpact\nLarge.\nRelated work\nNone.",
    ),
    "a heading that links to itself, below a table of contents": (
        f'<article><ul><li><a href="#a">Part</a></ul><h2><a href="#a">Part</a></h2>{PARAGRAPHS}</article>',
        f"Part\n{TEXT}",
    ),
    "parts of an article in wrappers of their own": (
        f'<article><h1>Title</h1><div class="lead"><p>Lead.</p></div>{PARAGRAPHS}'
        "<div><table><tr><td>1<td>2</table></div>"
        '<div class="highlight"><pre>x = 1</pre></div><article><p>First!</p></article></article>',
        f"Title\nLead.\n{TEXT}\n1\n2\nx = 1",
    ),
    "the same without article markup": (
        f'<div class="c"><h1>Title</h1><div><p>Lead.</p></div>{PARAGRAPHS}<div class="highlight"><pre>x = 1</pre></div>'
        '<div class="z"><p>Print this page</p></div></div>',
        f"Title\nLead.\n{TEXT}\nx = 1",
    ),
    "a post's own header": (
        '<div class="site-header"><h1>Site</h1></div><div class="post"><div class="post-header"><h1>Title</h1>'
        f'<p>By someone</p></div><div class="post-body">{PARAGRAPHS}</div></div>',
        f"Title\n{TEXT}",
    ),
    "a table as layout": (
        f"<table><tr><td class=l>{LINK_LIST_HTML}<td class=r>{ONE}<br><br>{TWO}</table>",
        f"{ONE}\n{TWO}",
    ),
    "wrappers named like furniture": (
        f'<form><div class="layout sidebar-left"><div class="has-comments"><h1>Title</h1>{PARAGRAPHS}</div>'
        f'<div class="sidebar"><p>{OTHER}</p></div></div></form>',
        f"Title\n{TEXT}",
    ),
    "a page builder that calls everything a widget": (
        '<div class="builder-widget-wrap"><div class="builder-widget text-editor"><div class="builder-widget-body">'
        f'{PARAGRAPHS}</div></div><div class="builder-widget share-buttons"><p>Share this!</p></div></div>',
        TEXT,
    ),
    "a chapter whose class sounds like furniture": (
        f'<article>{PARAGRAPHS}<div class="social-impact"><h2>Impact</h2><p>{OTHER}</p><p>{ONE}</p><p>{TWO}</p></div>'
        f'<div class="social-follow"><p>Follow us!</p></div><div class="promo-box"><p>{OTHER}</p></div></article>',
        f"{TEXT}\nImpact\n{OTHER}\n{ONE}\n{TWO}",
    ),
    "a long text in a box named like furniture": (
        f'<div class="menu">{LINK_LIST_HTML}</div><div class="modal">{PARAGRAPHS * 4}</div><div class="copyright">Ours.</div>',
        "\n".join([TEXT] * 4),
    ),
    "a sidebar longer than the article": (
        f'<article><h1>Title</h1><p>Short.</p></article><div class="sidebar wide">{PARAGRAPHS * 4}</div>',
        "Title\nShort.",
    ),
    "nothing but a notice": (f'<div class="cookie-banner"><p>{OTHER}</p></div>', ""),
    "references, white space and inline markup": (
        '<p>\n A&amp;B &lt;i&gt;  &#233;&#xE9;&nbsp;un<b>broken</b> <a title="1 > 0" href=x>link</a>, 1 < 2. </p>',
        "A&B <i> éé unbroken link, 1 < 2.",
    ),
    "scripts, comments and hidden text": (
        '<!DOCTYPE html><head><title>T</title><style>p{}</style><SCRIPT>a="</p><p>x"</SCRIPT></head>'
        "<p>Seen<!-- <p>no</p> --><span hidden>no</span><button>no</button>.</p>"
        "<div style='display: none'><p>no</p></div>",
        "Seen.",
    ),
    "unclosed and stray tags": (
        "</div><article><p><b>One.<br><p>Two.</i></p><p>Three.<a href='",
        "One.\nTwo.\nThree.",
    ),
    "no article": (
        f"<nav>{LINK_LIST_HTML}</nav>{LINK_LIST_HTML}<footer>{OTHER}</footer>",
        "",
    ),
    "a huge character number": ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
    "very deep": ("<div>" * 20_000 + "Deep.", "Deep."),
    "very long": (PARAGRAPHS * 1_000, "\n".join([TEXT] * 1_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = corpus.table(
        spark,
        [
            (page_id, name, page)
            for page_id, (name, (page, _)) in enumerate(CASES.items())
        ],
        PAGE_SCHEMA,
    )
    return corpus.collect_by_id(extract_main_text(pages), "url")


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_layout(extracted, name):
    assert extracted[name].text == CASES[name][1] and extracted[name].n_chars == len(
        CASES[name][1]
    )


def test_handles_edge_case_rows(spark):
    duplicates_df = corpus.table(spark, [(None, None, "<p>😀.")] * 2, PAGE_SCHEMA)
    pages = corpus.with_conflicting_columns(duplicates_df, ["text", "n_chars"])
    assert (
        list(map(tuple, extract_main_text(pages).collect()))
        == [(None, None, "😀.", 2)] * 2
    )
    assert extract_main_text(corpus.table(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    def extract_article_text(page):
        parts = re.split(
            r"</?(?:h1|p|br)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id")["html"]
    actual = {
        row.page_id: row.text for row in jobs.page_texts(spark, sample_dir).collect()
    }
    assert actual == pages.map(extract_article_text).to_dict()
