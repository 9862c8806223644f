"""Tests for URL filtering by explicit rules, with learned templates as the fallback. All hosts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgewise.llm.jobs import URL_RULES
from edgewise.llm.url_filter import filter_urls
from tests.llm import corpus

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, spam boolean"

URL_RULE_CASES = {
    "https://WWW.Example.com/en/A?x=/1#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "x://a.net/es/://b.com/": ("a.net", "/es/://b.com/", "net/es/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
    "http://a.net?/es/": ("a.net", "", None, "allow"),
    "a.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.org" + "/x" * 20_000: ("a.org", "/x" * 20_000, None, "allow"),
}


@pytest.fixture(scope="module")
def rules(spark):
    return corpus.table(
        spark,
        [tuple(rule.values()) for rule in URL_RULES] + [(None, "/", "block")],
        RULES,
    )


def test_rules_handle_edge_case_urls(spark, rules):
    rows = [(k, url, None) for k, url in enumerate(URL_RULE_CASES)] + [
        (None, None, None)
    ] * 2
    pages_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, PAGES), ["id", "host", "path", "rule", "unwanted"]
    )
    result_df = filter_urls(pages_df, rules)
    actual = (
        result_df.select("page_id", "host", "path", "rule", "verdict")
        .orderBy(F.asc_nulls_last("page_id"))
        .collect()
    )
    assert [row[1:] for row in actual] == [
        *URL_RULE_CASES.values(),
        URL_RULE_CASES[None],
        URL_RULE_CASES[None],
    ]


def test_templates_propagate_labels_to_unlabelled_pages(spark, rules):
    names = "ann bob cyd dee eve fay gus hal".split()
    labelled = [
        (f"forum.org/user/{name}/ads/{k}", True) for k, name in enumerate(names)
    ]
    labelled += [
        (f"forum.org/user/{name}/posts/{k}", False) for k, name in enumerate(names)
    ]
    labelled += [
        (f"shop.org/{language}/item/{k}", k == 0)
        for language in ("de", "fr", "it")
        for k in range(5)
    ]
    labelled += [
        (f"shop.org/{language}/click/{k}", True)
        for language in ("de", "fr", "it")
        for k in range(2)
    ]
    labelled += [("once.org/page/1", True)] + [
        (f"ruled.com/go/{k}", True) for k in range(9)
    ]
    expected = {
        "forum.org/user/zoe/ads/77": ("/user/*/ads/{n}", "block"),
        "forum.org/user/zoe/posts/77": ("/user/*/posts/{n}", "allow"),
        # This template has enough labels only after the language branches are merged.
        "shop.org/it/click/9": ("/{any}/click/{n}", "block"),
        "shop.org/it/item/9": ("/{any}/item/{n}", "allow"),
        "once.org/page/2": ("/*/{n}", "allow"),
        "other.org/user/0a1b2c3d-4e5f-6789": ("/*/{id}", "allow"),
        "ruled.com/go/9": ("/go/{n}", "allow"),
    }
    rows = [
        (k, f"http://{url}", spam)
        for k, (url, spam) in enumerate([*dict.fromkeys(expected).items(), *labelled])
    ]
    actual = corpus.collect_by_id(
        filter_urls(corpus.table(spark, rows, PAGES), rules, F.col("spam")), "page_id"
    )
    assert {
        url: (actual[k].template, actual[k].verdict) for k, url in enumerate(expected)
    } == expected


def test_rare_segment_rules_do_not_leak_to_siblings_and_deep_paths_are_templated(
    spark, rules
):
    rule_urls = [
        f"a.net/{language}/{k}" for language in ("es", "fr") for k in (1, 1, 2, 2)
    ]
    deep_urls = ["b.org" + f"/x/{name}" * 20 for name in ("ann", "bob", "cyd")]
    rows = [
        (k, f"http://{url}", None)
        for k, url in enumerate(["a.net/de/503", *deep_urls, *rule_urls])
    ]
    actual = corpus.collect_by_id(
        filter_urls(corpus.table(spark, rows, PAGES), rules), "page_id"
    )
    assert (actual[0].template, actual[0].verdict) == (
        actual[4].template,
        "allow",
    ) and actual[0].purity > 0.9
    assert actual[1].template == "/x/*" * 20


def test_merged_branches_pool_subtree_labels(spark, rules):
    # Each section has one label per language, so the spam sections only merge once their labels are pooled.
    labelled = [
        f"{language}/{section}/1"
        for language in ("de", "fr", "it")
        for section in ("ads", "buy", "win")
    ]
    rows = [
        (0, "http://shop.org/it/win/2", None),
        *((1, f"http://shop.org/{path}", True) for path in labelled),
    ]
    actual = corpus.collect_by_id(
        filter_urls(corpus.table(spark, rows, PAGES), rules, F.col("spam")), "page_id"
    )
    assert (actual[0].template, actual[0].verdict) == ("/{any}/{any}/{n}", "block")


def reference_templates(pages):
    """Map each path to its expected template, given the (path, label) pairs for a single host."""
    path_segments = {
        path: re.sub("[0-9]+", "{n}", path).split("/") for path, _ in pages
    }
    support = Counter(
        key for segments in path_segments.values() for key in enumerate(segments)
    )
    templates = {
        path: [
            part if support[depth, part] >= 3 or part in ("", "{n}") else "*"
            for depth, part in enumerate(segments)
        ]
        for path, segments in path_segments.items()
    }

    def merge_segment(segments, depth):
        labelled = [
            (templates[path], label) for path, label in pages if label is not None
        ]
        siblings = [
            (parts[depth], label)
            for parts, label in labelled
            if parts[:depth] == segments[:depth] and len(parts) > depth
        ]
        label_counts = Counter(part for part, _ in siblings if part)
        siblings = [
            (part, label) for part, label in siblings if label_counts[part] >= 3
        ]
        branch, others = (
            [
                label
                for part, label in siblings
                if (part == segments[depth]) == in_branch
            ]
            for in_branch in (True, False)
        )
        if not branch or not others:
            return segments[depth]
        pooled_rate = sum(branch + others) / len(branch + others)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(branch) + 1 / len(others))
        )
        return (
            "{any}"
            if abs(sum(branch) / len(branch) - sum(others) / len(others))
            <= 2 * std_error
            else segments[depth]
        )

    for depth in range(max(map(len, templates.values()))):
        merged_segments = {
            path: merge_segment(parts, depth)
            for path, parts in templates.items()
            if len(parts) > depth
        }
        for path, segment in merged_segments.items():
            templates[path][depth] = segment
    return {path: "/".join(parts) for path, parts in templates.items()}


def test_templates_and_purities_match_reference_implementation(spark, rules):
    def compute_smoothed_rate(labels, prior):
        non_null_labels = [label for label in labels if label is not None]
        return (sum(non_null_labels) + 2 * prior) / (len(non_null_labels) + 2)

    rng, pages = random.Random(8), []
    for _ in range(300):
        parts = [
            rng.choice(["ads", "news", "shop", "7", "42", "", *corpus.words(rng, 1)])
            for _ in range(3)
        ]
        label = rng.choice([None, rng.random() < (0.9 if "ads" in parts else 0.1)])
        pages.append(
            (
                rng.choice(["a.org", "a.org", "b.org"]),
                "/" + "/".join(parts[: rng.randint(1, 3)]),
                label,
            )
        )
    rows = [
        (k, f"http://{host}{path}", label)
        for k, (host, path, label) in enumerate(pages)
    ]
    by_host = {
        host: [page[1:] for page in pages if page[0] == host]
        for host in ("a.org", "b.org")
    }
    templates = {
        host: reference_templates(host_pages) for host, host_pages in by_host.items()
    }
    for row in filter_urls(
        corpus.table(spark, rows, PAGES), rules, F.col("spam")
    ).collect():
        prior = compute_smoothed_rate(
            (label for _, label in by_host[row.host]),
            compute_smoothed_rate((page[2] for page in pages), 0.5),
        )
        template_labels = (
            label
            for path, label in by_host[row.host]
            if templates[row.host][path] == row.template
        )
        assert (row.template, row.purity) == (
            templates[row.host][row.path],
            pytest.approx(compute_smoothed_rate(template_labels, prior)),
        )


def test_handles_empty_tables(spark, rules):
    assert filter_urls(corpus.table(spark, [], PAGES), rules).collect() == []
    result_df = filter_urls(
        corpus.table(spark, [(1, "http://a.net/es/", None)], PAGES),
        corpus.table(spark, [], RULES),
    )
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [(None, "allow")]
