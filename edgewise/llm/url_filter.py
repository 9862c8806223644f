"""Allow or block URLs by the longest matching rule, falling back to the purity of the path's template.

Verdicts are computed once per distinct (host, path), using only DataFrame operations.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.joins import skew_join
from edgewise.llm.url_templates import TemplateSettings, learn_templates
from edgewise.runtime import with_join_hint, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path, from the first ``://`` up to the query or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _match_rules(paths_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, path, rule, ruling) with the longest matching rule for each path. Unmatched paths are omitted."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _lower_ascii("host").alias("domain"),
        F.col("path").alias("prefix"),
        F.col("verdict").alias("ruling"),
    )
    rules = rules.dropna().distinct()
    n_bytes, max_labels = rules.selectExpr(
        "coalesce(sum(64 + octet_length(domain || prefix)), 0)",
        r"coalesce(max(size(split(domain, '\\.'))), 1)",
    ).first()
    suffixes_expr = f"transform(sequence(1, least(size(labels), {max_labels})), n -> array_join(slice(labels, -n, n), '.'))"
    host_labels_df = paths_df.withColumn("labels", F.split("host", r"\."))
    domains_df = host_labels_df.selectExpr(
        "host", "path", f"explode({suffixes_expr}) AS domain"
    )
    matches_df = domains_df.join(with_join_hint(rules, n_bytes), "domain").filter(
        "startswith(path, prefix)"
    )
    priority_expr = "struct(length(domain || prefix) AS size, length(domain) AS depth, ruling, domain || prefix AS rule)"
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.expr(f"max({priority_expr}) AS best")
    )
    return best_match_df.select("host", "path", "best.rule", "best.ruling")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    unwanted: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each input row.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to the longer host, then to ``block``. Rules with a null field or an unknown
    verdict are ignored.

    If no rule matches, the page is blocked when its template is rejected. Templates are learned from ``unwanted``, a
    boolean column that is null for unlabelled pages. An unlabelled page takes its label from its matching rule, if any.

    A null or malformed URL has an empty host and path. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input gives an empty result.
    """
    label = (F.lit(None) if unwanted is None else unwanted).cast("boolean")
    parsed_df = pages.select(
        F.col(id_column).alias("id"),
        *parse_host_and_path(url_column),
        label.alias("unwanted"),
    )
    count_exprs = [
        "count(*) AS n_pages",
        "count(unwanted) AS n_given",
        "count_if(unwanted) AS n_given_unwanted",
    ]
    paths_df = materialize(
        parsed_df.groupBy("host", "path").agg(*map(F.expr, count_exprs))
    )
    labelled_df = paths_df.join(
        _match_rules(paths_df, rules), ["host", "path"], "left"
    ).selectExpr(
        "host",
        "path",
        "n_pages",
        "rule",
        "ruling",
        "if(ruling IS NULL, n_given, n_pages) AS n_labelled",
        f"n_given_unwanted + if(ruling <=> '{BLOCK}', n_pages - n_given, 0) AS n_unwanted",
    )
    verdict = F.coalesce(
        "ruling", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    verdicts_df = learn_templates(materialize(labelled_df), settings)
    verdicts_df = materialize(
        verdicts_df.select(
            "host", "path", "n_pages", "rule", verdict, "template", "purity"
        )
    )
    return skew_join(
        parsed_df.drop("unwanted"), verdicts_df, ["host", "path"], "n_pages"
    ).withColumnRenamed("id", id_column)
