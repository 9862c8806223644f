"""Learn a tree of URL path templates per host, using only DataFrame operations.

1. Replace a segment with a wildcard if it is a number or an ID, or if few of the host's paths have it at that depth.
2. Merge sibling branches with similar unwanted-page rates, top-down. Their subtrees are merged too, so deeper branches
   are compared on the pooled labels.
3. Compute each template's purity: its unwanted-page rate, smoothed towards the host's rate, which is in turn smoothed
   towards the global rate.

Each pass handles all depths, at a cost proportional to path length. Only counts are aggregated, and hot keys use a
broadcast join, so no host or template is ever collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.sql import aliased_columns
from edgewise.joins import skew_join
from edgewise.runtime import join_group_summary, materialize

VARIABLE, MERGED = "*", "{any}"

_ID_PATTERN = r"(?i)(?<![0-9a-z])(?=[a-f-]{0,36}[0-9])(?=[0-9-]{0,36}[a-f])[0-9a-f-]{12,}(?![0-9a-z])"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for keeping segments, merging branches and rejecting templates."""

    # A segment stays literal if at least this many distinct paths of the host have it at the same depth.
    min_support: int = 3
    # A branch is merged if it has at least min_labels labels and is within max_deviation standard errors of its siblings.
    min_labels: int = 3
    max_deviation: float = 2.0
    # Pseudo-count that shrinks a rate towards its prior (the host or global rate).
    smoothing: float = 2.0
    # A template is rejected at or above this purity, given at least ``min_labels`` labels. If it covers rare segments,
    # the labels must come from that many distinct shapes, since labels on one or two segments don't generalise.
    min_purity: float = 0.8


def _normalise_path(path: str) -> Column:
    """Replace IDs and numbers in the path with placeholders. The result is the path's ``shape``."""
    return F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _reassemble_paths(segments: DataFrame, segment: Column) -> DataFrame:
    """Aggregate back to one row per host and shape, collecting ``segment`` in depth order."""
    ordered = F.sort_array(F.collect_list(F.struct("depth", segment.alias("segment"))))
    by_shape = segments.groupBy("host", "shape", "n_paths", "n_labelled", "n_unwanted")
    return by_shape.agg(
        ordered["segment"].alias("segments"),
        F.bool_or(F.col("segment") == VARIABLE).alias("is_open"),
    )


def _generalise_segments(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Explode shapes to one row per segment, replacing rare segments with a wildcard and ``shape`` with its hash."""
    hashed = shapes.withColumns(
        {"segments": F.split("shape", "/"), "shape": F.xxhash64("shape")}
    )
    segments = hashed.select(
        *shapes.columns, F.posexplode("segments").alias("depth", "segment")
    )
    keys = ["host", "depth", "segment"]
    support = segments.groupBy(*keys).agg(
        F.sum("n_paths").alias("support"), F.count("*").alias("asked")
    )
    segments = skew_join(
        segments,
        support.filter(F.col("support") >= settings.min_support),
        keys,
        "asked",
    )
    is_fixed = F.col("support").isNotNull() | F.col("segment").isin("", "{n}", "{id}")
    return segments.withColumn(
        "segment", F.when(is_fixed, F.col("segment")).otherwise(VARIABLE)
    ).drop("support")


def _find_similar_branches(
    segments: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return segments with a rate similar to their siblings' under the same ``fork``, with row counts in ``asked``."""
    branches = segments.groupBy("fork", "segment").agg(
        *_sum_columns("n_labelled", "n_unwanted"), F.count("*").alias("asked")
    )
    branches = materialize(
        branches.filter(
            (F.col("n_labelled") >= settings.min_labels) & (F.col("segment") != "")
        )
    )
    fork_totals = branches.groupBy("fork").agg(
        F.sum("n_labelled").alias("all_labelled"),
        F.sum("n_unwanted").alias("all_unwanted"),
        F.count("*").alias("asked"),
    )
    # Two-proportion z-test of each branch against its pooled siblings, rearranged to avoid division.
    branch_stats = skew_join(branches, fork_totals, ["fork"], "asked").selectExpr(
        "*",
        "all_unwanted / all_labelled AS share",
        "1 - n_labelled / all_labelled AS elsewhere",
    )
    similar = branch_stats.filter(
        "elsewhere > 0 AND pow(n_unwanted - n_labelled * share, 2) <= "
        f"pow({settings.max_deviation}, 2) * n_labelled * share * (1 - share) * elsewhere"
    )
    return materialize(
        similar.select("fork", "segment", "asked", F.lit(MERGED).alias("merged"))
    )


def _merge_branches(segments: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Merge similar branches by iterating to a fixed point, rather than running one pass per level.

    Each pass re-evaluates every fork using the previous pass's merges. All levels down to the first one that changes
    are final, so the iteration converges to the same tree as a top-down merge, regardless of path depth.
    """
    ancestor_window = (
        Window.partitionBy("host", "shape")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = F.xxhash64(
        "host", F.bit_xor(F.xxhash64("depth", "branch")).over(ancestor_window)
    )
    segments = materialize(
        segments.withColumn("branch", F.col("segment")).withColumn("fork", prefix_hash)
    )
    while True:
        updated = skew_join(
            segments,
            _find_similar_branches(segments, settings),
            ["fork", "segment"],
            "asked",
        )
        updated = updated.withColumn("branch", F.coalesce("merged", "segment")).drop(
            "merged"
        )
        segments = materialize(
            updated.withColumns(
                {"moved": prefix_hash != F.col("fork"), "fork": prefix_hash}
            )
        )
        if segments.filter("moved").isEmpty():
            return _reassemble_paths(segments, F.col("branch"))


def learn_templates(
    paths: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Add ``template``, ``purity`` and ``rejected`` columns to (host, path, n_labelled, n_unwanted).

    The input has one row per host and path, with counts of its labelled and unwanted pages. It is scanned twice.
    """
    paths = paths.withColumn("shape", _normalise_path("path"))
    shapes = paths.groupBy("host", "shape").agg(
        F.count("*").alias("n_paths"), *_sum_columns("n_labelled", "n_unwanted")
    )
    shapes = _merge_branches(
        _generalise_segments(materialize(shapes), settings), settings
    )
    shapes = materialize(
        shapes.withColumn("template", F.array_join("segments", "/")).drop("segments")
    )

    def smoothed_rate(prior: Column | float) -> Column:
        return (F.col("n_unwanted") + settings.smoothing * prior) / (
            F.col("n_labelled") + settings.smoothing
        )

    def count_labels(df: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *_sum_columns("n_labelled", "n_unwanted"),
            *aliased_columns(asked="count(*)", **extra_aggs),
        )

    global_rate = count_labels(shapes).select(smoothed_rate(0.5).alias("overall"))
    effective_label_count = "sum(IF(is_open, least(n_labelled, 1), n_labelled))"
    templates = materialize(
        count_labels(shapes, "host", "template", n_witnesses=effective_label_count)
    )
    host_priors = join_group_summary(
        count_labels(templates, "host"), global_rate
    ).select("host", "asked", smoothed_rate(F.col("overall")).alias("prior"))
    purity = smoothed_rate(F.col("prior"))
    rejected = (purity >= settings.min_purity) & (
        F.col("n_witnesses") >= settings.min_labels
    )
    scored_templates = skew_join(templates, host_priors, ["host"], "asked").select(
        "host", "template", "asked", purity.alias("purity"), rejected.alias("rejected")
    )
    scored_shapes = skew_join(
        shapes.drop("n_labelled", "n_unwanted"),
        materialize(scored_templates),
        ["host", "template"],
        "asked",
    )
    hashed = paths.withColumn("shape", F.xxhash64("shape"))
    return skew_join(
        hashed, materialize(scored_shapes), ["host", "shape"], "n_paths"
    ).drop("shape")
