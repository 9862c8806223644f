"""Validate, FDR-correct, label and summarize the edge statistics submitted by multiple studies."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from edgewise.functions.distributions import (
    binomial_upper_tail,
    chi_square_upper_tail,
    pvalue_to_abs_z,
)
from edgewise.functions.numeric import finite_or_null
from edgewise.functions.sql import is_in, literal, aliased_columns, over
from edgewise.functions.triangle import EDGE_KEY, count_edges
from edgewise.operators.fdr import add_qvalues, is_significant
from edgewise.operators.networks import NETWORK_PAIR_COLUMNS, assign_network_pairs
from edgewise.operators.ranking import exact_median
from edgewise.operators.squares import symmetrize_edges
from edgewise.runtime import with_join_hint, collect_bounded, materialize
from edgewise.sources.atlas import Atlases

FAMILY_KEY = ("study_id", "atlas")
MAPPABLE_STATUSES = ("complete", "incomplete")


def clean_tests(edge_tests: DataFrame) -> DataFrame:
    """Select the test keys and statistics, replacing non-finite statistics with null."""
    statistics = {
        column: finite_or_null(column) for column in ("betas", "stand_betas", "pvals")
    }
    return edge_tests.select(*FAMILY_KEY, "edge_index", *aliased_columns(**statistics))


class Submissions:
    """Per-edge statistics validated against the atlases, with one test family per study and atlas.

    ``families`` holds each family's ``status``: ``complete``, ``incomplete``, or the reason its edges
    cannot be mapped to regions (``unknown_atlas``, ``edge_out_of_range``).
    """

    def __init__(self, edge_tests: DataFrame, atlases: Atlases):
        self.tests = clean_tests(edge_tests)
        self.atlases = atlases
        n_edges = count_edges(atlases.n_rois())
        status_expr = f"""CASE WHEN {n_edges} IS NULL THEN 'unknown_atlas'
                          WHEN min(edge_index) < 0 OR max(edge_index) >= {n_edges} THEN 'edge_out_of_range'
                          WHEN count(*) < {n_edges} THEN 'incomplete'
                          ELSE 'complete' END"""
        self.families = materialize(
            edge_tests.groupBy(*FAMILY_KEY).agg(
                *aliased_columns(n_rows="count(*)", status=status_expr)
            )
        )
        status_summary = self.families.groupBy("status").agg(
            *aliased_columns(n_families="count(*)", largest="max(n_rows)")
        )
        self._by_status = collect_bounded(status_summary, 4, "statuses")
        self.largest_family = max(
            (row.largest for row in self._by_status if row.status in MAPPABLE_STATUSES),
            default=0,
        )

    def corrected(self, statuses: Sequence[str] = MAPPABLE_STATUSES) -> DataFrame:
        """Return the tests of families with one of ``statuses``, adding ``roi_i``, ``roi_j`` and ``qval``."""
        n_excluded = sum(
            row.n_families for row in self._by_status if row.status not in statuses
        )
        tests = self.tests.join(
            with_join_hint(self.left_out(statuses), 64 * n_excluded),
            list(FAMILY_KEY),
            "anti",
        )
        return self.atlases.locate(
            add_qvalues(
                tests, ["edge_index"], FAMILY_KEY, largest_family=self.largest_family
            )
        )

    def left_out(self, statuses: Sequence[str] = MAPPABLE_STATUSES) -> DataFrame:
        """Return the families whose status is not in ``statuses``, with that status as the exclusion ``reason``."""
        return self.families.filter(
            f"NOT {is_in('status', statuses)}"
        ).withColumnRenamed("status", "reason")


def select_top_edges(corrected_tests: DataFrame, top_n: int) -> DataFrame:
    """Return each family's ``top_n`` tests by p-value, then by effect size, with their rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so this scales to any family size.
    """
    order_by = ["pvals", "abs(stand_betas) DESC NULLS LAST", "edge_index"]
    ranked_tests = corrected_tests.filter("pvals IS NOT NULL").selectExpr(
        "*", f"row_number() {over(FAMILY_KEY, order_by)} AS place"
    )
    return ranked_tests.filter(f"place <= {int(top_n)}")


def direction_count_aggregates() -> dict[str, str]:
    """Return SQL aggregates counting tested edges and those significantly higher or lower in patients."""
    return {
        "n_tested": "count(pvals)",
        "n_higher": f"count_if({is_significant()} AND betas > 0)",
        "n_lower": f"count_if({is_significant()} AND betas < 0)",
    }


def roll_up_to_regions(corrected_tests: DataFrame) -> DataFrame:
    """Aggregate the findings of each region's incident edges, per family."""
    mean_abs_effect = "avg(abs(stand_betas)) FILTER (WHERE pvals IS NOT NULL)"
    return (
        symmetrize_edges(corrected_tests)
        .groupBy(*FAMILY_KEY, "roi")
        .agg(
            *aliased_columns(
                **direction_count_aggregates(), mean_abs_effect=mean_abs_effect
            )
        )
    )


def count_by_network_pair(corrected_tests: DataFrame, atlases: Atlases) -> DataFrame:
    """Count significant edges per family and network pair, against the number ``expected`` at the family-wide rate.

    The binomial ``pvals`` assume independent edges, so use them to rank pairs rather than for inference.
    """
    pair_counts = (
        assign_network_pairs(corrected_tests.filter("pvals IS NOT NULL"), atlases)
        .groupBy(*FAMILY_KEY, *NETWORK_PAIR_COLUMNS)
        .agg(
            *aliased_columns(
                n_tested="count(*)", n_significant=f"count_if({is_significant()})"
            )
        )
    )
    pairs_with_rate = pair_counts.selectExpr(
        "*",
        f"sum(n_significant) {over(FAMILY_KEY)} / sum(n_tested) {over(FAMILY_KEY)} AS rate",
    )
    return pairs_with_rate.select(
        *pair_counts.columns,
        *aliased_columns(
            expected="rate * n_tested",
            enrichment="try_divide(n_significant, expected)",
            pvals=binomial_upper_tail("n_significant", "n_tested", "rate"),
        ),
    )


def measure_inflation(tests: DataFrame) -> DataFrame:
    """Compute each family's genomic inflation factor (Devlin and Roeder, 1999) and Storey's null proportion.

    Families without p-values are omitted.
    """
    counts = tests.groupBy(*FAMILY_KEY).agg(
        *aliased_columns(n_tests="count(pvals)", n_upper="count_if(pvals > 0.5)")
    )
    return counts.join(
        exact_median(tests, "pvals", ["edge_index"], by=FAMILY_KEY), list(FAMILY_KEY)
    ).select(
        *FAMILY_KEY,
        "n_tests",
        *aliased_columns(
            median_p="median",
            inflation=f"pow({pvalue_to_abs_z('median')} / {literal(NormalDist().inv_cdf(0.75))}, 2)",
            null_share="least(2 * n_upper / n_tests, 1d)",
        ),
    )


def meta_analyze_studies(corrected_tests: DataFrame) -> DataFrame:
    """Aggregate studies per atlas and edge: finding counts by direction, mean effect and Fisher's combined p-value."""
    fisher_statistic = "-2 * sum(ln(greatest(pvals, 1e-300)))"
    edge_stats = (
        corrected_tests.filter("pvals IS NOT NULL")
        .groupBy("atlas", "edge_index", *EDGE_KEY)
        .agg(
            *aliased_columns(
                **direction_count_aggregates(),
                mean_effect="avg(stand_betas)",
                fisher=fisher_statistic,
            )
        )
    )
    return edge_stats.selectExpr(
        "* EXCEPT (fisher)",
        f"{chi_square_upper_tail('fisher', '2 * n_tested')} AS pvals",
    )
