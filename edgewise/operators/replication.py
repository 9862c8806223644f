"""Test whether findings from external studies replicate in this study's results."""

from pyspark.sql import DataFrame

from edgewise.functions.sql import literal, aliased_columns
from edgewise.joins import broadcast_or_skew_join
from edgewise.operators.fdr import SIGNIFICANCE_LEVEL, add_qvalues, is_significant
from edgewise.operators.findings import FAMILY_KEY
from edgewise.runtime import materialize

_EDGE_KEYS = ["atlas", "edge_index"]


def get_directional_findings(corrected_tests: DataFrame) -> DataFrame:
    """Return significant tests with a nonzero effect. The sign of ``outside_betas`` gives the direction."""
    directional_tests = corrected_tests.filter(f"{is_significant()} AND betas != 0")
    return directional_tests.selectExpr(
        *FAMILY_KEY, "edge_index", "betas AS outside_betas"
    )


def evaluate_replication(
    findings: DataFrame, own_results: DataFrame, largest_family: int
) -> DataFrame:
    """Test each finding in its reported direction against ``own_results`` for the same atlas.

    FDR correction is applied within each family and covers only the retested findings, not all edges. Both inputs are
    read more than once.
    """
    # Many studies report the same few edges, so join the results once per distinct edge before joining to the findings.
    own_tests = own_results.selectExpr(
        *_EDGE_KEYS, "betas AS own_betas", "pvals AS two_sided"
    )
    reported_edges = materialize(
        findings.groupBy(_EDGE_KEYS).count().join(own_tests, _EDGE_KEYS, "left")
    )
    joined = broadcast_or_skew_join(
        findings, reported_edges, _EDGE_KEYS, "count", 96 * reported_edges.count()
    )
    one_sided_pvalue = (
        "IF(sign(own_betas) = sign(outside_betas), two_sided / 2, 1 - two_sided / 2)"
    )
    tested = materialize(joined.select("*", *aliased_columns(pvals=one_sided_pvalue)))
    verdict = f"""CASE WHEN qval IS NULL THEN 'untested'
                       WHEN qval <= {literal(SIGNIFICANCE_LEVEL)} THEN 'replicated' ELSE 'not_replicated' END"""
    return add_qvalues(
        tested, ["edge_index"], FAMILY_KEY, largest_family=largest_family
    ).select(
        *(*FAMILY_KEY, "edge_index", "outside_betas", "own_betas"),
        *aliased_columns(p_replication="pvals", q_replication="qval", verdict=verdict),
    )
