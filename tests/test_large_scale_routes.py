"""Tests that large-data code paths produce the same results. Size thresholds are lowered to trigger them."""

import hypothesis
import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from edgewise.inference import tiles
from edgewise.learning import components
from edgewise.operators import design, graphs, ranking, study
from edgewise.operators.fdr import add_qvalues
from edgewise.sources import matrices
from tests import compare
from tests.jobs import run_job, settings
from tests.naive import statistics
from tests.naive.biobank import EDGE_KEYS


def test_tree_aggregation_matches_single_level_aggregation(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SUBJECTS", 25)
    single_level = run_job(spark, "bootstrap_intervals", data_dir)
    monkeypatch.setattr(tiles, "BLOCK_FAN_IN", 2)
    compare.assert_frames_close(
        run_job(spark, "bootstrap_intervals", data_dir), single_level, EDGE_KEYS
    )


def test_export_too_large_to_broadcast_matches_reference_study(
    spark, data_dir, naive_archive, tmp_path
):
    run_job(spark, "export_cohort_tables", data_dir, output_dir=str(tmp_path))
    compare.assert_frames_close(
        run_job(spark, "case_control_glm", str(tmp_path)),
        naive_archive.association_study(),
        EDGE_KEYS,
    )


@hypothesis.settings(max_examples=4, deadline=None, database=None)
@hypothesis.given(
    st.sets(
        st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(1, 9)),
        min_size=100,
        max_size=250,
    )
)
def test_connected_components_of_random_graphs_across_shards(spark, edge_specs):
    edges = pd.DataFrame(
        [(graph, i, i + offset) for graph, i, offset in edge_specs],
        columns=["graph", *EDGE_KEYS],
        dtype="int32",
    )
    expected = pd.DataFrame(
        {"graph": graph, "roi": roi, "component": root}
        for graph, graph_edges in edges.groupby("graph")
        for roi, root in statistics.components(
            graph_edges[EDGE_KEYS].to_numpy()
        ).items()
    )
    actual = graphs.connected_components(
        spark.createDataFrame(edges), ["graph"], largest_graph=len(edges)
    )
    compare.assert_frames_close(actual, expected, ["graph", "roi"])


@pytest.fixture(scope="module")
def tied_tests():
    """Return two large families of hypothesis tests in which half of the rows share one p-value."""
    rng = np.random.default_rng(0)
    pvals = rng.permutation(
        [*[0.01] * 400, *[np.nan] * 100, *[-0.5] * 30, *rng.random(270).round(2) * 1.1]
    )
    return pd.DataFrame(
        {"family": np.arange(800) % 2, "test": np.arange(800), "pvals": pvals}
    )


@pytest.mark.parametrize("listed_groups", [10, 1])
def test_qvalues_are_exact_when_ties_span_partitions(
    spark, tied_tests, monkeypatch, listed_groups
):
    monkeypatch.setattr(ranking, "MAX_LISTED_GROUPS", listed_groups)
    pvalues_df = spark.createDataFrame(tied_tests).selectExpr(
        "family", "test", "nanvl(pvals, NULL) AS pvals"
    )
    expected = tied_tests.assign(
        qval=tied_tests.groupby("family")["pvals"].transform(statistics.qvalues)
    )
    compare.assert_frames_close(
        add_qvalues(pvalues_df, ["test"], ["family"]), expected, ["test"]
    )
