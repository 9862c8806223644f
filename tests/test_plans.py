"""Test physical plan properties and the size checks on collects and broadcasts."""

from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from edgewise import runtime
from edgewise.errors import EdgewiseError, SizeLimitExceededError
from edgewise.inference import tiles
from edgewise.operators.groups import DEFAULT_COMPARISON
from edgewise.operators.study import Study
from edgewise.operators.study_batch import StudyBatch
from edgewise.plans import cohorts, findings, ingest
from edgewise.plans.biobank import Biobank
from edgewise.sources.archive import open_archive
from edgewise.sources.matrices import malformed_files
from tests.jobs import settings


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_listing_files_reads_no_content(spark, data_dir, plan):
    text = plan(ingest.discover_runs(spark, data_dir))
    assert text.count("ReadSchema: struct<path:string>") == 2 and "Exchange" not in text


def test_averaging_validates_each_file_once_and_shuffles_only_partial_sums(
    spark, data_dir, plan
):
    text = plan(cohorts.average_runs(spark, data_dir))
    assert (
        text.count("bad_shape") == 1
        and text.count("forall(") == 2
        and text.count("array_join(") == 1
    )
    assert (
        text.count("Exchange") == 1 and "partial_sum" in text and "Python" not in text
    )


def test_eligible_subjects_validates_matrices_without_parsing_cells(
    spark, data_dir, plan
):
    text = plan(cohorts.eligible_subjects(spark, data_dir))
    assert text.count("bad_shape") == 1 and "array_join(" not in text


def test_study_filters_subjects_before_aggregating_runs(spark, data_dir, plan):
    batch = StudyBatch(open_archive(spark, data_dir), [Study()])
    text = plan(batch.edge_moments().edges) + plan(batch.results())
    assert text.index("Generate explode(") < text.index("LeftSemi")
    assert not any(
        node in text for node in ("Python", "Cartesian", "NestedLoop", "SortMergeJoin")
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_study_parses_cells_only_for_candidate_subjects(
    spark, data_dir, naive_archive, limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        batch = StudyBatch(open_archive(spark, data_dir), [Study()])
        (outcome,) = batch.outcomes().values()
    parsed_subjects = (
        batch.matrices.filter("edges IS NOT NULL").select("subject").distinct()
    )
    assert (
        parsed_subjects.count()
        == outcome.n_cases + outcome.n_controls
        < outcome.n_cohort
    )
    assert naive_archive.study()[0].items() <= vars(outcome).items()


def test_each_sidecar_is_parsed_once(spark, data_dir, plan):
    assert plan(cohorts.motion_qc(spark, data_dir)).count("from_json") == 1


def repartition_regression(regression):
    """Repartition the values, since the single-partition test data would need no shuffle, unlike real data."""
    return replace(regression, values=regression.values.repartition(2))


def test_moments_run_in_jvm_and_prune_columns(spark, data_dir, plan, monkeypatch):
    materialize_spy = Mock(side_effect=runtime.materialize)
    monkeypatch.setattr("edgewise.operators.regression.materialize", materialize_spy)
    moments = repartition_regression(
        Biobank.read(spark, data_dir).compare(DEFAULT_COMPARISON)
    ).moments()
    averaging_plan, selection_plan = (
        plan(call.args[0].select("*")) for call in materialize_spy.call_args_list
    )
    text = plan(moments.edges) + averaging_plan
    assert (text + selection_plan).count("bank_edges") == 1
    assert (
        "ReadSchema: struct<subject_id:bigint,roi_i:int,roi_j:int,correlation:float>"
        in text
    )
    assert text.count("Exchange hashpartitioning") == 2
    assert not any(
        node in text for node in ("Python", "Cartesian", "NestedLoop", "SortMergeJoin")
    )


def test_design_over_broadcast_threshold_uses_shuffled_hash_join(spark, data_dir, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        text = plan(
            repartition_regression(
                Biobank.read(spark, data_dir).compare(DEFAULT_COMPARISON)
            ).observations()
        )
    assert "ShuffledHashJoin" in text and "Broadcast" not in text
    assert text.index("Generate posexplode(means") < text.index("Exchange")


def test_strips_are_repartitioned_by_edge_before_aggregation_when_partitions_exceed_subjects(
    spark, data_dir, plan
):
    regression = Biobank.read(spark, data_dir).compare(DEFAULT_COMPARISON)
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        text = plan(regression.moments().edges)
    assert text.index("Generate posexplode(means") < text.index("REPARTITION_BY_COL")


def test_top_edges_pushes_limit_below_ranking_window(spark, data_dir, plan):
    assert "WindowGroupLimit" in plan(findings.top_edges(spark, data_dir))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "sites")) == 3
    with pytest.raises(SizeLimitExceededError, match="more than 2 sites"):
        runtime.collect_bounded(spark.range(3), 2, "sites")


def test_basic_model_scans_measurements_only_during_preparation(spark, data_dir, plan):
    assert "bank_edges" not in plan(
        Biobank.read(spark, data_dir).compare(DEFAULT_COMPARISON).fit()
    )


def test_matrix_status_query_prunes_edges_column(spark, data_dir, plan):
    text = plan(
        malformed_files(StudyBatch(open_archive(spark, data_dir), [Study()]).matrices)
    )
    assert "ReadSchema" in text and "edges" not in text.split("ReadSchema")[1]


def test_subject_blocks_are_packed_and_repartitioned_before_replication(
    spark, data_dir, plan, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SUBJECTS", 20)
    design = Biobank.read(spark, data_dir).compare(DEFAULT_COMPARISON).design
    tiling = tiles.Tiling.of(design.n_rows, 1_000_000, 1)
    blocks = tiles.pack_blocks(tiling.deal_seats(design.rows, 0))
    partition_ids = [
        row[0] for row in blocks.selectExpr("spark_partition_id()").collect()
    ]
    assert (
        "REPARTITION_BY_NUM" in plan(blocks)
        and len(partition_ids) == tiling.n_blocks
        and len(set(partition_ids)) > 1
    )


def test_scratch_output_uses_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.resolve_output_folder(
        spark, None, "job"
    )


def make_mock_cluster_session(**conf):
    context = Mock(
        master="spark://made-up-host:7077", **{"getCheckpointDir.return_value": None}
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch"})
    runtime.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
    with pytest.raises(EdgewiseError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_mock_cluster_session())
