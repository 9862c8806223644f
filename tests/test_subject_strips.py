"""Test that models reuse materialized subject averages without shuffling them, unless they are stale."""

import pytest

from edgewise import cli
from edgewise.incremental.subject_strips import (
    TABLE_NAME,
    write_subject_strips,
    stored_strips,
)
from edgewise.operators.groups import DEFAULT_COMPARISON
from edgewise.plans.biobank import Biobank
from tests import made_up
from tests.compare import assert_frames_close
from tests.jobs import JOB_KEYS, run_job, submit_selected_jobs, settings
from tests.naive.biobank import EDGE_KEYS, NaiveBiobank


@pytest.fixture(scope="module")
def averaged_dir(spark, tmp_path_factory):
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("it's averaged"), **made_up.make_biobank_tables()
    )
    assert cli.main(["average", data_dir, "--buckets", "5"]) == 0
    return data_dir


@pytest.fixture(scope="module")
def results(request, spark, averaged_dir):
    return submit_selected_jobs(
        request, lambda name: run_job(spark, name, averaged_dir)
    )


@pytest.mark.parametrize(
    "name", ["case_control_glm", "edge_betas", "robust_error_glm", "all_diagnoses_glm"]
)
def test_models_on_materialized_averages_match_reference(name, results, naive_bank):
    assert_frames_close(
        results[name].result(), getattr(naive_bank, name)(), JOB_KEYS[name]
    )


def test_bucketed_join_shuffles_only_design_when_broadcast_is_disabled(
    spark, averaged_dir, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        Biobank.read(spark, averaged_dir).compare(
            DEFAULT_COMPARISON
        ).observations().explain()
    plan_above_scan, design_plan = capsys.readouterr().out.split("Bucketed: true")
    assert "ShuffledHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert design_plan.count("Exchange") == 1 and "bank_edges" not in design_plan
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_stale_or_incomplete_averages_are_ignored(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, **made_up.make_clean_biobank(30))
    write_subject_strips(spark, data_dir)
    assert stored_strips(spark, data_dir) is not None
    made_up.write_tables(tmp_path, **made_up.make_clean_biobank(40, seed=9))
    assert stored_strips(spark, data_dir) is None
    write_subject_strips(spark, data_dir, n_buckets=2)
    assert stored_strips(spark, data_dir).select("subject_id").distinct().count() == 40
    assert_frames_close(
        run_job(spark, "case_control_glm", data_dir),
        NaiveBiobank(data_dir).case_control_glm(),
        EDGE_KEYS,
    )
    (marker,) = (tmp_path / TABLE_NAME).glob("_from-*")
    marker.unlink()
    assert stored_strips(spark, data_dir) is None
