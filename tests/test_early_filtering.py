"""Tests that excluded subjects' measurements are filtered out early, regardless of cohort size."""

from unittest.mock import Mock

import pandas as pd
import pytest

from edgewise import bloom, runtime
from edgewise.operators.study import Study
from edgewise.operators.study_batch import StudyBatch
from edgewise.plans.studies import association_study
from edgewise.sources import archive
from edgewise.sources.archive import Archive, open_archive
from tests import made_up
from tests.compare import assert_frames_close
from tests.jobs import JOB_KEYS, run_job, settings


def count_passing_rows(spark):
    df = spark.range(200_000).selectExpr("id", "'sub-' || id AS subject")
    keys_df = df.where("id % 4 = 0").selectExpr("subject", "int(id) AS id")
    flagged_df = bloom.add_bloom_match_flag(df, keys_df, "passes")
    return flagged_df.selectExpr(
        "count_if(passes AND id % 4 = 0)", "count_if(passes AND id % 4 != 0)"
    ).first()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_true_positives, n_false_positives = count_passing_rows(spark)
    assert n_true_positives == 50_000 and n_false_positives < 300


def test_capping_bloom_filter_size_only_adds_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 400)
    n_true_positives, n_false_positives = count_passing_rows(spark)
    assert n_true_positives == 50_000 and 300 < n_false_positives < 75_000


def test_prefilter_above_broadcast_threshold_does_not_shuffle(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id", "spark_partition_id() AS read_by"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        filtered_df = runtime.prefilter_by_keys(
            df, spark.range(0, 1_000, 10), n_bytes=2_000
        )
        n_retained, n_shuffled = (
            filtered_df.selectExpr("*", "spark_partition_id() AS task")
            .selectExpr("count(*)", "count_if(task != read_by)")
            .first()
        )
        assert runtime.prefilter_by_keys(df, spark.range(0), n_bytes=2_000).isEmpty()
    assert 100 <= n_retained < 110 and n_shuffled == 0


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_build_cohort_skips_parsing_cells_of_excluded_subjects(
    spark, data_dir, naive_archive, monkeypatch, limit
):
    monkeypatch.setattr(
        archive, "store_columns", store_spy := Mock(side_effect=runtime.store_columns)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        cohort = run_job(spark, "build_cohort", data_dir)
    assert_frames_close(cohort, naive_archive.build_cohort(), JOB_KEYS["build_cohort"])
    valid_rows = store_spy.call_args.args[0].where("status = 'ok'").collect()
    assert (
        {row.subject for row in valid_rows if row.edges}
        == set(cohort["subject"])
        < {row.subject for row in valid_rows}
    )


def test_study_can_skip_reading_matrices_of_excluded_subjects(
    spark, naive_archive, tmp_path
):
    file_archive = Archive.from_files(spark, *made_up.write_tree(tmp_path), ["Plain"])
    included_subjects = {member["subject"] for member in naive_archive.cohort("Plain")}
    high_motion_subjects = {"sub-006", "sub-007", "sub-009", "sub-065"}
    assert not included_subjects & high_motion_subjects
    # Replace these files with directories after listing, so any attempt to read them fails.
    for row in file_archive.listing().where("kind = 'matrix'").collect():
        if row.subject in high_motion_subjects:
            (file := tmp_path / row.path.removeprefix("file:")).unlink()
            file.mkdir()
    results = association_study(
        spark, file_archive, str(tmp_path / "out"), open_rejected=False
    )
    assert_frames_close(
        results, naive_archive.association_study(), JOB_KEYS["association_study"]
    )
    outcomes = pd.read_parquet(tmp_path / "out" / "reports" / Study().name / "outcomes")
    assert outcomes["n_cohort"].tolist() == [len(included_subjects)]


def test_skipping_matrix_reads_preserves_exclusion_reasons(spark, data_dir):
    batches = (
        StudyBatch(open_archive(spark, data_dir), [Study()], open_rejected=flag)
        for flag in (True, False)
    )
    assert_frames_close(*(batch.exclusions() for batch in batches), ["subject"])
