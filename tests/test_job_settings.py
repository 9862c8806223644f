"""Tests for overriding job defaults from the command line."""

import inspect

import pandas as pd
import pytest

from edgewise import cli
from edgewise.errors import EdgewiseError
from edgewise.operators.cohort import MotionLimits
from edgewise.operators.design import factor, numeric
from edgewise.operators.groups import Comparison
from edgewise.operators.study import Study
from edgewise.plans.resampling import permutation_max_t
from edgewise.plans.studies import strategy_sweep
from tests.compare import assert_frames_close
from tests.naive.biobank import EDGE_KEYS


def test_jobs_use_defaults_without_overrides():
    for job in cli.find_jobs().values():
        parameters = inspect.signature(job).parameters
        assert all(
            value == parameters[name].default
            for name, value in cli.build_job_arguments(job, {}).items()
        )


def test_settings_override_nested_study_comparison_and_limit_fields():
    sweep_args = cli.build_job_arguments(
        strategy_sweep,
        {"patient": "ATTN", "categorical": "site, machine", "fd_mean": "0.2"},
    )
    assert sweep_args["study"] == Study(
        patient="ATTN", categorical=["site", "machine"], limits=MotionLimits(3.0, 0.2)
    )
    permutation_args = cli.build_job_arguments(
        permutation_max_t, {"case": "CTRL", "control": "MOOD", "n_shuffles": "50"}
    )
    assert (permutation_args["comparison"], permutation_args["n_shuffles"]) == (
        Comparison(case="CTRL", control="MOOD"),
        50,
    )


def test_table_job_accepts_additional_covariates():
    job_args = cli.build_job_arguments(
        permutation_max_t, {"categorical": "site", "numerical": "symptom_score"}
    )
    assert job_args["comparison"].covariates == (
        *Comparison().covariates,
        factor("site"),
        numeric("symptom_score"),
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"patient": "ATTN"}, "no setting patient; it has: case"),
        ({"n_shuffles": "x"}, "1000"),
    ],
)
def test_invalid_setting_raises_descriptive_error(settings, message):
    with pytest.raises(EdgewiseError, match=message):
        cli.build_job_arguments(permutation_max_t, settings)


def test_job_accepts_case_group_override_and_fails_on_unknown_group(
    spark, data_dir, naive_bank, tmp_path
):
    command = ["job", "case_control_glm", data_dir, str(tmp_path), "--set", "case"]
    assert cli.main([*command, "PSYCH"]) == 0
    expected = naive_bank.fit(naive_bank.groups("PSYCH")).reset_index()
    assert_frames_close(
        pd.read_parquet(tmp_path / "case_control_glm"), expected, EDGE_KEYS
    )
    assert cli.main([*command, "Nobody"]) == 1
