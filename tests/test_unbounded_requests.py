"""Test scaling to large numbers of requests, factors and levels, and isolation between requests."""

import pandas as pd

from edgewise.plans.models import encode_design
from tests import compare, made_up
from tests.jobs import JOB_KEYS, run_job
from tests.naive.archive import NaiveArchive


def make_request(request_id, categorical=None):
    defaults = {
        "strategy": "Plain",
        "atlas": "Core12",
        "patient": "MOOD",
        "control": "CTRL",
    }
    return {
        "request_id": request_id,
        **defaults,
        "categorical_covariates": categorical,
        "numerical_covariates": "",
    }


def test_validates_over_ten_thousand_requests(spark, tmp_path):
    tables = made_up.make_archive_tables() | {
        "study_requests": [make_request(k, "site") for k in range(10_001)]
    }
    results = run_job(
        spark, "check_study_requests", made_up.write_tables(tmp_path, **tables)
    )
    assert results["status"].value_counts().to_dict() == {"ok": 10_001}


def test_redundant_and_crossed_high_cardinality_factors_match_reference(
    spark, tmp_path
):
    # Synthetic participants in 520 families (one household per family), crossed with 61 interviewers.
    participants, sidecars, matrices = [], [], []
    for k in range(1_100):
        fields = {
            "diagnosis": ["MOOD", "CTRL"][k * k % 7 % 2],
            "gender": "FM"[k % 3 % 2],
            "age": 20 + k * k % 47,
        }
        fields |= {
            "family": k % 520,
            "household": f"h{k % 520}",
            "interviewer": k * k * k % 1009 % 61,
        }
        participants.append(
            {
                "participant_id": f"sub-{k}",
                **{name: str(value) for name, value in fields.items()},
            }
        )
        stem = f"sub-{k}_feature-Plain_res-2_"
        edges = [(k + 1) ** 3 * (edge + 5) % 997 / 997 for edge in range(21)]
        sidecars.append(
            made_up.make_file_row(
                f"{stem}timeseries.json", made_up.sidecar(1.0, k * k % 41 / 100)
            )
        )
        matrices.append(
            made_up.make_file_row(
                f"{stem}desc-correlation_matrix.tsv", made_up.matrix(edges)
            )
        )
    requests = [
        make_request(1, "family, household, interviewer"),
        make_request(2),
        make_request(3, "participant_id"),
    ]
    tables = {
        "participants": participants,
        "sidecar_files": sidecars,
        "matrix_files": matrices,
        "study_requests": requests,
    }
    data_dir = made_up.write_tables(tmp_path, **made_up.make_archive_tables() | tables)
    results = run_job(spark, "run_study_requests", data_dir)
    assert set(results["request_id"]) == {1, 2}
    compare.assert_frames_close(
        results,
        NaiveArchive(data_dir).run_study_requests(),
        JOB_KEYS["run_study_requests"],
    )


def test_encodes_design_with_thousands_of_sites(spark, tmp_path):
    columns = {"diagnosis": "MOOD", "gender": "F", "age": 30.0, "head_motion": 0.1}
    subjects = pd.DataFrame(
        {
            "subject_id": range(2_600),
            "site": [f"s{k:04d}" for k in range(2_600)],
            **columns,
        }
    )
    subjects.to_parquet(tmp_path / "bank_subjects.parquet")
    design_df = encode_design(spark, str(tmp_path))
    any_site = "term LIKE 'site=%'"
    own_site = "term = format_string('site=s%04d', subject_id)"
    counts_df = design_df.selectExpr(
        "count(*)",
        *(f"count_if(value = 1 AND {cond})" for cond in (any_site, own_site)),
    )
    assert tuple(counts_df.first()) == (2_600 * (4 + 2_599), 2_599, 2_599)
