"""Small synthetic input tables. All participants, scans and corrupted files are generated for the tests."""

import json
from datetime import datetime, timedelta, timezone
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = (
    dict.fromkeys(
        ["subject_id", "run_id", "study_id", "edge_index", "request_id"], pa.int64()
    )
    | dict.fromkeys(["modified_at", "received_at", "scanned_at"], _TIMESTAMP_TYPE)
    | dict.fromkeys(
        ["head_motion", "symptom_score", "betas", "stand_betas", "pvals"], pa.float64()
    )
    | {"roi_i": pa.int32(), "roi_j": pa.int32(), "correlation": pa.float32()}
)

ATLASES = {
    "Core12": (
        "7\tFront\tSight\t0\t1\t2\n\n"
        "2\tSide, deep\tSight\t5\t-1\t.5\n"
        "9\tFront\tTouch\t9\t4\t1e1\n"
        '4\t"Aire" antérieure\tn/a\t3\tx\t3\n'
        "1\t\tTouch\t-7\t2\t8\n"
        "3\t Back \tIdle\t1\t1\t-6\n"
        "8\tNA\tIdle\t2\t-9\t4"
    ),
    "Wide20": "3\tOne\r\n1\tTwo\r\n2\tThree\r\n",
    "Bank24": "".join(
        f"{k}\tRegion {k}\t{network}\n" for k, network in enumerate([*"AAAÉbb", "n/a"])
    ),
    "Long": "".join(f"{k}\tRegion {k}\tNetwork {k % 3}\n" for k in range(30)),
}


def write_rows(path, name, rows, like=None):
    """Write rows to one Parquet file. For an empty table, derive the schema from the sample row ``like``."""
    column_types = _COLUMN_TYPES | (
        {"age": pa.float64()} if name == "bank_subjects" else {}
    )
    schema = pa.schema(
        {column: column_types.get(column, pa.string()) for column in like or rows[0]}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=500)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_rows(
            f"{folder}/{name}.parquet",
            name,
            rows,
            like=None if rows else make_all_tables()[name][0],
        )
    return str(folder)


def sidecar(fd_max=1.0, fd_mean=0.1):
    return json.dumps({"FDMean": fd_mean, "FDMax": fd_max, "RepetitionTime": 2})


def matrix(upper_triangle, line_ending="\n"):
    """Return a symmetric matrix as TSV text, given the values above its diagonal."""
    n_rois = round((1 + (1 + 8 * len(upper_triangle)) ** 0.5) / 2)
    cells = np.full((n_rois, n_rois), "1", dtype=object)
    for (i, j), cell in zip(combinations(range(n_rois), 2), upper_triangle):
        cells[i, j] = cells[j, i] = str(cell)
    return "".join("\t".join(row) + line_ending for row in cells)


def make_file_row(path, content, day=0.0, delay_hours=1.0, site="north"):
    modified_at = START_TIME + timedelta(days=day)
    timestamps = {
        "modified_at": modified_at,
        "received_at": modified_at + timedelta(hours=delay_hours),
    }
    return {"path": path, "site": site, **timestamps, "content": content}


def atlas_files():
    return [{"atlas": atlas, "content": content} for atlas, content in ATLASES.items()]


def _make_participants(rng):
    participants = [
        {
            "participant_id": f"{k:03d}" if k % 4 else f"sub-{k:03d}",
            "diagnosis": ["CTRL", "MOOD", "CTRL", "MOOD", "PSYCH"][k % 5],
            "gender": str(rng.choice(["F", "M", "X"], p=[0.5, 0.4, 0.1])),
            "age": f"{rng.uniform(18, 70):.1f}",
            "site": ["north", "south", "it's ${east}"][k % 3],
            "machine": str(rng.choice(["Ångström", "Teslin K"])),
            "magnetic_field_strength": "3T" if k % 3 else "1.5T",
            "recruited_from": "community" if k % 5 in (0, 2) else "clinic",
            "education_years": str(rng.integers(8, 21)),
            "age_at_diagnosis": f"{rng.uniform(15, 40):.1f}",
            "status": None,
        }
        for k in range(64)
    ]
    dirty_values = [
        {"age": "89+"},
        {"age": " 27 "},
        {"age": "1e999"},
        {"gender": "n/a"},
        {"gender": "f"},
        {"diagnosis": "MOOD "},
        {"diagnosis": None},
        {"education_years": "12,5"},
        {"machine": ""},
        {"participant_id": "SUB-059"},
        {"participant_id": None},
        {"participant_id": "NA"},
    ]
    for participant, overrides in zip(participants[50:], dirty_values):
        participant.update(overrides)
    return [
        *participants,
        dict(participants[1]),
        participants[62] | {"participant_id": "sub-062"},
        participants[63] | {"status": "left"},
    ]


_EDGE_CASE_SIDECARS = {
    5: sidecar(3.0, 0.5),
    6: sidecar(3.01, 0.1),
    7: sidecar(1.0, 0.51),
    8: sidecar(4.0, 0.9),
    9: "{}",
    10: '{"FDMax": 1, "FDMean": "0.1"}',
    11: '{\n "Raw": {"FDMax": 9}, "FDMax": 1,\n "Log": [NaN], "FDMean": 2e-1\n}\n',
}
_EDGE_CASE_MATRICES = {
    12: "\n",
    13: matrix([0.1, 0.2, 0.3]),
    14: matrix(["inf", *[0] * 20]),
    15: matrix(["0,5", *[0] * 20]),
    16: matrix([""] * 21),
}


def make_archive_tables():
    """Build the archive tables, skewed so that subject 000 has a third of all files.

    Edge 1 is always 0, edge 2 is 0 in controls, and edge 4 has missing values.
    """
    rng = np.random.default_rng(1)
    participants = _make_participants(rng)
    sidecars = []
    matrices = []

    def add_run(
        subject, run, strategy, atlas_part="_atlas-Core12", n_edges=21, folder="func"
    ):
        is_patient = subject % 5 in (1, 3)
        cells = list(rng.normal(0.2, 0.1, n_edges).round(4))
        cells[:3] = [round(cells[0] + 0.25 * is_patient, 4), 0, cells[2] * is_patient]
        if n_edges > 4 and (
            subject == 20 and strategy == "Plain" or subject == 22 and run == 0
        ):
            cells[4] = "n/a"
        stem = f"tree/sub-{subject:03d}/{folder}/sub-{subject:03d}_run-{run}_feature-{strategy}{atlas_part}_"
        use_edge_case = run == 0 and strategy == "Plain" and n_edges == 21
        sidecar_json = sidecar(
            round(rng.uniform(0.5, 1.8), 3), round(rng.uniform(0.05, 0.32), 4)
        )
        matrix_tsv = matrix(cells, "\r\n" if subject % 7 == 0 else "\n")
        day = rng.uniform(0, 300)
        site = ["north", "south"][subject % 2]
        for file_rows, suffix, content in (
            (
                sidecars,
                "timeseries.json",
                use_edge_case and _EDGE_CASE_SIDECARS.get(subject) or sidecar_json,
            ),
            (
                matrices,
                "desc-correlation_matrix.tsv",
                use_edge_case and _EDGE_CASE_MATRICES.get(subject) or matrix_tsv,
            ),
        ):
            delay_hours = float(
                rng.choice([1, 1, 1, 25, 25.0001, -2, 168, 168.0001, 900])
            )
            file_rows.append(
                make_file_row(stem + suffix, content, day, delay_hours, site)
            )

    for subject in range(66):
        for run in range(120 if subject == 0 else 1 + subject % 3):
            add_run(subject, run, "Plain")
        if subject % 3 != 2:
            add_run(subject, 0, "PlainGlobal")
        if subject % 2:
            add_run(subject, 0, "Rigid")
        if subject < 25:
            add_run(subject, 0, "Plain", "_atlas-Wide20", n_edges=3)
        if subject % 5 == 0:
            add_run(subject, 0, "Combined")
    add_run(30, 0, "Plain", folder="old copy")
    add_run(31, 7, "Plain", "_res-2")
    add_run(32, 7, "Plain", "")
    add_run(33, 0, "Unlisted")
    add_run(34, 0, "Plain", "_atlas-Lost")
    for subject in (1, 2, 3):
        add_run(subject, 0, "Tiny")
    sidecars.append(
        make_file_row("tree/._sub-001_feature-Plain_x_timeseries.json", "{}")
    )
    matrices.append(
        make_file_row("tree/sub-001_feature-Plain_desc-correlation_matrix.tsv.bak", "1")
    )

    def request(**overrides):
        defaults = {
            "strategy": "Plain",
            "atlas": "Core12",
            "patient": "MOOD",
            "control": "CTRL",
        }
        return (
            defaults
            | {"categorical_covariates": None, "numerical_covariates": ""}
            | overrides
        )

    requests = [
        request(),
        request(),
        request(patient="CTRL", control="MOOD"),
        request(
            categorical_covariates="site, magnetic_field_strength,,gender",
            numerical_covariates="age",
        ),
        request(
            patient="PSYCH", numerical_covariates=" age_at_diagnosis ,education_years"
        ),
        request(atlas="Wide20"),
        request(strategy="Rigid", categorical_covariates="machine"),
        request(atlas="Lost"),
        request(categorical_covariates="Site"),
        request(patient="CTRL"),
        request(strategy="plain"),
        request(strategy="Combined"),
        request(strategy="Tiny"),
        request(categorical_covariates="status"),
        request(categorical_covariates="recruited_from"),
        request(categorical_covariates="participant_id"),
    ]
    return {
        "participants": participants,
        "sidecar_files": sidecars,
        "matrix_files": matrices,
        "atlas_files": atlas_files(),
        "strategies": [
            {"strategy": name}
            for name in ("Rigid", "Plain", "PlainGlobal", "Combined", "Tiny", "Unused")
        ],
        "study_requests": [
            {"request_id": 100 + k} | row for k, row in enumerate(requests)
        ],
    }


def make_biobank_subject(
    subject_id,
    diagnosis,
    gender="F",
    age=30.0,
    head_motion=0.1,
    site="north",
    symptom_score=1.0,
):
    covariates = {
        "gender": gender,
        "age": age,
        "head_motion": head_motion,
        "site": site,
    }
    return {
        "subject_id": subject_id,
        "diagnosis": diagnosis,
        **covariates,
        "symptom_score": symptom_score,
    }


def make_biobank_run(subject_id, run_id, correlations, day=0.0):
    """Build the rows for one run from correlations given in edge order."""
    n_rois = round((1 + (1 + 8 * len(correlations)) ** 0.5) / 2)
    run_fields = {
        "subject_id": subject_id,
        "run_id": run_id,
        "scanned_at": START_TIME + timedelta(days=day),
    }
    edges = combinations(range(n_rois), 2)
    return [
        run_fields | {"roi_i": i, "roi_j": j, "correlation": value}
        for (i, j), value in zip(edges, correlations)
    ]


def make_clean_biobank(n_subjects, seed=2):
    """Build biobank tables with diagnosis, age and site effects and no missing values.

    The seven regions form two modules, {0, 1, 2} and {3, 4, 5, 6}.
    """
    rng = np.random.default_rng(seed)
    subjects = []
    rows = []
    baseline = np.array(
        [0.45 if (i < 3) == (j < 3) else 0.0 for i, j in combinations(range(7), 2)]
    )
    site_effects = {
        site: rng.normal(0, 0.03, 21) for site in ("north", "south", "it's ${east}")
    }
    for k in range(n_subjects):
        subject = make_biobank_subject(
            k - 3,
            str(rng.choice(["CTRL", "MOOD", "PSYCH"], p=[0.5, 0.4, 0.1])),
            str(rng.choice(["F", "M", "X"], p=[0.5, 0.42, 0.08])),
            round(rng.uniform(18, 70), 1),
            round(rng.uniform(0.05, 0.3), 4),
            str(rng.choice(list(site_effects), p=[0.5, 0.3, 0.2])),
            float(rng.integers(0, 30)),
        )
        edge_means = (
            baseline
            + site_effects[subject["site"]]
            + rng.normal(0, 0.04)
            + 0.05 * rng.standard_t(4, 21)
        )
        edge_means[[0, 1, 6, 20]] += np.array([0.14, 0.09, -0.1, 0.12]) * (
            subject["diagnosis"] == "MOOD"
        )
        edge_means[8:14] += 0.004 * (subject["age"] - 40)
        for run in range(1 + k % 3):
            values = (edge_means + rng.normal(0, 0.04, 21)).clip(-0.99, 0.99)
            rows += make_biobank_run(
                subject["subject_id"], run, values.tolist(), rng.uniform(0, 200)
            )
        subjects.append(subject)
    return {"bank_subjects": subjects, "bank_edges": rows}


def make_biobank_tables():
    """Build biobank tables by injecting data quality issues into the clean cohort.

    One subject has a third of all rows, and edge (0, 3) is always 0.
    """
    rng, (subjects, rows) = np.random.default_rng(3), make_clean_biobank(150).values()
    dirty_values = [
        {"age": NAN},
        {"age": None},
        {"age": -1.0},
        {"head_motion": INF},
        {"gender": None},
        {"diagnosis": None},
        {"diagnosis": "ctrl"},
        {"site": None},
        {"site": "mobile unit"},
        {"symptom_score": NAN},
    ]
    for subject, overrides in zip(subjects[10:], dirty_values):
        subject.update({"diagnosis": "MOOD"} | overrides)
    subjects[33].update(diagnosis="MOOD", site="south")
    subjects[36].update(diagnosis="PSYCH")
    subjects[39].update(diagnosis="CTRL")
    subjects += [
        make_biobank_subject(900, "MOOD", site="unmeasured"),
        make_biobank_subject(901, "SLEEP"),
    ]
    for run in range(10, 160):
        rows += make_biobank_run(1, run, rng.normal(0.2, 0.1, 21).tolist(), run)
    rows += make_biobank_run(
        800, 0, rng.normal(0, 0.5, 28).clip(-1, 1).tolist()
    ) + make_biobank_run(801, 0, [None] * 3)
    bad_values = {(30, 1, 4): NAN, (33, 2, 5): None, (36, 2, 6): 1.0}
    for row in rows:
        row["correlation"] = bad_values.get(
            (row["subject_id"], row["roi_i"], row["roi_j"]), row["correlation"]
        )
        if (row["roi_i"], row["roi_j"]) == (0, 3):
            row["correlation"] = 0.0
        if row["subject_id"] == 41 and row["run_id"] == 0:
            row.update(
                {"scanned_at": None}
                | ({"correlation": INF} if row["roi_j"] == 2 else {})
            )
    duplicate_rows = [
        row for row in rows if row["subject_id"] == 44 and row["run_id"] == 1
    ]
    filtered_rows = [
        row
        for row in rows
        if (row["subject_id"], row["roi_i"], row["roi_j"]) != (30, 4, 5)
    ]
    return {"bank_subjects": subjects, "bank_edges": filtered_rows + duplicate_rows}


def edge_tests():
    """Build hypothesis test families with ties, zeros, missing values and a long chain of significant edges.

    Some families cannot be mapped to an atlas.
    """
    rng = np.random.default_rng(4)

    def make_family_rows(study_id, atlas, pvals, indices=None):
        return [
            {"study_id": study_id, "atlas": atlas, "edge_index": index}
            | {"betas": rng.normal(), "stand_betas": round(rng.normal(), 1), "pvals": p}
            for index, p in zip(indices or range(len(pvals)), pvals)
        ]

    roi_path = rng.permutation(24)
    significant_edges = {
        tuple(sorted(pair)) for pair in zip(roi_path, roi_path[1:])
    } | {(26, 29), (27, 29), (26, 27)}
    long_atlas_pvals = [
        (
            1e-6 * rng.random()
            if edge in significant_edges
            else round(rng.uniform(0.1, 1.5), 1)
        )
        for edge in combinations(range(30), 2)
    ]
    rows = (
        make_family_rows(1, "Long", [min(p, 1.0) for p in long_atlas_pvals])
        + make_family_rows(
            1,
            "Core12",
            [0.0, 1e-310, NAN, None, INF, 0.01, 0.01, 1.0, *rng.random(13) ** 3],
        )
        + make_family_rows(2, "Core12", list(rng.random(12) ** 4), range(5, 17))
        + make_family_rows(-3, "Wide20", [0.05, 0.05, 0.05])
        + make_family_rows(4, "Wide20", [NAN, None, NAN])
        + make_family_rows(5, "Wide20", [0.001] * 4)
        + make_family_rows(6, "Wide20", [0.2, 0.3], [-1, 0])
        + make_family_rows(7, "Lost", [0.01, 0.5])
    )
    rows[435].update(betas=None, stand_betas=NAN)
    return rows


def make_all_tables():
    return make_archive_tables() | make_biobank_tables() | {"edge_tests": edge_tests()}


def write_tree(folder):
    """Write the archive as files. Return the paths of the run root, participant sheet and atlas label files."""
    tables = make_archive_tables()
    sheet = [
        tables["participants"][0].keys(),
        *(participant.values() for participant in tables["participants"]),
    ]
    contents = {
        row["path"]: row["content"]
        for row in tables["sidecar_files"] + tables["matrix_files"]
    }
    contents["participants.tsv"] = "".join(
        "\t".join(cell or "" for cell in row) + "\n" for row in sheet
    )
    for name, content in (
        contents | {f"{atlas}.tsv": labels for atlas, labels in ATLASES.items()}
    ).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return (
        f"{folder}/tree",
        f"{folder}/participants.tsv",
        {atlas: f"{folder}/{atlas}.tsv" for atlas in ATLASES},
    )
