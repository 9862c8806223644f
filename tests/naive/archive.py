"""Reference implementations of the run archive jobs, processing one subject and one file at a time."""

import json
import math
import re
import warnings
from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import combinations, product
from operator import itemgetter

import numpy as np
import pandas as pd

from tests.naive import statistics as stats
from tests.naive.findings import FAMILY_KEYS, NaiveFindings
from tests.naive.text import (
    list_edges,
    parse_number,
    read_atlases,
    read_rows,
    table,
    text,
)

FILE_SUFFIXES = {"sidecar": "timeseries.json", "matrix": "desc-correlation_matrix.tsv"}
CONNECTOME_KEYS = ("strategy", "atlas", "subject")


def parse_run_path(path, kind):
    name = path.split("/")[-1]
    suffix = ("_" if kind == "sidecar" else "") + FILE_SUFFIXES[kind]
    if not (
        match := re.fullmatch(
            r"(sub-[^_]*)_.*?feature-([^_]*)_.*" + re.escape(suffix), name, re.DOTALL
        )
    ):
        return None
    atlas = name.split("_atlas-")[1].split("_")[0] if "_atlas-" in name else "Core12"
    stem = path.removesuffix(FILE_SUFFIXES[kind])
    return {
        "kind": kind,
        "subject": match[1],
        "strategy": match[2],
        "atlas": atlas,
        "name": name,
        "stem": stem,
    }


def parse_sidecar(content):
    try:
        document = json.loads(content)
        values = [document["FDMax"], document["FDMean"]]
    except (ValueError, KeyError, TypeError):
        values = [None]
    if all(type(value) in (int, float) and math.isfinite(value) for value in values):
        return {
            "readable": True,
            "fd_max": float(values[0]),
            "fd_mean": float(values[1]),
        }
    return {"readable": False, "fd_max": None, "fd_mean": None}


def parse_matrix(content, regions):
    if regions is None:
        return {"status": "unknown_atlas"}
    lines = table(content)
    if len(lines) != len(regions) or any(len(line) != len(regions) for line in lines):
        return {"status": "bad_shape"}
    cells = [cell for line in lines for cell in line]
    with np.errstate(over="ignore"):
        values = np.array([parse_number(cell) for cell in cells], dtype=float).astype(
            np.float32
        )
    if any(text(cells[k]) is not None for k in np.flatnonzero(~np.isfinite(values))):
        return {"status": "bad_cell"}
    matrix = values.reshape(len(regions), len(regions))
    edges = matrix[np.triu_indices(len(regions), 1)].astype(float)
    return {
        "status": "ok",
        "edges": edges,
        "n_missing": np.isnan(edges).sum(),
        "n_out_of_range": (np.abs(edges) > 1).sum(),
        "is_symmetric": np.array_equal(matrix, matrix.T, equal_nan=True),
    }


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_connectome(files):
    return group(files, lambda file: tuple(file[key] for key in CONNECTOME_KEYS))


def mean(values):
    non_null = [value for value in values if value is not None]
    return math.fsum(non_null) / len(non_null) if non_null else None


def high_motion(sidecar):
    return sidecar["readable"] and (sidecar["fd_max"] > 3.0 or sidecar["fd_mean"] > 0.5)


def concat(frames):
    frames = [df for df in frames if len(df)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


class NaiveArchive:
    """Expected job results, with methods named after their jobs. The ``keep`` predicate filters input files."""

    def __init__(self, data_dir, keep=lambda file: True):
        self.data_dir, self.keep = data_dir, keep
        self.atlases = read_atlases(data_dir)
        self.participants = read_rows(data_dir, "participants")
        self.strategies = sorted(
            row["strategy"] for row in read_rows(data_dir, "strategies")
        )

    def _runs(self, kind):
        files = filter(self.keep, read_rows(self.data_dir, f"{kind}_files"))
        return [
            file | keys
            for file in files
            if (keys := parse_run_path(file["path"], kind))
        ]

    @cached_property
    def sidecars(self):
        return [file | parse_sidecar(file["content"]) for file in self._runs("sidecar")]

    @cached_property
    def matrices(self):
        return [
            file | parse_matrix(file["content"], self.atlases.get(file["atlas"]))
            for file in self._runs("matrix")
        ]

    @cached_property
    def sidecars_of(self):
        return group_by_connectome(self.sidecars)

    @cached_property
    def ok_matrices_of(self):
        return group_by_connectome(
            file for file in self.matrices if file["status"] == "ok"
        )

    @cached_property
    def averages(self):
        """Per-edge means and non-missing value counts across runs, keyed by connectome."""
        stacks = {
            key: np.array([file["edges"] for file in files])
            for key, files in self.ok_matrices_of.items()
        }
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", RuntimeWarning)
            return {
                key: (np.nanmean(runs, axis=0), (~np.isnan(runs)).sum(axis=0))
                for key, runs in stacks.items()
            }

    @cached_property
    def people(self):
        def get_subject_id(row):
            return "sub-" + row["participant_id"].removeprefix("sub-")

        people = []
        for subject, rows in group(
            (row for row in self.participants if text(row["participant_id"])),
            get_subject_id,
        ).items():
            person = {"subject": subject, "n_rows": len(rows), "status": "conflict"}
            if all(row == rows[0] for row in rows):
                person |= {column: text(cell) for column, cell in rows[0].items()}
                person |= {
                    column: parse_number(rows[0].get(column))
                    for column in ("age", "education_years")
                }
                person |= {"status": "ok", "cells": rows[0]}
            people.append(person)
        return people

    def reason(self, person, strategy, atlas, limits=(3.0, 0.5)):
        key = strategy, atlas, person["subject"]
        sidecars = self.sidecars_of.get(key, [])
        if person["status"] == "conflict":
            return "conflict"
        if not sidecars:
            return "no_metadata"
        if not all(file["readable"] for file in sidecars):
            return "unreadable_metadata"
        for metric, limit in zip(("fd_max", "fd_mean"), limits):
            if any(file[metric] > limit for file in sidecars):
                return metric
        return None if key in self.ok_matrices_of else "no_matrix"

    def cohort(self, strategy, atlas="Core12", limits=(3.0, 0.5)):
        members = []
        for person in self.people:
            if self.reason(person, strategy, atlas, limits) is None:
                key = strategy, atlas, person["subject"]
                sidecars, matrices = self.sidecars_of[key], self.ok_matrices_of[key]
                first_arrivals = [
                    min(file["received_at"] for file in files)
                    for files in (sidecars, matrices)
                ]
                aggregates = {
                    "mean_fd": mean(file["fd_mean"] for file in sidecars),
                    "n_matrices": len(matrices),
                    "edges": self.averages[key][0],
                    "counts": self.averages[key][1],
                    "ready_at": max(first_arrivals),
                }
                members.append(person | dict(zip(CONNECTOME_KEYS, key)) | aggregates)
        return members

    def study(
        self,
        strategy="Plain",
        atlas="Core12",
        groups=("MOOD", "CTRL"),
        categorical=(),
        numerical=(),
        limits=(3.0, 0.5),
    ):
        """Run a case-control study and return its summary (status and counts) and per-edge results."""
        if atlas not in self.atlases:
            return {"status": "unknown_atlas"}, pd.DataFrame()
        if not {*categorical, *numerical} <= set(self.participants[0]):
            return {"status": "unknown_column"}, pd.DataFrame()
        if groups[0] == groups[1]:
            return {"status": "same_groups"}, pd.DataFrame()
        cohort = self.cohort(strategy, atlas, limits)
        sample = []
        for member in cohort:
            factors = {
                f"factor {name}": text(member["cells"][name])
                for name in ("gender", *categorical)
            }
            numeric_values = {
                name: parse_number(member["cells"][name])
                for name in ("age", *numerical)
            }
            if member["diagnosis"] in groups and None not in (
                *factors.values(),
                *numeric_values.values(),
            ):
                sample.append(member | factors | numeric_values)
        is_case = np.array(
            [member["diagnosis"] == groups[0] for member in sample], dtype=bool
        )
        counts = {
            "n_cohort": len(cohort),
            "n_cases": is_case.sum(),
            "n_controls": (~is_case).sum(),
        }
        if not cohort or is_case.all() or not is_case.any():
            return (
                counts | {"status": "missing_group" if cohort else "empty_cohort"},
                pd.DataFrame(),
            )
        design = stats.design_matrix(
            pd.DataFrame(sample), ["mean_fd", *numeric_values], factors, is_case
        )
        if not stats.is_estimable(design) or stats.rank(design) == len(design):
            return counts | {"status": "not_estimable"}, pd.DataFrame()
        fits = stats.fit_all(
            design, pd.DataFrame([member["edges"] for member in sample]), ~is_case
        )
        regions = self.atlases[atlas]
        roi_i, roi_j = zip(*list_edges(regions))
        results = stats.with_qvalues(fits).assign(
            edge_index=range(len(fits)),
            roi_i=roi_i,
            roi_j=roi_j,
            label_i=[regions[roi]["label"] for roi in roi_i],
            label_j=[regions[roi]["label"] for roi in roi_j],
            strategy=strategy,
            n_subjects=len(sample),
            **counts,
        )
        return counts | {"status": "ok"}, results

    def load_archive(self):
        rows = []
        for (strategy, atlas), files in group(
            self.sidecars + self.matrices, itemgetter("strategy", "atlas")
        ).items():
            readable = [file["readable"] for file in files if file["kind"] == "sidecar"]
            accepted = [file["edges"] for file in files if file.get("status") == "ok"]
            counts, results = self.study(strategy, atlas)
            betas = (
                results.dropna(subset="pvals")["betas"]
                if len(results)
                else pd.Series([], dtype=float)
            )
            rows.append(
                {"strategy": strategy, "atlas": atlas}
                | {"n_sidecars": len(readable), "n_unreadable": readable.count(False)}
                | {
                    "n_accepted": len(accepted),
                    "n_rejected": len(files) - len(readable) - len(accepted),
                }
                | {
                    "mean_value": mean(
                        cell
                        for edges in accepted
                        for cell in edges
                        if not np.isnan(cell)
                    )
                }
                | {
                    "n_cohort": counts.get("n_cohort", 0),
                    "n_tested": len(betas),
                    "max_abs_beta": betas.abs().max(),
                }
            )
        return pd.DataFrame(rows)

    def purge_withdrawn(self, purged_archive):
        """Return the audit report for the purge that reduces this archive to ``purged_archive``."""
        listed = {person["subject"] for person in purged_archive.people}
        rows = []
        for (strategy, atlas), files in group(
            self.sidecars + self.matrices, itemgetter("strategy", "atlas")
        ).items():
            erased = [
                file["subject"] for file in files if file["subject"] not in listed
            ]
            cells = [
                cell
                for file in files
                if file["subject"] in listed
                for cell in file.get("edges", [])
            ]
            results = purged_archive.study(strategy, atlas)[1]
            betas = (
                results.dropna(subset="pvals")["betas"]
                if len(results)
                else pd.Series([], dtype=float)
            )
            rows.append(
                {
                    "strategy": strategy,
                    "atlas": atlas,
                    "n_erased_subjects": len(set(erased)),
                }
                | {
                    "n_erased_files": len(erased),
                    "n_kept_files": len(files) - len(erased),
                }
                | {
                    "n_kept_values": np.isfinite(cells).sum(),
                    "n_tested": len(betas),
                    "max_abs_beta": betas.abs().max(),
                }
            )
        return pd.DataFrame(rows)

    def cohort_history(self):
        def get_status(files):
            sidecars = [file for file in files if file["kind"] == "sidecar"]
            readable = [file for file in sidecars if file["readable"]]
            rules = {
                "no_metadata": not sidecars,
                "unreadable_metadata": readable != sidecars,
                "fd_max": any(file["fd_max"] > 3.0 for file in readable),
                "fd_mean": any(file["fd_mean"] > 0.5 for file in readable),
                "no_matrix": not any(file.get("status") == "ok" for file in files),
            }
            return next((name for name, applies in rules.items() if applies), "member")

        listed = {
            person["subject"] for person in self.people if person["status"] == "ok"
        }
        rows = []
        for key, files in group_by_connectome(
            f for f in self.sidecars + self.matrices if f["subject"] in listed
        ).items():
            period = {}
            for ts in sorted({file["received_at"] for file in files}):
                if (
                    status := get_status(
                        [file for file in files if file["received_at"] <= ts]
                    )
                ) != period.get("status"):
                    period["valid_to"] = ts
                    rows.append(
                        period := dict(
                            zip(CONNECTOME_KEYS, key),
                            valid_from=ts,
                            valid_to=None,
                            status=status,
                        )
                    )
        return pd.DataFrame(rows)

    def external_replication(self, **study_kwargs):
        tests = NaiveFindings(self.data_dir).summarize_results().dropna(subset="betas")
        findings = tests[(tests["qval"].round(10) <= 0.05) & (tests["betas"] != 0)]
        internal_df = concat(
            self.study(atlas=atlas, **study_kwargs)[1].assign(atlas=atlas)
            for atlas in self.atlases
        )
        df = findings.merge(
            internal_df, "left", ["atlas", "edge_index"], suffixes=("_outside", "")
        )
        df = df.rename(columns={"betas_outside": "outside_betas", "betas": "own_betas"})
        same_sign = np.sign(df["own_betas"]) == np.sign(df["outside_betas"])
        df["p_replication"] = np.where(same_sign, df["pvals"] / 2, 1 - df["pvals"] / 2)
        q = df.groupby(FAMILY_KEYS)["p_replication"].transform(stats.qvalues)
        verdicts = np.select(
            [q.isna(), q <= 0.05], ["untested", "replicated"], "not_replicated"
        )
        return df.assign(q_replication=q, verdict=verdicts)

    def read_phenotype(self):
        return pd.DataFrame(self.people)

    def read_atlas(self):
        return pd.DataFrame(
            {"atlas": atlas, "roi": roi, "n_rois": len(regions)} | region
            for atlas, regions in self.atlases.items()
            for roi, region in enumerate(regions)
        )

    def discover_runs(self):
        return pd.DataFrame(self._runs("sidecar") + self._runs("matrix"))

    def read_motion(self):
        return pd.DataFrame(self.sidecars)

    def validate_matrices(self):
        return pd.DataFrame(self.matrices)

    def read_matrices(self):
        return pd.DataFrame(
            [
                (file["path"], *key, index, *edge, value)
                for key, files in self.ok_matrices_of.items()
                for file in files
                for index, (edge, value) in enumerate(
                    zip(list_edges(self.atlases[key[1]]), file["edges"])
                )
            ],
            columns=[
                "path",
                *CONNECTOME_KEYS,
                "edge_index",
                "roi_i",
                "roi_j",
                "correlation",
            ],
        )

    def file_pairing_audit(self):
        stems = {
            "sidecar": {f["stem"] for f in self.sidecars},
            "matrix": {f["stem"] for f in self.matrices},
        }
        listed = {person["subject"] for person in self.people}
        return pd.DataFrame(
            dict(zip(CONNECTOME_KEYS, key))
            | {
                "n_sidecars": sum(file["kind"] == "sidecar" for file in files),
                "n_matrices": sum(file["kind"] == "matrix" for file in files),
                "n_lone_sidecars": sum(
                    file["stem"] not in stems["matrix"] for file in files
                ),
                "n_lone_matrices": sum(
                    file["stem"] not in stems["sidecar"] for file in files
                ),
                "n_copies": len(files) - len({file["name"] for file in files}),
                "listed": key[2] in listed,
            }
            for key, files in group_by_connectome(self.sidecars + self.matrices).items()
        )

    def motion_qc(self):
        rows = []
        for key, files in self.sidecars_of.items():
            readable = [file for file in files if file["readable"]]
            failure_times = [
                file["received_at"]
                for file in files
                if not file["readable"] or high_motion(file)
            ]
            qc_result = {
                "n_runs": len(files),
                "n_unreadable": len(files) - len(readable),
                "n_over_max": sum(file["fd_max"] > 3.0 for file in readable),
                "n_over_mean": sum(file["fd_mean"] > 0.5 for file in readable),
                "passed": not failure_times,
                "mean_fd": (
                    None if failure_times else mean(file["fd_mean"] for file in files)
                ),
                "failed_at": min(failure_times, default=None),
            }
            rows.append(dict(zip(CONNECTOME_KEYS, key)) | qc_result)
        return pd.DataFrame(rows)

    def average_runs(self):
        return pd.DataFrame(
            [
                (*key, index, *edge)
                for key, aggs in self.averages.items()
                for index, edge in enumerate(zip(*aggs))
            ],
            columns=[*CONNECTOME_KEYS, "edge_index", "value", "n_values"],
        )

    def exclusion_report(self):
        return pd.DataFrame(
            {"strategy": strategy, "subject": person["subject"], "reason": reason}
            for strategy, person in product(self.strategies, self.people)
            if (reason := self.reason(person, strategy, "Core12"))
        )

    def sample_summary(self):
        def get_diagnosis(person):
            return person["diagnosis"] or "n/a"

        rows = []
        for strategy in self.strategies:
            cohort = group(self.cohort(strategy), get_diagnosis)
            for diagnosis, listed in group(
                (p for p in self.people if p["status"] == "ok"), get_diagnosis
            ).items():
                members = cohort.get(diagnosis, [])
                counts = (
                    len(listed),
                    len(members),
                    sum(None not in (m["age"], m["gender"]) for m in members),
                )
                means = mean(m["age"] for m in members), mean(
                    m["mean_fd"] for m in members
                )
                rows.append((strategy, diagnosis, *counts, *means))
        columns = [
            "strategy",
            "diagnosis",
            "n_listed",
            "n_cohort",
            "n_complete",
            "mean_age",
            "mean_fd",
        ]
        return pd.DataFrame(rows, columns=columns)

    def build_cohort(self):
        return pd.DataFrame(self.cohort("Plain"))

    def _all_cohorts(self):
        return {
            cohort_key: self.cohort(*cohort_key)
            for cohort_key in {key[:2] for key in self.sidecars_of}
        }

    def stack_subjects(self):
        members = (
            member for cohort in self._all_cohorts().values() for member in cohort
        )
        return pd.DataFrame(
            member | {"n_missing": np.isnan(member["edges"]).sum()}
            for member in members
        )

    def eligible_subjects(self):
        return self.stack_subjects()

    def edge_coverage(self):
        rows = []
        for cohort_key, cohort in self._all_cohorts().items():
            sample = [
                m
                for m in cohort
                if m["diagnosis"] in ("MOOD", "CTRL")
                and None not in (m["age"], m["gender"])
            ]
            is_case = np.array([member["diagnosis"] == "MOOD" for member in sample])
            for index, values in enumerate(
                np.array([member["edges"] for member in sample]).T
            ):
                missing = np.isnan(values)
                if missing.any():
                    status = "missing"
                elif len(set(values)) == 1:
                    status = "constant"
                else:
                    status = (
                        "constant_controls" if len(set(values[~is_case])) == 1 else "ok"
                    )
                n_recovered = sum(
                    0 < member["counts"][index] < member["n_matrices"]
                    for member in sample
                )
                missing_counts = missing[is_case].sum(), missing[~is_case].sum()
                rows.append(
                    (
                        *cohort_key,
                        index,
                        len(sample),
                        *missing_counts,
                        n_recovered,
                        status,
                    )
                )
        count_cols = [
            "n_subjects",
            "n_cases_missing",
            "n_controls_missing",
            "n_recovered",
        ]
        return pd.DataFrame(
            rows, columns=["strategy", "atlas", "edge_index", *count_cols, "status"]
        )

    def association_study(self):
        return self.study()[1]

    def association_study_covariates(self):
        return self.study(
            categorical=["machine", "magnetic_field_strength"],
            numerical=["education_years"],
        )[1]

    @cached_property
    def _sweep(self):
        return concat(self.study(strategy)[1] for strategy in self.strategies)

    def strategy_sweep(self):
        return self._sweep

    @cached_property
    def _requested_studies(self):
        def parse_covariates(raw_names):
            return [
                name.strip() for name in (raw_names or "").split(",") if name.strip()
            ]

        return {
            row["request_id"]: self.study(
                row["strategy"],
                row["atlas"],
                (row["patient"], row["control"]),
                parse_covariates(row["categorical_covariates"]),
                parse_covariates(row["numerical_covariates"]),
            )
            for row in read_rows(self.data_dir, "study_requests")
        }

    def check_study_requests(self):
        return pd.DataFrame(
            {"request_id": key} | summary
            for key, (summary, _) in self._requested_studies.items()
        )

    def run_study_requests(self):
        return concat(
            results.assign(request_id=key)
            for key, (_, results) in self._requested_studies.items()
        )

    def motion_threshold_sensitivity(self):
        return concat(
            self.study(limits=limits)[1].assign(
                fd_max_limit=limits[0], fd_mean_limit=limits[1]
            )
            for limits in product((1.5, 3.0, 5.0), (0.2, 0.3, 0.5))
        )

    def strategy_agreement(self):
        tested = {
            strategy: df.dropna(subset="pvals")
            for strategy, df in self._sweep.groupby("strategy")
        }
        rows = []
        for a, b in combinations(sorted(tested), 2):
            joined = tested[a].merge(tested[b], on="edge_index")
            significant_a = joined["qval_x"] <= 0.05
            significant_b = joined["qval_y"] <= 0.05
            n_a = significant_a.sum()
            n_b = significant_b.sum()
            n_both = (significant_a & significant_b).sum()
            effect_r = stats.correlation(
                joined["stand_betas_x"], joined["stand_betas_y"], 2
            )
            rows.append(
                (
                    a,
                    b,
                    len(joined),
                    effect_r,
                    n_a,
                    n_b,
                    n_both,
                    2 * n_both / (n_a + n_b) if n_a + n_b else None,
                )
            )
        return pd.DataFrame(
            rows,
            columns=[
                "strategy_a",
                "strategy_b",
                "n_edges",
                "effect_r",
                "n_a",
                "n_b",
                "n_both",
                "dice",
            ],
        )

    def strategy_consensus(self):
        regions = self.atlases["Core12"]
        tested = self._sweep.dropna(subset="pvals")
        rows = []
        for index, (i, j) in enumerate(list_edges(regions)):
            tests = tested[tested["edge_index"] == index]
            sig_betas = tests[tests["qval"] <= 0.05]["betas"]
            effects = tests["stand_betas"]
            rows.append(
                {
                    "edge_index": index,
                    "label_i": regions[i]["label"],
                    "label_j": regions[j]["label"],
                }
                | {
                    "n_tested": len(tests),
                    "n_higher": (sig_betas > 0).sum(),
                    "n_lower": (sig_betas < 0).sum(),
                }
                | {
                    "min_effect": effects.min(),
                    "median_effect": effects.median(),
                    "max_effect": effects.max(),
                }
            )
        return pd.DataFrame(rows)

    def strategy_motion_benchmark(self):
        coords = np.array(
            [[region[axis] for axis in "xyz"] for region in self.atlases["Core12"]],
            dtype=float,
        )
        distances = [
            np.linalg.norm(coords[i] - coords[j]) for i, j in list_edges(coords)
        ]
        rows = []
        for strategy in self.strategies:
            cohort = self.cohort(strategy)
            motion = [member["mean_fd"] for member in cohort]
            edges = (
                [member["edges"][k] for member in cohort] for k in range(len(distances))
            )
            r = pd.Series([stats.correlation(motion, values, 3) for values in edges])
            summary = (
                r.count(),
                r.dropna().abs().median(),
                r.mean(),
                stats.correlation(r, distances, 3),
            )
            rows.append((strategy, len(cohort), *summary))
        return pd.DataFrame(
            rows,
            columns=[
                "strategy",
                "n_subjects",
                "n_edges",
                "median_abs_r",
                "mean_r",
                "distance_r",
            ],
        )

    def stream_ingest_matrices(self):
        rows = []
        by_month = group(
            self.matrices,
            lambda f: (
                f["strategy"],
                f["atlas"],
                f["received_at"].date().replace(day=1),
            ),
        )
        for key, files in by_month.items():
            accepted = [file for file in files if file["status"] == "ok"]
            values = [
                value
                for file in accepted
                for value in file["edges"]
                if not math.isnan(value)
            ]
            rows.append(
                (
                    *key,
                    len(accepted),
                    len(files) - len(accepted),
                    len(values),
                    mean(values),
                )
            )
        columns = [
            "strategy",
            "atlas",
            "month",
            "n_accepted",
            "n_rejected",
            "n_values",
            "mean_value",
        ]
        return pd.DataFrame(rows, columns=columns)

    def stream_motion_qc(self):
        return self.motion_qc()

    def stream_cohort(self):
        return pd.DataFrame(
            member for strategy in self.strategies for member in self.cohort(strategy)
        )

    def stream_pair_files(self):
        rows = []
        for stem, files in group(
            self.sidecars + self.matrices, lambda file: file["stem"]
        ).items():
            times = {f"{file['kind']}_at": file["received_at"] for file in files}
            if len(times) == 2 and abs(
                times["sidecar_at"] - times["matrix_at"]
            ) <= timedelta(hours=24):
                rows.append({"stem": stem, "status": "paired"} | times)
            else:
                for time_col, received_at in times.items():
                    rows.append(
                        {
                            "stem": stem,
                            "status": time_col.replace("_at", "_alone"),
                            time_col: received_at,
                        }
                    )
        return pd.DataFrame(rows)

    def stream_site_motion(self):
        def get_weekly_key(file):
            day = file["modified_at"].date()
            return file["site"], file["strategy"], day - timedelta(days=day.weekday())

        rows = []
        for key, files in group(self.sidecars, get_weekly_key).items():
            on_time = [
                file
                for file in files
                if file["received_at"] - file["modified_at"] <= timedelta(hours=168)
            ]
            failures = sum(not file["readable"] for file in on_time), sum(
                map(high_motion, on_time)
            )
            rows.append(
                (
                    *key,
                    len(on_time),
                    *failures,
                    len(files) - len(on_time),
                    mean(f["fd_mean"] for f in on_time),
                )
            )
        count_cols = ["n_runs", "n_unreadable", "n_high_motion", "n_late"]
        return pd.DataFrame(
            rows, columns=["site", "strategy", "week_start", *count_cols, "mean_fd"]
        )
