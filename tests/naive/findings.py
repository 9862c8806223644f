"""Reference implementations of the jobs on external study results, computed per (study, atlas) test family."""

import math
from collections import Counter
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.naive import statistics as stats
from tests.naive.text import read_atlases

FAMILY_KEYS = ["study_id", "atlas"]
STATISTICS = ["betas", "stand_betas", "pvals", "qval"]


class NaiveFindings:
    """Expected results for the findings jobs, each computed by the method named after the job."""

    def __init__(self, data_dir):
        self.atlases = read_atlases(data_dir)
        self.tests = pd.read_parquet(f"{data_dir}/edge_tests.parquet").replace(
            [np.inf, -np.inf], np.nan
        )
        self.tests["qval"] = self.tests.groupby(FAMILY_KEYS)["pvals"].transform(
            stats.qvalues
        )

    @cached_property
    def families(self):
        families = {}
        for (study_id, atlas), tests in self.tests.groupby(FAMILY_KEYS):
            labels = np.array(
                [region["label"] for region in self.atlases.get(atlas, [])],
                dtype=object,
            )
            row_indices, col_indices = np.triu_indices(len(labels), 1)
            if tests["edge_index"].between(0, len(row_indices) - 1).all():
                i = row_indices[tests["edge_index"]]
                j = col_indices[tests["edge_index"]]
                families[study_id, atlas] = tests.assign(
                    roi_i=i, roi_j=j, label_i=labels[i], label_j=labels[j]
                )
        return families

    def summarize_results(self):
        return pd.concat(self.families.values())

    def fdr_across_studies(self):
        return self.tests.assign(qval_pooled=stats.qvalues(self.tests["pvals"]))

    def write_result_matrices(self):
        rows = []
        for (study_id, atlas), tests in self.families.items():
            labels = [region["label"] for region in self.atlases[atlas]]
            if 2 * len(tests) == len(labels) * (len(labels) - 1):
                matrix = np.zeros((len(labels), len(labels), len(STATISTICS)))
                matrix[tests["roi_i"], tests["roi_j"]] = matrix[
                    tests["roi_j"], tests["roi_i"]
                ] = tests[STATISTICS]
                indices = np.ndindex(len(labels), len(labels))
                rows += [
                    (study_id, atlas, i, j, labels[i], labels[j], *matrix[i, j])
                    for i, j in indices
                ]
        return pd.DataFrame(
            rows,
            columns=[
                *FAMILY_KEYS,
                "row_roi",
                "col_roi",
                "row_label",
                "col_label",
                *STATISTICS,
            ],
        )

    def top_edges(self):
        tested = self.summarize_results().dropna(subset="pvals")
        ordered = tested.assign(size=-tested["stand_betas"].abs()).sort_values(
            ["pvals", "size", "edge_index"]
        )
        return ordered.assign(place=ordered.groupby(FAMILY_KEYS).cumcount() + 1).query(
            "place <= 10"
        )

    def region_burden(self):
        rows = []
        for (study_id, atlas), tests in self.families.items():
            for roi in {*tests["roi_i"], *tests["roi_j"]}:
                tested = tests[
                    ((tests["roi_i"] == roi) | (tests["roi_j"] == roi))
                    & tests["pvals"].notna()
                ]
                significant_betas = tested["betas"][tested["qval"].round(10) <= 0.05]
                counts = (
                    len(tested),
                    (significant_betas > 0).sum(),
                    (significant_betas < 0).sum(),
                )
                label = self.atlases[atlas][roi]["label"]
                rows.append(
                    (
                        study_id,
                        atlas,
                        roi,
                        label,
                        *counts,
                        tested["stand_betas"].abs().mean(),
                    )
                )
        counts = ["n_tested", "n_higher", "n_lower"]
        return pd.DataFrame(
            rows, columns=[*FAMILY_KEYS, "roi", "label", *counts, "mean_abs_effect"]
        )

    def significant_components(self):
        rows = []
        for family, tests in self.families.items():
            edges = tests[tests["qval"].round(10) <= 0.05][
                ["roi_i", "roi_j"]
            ].to_numpy()
            component_by_roi, degree = stats.components(edges), Counter(edges.ravel())
            n_regions = Counter(component_by_roi.values())
            n_edges = Counter(component_by_roi[i] for i, _ in edges)
            for roi, root in component_by_roi.items():
                rows.append(
                    (*family, roi, degree[roi], root, n_regions[root], n_edges[root])
                )
        return pd.DataFrame(
            rows,
            columns=[
                *FAMILY_KEYS,
                "roi",
                "degree",
                "component",
                "n_regions",
                "n_edges",
            ],
        )

    def write_edge_table(self):
        exported_families = self.write_result_matrices()[FAMILY_KEYS].drop_duplicates()
        return self.summarize_results().merge(exported_families)

    def result_matrices(self):
        rows = (
            self.write_result_matrices()
            .rename(columns={"row_roi": "roi"})
            .groupby([*FAMILY_KEYS, "roi"])
        )
        return rows.agg(
            label=("row_label", "first"), **{name: (name, list) for name in STATISTICS}
        ).reset_index()

    def network_enrichment(self):
        rows = []
        for (study_id, atlas), tests in self.families.items():
            networks = [region["network"] for region in self.atlases[atlas]]
            n_tested, n_significant = Counter(), Counter()
            for test in tests.dropna(subset="pvals").itertuples():
                if all(pair := [networks[test.roi_i], networks[test.roi_j]]):
                    n_tested[min(pair), max(pair)] += 1
                    n_significant[min(pair), max(pair)] += round(test.qval, 10) <= 0.05
            for pair, n in n_tested.items():
                rate = n_significant.total() / n_tested.total()
                k = n_significant[pair]
                pvalue = stats.incomplete_beta(rate, k, n - k + 1) if k else 1.0
                rows.append(
                    (
                        study_id,
                        atlas,
                        *pair,
                        n,
                        k,
                        n * rate,
                        k / (n * rate) if rate else None,
                        pvalue,
                    )
                )
        metric_columns = [
            "n_tested",
            "n_significant",
            "expected",
            "enrichment",
            "pvals",
        ]
        return pd.DataFrame(
            rows, columns=[*FAMILY_KEYS, "network_a", "network_b", *metric_columns]
        )

    def pvalue_inflation(self):
        rows, normal = [], NormalDist()
        for family, p in self.tests.dropna(subset="pvals").groupby(FAMILY_KEYS)[
            "pvals"
        ]:
            inflation = (
                (normal.inv_cdf(p.median() / 2) / normal.inv_cdf(0.25)) ** 2
                if p.median()
                else np.inf
            )
            rows.append(
                (*family, len(p), p.median(), inflation, min(1, 2 * (p > 0.5).mean()))
            )
        return pd.DataFrame(
            rows,
            columns=[*FAMILY_KEYS, "n_tests", "median_p", "inflation", "null_share"],
        )

    def cross_study_evidence(self):
        def combine_pvalues_fisher(pvals):
            half_chi2 = -np.log(np.maximum(pvals, 1e-300)).sum()
            log_terms = (
                k * math.log(half_chi2) - half_chi2 - math.lgamma(k + 1)
                for k in range(len(pvals))
            )
            return sum(map(math.exp, log_terms)) if half_chi2 > 0 else 1.0

        tests = self.summarize_results().dropna(subset="pvals")
        significant_betas = tests["betas"].where(tests["qval"].round(10) <= 0.05)
        combined = (
            tests.assign(
                n_higher=significant_betas > 0,
                n_lower=significant_betas < 0,
                n_tested=1,
                mean_effect=tests["stand_betas"],
            )
            .groupby(["atlas", "edge_index"])
            .agg(
                dict.fromkeys(["n_tested", "n_higher", "n_lower"], "sum")
                | {
                    "label_i": "first",
                    "label_j": "first",
                    "mean_effect": "mean",
                    "pvals": combine_pvalues_fisher,
                }
            )
        )
        return combined.assign(
            qval=combined.groupby("atlas")["pvals"].transform(stats.qvalues)
        ).reset_index()
