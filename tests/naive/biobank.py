"""Reference implementations of the biobank jobs, refitting each model on a dense subject-by-edge matrix."""

import math
from collections import Counter
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.naive import statistics as stats
from tests.naive.archive import concat
from tests.naive.text import read_atlases

EDGE_KEYS = ["roi_i", "roi_j"]
NUMERIC_COVARIATES = ["age", "head_motion"]


def build_case_design(sample, numerical=NUMERIC_COVARIATES):
    return stats.design_matrix(sample, numerical, ["gender"], sample["is_case"])


class NaiveBiobank:
    """Expected results for the biobank jobs, each computed by the method named after the job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        subjects = (
            pd.read_parquet(f"{data_dir}/bank_subjects.parquet")
            .set_index("subject_id")
            .sort_index()
        )
        self.subjects = subjects.replace([np.inf, -np.inf], np.nan)
        self.rows = pd.read_parquet(f"{data_dir}/bank_edges.parquet")
        self.rows["value"] = (
            self.rows["correlation"].astype(float).replace([np.inf, -np.inf], np.nan)
        )
        self.values = self._wide(self.rows)
        self.measured = self.subjects[self.subjects.index.isin(self.values.index)]
        self.complete = self.measured.dropna(subset=[*NUMERIC_COVARIATES, "gender"])
        self.sample = self.groups("MOOD")

    @staticmethod
    def _wide(rows, keys=("subject_id",)):
        return (
            rows.groupby([*keys, *EDGE_KEYS])["value"]
            .mean()
            .unstack(EDGE_KEYS)
            .sort_index(axis=1)
        )

    def groups(self, case_diagnosis):
        sample = self.complete[
            self.complete["diagnosis"].isin([case_diagnosis, "CTRL"])
        ]
        return sample.assign(
            is_case=sample["diagnosis"] == case_diagnosis, fold=sample.index % 5
        )

    def fit(self, sample, values=None, design=None):
        values = (self.values if values is None else values).loc[sample.index]
        design = build_case_design(sample) if design is None else design
        fits = stats.fit_all(design, values, ~sample["is_case"].to_numpy(bool))
        n_cases = sample["is_case"].sum()
        sample_sizes = {
            "n_subjects": len(sample),
            "n_cases": n_cases,
            "n_controls": len(sample) - n_cases,
        }
        return stats.with_qvalues(fits.assign(**sample_sizes))

    @cached_property
    def tested(self):
        return self.fit(self.sample).dropna(subset="pvals")

    @cached_property
    def matrix(self):
        """Return the sample's subject-by-edge matrix, restricted to testable edges."""
        return self.values.loc[self.sample.index, self.tested.index]

    def case_control_glm(self):
        return self.fit(self.sample).reset_index()

    def scan_batch_glm(self):
        first_scan_times = self.rows.groupby("subject_id")["scanned_at"].min()
        sample = self.sample.join(first_scan_times).dropna(
            subset=["site", "scanned_at"]
        )
        weeks = [timestamp.isocalendar()[:2] for timestamp in sample["scanned_at"]]
        sample = sample.assign(
            batch=list(map(str, zip(sample["site"], weeks))),
            hour=sample["scanned_at"].dt.hour,
        )
        design = stats.design_matrix(
            sample, NUMERIC_COVARIATES, ["gender", "batch", "hour"], sample["is_case"]
        )
        return (
            self.fit(sample, design=design)
            .assign(n_batches=sample["batch"].nunique())
            .reset_index()
        )

    def stream_edge_glm(self):
        return (
            self.fit(self.sample)
            .assign(n_with_value=self.values.loc[self.sample.index].count())
            .reset_index()
        )

    def edge_betas(self):
        sample = self.complete[self.complete["gender"].isin(["F", "M"])].dropna(
            subset="diagnosis"
        )
        sample = sample.assign(is_case=sample["gender"] == "F")
        design = stats.design_matrix(
            sample, NUMERIC_COVARIATES, ["diagnosis"], sample["is_case"]
        )
        return self.fit(sample, design=design).reset_index()

    def group_availability(self):
        group_sizes = Counter({"MOOD": 0, "CTRL": 0})
        group_sizes.update(self.subjects["diagnosis"].dropna())
        return pd.DataFrame(
            {
                "level": level,
                "requested": level in ("MOOD", "CTRL"),
                "available": n > 0,
                "n_subjects": n,
            }
            for level, n in group_sizes.items()
        )

    def encode_design(self):
        sample = self.subjects.dropna(
            subset=[*NUMERIC_COVARIATES, "gender", "site"]
        ).query("diagnosis in ('MOOD', 'CTRL')")
        indicators = pd.get_dummies(
            sample[["gender", "site"]], prefix_sep="=", drop_first=True
        )
        design = indicators.join(sample[NUMERIC_COVARIATES]).assign(
            intercept=1, case=sample["diagnosis"] == "MOOD"
        )
        long_df = (
            design.astype(float).melt(var_name="term", ignore_index=False).reset_index()
        )
        return long_df.assign(is_contrast=long_df["term"] == "case")

    def control_scale(self):
        controls = self.values.loc[self.sample.index[~self.sample["is_case"]]]
        scale = controls.std(ddof=0).mask(controls.nunique() == 1, 1.0)
        columns = {
            "n_controls": controls.count(),
            "control_mean": controls.mean(),
            "control_scale": scale,
        }
        return pd.DataFrame(columns).reset_index().merge(self._sampled_edges())

    def standardize_edges(self):
        long_df = (
            self.values.loc[self.sample.index]
            .melt(ignore_index=False)
            .dropna()
            .reset_index()
        )
        long_df = long_df.merge(self.control_scale(), on=EDGE_KEYS)
        return long_df.assign(standardized=long_df["value"] / long_df["control_scale"])

    def formula_terms_glm(self):
        sample = self.sample.query("age > 0")
        age = sample["age"]
        sample = sample.assign(
            square=age**2, log=np.log(age), product=age * sample["head_motion"]
        )
        return self.fit(
            sample,
            design=build_case_design(
                sample, [*NUMERIC_COVARIATES, "square", "log", "product"]
            ),
        ).reset_index()

    def all_diagnoses_glm(self):
        diagnoses = set(self.subjects["diagnosis"].dropna()) - {"CTRL"}
        return concat(
            self.fit(self.groups(case)).assign(diagnosis=case).reset_index()
            for case in diagnoses
        )

    def diagnosis_omnibus_test(self):
        sample = self.complete.dropna(subset="diagnosis")
        reduced, full = (
            stats.design_matrix(sample, NUMERIC_COVARIATES, names)
            for names in (["gender"], ["gender", "diagnosis"])
        )
        df_groups = stats.rank(full) - stats.rank(reduced)
        df = len(sample) - stats.rank(full)
        rows = []
        for edge, values in self.values.loc[sample.index].items():
            row = dict(
                zip(EDGE_KEYS, edge),
                df_groups=df_groups,
                df=df,
                f_stat=np.nan,
                partial_eta2=np.nan,
                pvals=np.nan,
            )
            if values.notna().all() and values.nunique() > 1 and df_groups and df:
                rss0, rss1 = (
                    np.square(stats.residuals(design, values.to_numpy())).sum()
                    for design in (reduced, full)
                )
                f_stat = (rss0 - rss1) / df_groups / (rss1 / df)
                row |= {
                    "f_stat": f_stat,
                    "partial_eta2": 1 - rss1 / rss0,
                    "pvals": stats.f_test_pvalue(f_stat, df_groups, df),
                }
            rows.append(row)
        return stats.with_qvalues(rows)

    def symptom_association(self):
        sample = (
            self.sample.query("is_case")
            .dropna(subset="symptom_score")
            .assign(is_case=False)
        )
        fits = self.fit(
            sample,
            design=stats.design_matrix(
                sample, NUMERIC_COVARIATES, ["gender"], sample["symptom_score"]
            ),
        )
        partial_r = fits["t_stat"] / np.sqrt(fits["t_stat"] ** 2 + fits["df"])
        return fits.assign(
            slope=fits["betas"].where(fits["pvals"].notna()), partial_r=partial_r
        ).reset_index()

    def age_interaction_glm(self):
        sample = self.sample.assign(product=self.sample["is_case"] * self.sample["age"])

        def fit_term(term, covariate):
            design = stats.design_matrix(
                sample, ["head_motion", "is_case", covariate], ["gender"], sample[term]
            )
            return self.fit(sample, design=design)

        interaction_fits = fit_term("product", "age")
        age_fits = fit_term("age", "product")
        slopes = interaction_fits.assign(
            slope_difference=interaction_fits["betas"], control_slope=age_fits["betas"]
        )
        return slopes.where(
            interaction_fits["pvals"].notna() & age_fits["pvals"].notna()
        ).reset_index()

    def fit_available(self, values):
        values = values.reindex(self.sample.index)
        return concat(
            self.fit(self.sample[values[edge].notna()], values[[edge]]).reset_index()
            for edge in values
        )

    def available_case_glm(self):
        return stats.with_qvalues(self.fit_available(self.values))

    def longitudinal_glm(self):
        rows = self.rows.dropna(subset=["value", "scanned_at"])
        rows = rows.assign(
            day=rows["scanned_at"].dt.as_unit("s").astype("int64") / 86400
        )
        keys = [rows[key] for key in ("subject_id", *EDGE_KEYS)]
        centred_days = rows["day"] - rows["day"].groupby(keys).transform("mean")
        centred_values = rows["value"] - rows["value"].groupby(keys).transform("mean")
        slopes = (
            365.25
            * (centred_days * centred_values).groupby(keys).sum()
            / (centred_days**2).groupby(keys).sum()
        )
        has_follow_up = (
            rows["day"].groupby(keys).max() - rows["day"].groupby(keys).min() >= 30
        )
        rates = (
            slopes.where(has_follow_up)
            .unstack(EDGE_KEYS)
            .reindex(index=self.sample.index, columns=self.values.columns)
        )
        fits = stats.with_qvalues(self.fit_available(rates))
        return fits.assign(
            rate_difference=fits["betas"],
            control_rate=rates[~self.sample["is_case"]].mean().to_numpy(),
        )

    def graph_measures_glm(self):
        regions = sorted({roi for edge in self.values.columns for roi in edge})
        adjacency = np.full((len(self.values), len(regions), len(regions)), np.nan)
        for edge, values in self.values.clip(lower=0).items():
            i, j = map(regions.index, edge)
            adjacency[:, i, j] = adjacency[:, j, i] = values
        weights, measures = np.nan_to_num(adjacency), {}
        for k, roi in enumerate(regions):
            strength = measures["strength", roi] = pd.DataFrame(
                adjacency[:, k], self.values.index
            ).mean(axis=1)
            pair_weights = (
                weights[:, k, :, None]
                * weights[:, k, None, :]
                * (1 - np.eye(len(regions)))
            )
            clustering = (pair_weights * weights).sum(axis=(1, 2)) / np.maximum(
                pair_weights.sum(axis=(1, 2)), 1e-300
            )
            measures["clustering", roi] = pd.Series(
                clustering, self.values.index
            ).where(strength.notna())
        values = pd.DataFrame(measures).rename_axis(columns=["measure", "roi"])
        fits = self.fit_available(values).query("n_subjects > 0")
        return fits.assign(
            qval=fits.groupby("measure")["pvals"].transform(stats.qvalues)
        )

    def split_half_replication(self):
        is_discovery = self.sample.index % 2 == 0
        discovery = self.fit(self.sample[is_discovery])
        replication = self.fit(self.sample[~is_discovery])
        is_replicated = (replication["pvals"] <= 0.05) & (
            discovery["betas"] * replication["betas"] > 0
        )
        joined = discovery.add_prefix("discovery_").join(
            replication.add_prefix("replication_")
        )
        joined = joined.assign(
            replicated=is_replicated.astype(object).where(discovery["qval"] <= 0.05)
        )
        return joined.reset_index().merge(self._sampled_edges())

    def _sampled_edges(self):
        return self.rows[self.rows["subject_id"].isin(self.sample.index)][
            EDGE_KEYS
        ].drop_duplicates()

    def edge_coefficients(self):
        gender_indicators = pd.get_dummies(
            self.sample[["gender"]], prefix_sep="=", drop_first=True
        )
        terms = gender_indicators.join(self.sample[NUMERIC_COVARIATES]).assign(
            case=self.sample["is_case"]
        )
        designs = {
            term: stats.design_matrix(terms, terms.columns.drop(term), [], terms[term])
            for term in terms
        }
        fits = (
            self.fit(self.sample, self.matrix, design).assign(term=term)
            for term, design in designs.items()
        )
        return concat(
            fit.assign(estimate=fit["betas"]).dropna(subset="betas").reset_index()
            for fit in fits
        )

    def select_groups(self):
        levels = ["MOOD", "PSYCH", "CTRL"]
        subjects = self.subjects[self.subjects["diagnosis"].isin(levels)]
        return subjects.assign(
            **{f"is_{level}": subjects["diagnosis"] == level for level in levels}
        ).reset_index()

    def align_edges(self):
        return (
            self.values.melt(ignore_index=False)
            .dropna()
            .join(self.sample, how="inner")
            .reset_index()
        )

    def scanner_drift(self):
        rows = self.rows.dropna(subset=["value", "scanned_at"]).join(
            self.subjects["site"], on="subject_id"
        )
        month = (
            rows["scanned_at"]
            .dt.tz_localize(None)
            .dt.to_period("M")
            .dt.start_time.rename("month")
        )
        monthly_means = (
            rows.groupby(["site", month, "subject_id"])["value"].mean().reset_index()
        )
        drift = []
        for (site, month), current in monthly_means.groupby(["site", "month"])["value"]:
            baseline = monthly_means[
                (monthly_means["site"] == site) & (monthly_means["month"] < month)
            ]["value"]
            df = len(current) + len(baseline) - 2
            t_stat = None
            p = None
            if len(baseline) and df:
                variance = (
                    len(current) * current.var(ddof=0)
                    + len(baseline) * baseline.var(ddof=0)
                ) / df
                t_stat = (current.mean() - baseline.mean()) / math.sqrt(
                    variance * (1 / len(current) + 1 / len(baseline))
                )
                p = stats.t_test_pvalue(t_stat, df)
            drift.append(
                (
                    site,
                    month.date(),
                    len(current),
                    current.mean(),
                    len(baseline),
                    baseline.mean(),
                    t_stat,
                    p,
                )
            )
        columns = [
            "site",
            "month",
            "n_subjects",
            "connectivity",
            "n_earlier",
            "baseline",
            "t_stat",
            "pvals",
        ]
        return pd.DataFrame(drift, columns=columns)

    def robust_error_glm(self):
        design = build_case_design(self.sample)
        fits = self.tested
        x = stats.residuals(design[:, :-1], design[:, -1])
        squared_residuals = np.square(stats.residuals(design, self.matrix.to_numpy()))
        std_errors = np.sqrt(len(x) / fits["df"] * (x**2 @ squared_residuals)) / (x @ x)
        pvals = [
            stats.t_test_pvalue(t_stat, df)
            for t_stat, df in zip(fits["betas"] / std_errors, fits["df"])
        ]
        return stats.with_qvalues(
            fits.assign(robust_error=std_errors, pvals=pvals)
        ).reset_index()

    def site_clustered_glm(self):
        sample = self.sample.dropna(subset="site")
        design = build_case_design(sample)
        fits = self.fit(sample).dropna(subset="pvals")
        n_sites = sample["site"].nunique()
        xtx_inv = stats.pseudo_inverse(design) @ stats.pseudo_inverse(design).T
        same_site = sample["site"].to_numpy()[:, None] == sample["site"].to_numpy()
        variances = [
            (
                xtx_inv
                @ design.T
                @ (np.outer(residuals, residuals) * same_site)
                @ design
                @ xtx_inv
            )[-1, -1]
            for residuals in stats.residuals(
                design, self.values.loc[sample.index, fits.index].to_numpy()
            ).T
        ]
        if n_sites == 1:
            return fits.assign(
                n_sites=1, cluster_error=np.nan, pvals=np.nan, qval=np.nan
            ).reset_index()
        std_errors = np.sqrt(
            n_sites / (n_sites - 1) * (len(sample) - 1) / fits["df"] * variances
        )
        pvals = [
            stats.t_test_pvalue(t_stat, n_sites - 1)
            for t_stat in fits["betas"] / std_errors
        ]
        return stats.with_qvalues(
            fits.assign(n_sites=n_sites, cluster_error=std_errors, pvals=pvals)
        ).reset_index()

    def equivalence_test(self):
        def upper_tail_pvalue(t_stat, df):
            return (
                stats.t_test_pvalue(t_stat, df) / 2
                if t_stat > 0
                else 1 - stats.t_test_pvalue(t_stat, df) / 2
            )

        fits = self.tested.assign(
            bound=0.2 * self.tested["betas"] / self.tested["stand_betas"]
        )
        pvals = [
            max(
                upper_tail_pvalue(
                    (fit.bound + sign * fit.betas) / fit.std_error, fit.df
                )
                for sign in (1, -1)
            )
            for fit in fits.itertuples()
        ]
        return stats.with_qvalues(fits.assign(pvals=pvals)).reset_index()

    def edge_power(self):
        fits = self.tested
        required_t = NormalDist().inv_cdf(
            1 - 0.025 / max(len(fits), 1)
        ) + NormalDist().inv_cdf(0.8)
        detectable_effect = required_t * fits["stand_betas"] / fits["t_stat"]
        n_needed = np.ceil(
            len(self.sample) * np.square(detectable_effect / fits["stand_betas"])
        ).astype(int)
        return fits.assign(
            detectable_effect=detectable_effect, n_needed=n_needed
        ).reset_index()

    def spread_difference_glm(self):
        abs_residuals = self.matrix.copy()
        abs_residuals[:] = np.abs(
            stats.residuals(build_case_design(self.sample), self.matrix.to_numpy())
        )
        fits = self.fit(self.sample, abs_residuals).rename(
            columns={"betas": "spread_difference"}
        )
        return fits.assign(
            control_spread=abs_residuals[~self.sample["is_case"]].mean()
        ).reset_index()

    def subject_influence(self):
        design = build_case_design(self.sample)
        values = self.matrix.to_numpy()
        rows = []
        leverages = np.diag(design @ stats.pseudo_inverse(design))
        for k, (subject_id, is_case) in enumerate(
            self.sample["is_case"].items() if values.size else ()
        ):
            loo_design = np.delete(design, k, axis=0)
            loo_betas = stats.pseudo_inverse(loo_design)[-1] @ np.delete(
                values, k, axis=0
            )
            shifts = np.abs(loo_betas - self.tested["betas"]) / self.tested["std_error"]
            shifts *= 1 if stats.rank(loo_design) == stats.rank(design) else np.nan
            rows.append(
                (
                    subject_id,
                    is_case,
                    leverages[k],
                    math.sqrt(np.square(shifts).mean()),
                    shifts.max(),
                )
            )
        return pd.DataFrame(
            rows,
            columns=["subject_id", "is_case", "leverage", "rms_shift", "max_shift"],
        )

    def huber_edge_glm(self):
        design, rows = build_case_design(self.sample), []
        for (edge, fit), values in zip(
            self.tested.iterrows(), self.matrix.to_numpy().T
        ):
            residuals = stats.residuals(design, values)
            threshold = 1.345 * math.sqrt(residuals @ residuals / fit["df"])
            max_change = np.inf
            while max_change > 1e-11:
                sqrt_weights = np.sqrt(
                    threshold / np.maximum(np.abs(residuals), threshold)
                )
                coefficients = stats.pseudo_inverse(design * sqrt_weights[:, None]) @ (
                    values * sqrt_weights
                )
                prev_residuals = residuals
                residuals = values - design @ coefficients
                max_change = np.abs(residuals - prev_residuals).max()
            rows.append((*edge, fit["betas"], threshold, coefficients[-1]))
        return pd.DataFrame(
            rows, columns=[*EDGE_KEYS, "betas", "threshold", "robust_beta"]
        )

    def fisher_z_glm(self):
        r = self.rows["value"].where(self.rows["value"].abs() < 1)
        fits = self.fit(
            self.sample,
            self._wide(self.rows.assign(value=0.5 * np.log((1 + r) / (1 - r)))),
        )
        return fits.assign(qval_raw=self.fit(self.sample)["qval"]).reset_index()

    def network_pairs(self):
        """Group the measured edges by network pair."""
        networks = dict(
            enumerate(
                region["network"] for region in read_atlases(self.data_dir)["Bank24"]
            )
        )
        edges_by_pair = {}
        for i, j in self.values.columns:
            if networks.get(i) and networks.get(j):
                edges_by_pair.setdefault(
                    tuple(sorted([networks[i], networks[j]])), []
                ).append((i, j))
        return edges_by_pair

    def network_level_glm(self):
        edges_by_pair = self.network_pairs()
        means = pd.DataFrame(
            {
                pair: self.values[edges].mean(axis=1)
                for pair, edges in edges_by_pair.items()
            }
        )
        fits = self.fit(self.sample, means)
        return fits.assign(n_edges=[*map(len, edges_by_pair.values())]).reset_index(
            names=["network_a", "network_b"]
        )

    def covariate_balance(self):
        subjects = self.subjects.query("diagnosis in ('MOOD', 'CTRL')")
        subjects = subjects.assign(
            female=(subjects["gender"] == "F")
            .astype(float)
            .where(subjects["gender"].notna())
        )
        rows = []
        for site, site_df in subjects.groupby("site"):
            for name in (*NUMERIC_COVARIATES, "female"):
                cases, controls = (
                    site_df[site_df["diagnosis"] == level][name].dropna()
                    for level in ("MOOD", "CTRL")
                )
                is_defined = (
                    min(len(cases), len(controls)) > 1
                    and max(cases.nunique(), controls.nunique()) > 1
                )
                pooled_std = math.sqrt((cases.var() + controls.var()) / 2)
                std_difference = (
                    (cases.mean() - controls.mean()) / pooled_std
                    if is_defined
                    else None
                )
                rows.append(
                    (
                        site,
                        name,
                        len(cases),
                        len(controls),
                        cases.mean(),
                        controls.mean(),
                        std_difference,
                    )
                )
        columns = [
            "site",
            "covariate",
            "n_cases",
            "n_controls",
            "case_mean",
            "control_mean",
            "std_difference",
        ]
        return pd.DataFrame(rows, columns=columns)

    def site_meta_analysis(self):
        effects = pd.concat(
            self.fit(site_df) for _, site_df in self.sample.groupby("site")
        ).query("std_error > 0")
        rows = []
        for edge, site_fits in effects.groupby(EDGE_KEYS):
            b = site_fits["betas"].to_numpy()
            v = site_fits["std_error"].to_numpy() ** 2
            q = ((b - np.average(b, weights=1 / v)) ** 2 / v).sum()
            tau2 = (
                max(
                    0,
                    (q - len(b) + 1) / ((1 / v).sum() - (v**-2).sum() / (1 / v).sum()),
                )
                if len(b) > 1
                else 0.0
            )
            beta = np.average(b, weights=1 / (v + tau2))
            std_error = (1 / (v + tau2)).sum() ** -0.5
            rows.append(
                (
                    *edge,
                    len(b),
                    tau2,
                    beta,
                    std_error,
                    math.erfc(abs(beta / std_error) / math.sqrt(2)),
                )
            )
        return stats.with_qvalues(
            pd.DataFrame(
                rows,
                columns=[*EDGE_KEYS, "n_sites", "tau2", "betas", "std_error", "pvals"],
            )
        )

    def leave_one_site_out(self):
        return concat(
            self.fit(self.sample[self.sample["site"] != site])
            .assign(left_out_site=site)
            .reset_index()
            for site in set(self.sample["site"].dropna())
        )

    def mixed_effects_glm(self):
        """Fit GLS on quasi-demeaned data, using a coarse-to-fine grid search for the site variance share."""
        sample = self.sample.dropna(subset="site")
        full_rank_design = np.delete(
            build_case_design(sample), 1 + len(NUMERIC_COVARIATES), axis=1
        )
        sites = pd.get_dummies(sample["site"]).to_numpy(float)
        site_sizes = sites.sum(axis=0)
        df = len(sample) - full_rank_design.shape[1]

        def fit_reml(data, site_means, share):
            inflation = 1 + site_sizes * share / (1 - share)
            r_factor = np.linalg.qr(
                data - (sites @ (1 - inflation**-0.5))[:, None] * site_means, mode="r"
            )
            *pivots, residual_norm = np.abs(np.diag(r_factor))
            deviance = (
                2 * df * np.log(residual_norm)
                + np.log(inflation).sum()
                + 2 * np.log(pivots).sum()
            )
            return (
                deviance,
                share,
                r_factor[-2, -1] / r_factor[-2, -2],
                residual_norm / math.sqrt(df) / pivots[-1],
            )

        rows = []
        for edge in self.fit(sample).dropna(subset="pvals").index:
            data = np.column_stack(
                [full_rank_design, self.values.loc[sample.index, edge]]
            )
            site_means = sites @ (sites.T @ data / site_sizes[:, None])
            low, high = 0.0, 0.999 if len(site_sizes) > 1 else 0.0
            for _ in range(10):
                _, share, beta, std_error = min(
                    fit_reml(data, site_means, s) for s in np.linspace(low, high, 11)
                )
                low, high = max(low, share - (high - low) / 10), min(
                    high, share + (high - low) / 10
                )
            rows.append((*edge, beta, std_error, share))
        return pd.DataFrame(
            rows, columns=[*EDGE_KEYS, "betas", "std_error", "site_share"]
        )

    def site_harmonization(self):
        sample = self.sample[self.sample.groupby("site")["site"].transform("size") >= 2]
        values = self.matrix.loc[sample.index]
        terms = build_case_design(sample)
        sites = pd.get_dummies(sample["site"]).to_numpy(float)
        design = np.column_stack([terms, sites])
        if (
            values.shape[1] < 2
            or sites.shape[1] < 2
            or stats.rank(design) < stats.rank(terms) + sites.shape[1] - 1
        ):
            return pd.DataFrame()
        covariate_effects, site_effects = np.split(
            stats.pseudo_inverse(design) @ values.to_numpy(), [terms.shape[1]]
        )
        baseline = terms @ covariate_effects + (sites @ site_effects).mean(axis=0)
        pooled_std = np.sqrt(
            np.square(stats.residuals(design, values.to_numpy())).mean(axis=0)
        )
        standardized = (values.to_numpy() - baseline) / pooled_std
        for site_mask in sites.T.astype(bool):
            z, n = standardized[site_mask], site_mask.sum()
            gamma_hat = z.mean(axis=0)
            delta_hat = z.var(axis=0, ddof=1)
            tau2 = gamma_hat.var(ddof=1)
            m = delta_hat.mean()
            v = delta_hat.var(ddof=1)
            variance = delta_hat
            for _ in range(300):
                shift = (n * tau2 * gamma_hat + variance * gamma_hat.mean()) / (
                    n * tau2 + variance
                )
                variance = (m + m**3 / v + np.square(z - shift).sum(axis=0) / 2) / (
                    n / 2 + 1 + m * m / v
                )
            standardized[site_mask] = (z - shift) / np.sqrt(variance)
        harmonized = pd.DataFrame(
            baseline + pooled_std * standardized, values.index, values.columns
        )
        return harmonized.melt(
            value_name="harmonized", ignore_index=False
        ).reset_index()

    def run_reliability(self):
        rows = []
        for edge, runs in self._wide(self.rows, ["subject_id", "run_id"]).items():
            runs = runs.dropna()
            runs = runs[runs.groupby("subject_id").transform("size") >= 2]
            n = runs.groupby("subject_id").size()
            k, n_runs, icc = len(n), len(runs), None
            if k >= 2 and runs.nunique() > 1:
                means = runs.groupby("subject_id").transform("mean")
                ms_between = ((means - runs.mean()) ** 2).sum() / (k - 1)
                ms_within = ((runs - means) ** 2).sum() / (n_runs - k)
                icc = (ms_between - ms_within) / (
                    ms_between
                    + ((n_runs - (n**2).sum() / n_runs) / (k - 1) - 1) * ms_within
                )
            rows.append((*edge, k, n_runs, icc))
        return pd.DataFrame(rows, columns=[*EDGE_KEYS, "n_subjects", "n_runs", "icc"])

    def outlier_runs(self):
        runs = self._wide(self.rows, ["subject_id", "run_id"])
        template = self.values.mean().to_numpy()
        similarity = pd.Series(
            [stats.correlation(run, template, 3) for run in runs.to_numpy()], runs.index
        )
        threshold = (
            similarity.median()
            - 3 * 1.4826 * (similarity - similarity.median()).abs().median()
        )
        columns = {
            "n_edges": runs.count(axis=1),
            "similarity": similarity,
            "is_outlier": ~(similarity >= threshold),
        }
        return pd.DataFrame(columns).reset_index()

    def run_fingerprints(self):
        deviations = (
            self._wide(self.rows, ["subject_id", "run_id"])
            - self.values.mean().to_numpy()
        ).fillna(0)
        runs = deviations.index.to_frame(index=False)
        norms = np.linalg.norm(deviations, axis=1)
        unit_vectors = deviations.to_numpy()[norms > 0] / norms[norms > 0, None]
        valid_runs = runs[norms > 0]
        cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
        matches = (
            valid_runs.iloc[cosines.argmax(axis=1)]
            .add_prefix("match_")
            .set_index(valid_runs.index)
        )
        matches["similarity"] = cosines.max(axis=1)
        matches["same_subject"] = (
            matches["match_subject_id"] == valid_runs["subject_id"]
        )
        return runs.assign(
            n_runs=runs.groupby("subject_id")["run_id"].transform("size")
        ).join(matches)

    def region_centrality(self):
        regions = sorted({roi for edge in self.values.columns for roi in edge})
        weights = np.tile(1 - np.eye(len(regions)), (len(self.values), 1, 1))
        for edge, values in self.values.fillna(0).items():
            i, j = map(regions.index, edge)
            weights[:, i, j] = weights[:, j, i] = np.maximum(1 + values, 0.001)
        vectors = np.ones(weights.shape[:2])
        for _ in range(300):
            vectors += np.einsum("sij,sj->si", weights, vectors)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        wide_df = pd.DataFrame(vectors, self.values.index, regions)
        return wide_df.melt(
            var_name="roi", value_name="centrality", ignore_index=False
        ).reset_index()

    def normative_deviation(self):
        controls = self.sample.query("not is_case")
        subjects = self.complete[self.complete["gender"].isin(controls["gender"])]
        design = np.delete(
            stats.design_matrix(subjects, NUMERIC_COVARIATES, ["gender"]),
            1 + len(NUMERIC_COVARIATES),
            axis=1,
        )
        control_design = design[subjects.index.isin(controls.index)]
        if stats.rank(control_design) < control_design.shape[1]:
            return pd.DataFrame()
        values = self.values.loc[controls.index].dropna(axis=1)
        values = values.loc[:, values.nunique() > 1]
        rss = np.square(stats.residuals(control_design, values.to_numpy())).sum(axis=0)
        predicted = design @ stats.pseudo_inverse(control_design) @ values.to_numpy()
        residual_std = np.sqrt(rss / (len(control_design) - control_design.shape[1]))
        z = (self.values.loc[subjects.index, values.columns] - predicted) / residual_std
        return subjects.assign(
            n_edges=z.count(axis=1),
            n_high=(z > 1.96).sum(axis=1),
            n_low=(z < -1.96).sum(axis=1),
            rms_z=np.sqrt((z**2).mean(axis=1)),
        ).reset_index()

    def edge_risk_score(self):
        fold_scores = []
        for fold, held_out in self.sample.groupby("fold"):
            training = self.sample[self.sample["fold"] != fold]
            weights = self.fit(training, self.matrix).query("pvals < 0.05")[
                "stand_betas"
            ]
            baseline = self.matrix.loc[
                training.index[~training["is_case"]], weights.index
            ].mean()
            score = (
                (self.matrix.loc[held_out.index, weights.index] - baseline) @ weights
                if len(weights)
                else np.nan
            )
            fold_scores.append(
                held_out.assign(n_edges=len(weights), score=score).reset_index()
            )
        return concat(fold_scores)

    def connectome_components(self):
        if self.tested.empty:
            return pd.DataFrame()
        centred = (self.matrix - self.matrix.mean()).to_numpy()
        _, singular_values, principal_axes = np.linalg.svd(centred, full_matrices=False)
        variances = singular_values**2 / (len(centred) - 1)
        return concat(
            self.tested.index.to_frame(index=False).assign(
                component=k + 1,
                loading=axis * np.sign(axis[np.abs(axis).argmax()]),
                eigenvalue=variances[k],
                variance_share=variances[k] / variances.sum(),
            )
            for k, axis in enumerate(principal_axes[:5])
            if variances[k] > 1e-12 * variances[0]
        )

    def shuffled_squares(self, values, n_permutations):
        """Return per-column residual sums of squares for the models without and with the group term.

        For each model, the first row uses the observed data and each later row uses a permutation.
        """
        design = build_case_design(self.sample)
        rng = np.random.default_rng(7)
        residuals = stats.residuals(design[:, :-1], values)
        models = [
            (terms, stats.pseudo_inverse(terms)) for terms in (design[:, :-1], design)
        ]
        permutations = (
            residuals if k == 0 else rng.permutation(residuals)
            for k in range(n_permutations + 1)
        )
        rss = [
            [np.square(e - terms @ (pinv @ e)).sum(axis=0) for terms, pinv in models]
            for e in permutations
        ]
        return np.array(rss).transpose(1, 0, 2)

    @cached_property
    def _shuffled_t(self):
        rss_reduced, rss_full = self.shuffled_squares(self.matrix.to_numpy(), 4000)
        return np.sqrt(
            np.abs(rss_reduced - rss_full) / rss_full * self.tested["df"].to_numpy()
        )

    def permutation_max_t(self):
        observed_t = self._shuffled_t[0]
        null_max_t = self._shuffled_t[1:].max(axis=1, initial=0)
        return self.tested.assign(
            p_fwer=(null_max_t[:, None] >= observed_t).mean(axis=0)
        ).reset_index()

    def network_based_statistic(self, alpha=0.001):
        if self.tested.empty:
            return pd.DataFrame()
        low, high = 0.0, 100.0
        for _ in range(50):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if stats.t_test_pvalue(mid, self.tested["df"].iloc[0]) < alpha
                else (mid, high)
            )

        def get_component_sizes(t_stats):
            edges = self.tested.index[t_stats > low]
            component_by_roi = stats.components(edges)
            return Counter(component_by_roi.values()), Counter(
                component_by_roi[i] for i, _ in edges
            )

        n_regions, n_edges = get_component_sizes(self._shuffled_t[0])
        null_max_sizes = np.array(
            [
                max(get_component_sizes(t_stats)[1].values(), default=0)
                for t_stats in self._shuffled_t[1:]
            ]
        )
        rows = [
            (root, n_regions[root], n, (null_max_sizes >= n).mean())
            for root, n in n_edges.items()
        ]
        return pd.DataFrame(
            rows, columns=["component", "n_regions", "n_edges", "p_component"]
        )

    def region_profile_test(self):
        rows = []
        for roi in {roi for edge in self.tested.index for roi in edge}:
            profiles = self.matrix[
                [edge for edge in self.tested.index if roi in edge]
            ].to_numpy()
            if profiles.shape[1] >= 3:
                profiles = profiles - profiles.mean(axis=1, keepdims=True)
                norms = np.linalg.norm(profiles, axis=1, keepdims=True)
                profiles = np.where(
                    norms > 1e-12, profiles / np.maximum(norms, 1e-12), 0
                )
                rss_reduced, rss_full = self.shuffled_squares(profiles, 3000).sum(
                    axis=2
                )
                f_stats = (
                    (rss_reduced - rss_full) / rss_full * self.tested["df"].iloc[0]
                )
                rows.append(
                    (
                        roi,
                        profiles.shape[1],
                        f_stats[0],
                        (f_stats[1:] >= f_stats[0]).mean(),
                    )
                )
        return pd.DataFrame(rows, columns=["roi", "n_edges", "pseudo_f", "p_perm"])

    def bootstrap_intervals(self):
        design = build_case_design(self.sample)
        values = self.matrix.to_numpy()
        rng = np.random.default_rng(7)
        resamples = rng.integers(len(design), size=(3000, len(design)))
        betas = [
            stats.pseudo_inverse(design[k])[-1] @ values[k]
            for k in resamples
            if stats.is_estimable(design[k])
        ]
        low, high = np.quantile(betas, [0.025, 0.975], axis=0)
        return self.tested.assign(ci_low=low, ci_high=high).reset_index()

    def ridge_age_error(self):
        """Return the cross-validated mean absolute error of ridge regression (penalty 100) predicting control age."""
        controls = self.sample.query("not is_case")
        errors = []
        for fold, held_out in controls.groupby("fold"):
            ages = controls[controls["fold"] != fold]["age"]
            training = self.matrix.loc[ages.index]
            scaled = (self.matrix - training.mean()) / training.std(ddof=0).replace(
                0, 1
            )
            x = scaled.loc[ages.index].to_numpy()
            weights = np.linalg.solve(
                x.T @ x + 100 * np.eye(x.shape[1]), x.T @ (ages - ages.mean())
            )
            errors += list(
                ages.mean()
                + scaled.loc[held_out.index].to_numpy() @ weights
                - held_out["age"]
            )
        return np.abs(errors).mean()

    def patient_residuals(self):
        residuals = stats.residuals(
            build_case_design(self.sample), self.matrix.to_numpy()
        )
        return pd.DataFrame(residuals, self.sample.index)[self.sample["is_case"]]
