"""Assertions that results match a brute-force reference or meet the error bounds of an approximate method."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.naive.biobank import EDGE_KEYS
from tests.naive.findings import FAMILY_KEYS


def to_pandas(df):
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def align_by_keys(actual, expected, keys):
    """Assert that both DataFrames have the same unique keys, and return them sorted by key."""
    actual = to_pandas(actual)
    assert len(actual) == len(expected)
    if actual.empty:
        return actual, actual
    assert not actual.duplicated(keys).any()
    actual, expected = (
        df.sort_values(keys, ignore_index=True) for df in (actual, expected)
    )
    assert actual[keys].values.tolist() == expected[keys].values.tolist()
    return actual, expected


def assert_frames_close(actual, expected, keys, rtol=1e-8, atol=1e-11, skip=()):
    """Assert that each column of ``actual`` matches ``expected``. Even tiny p- and q-values use relative tolerance."""
    actual, expected = align_by_keys(actual, to_pandas(expected), keys)
    for column in actual.columns.difference([*keys, *skip]) if len(actual) else ():
        actual_col, expected_col = actual[column], expected[column]
        if isinstance(actual_col.iloc[0], np.ndarray):
            assert (
                actual_col.map(len).tolist() == expected_col.map(len).tolist()
            ), column
            actual_col, expected_col = (
                pd.Series(np.concatenate(list(col)))
                for col in (actual_col, expected_col)
            )
        if actual_col.dtype.kind == "f":
            col_atol = 1e-290 if column.startswith(("pval", "qval")) else atol
            np.testing.assert_allclose(
                actual_col,
                expected_col.astype(float),
                rtol=rtol,
                atol=col_atol,
                err_msg=column,
            )
        else:
            actual_col, expected_col = (
                [None if pd.isna(x) else x for x in col]
                for col in (actual_col, expected_col)
            )
            assert actual_col == expected_col, column


def assert_same_permutation_test(actual, expected, keys, pvalue_col):
    """Assert equal statistics, and p-values within Monte Carlo error of a reference with many more permutations."""
    actual, expected = align_by_keys(actual, expected, keys)
    assert_frames_close(actual, expected, keys, skip=[pvalue_col])
    p = expected[pvalue_col]
    assert (
        (actual[pvalue_col] - p).abs() <= 0.004 + 5 * np.sqrt(p * (1 - p) / 1000)
    ).all()


def assert_intervals_close(actual, expected):
    actual, expected = align_by_keys(actual, expected, EDGE_KEYS)
    bounds = ["ci_low", "ci_high"]
    assert_frames_close(actual, expected, EDGE_KEYS, skip=bounds)
    assert (
        (actual[bounds] - expected[bounds]).abs().max(axis=1)
        <= (expected["ci_high"] - expected["ci_low"]) / 5
    ).all()


def assert_near_quantile(estimate, values, quantile):
    """Assert that the quantile estimate has a rank error of at most one percent."""
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [np.floor((quantile - 0.01) * n), np.ceil((quantile + 0.01) * n) + 1], 1, n
    ).astype(int)
    assert sorted_values[low - 1] - 1e-12 <= estimate <= sorted_values[high - 1] + 1e-12


def assert_motion_profile(actual, archive):
    groups = dict(
        iter(archive.read_motion().query("readable").groupby(["site", "strategy"]))
    )
    assert len(actual) == len(groups)
    for row in actual.itertuples():
        runs = groups[row.site, row.strategy]
        assert row.n_runs == len(runs)
        assert abs(row.n_subjects - runs["subject"].nunique()) <= max(
            2, 0.05 * runs["subject"].nunique()
        )
        assert_near_quantile(row.fd_mean_p50, runs["fd_mean"], 0.5)
        assert_near_quantile(row.fd_mean_p95, runs["fd_mean"], 0.95)
        assert_near_quantile(row.fd_max_p95, runs["fd_max"], 0.95)


def assert_centiles(actual, biobank):
    controls = biobank.measured.query("diagnosis == 'CTRL' and 0 <= age <= 130")
    groups = {
        (*edge, decade): values.dropna()
        for decade, subjects in controls.groupby(controls["age"] // 10 * 10)
        for edge, values in biobank.values.loc[subjects.index].items()
        if values.count()
    }
    assert len(actual) == len(groups)
    for row in actual.itertuples():
        values = groups[row.roi_i, row.roi_j, row.decade]
        assert row.n_subjects == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(estimate, values, quantile)


def assert_cutoffs_within_bounds(actual, findings):
    families = dict(iter(findings.tests.groupby(FAMILY_KEYS)["pvals"]))
    assert len(actual) == len(families)
    for row in actual.itertuples():
        p = np.sort(families[row.study_id, row.atlas].dropna())
        ranks = np.arange(1, len(p) + 1)
        min_count, max_count = (
            ranks[p * len(p) <= alpha * ranks].max(initial=0)
            for alpha in (0.049, 0.050000001)
        )
        assert row.n_tests == len(p)
        assert min_count <= row.n_discoveries == (p <= row.cutoff).sum() <= max_count
        assert 0 <= row.cutoff <= 0.05 if len(p) else np.isnan(row.cutoff)


def area_under_curve(scores, is_case):
    n_cases = is_case.sum()
    n_controls = (~is_case).sum()
    return (scores.rank()[is_case].sum() - n_cases * (n_cases + 1) / 2) / (
        n_cases * n_controls
    )


def best_kmeans_cost(vectors, n_starts=20):
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_starts):
        centroids, labels = vectors[rng.choice(len(vectors), 3, replace=False)], None
        while True:
            squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
            if np.array_equal(labels, squared_distances.argmin(axis=1)):
                break
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    vectors[labels == k].mean(axis=0) if k in labels else centroids[k]
                    for k in range(3)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_subtypes_near_optimal(actual, biobank):
    residuals = biobank.patient_residuals()
    actual, _ = align_by_keys(actual, residuals.reset_index(), ["subject_id"])
    vectors = residuals.to_numpy()
    labels = actual["subtype"].to_numpy()
    assert list(dict.fromkeys(labels)) == [1, 2, 3]
    distances = np.linalg.norm(
        vectors[:, None] - [vectors[labels == k].mean(axis=0) for k in (1, 2, 3)],
        axis=2,
    )
    np.testing.assert_allclose(
        actual["distance"], distances[np.arange(len(labels)), labels - 1], atol=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == labels).all()
    assert np.square(actual["distance"]).sum() <= 1.05 * best_kmeans_cost(vectors)
