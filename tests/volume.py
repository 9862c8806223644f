"""Helpers for measuring a job's shuffle volume on a synthetic biobank."""

from typing import NamedTuple
from unittest.mock import patch

import numpy as np
import pandas as pd

from edgewise.cli import find_jobs
from tests.jobs import settings

# Simulate a large cohort: small per-edge tables are broadcast, but the design matrix is not.
LARGE_COHORT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class ShuffleMetrics(NamedTuple):
    n_rows: int
    n_bytes: int


def write_synthetic_biobank(output_dir, n_subjects, n_regions):
    """Write one run of random edge values per subject, with a group effect on the first edge."""
    rng = np.random.default_rng(0)
    subject_ids = np.arange(n_subjects)
    subjects = {
        "subject_id": subject_ids,
        "diagnosis": np.where(subject_ids % 2, "MOOD", "CTRL"),
        "gender": rng.choice(["F", "M"], n_subjects),
        "age": rng.uniform(20, 70, n_subjects),
        "head_motion": rng.random(n_subjects),
    }
    roi_i, roi_j = np.array(np.triu_indices(n_regions, 1), np.int32)
    subject, edge = np.indices((n_subjects, len(roi_i))).reshape(2, -1)
    values = (rng.normal(0, 0.2, len(edge)) + 0.1 * (edge == 0) * (subject % 2)).astype(
        np.float32
    )
    edges = {
        "subject_id": subject,
        "run_id": subject,
        "roi_i": roi_i[edge],
        "roi_j": roi_j[edge],
        "correlation": values,
    }
    pd.DataFrame(subjects).to_parquet(output_dir / "bank_subjects.parquet")
    pd.DataFrame(edges).to_parquet(output_dir / "bank_edges.parquet")
    return str(output_dir)


def _iter_shuffles(node):
    name = node.nodeName()
    if name == "Exchange":
        yield ShuffleMetrics(
            *(
                node.metrics().apply(metric).value()
                for metric in ("shuffleRecordsWritten", "dataSize")
            )
        )
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            plans.apply(k)
            for plans in (node.children(), node.subqueries())
            for k in range(plans.size())
        ]
    for child in children:
        yield from _iter_shuffles(child)


def run_with_shuffle_metrics(spark, name, data_dir, **options):
    """Run a job and return its rows and shuffle metrics, including those of its checkpoints and table writes."""
    df_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    checkpoint_patch = patch.object(
        df_cls, "checkpoint", autospec=True, side_effect=df_cls.checkpoint
    )
    save_patch = patch.object(
        writer_cls, "saveAsTable", autospec=True, side_effect=writer_cls.saveAsTable
    )
    with settings(
        spark, LARGE_COHORT_CONF
    ), checkpoint_patch as checkpoint_spy, save_patch as save_spy:
        result_df = find_jobs()[name](spark, data_dir, **options)
        rows = result_df.collect()
        # Writes do not record metrics on the source DataFrame, so recompute it with a checkpoint.
        for call in save_spy.call_args_list:
            call.args[0]._df.checkpoint()
    dfs = [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    return rows, [
        shuffle
        for df in dfs
        for shuffle in _iter_shuffles(df._jdf.queryExecution().executedPlan())
    ]
