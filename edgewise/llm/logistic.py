"""Logistic regression on a few dense features of a bounded sample, and the drawing of that sample."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.errors import SizeLimitExceededError

# A sample's ids and labels are broadcast, which at this size takes about 24 MB.
MAX_SAMPLE_SIZE = 1_000_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """The intercept and weights with the least log loss plus ``penalty / 2`` times their squared distance to ``prior``.

    Without rows that is ``prior`` itself. The loss is strictly convex, so damped Newton steps reach its minimum.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.array(prior, float)

    def loss(trial: np.ndarray) -> float:
        logits = design @ trial
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + penalty / 2 * ((trial - prior) ** 2).sum()
        )

    while True:
        chances = sigmoid(design @ weights)
        reached = loss(weights)
        gradient = design.T @ (chances - labels) + penalty * (weights - prior)
        curvature = (design.T * (chances * (1 - chances))) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(curvature, gradient)
        while loss(weights - step) > reached:
            step /= 2
        weights = weights - step
        if not reached - loss(weights) > 1e-9:
            return weights


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a model from ``fit_logistic`` says of each row."""
    return weights[0] + features @ weights[1:]


def log_odds_column(features: str, weights: np.ndarray) -> Column:
    """``log_odds`` for an array column."""
    terms = (
        f"{weight!r}D * {features}[{k}]"
        for k, weight in enumerate(weights[1:].tolist())
        if weight
    )
    return F.expr(" + ".join([f"{float(weights[0])!r}D", *terms]))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as rows by ``width``."""
    return pc.list_flatten(column).to_numpy().astype(float).reshape(len(column), width)


def sample_labelled_rows(rows: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """The ``rows`` of at most ``bound`` labelled ids, with their ``label`` and a random ``draw``.

    ``labels`` is (id, label). Ids whose label is null, not 0 or 1, or contradictory are left out.
    """
    if bound > MAX_SAMPLE_SIZE:
        raise SizeLimitExceededError(
            f"a sample of more than {MAX_SAMPLE_SIZE:,} labelled rows"
        )
    votes = (
        labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("share"))
    )
    agreed = votes.filter("share IN (0, 1)").selectExpr(
        "id", "int(share) AS label", "xxhash64(id) AS draw"
    )
    return rows.join(F.broadcast(agreed.orderBy("draw").limit(bound)), "id")
