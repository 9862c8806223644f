"""Convert connectomes to one feature vector per subject."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from edgewise.errors import SizeLimitExceededError
from edgewise.functions.arrays import to_numpy
from edgewise.functions.sql import literal, aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.ranking import with_positions
from edgewise.operators.regression import TestedEdges
from edgewise.runtime import join_group_summary, materialize
from edgewise.totals import sum_over_partitions

N_FOLDS = 5
FOLD_EXPR = f"int(pmod(subject_id, {N_FOLDS}))"

# Training sends the model to every task, so the number of weights is capped.
MAX_MODEL_WEIGHTS = 20_000_000
_CELLS_PER_PARTITION = 1_000_000
_ROWS_PER_PARTITION = 100

LinearModel = LinearRegressionModel | LogisticRegressionModel


def build_feature_arrays(
    tested: TestedEdges, strips: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each subject's ``strips`` into one ``features`` array, alongside ``subject_id`` and the ``keep`` columns.

    The result is materialized for reuse across iterations.
    """
    if tested.n_edges > MAX_MODEL_WEIGHTS:
        raise SizeLimitExceededError(
            f"more than {MAX_MODEL_WEIGHTS:,} edges as features"
        )
    features_expr = "flatten(sort_array(collect_list(struct(roi_i, first_j, array_compact(means) AS part))).part)"
    features_df = materialize(
        strips.groupBy("subject_id", *keep).agg(
            *aliased_columns(features=features_expr)
        )
    )
    # Each iteration returns a model-sized array of sums per partition, so avoid small partitions.
    n_rows = tested.design.n_rows
    return features_df.coalesce(
        1
        + min(
            n_rows * tested.n_edges // _CELLS_PER_PARTITION,
            n_rows // _ROWS_PER_PARTITION,
        )
    )


def sum_over_rows(
    features_df: DataFrame, summarize: Callable[[np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum ``summarize`` over all batches of rows. The result's ``shape`` depends on the model, not the data size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (summarize(to_numpy(batch["features"])) for batch in filter(len, batches)),
            np.zeros(shape),
        )

    return sum_over_partitions(features_df.select("features"), sum_partition, shape)


def to_ml_vectors(features_df: DataFrame) -> DataFrame:
    """Convert ``features`` from an array to a Spark ML vector."""
    return features_df.withColumn("features", array_to_vector("features"))


def apply_model(model: LinearModel, features_df: DataFrame) -> DataFrame:
    """Replace the ``features`` array with the model's ``prediction``, which is a probability for classifiers.

    Only the coefficients are sent to executors. A newly trained model references its session, which is not serializable.
    """
    weights = features_df.sparkSession.createDataFrame(
        pa.table({"_weights": [model.coefficients.toArray()]})
    )
    products = "zip_with(features, _weights, (feature, weight) -> feature * weight)"
    score = f"aggregate({products}, {literal(model.intercept)}, (total, product) -> total + product)"
    prediction = (
        f"1 / (1 + exp(-{score}))"
        if isinstance(model, LogisticRegressionModel)
        else score
    )
    return join_group_summary(features_df, weights).selectExpr(
        "* EXCEPT (features, _weights)", f"{prediction} AS prediction"
    )


def feature_positions(tested: TestedEdges) -> DataFrame:
    """Map each ``position`` in the feature vector to its edge."""
    return with_positions(tested.fits.select(*EDGE_KEY), [], EDGE_KEY).select(
        "position", *EDGE_KEY
    )
