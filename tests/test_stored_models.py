"""Test that ML models can be trained, applied and reloaded regardless of earlier activity in the Spark session."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from edgewise.learning.features import feature_positions
from edgewise.learning.prediction import classify_diagnosis, predict_age
from edgewise.learning.stored import EdgeModel
from edgewise.operators.groups import DEFAULT_COMPARISON
from edgewise.operators.measurements import compute_subject_means
from edgewise.plans.biobank import Biobank
from tests.compare import assert_frames_close


@pytest.mark.parametrize(
    ("learn", "kind", "link"),
    [
        (
            classify_diagnosis,
            LogisticRegressionModel,
            lambda score: 1 / (1 + np.exp(-score)),
        ),
        (predict_age, LinearRegressionModel, lambda score: score),
    ],
)
def test_model_trains_and_reloads_after_observed_query(
    spark, data_dir, naive_bank, tmp_path, learn, kind, link
):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n_rows")).collect()
    assert observation.get == {"n_rows": 3}

    biobank = Biobank.read(spark, data_dir)
    edge_fit = biobank.fit_testable(DEFAULT_COMPARISON, age="age")
    trained = learn(edge_fit)
    assert trained.predictions.dropna().count() == len(naive_bank.sample)

    original_model = EdgeModel(trained.model, feature_positions(edge_fit))
    original_model.save(str(tmp_path))
    complete_cases = naive_bank.values[naive_bank.tested.index].dropna()
    expected = link(
        complete_cases @ trained.model.coefficients.toArray() + trained.model.intercept
    )
    for model in (original_model, EdgeModel.load(spark, str(tmp_path), kind)):
        predictions = model.predict(compute_subject_means(biobank.measurements))
        assert_frames_close(
            predictions, expected.rename("prediction").reset_index(), ["subject_id"]
        )
