"""Persistence of trained Spark ML models and their input edges, for scoring new subjects."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession

from edgewise.filesystem import HadoopDirectory
from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.learning.features import LinearModel, apply_model
from edgewise.runtime import with_join_hint, run_concurrently
from edgewise.sinks.tables import write_table


@dataclass(frozen=True)
class EdgeModel:
    """A trained ``model`` and a ``features`` table that maps each feature ``position`` to an edge."""

    model: LinearModel
    features: DataFrame

    def save(self, folder: str) -> None:
        spark = self.features.sparkSession
        save_model = partial(
            self.model.write().overwrite().save,
            HadoopDirectory(spark, folder).claim("model"),
        )
        run_concurrently(
            spark, save_model, partial(write_table, self.features, folder, "features")
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, model_class: type[MLReadable]
    ) -> "EdgeModel":
        """Load a saved model of type ``model_class``, such as ``LogisticRegressionModel``."""
        return cls(
            model_class.load(f"{folder}/model"),
            spark.read.parquet(f"{folder}/features"),
        )

    def predict(self, values: DataFrame) -> DataFrame:
        """Return a ``prediction`` for each subject in ``values`` who has all of the model's edges."""
        n_features = self.features.count()
        feature_arrays = (
            values.filter("value IS NOT NULL")
            .join(with_join_hint(self.features, 32 * n_features), list(EDGE_KEY))
            .groupBy("subject_id")
            .agg(
                *aliased_columns(
                    features="sort_array(collect_list(struct(position, value))).value"
                )
            )
            .filter(f"size(features) = {n_features}")
        )
        return apply_model(self.model, feature_arrays)
