"""Document quality scoring by co-training (Blum and Mitchell, 1998).

One classifier uses style and bag-of-words features, and the other uses only page metadata. In each round both score
all unlabelled documents, and each one's most confident predictions become pseudo-labels for the other. Held-out
labels are then used to calibrate each view and to fit the weights that combine the two.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.logistic import (
    fit_logistic,
    sample_labelled_rows,
    log_odds,
    log_odds_column,
    matrix,
)
from edgewise.llm.quality_views import (
    CATEGORY_BUCKETS,
    N_STYLE_FEATURES,
    hash_categories,
    extract_content_features,
    magnitudes,
)
from edgewise.llm.word_bags import (
    BagOfWordsMatrix,
    fit_word_weights,
    word_log_odds_column,
)
from edgewise.runtime import materialize

# Every Nth labelled document is held out for calibration.
CALIBRATION_INTERVAL = 4
# Number of tasks that merge the per-partition top-k rows before the final single-task merge.
N_MERGE_TASKS = 16

# To avoid shuffling the features, rows are keyed by their id and a hash of the features.
_ROW_KEY = ["id", "digest"]


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. Training uses at most ``sample_size + 2 * n_rounds * per_round`` rows."""

    sample_size: int = 20_000
    n_rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95


class _ViewWeights(NamedTuple):
    """A view's dense weights (intercept, numeric and categorical) and optional bag-of-words weights."""

    dense: np.ndarray
    words: np.ndarray | None


@dataclass(frozen=True)
class _FeatureView:
    """The features one classifier uses: a numeric array, hashed categories and, optionally, a bag of words."""

    name: str
    numbers: str
    n_numbers: int
    n_categories: int
    penalty: float
    reads_words: bool = False

    def features(self, rows: pa.Table) -> np.ndarray:
        one_hot = np.zeros((len(rows), self.n_categories * CATEGORY_BUCKETS))
        for k in range(self.n_categories):
            one_hot[
                np.arange(len(rows)), pc.list_element(rows["slots"], k).to_numpy()
            ] = 1
        return np.hstack([matrix(rows[self.numbers], self.n_numbers), one_hot])

    def fit(self, rows: pa.Table) -> _ViewWeights:
        """Fit a logistic regression with standardised numeric features, then fit any word weights to the residual."""
        features = self.features(rows)
        numeric_cols = slice(self.n_numbers)
        mean = np.zeros(features.shape[1])
        scale = np.ones(features.shape[1])
        if len(rows):
            mean[numeric_cols] = features[:, numeric_cols].mean(axis=0)
            scale[numeric_cols] = features[:, numeric_cols].std(axis=0) + 1e-2
        prior_weights = np.zeros(1 + features.shape[1])
        labels = rows["label"].to_numpy()
        fitted = fit_logistic(
            (features - mean) / scale, labels, prior_weights, self.penalty
        )
        dense = np.concatenate(
            [[fitted[0] - fitted[1:] @ (mean / scale)], fitted[1:] / scale]
        )
        if not self.reads_words:
            return _ViewWeights(dense, None)
        return _ViewWeights(
            dense,
            fit_word_weights(
                BagOfWordsMatrix(rows["words"]),
                labels,
                log_odds(features, dense),
                self.penalty,
            ),
        )

    def odds(self, rows: pa.Table, weights: _ViewWeights) -> np.ndarray:
        """Return the predicted log odds that each row is of good quality."""
        logits = log_odds(self.features(rows), weights.dense)
        return (
            logits + BagOfWordsMatrix(rows["words"]).by_text(weights.words)
            if self.reads_words
            else logits
        )

    def column(self, weights: _ViewWeights) -> Column:
        """Return the equivalent of ``odds`` as a Spark column over the feature table."""
        numeric_weights, category_weights = np.split(
            weights.dense, [1 + self.n_numbers]
        )
        category_terms = (
            F.lit(category_weights)[F.col("slots")[k]] for k in range(self.n_categories)
        )
        logits = sum(category_terms, log_odds_column(self.numbers, numeric_weights))
        return (
            logits + word_log_odds_column("words", weights.words)
            if self.reads_words
            else logits
        )


def _top_by_margin(candidates_df: DataFrame, margin: Column, count: int) -> DataFrame:
    """Return the keys of the ``count`` rows with the largest margin, breaking ties by smallest id."""
    order = [F.desc("margin"), "id"]
    bucketed_df = candidates_df.withColumns(
        {"margin": margin, "merger": F.spark_partition_id() % N_MERGE_TASKS}
    )
    ranked_df = bucketed_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("merger").orderBy(*order))
    )
    return (
        ranked_df.filter(F.col("place") <= count)
        .orderBy(*order)
        .limit(count)
        .select(_ROW_KEY)
    )


def _build_unlabelled_pool(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the keys of unlabelled documents, deduplicated by feature hash so that copies cannot fill a round."""
    unlabelled_df = features_df.select(_ROW_KEY).dropna().join(labels_df, "id", "anti")
    return unlabelled_df.groupBy("digest").agg(F.min("id").alias("id"))


def _select_pseudo_labels(
    candidates_df: DataFrame,
    logits: Column,
    positive_rate: float,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Pseudo-label a view's most confident predictions, following the class balance of the labelled data."""
    min_margin = np.log(settings.confidence / (1 - settings.confidence))
    n_positive = round(settings.per_round * positive_rate)
    class_specs = [
        (1, logits, n_positive),
        (0, -logits, settings.per_round - n_positive),
    ]
    positive_df, negative_df = (
        _top_by_margin(
            candidates_df.filter(margin >= min_margin), margin, count
        ).withColumn("label", F.lit(label))
        for label, margin, count in class_specs
    )
    return positive_df.union(negative_df)


def _co_train(
    views: Sequence[_FeatureView],
    labelled: pa.Table,
    features_df: DataFrame,
    unlabelled_df: DataFrame,
    settings: CoTrainingSettings,
) -> tuple[list[_ViewWeights], list[pa.Table]]:
    """Return each view's final weights and the pseudo-labelled examples it received from the other view."""
    weights = [view.fit(labelled) for view in views]
    pseudo_labelled = [labelled[:0] for _ in views]
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
    for _ in range(settings.n_rounds):
        logit_cols = (
            view.column(view_weights).alias(view.name)
            for view, view_weights in zip(views, weights)
        )
        scored_df = materialize(
            features_df.select(*_ROW_KEY, *logit_cols)
            .dropDuplicates(_ROW_KEY)
            .join(unlabelled_df, _ROW_KEY)
        )
        pseudo_label_dfs = []
        for teacher, student in ((0, 1), (1, 0)):
            candidates_df = scored_df.join(
                _ids(scored_df, pseudo_labelled[student]), "id", "anti"
            )
            selected_df = _select_pseudo_labels(
                candidates_df, F.col(views[teacher].name), positive_rate, settings
            )
            pseudo_label_dfs.append(selected_df.withColumn("pupil", F.lit(student)))
        new_examples = (
            features_df.join(
                F.broadcast(reduce(DataFrame.union, pseudo_label_dfs)), _ROW_KEY
            )
            .distinct()
            .toArrow()
        )
        if len(new_examples) == 0:
            break
        for student, view in enumerate(views):
            view_examples = (
                new_examples.filter(pc.equal(new_examples["pupil"], student))
                .select(labelled.column_names)
                .cast(labelled.schema)
            )
            pseudo_labelled[student] = pa.concat_tables(
                [pseudo_labelled[student], view_examples]
            )
            weights[student] = view.fit(
                pa.concat_tables([labelled, pseudo_labelled[student]])
            )
    return weights, pseudo_labelled


def _ids(reference_df: DataFrame, examples: pa.Table) -> DataFrame:
    """Return the distinct ids of pseudo-labelled examples with a broadcast hint. The settings bound their number."""
    ids = pa.table({"id": examples["id"].unique()})
    return F.broadcast(
        reference_df.sparkSession.createDataFrame(ids, reference_df.select("id").schema)
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit each view's Platt scaling offset and slope, and the ensemble weights that combine the calibrated views.

    ``logits`` has shape (rows, views). The ensemble starts from the naive Bayes rule for independent views, which
    sums their log odds and counts the class prior once.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    platt_params = np.array(
        [
            fit_logistic(view_logits[:, None], targets, np.array([0.0, 1.0]), 0.1)
            for view_logits in logits.T
        ]
    )
    naive_bayes_weights = np.array(
        [-np.log((n_positive + 1) / (n_negative + 1)), 1.0, 1.0]
    )
    return platt_params, fit_logistic(
        platt_params[:, 0] + logits * platt_params[:, 1],
        targets,
        naive_bayes_weights,
        1.0,
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categorical_columns: Sequence[Column | str],
    numeric_columns: Sequence[Column | str],
    settings: CoTrainingSettings = CoTrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each input row's id, ``score``, ``predicted``, ``content_score``, ``metadata_score`` and ``taught_by``.

    ``categorical_columns`` and ``numeric_columns`` are the page metadata. Scores are probabilities of label 1, and
    ``predicted`` is 1 when ``score`` is at least 0.5. ``taught_by`` lists the views that pseudo-labelled the row. Ties
    are broken by smallest id, and among rows with identical features only the smallest id can be pseudo-labelled.

    Null text is treated as empty, and texts are never truncated. Null metadata is a separate category, or 0 if numeric.
    Rows with a null or duplicate id are scored normally. Null and conflicting labels are ignored, and with no labels
    every score is 0.5. Other columns are ignored, and empty input gives an empty result.
    """
    views = (
        _FeatureView(
            "content", "style", N_STYLE_FEATURES, 0, penalty=0.3, reads_words=True
        ),
        _FeatureView(
            "metadata",
            "magnitudes",
            len(numeric_columns),
            len(categorical_columns),
            penalty=10.0,
        ),
    )
    features_df = docs.select(
        F.col(id_column).alias("id"),
        extract_content_features(text_column).alias("content"),
        magnitudes(numeric_columns).alias("magnitudes"),
        hash_categories(categorical_columns).alias("slots"),
    )
    digest = F.xxhash64("content", "magnitudes", "slots").alias("digest")
    features_df = materialize(
        features_df.select("id", digest, "content.*", "magnitudes", "slots")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).dropna()
    sample = (
        sample_labelled_rows(features_df, labels_df, settings.sample_size)
        .dropDuplicates(["id"])
        .toArrow()
        .sort_by("draw")
    )
    is_holdout = np.arange(1, len(sample) + 1) % CALIBRATION_INTERVAL == 0
    training, calibration = (
        sample.drop_columns("draw").filter(mask) for mask in (~is_holdout, is_holdout)
    )

    unlabelled_df = materialize(_build_unlabelled_pool(features_df, labels_df))
    weights, pseudo_labelled = _co_train(
        views, training, features_df, unlabelled_df, settings
    )
    holdout_logits = np.column_stack(
        [
            view.odds(calibration, view_weights)
            for view, view_weights in zip(views, weights)
        ]
    )
    platt_params, ensemble_weights = _calibrate(
        holdout_logits, calibration["label"].to_numpy()
    )

    for view, view_weights, (offset, slope), labelled_by_view in zip(
        views, weights, platt_params.tolist(), reversed(pseudo_labelled)
    ):
        features_df = features_df.withColumn(
            f"{view.name}_odds", offset + slope * view.column(view_weights)
        )
        provenance_df = _ids(features_df, labelled_by_view).withColumn(
            f"by_{view.name}", F.lit(view.name)
        )
        features_df = features_df.join(provenance_df, "id", "left")
    score = _sigmoid_column(
        log_odds_column("array(content_odds, metadata_odds)", ensemble_weights)
    )
    return features_df.select(
        F.col("id").alias(id_column),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        *(
            _sigmoid_column(F.col(f"{view.name}_odds")).alias(f"{view.name}_score")
            for view in views
        ),
        F.array_compact(F.array("by_content", "by_metadata")).alias("taught_by"),
    )


def _sigmoid_column(logits: Column) -> Column:
    return 1 / (1 + F.exp(-logits))


def evaluate_views(
    scores: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Return ``n_labelled``, ``accuracy`` and ``brier_score`` per ``view``: ``content``, ``metadata`` and ``combined``.

    ``scores`` is the output of ``score_quality``, and ``labels`` should be a held-out set. A view that performs near
    chance cannot provide useful pseudo-labels. Labels other than 0 and 1 are ignored, and if none remain the result
    is empty.
    """
    labels_df = labels.select(
        id_column, F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    unpivot_expr = "stack(3, 'content', content_score, 'metadata', metadata_score, 'combined', score) AS (view, chance)"
    by_view = (
        scores.join(labels_df, id_column)
        .selectExpr("label", unpivot_expr)
        .groupBy("view")
    )
    return by_view.agg(
        F.count("*").alias("n_labelled"),
        F.expr("avg(int(int(chance >= 0.5) = label)) AS accuracy"),
        F.expr("avg(pow(chance - label, 2)) AS brier_score"),
    )
