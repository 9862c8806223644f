"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded sample of each
language using FTRL with elastic-net regularisation, averaging the shard states after each epoch. One additional
shard is held out from training and used for temperature scaling, which turns logits into calibrated probabilities.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.errors import EdgewiseError
from edgewise.llm.ftrl import FtrlOptimizer, SparseRows, fit_temperature, softmax
from edgewise.llm.text import (
    STRETCH_CHARS,
    CharacterMap,
    merge_counts,
    iter_text_chunks,
    count_runs,
    limit_batch_size,
    list_array,
    map_texts,
    lengths_to_offsets,
    struct_array,
)
from edgewise.runtime import collect_bounded, materialize
from edgewise.totals import sum_over_partitions

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# Exceeds the number of real languages, so a column with more distinct values is not a language column.
MAX_LANGUAGES = 10_000
MAX_NGRAM_LENGTH = 3
NGRAM_HASH_BITS = 17
TRAINING_SHARDS = 7
CALIBRATION_SHARD = TRAINING_SHARDS
EXCERPT_WORDS = 12

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounter:
    """Count each text's n-grams in ``n_columns`` hash buckets. Consecutive non-letters collapse to a single space."""

    def __init__(self, n_columns: int = 2**NGRAM_HASH_BITS):
        self._unused_bits = 33 - n_columns.bit_length()
        self._fold = CharacterMap(
            lambda character: ord(character.lower()[0]) if character.isalpha() else 0
        )

    def __call__(self, texts: Sequence[str]) -> SparseRows:
        # Each key packs the text index above the n-gram hash, so a single sort counts the n-grams of all texts.
        base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
        unique_keys, counts = merge_counts(
            [self._count(*chunk) for chunk in self._stretches(texts, base_keys[:-1])]
        )
        return SparseRows(
            np.searchsorted(unique_keys, base_keys),
            (unique_keys % 2**NGRAM_HASH_BITS).astype(np.int32),
            counts,
        )

    def _stretches(
        self, texts: Sequence[str], keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield chunks as (normalised characters, text key per character, overlap length with the previous chunk)."""
        joined = "".join(f"\n{text}\n" for text in texts)
        offsets = lengths_to_offsets([len(text) + 2 for text in texts])
        chars = text_keys = np.empty(0, np.uint32)
        for start in range(0, len(joined) + 1, STRETCH_CHARS):
            code_points = np.frombuffer(
                joined[start : start + STRETCH_CHARS].encode("utf-32-le"), np.int32
            )
            normalised = self._fold(code_points).view(np.uint32)
            boundaries = offsets - start
            overlap = chars[1 - MAX_NGRAM_LENGTH :]
            mask = normalised > 0
            mask[1:] |= normalised[:-1] > 0
            mask[:1] |= overlap[-1:].any()
            mask[boundaries[(boundaries >= 0) & (boundaries < len(code_points))]] = True
            chunk_keys = np.repeat(keys, np.diff(boundaries.clip(0, len(code_points))))[
                mask
            ]
            chars = np.append(overlap, normalised[mask])
            text_keys = np.append(text_keys[1 - MAX_NGRAM_LENGTH :], chunk_keys)
            yield chars, text_keys, len(overlap)

    def _count(
        self, chars: np.ndarray, text_keys: np.ndarray, n_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = []
        hashes = np.ones(len(chars) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + chars[offset:]
            ) * _HASH_MULTIPLIER
            valid = (
                text_keys[offset:] == text_keys[: len(hashes)] if offset else chars > 0
            )
            valid[: max(n_overlap - offset, 0)] = False
            keys.append((text_keys[offset:] | (hashes >> self._unused_bits))[valid])
        return count_runs(np.sort(np.concatenate(keys)))


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequencies and L2-normalised rows."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.columns)
    row_sizes = np.diff(counts.offsets)
    norms = np.sqrt(np.add.reduceat(values**2, counts.offsets[:-1][row_sizes > 0]))
    return counts._replace(values=values / np.repeat(norms, row_sizes[row_sizes > 0]))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per language and one column per hashed n-gram."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely language, ``lang_pred``, and its probability, ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the first language in sort order.
        """
        count_ngrams = NgramCounter(len(self.idf))
        labels = pa.array([UNDETERMINED, *self.languages])

        def predict_batch(texts: list[str]) -> pa.Array:
            features = tf_idf(count_ngrams(texts), self.idf)
            probs = np.zeros((len(texts), len(labels)))
            if self.languages:
                has_letter = np.diff(features.offsets) > 0
                probs[has_letter, 1:] = softmax(
                    features.times(self.weights)[has_letter] / self.temperature
                )
            return struct_array(
                lang_pred=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
            )

        return map_texts(text, predict_batch, "lang_pred string, score double")

    def accepts(
        self,
        text: Column | str,
        min_score: float = 0.65,
        wanted: Sequence[str] | None = None,
    ) -> Column:
        """Return whether the predicted language is in ``wanted`` (default: any) and scores at least ``min_score``.

        A model with no languages accepts any text containing a letter, and raises an error if ``wanted`` is given.
        """
        if not self.languages:
            if wanted is not None:
                raise EdgewiseError(
                    "languages cannot be picked by a model that had no labelled text to learn from"
                )
            log.warning(
                "no text was labelled with a language, so only those without letters are rejected"
            )
            return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
        prediction = self.predict(text)
        languages = [
            name for name in self.languages if wanted is None or name in wanted
        ]
        return prediction["lang_pred"].isin(languages) & (
            prediction["score"] >= min_score
        )


def _compute_idf(labelled: DataFrame, n_texts: int, n_columns: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        count_ngrams = NgramCounter(n_columns)
        totals = np.zeros(n_columns)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                np.add.at(totals, count_ngrams(texts).columns, 1.0)
        return totals

    limit_batch_size()
    doc_frequencies = sum_over_partitions(
        labelled.select("text"), count_doc_frequencies, (n_columns,)
    )
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _sample(
    labelled: DataFrame, language_counts: dict[str, int], bound: int
) -> DataFrame:
    """Sample up to ``bound`` distinct texts per language as (label, text, draw, shard), sharded round-robin."""
    hashed = labelled.select(
        (F.array_position(F.lit(list(language_counts)), F.col("language")) - 1)
        .cast("int")
        .alias("label"),
        "text",
        F.pmod(F.xxhash64("text"), F.lit(2**53)).alias("draw"),
    )
    sampled = hashed.filter(
        F.col("draw") / 2**53
        < F.lit([bound / count for count in language_counts.values()])[F.col("label")]
    )
    position = F.row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    ranked = (
        sampled.distinct()
        .withColumn("position", position)
        .filter(F.col("position") < bound)
    )
    return ranked.withColumn("shard", F.col("position") % (TRAINING_SHARDS + 1)).drop(
        "position"
    )


def _build_training_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Build (shard, label, columns, values) for each text and an excerpt of it, so the model handles short texts."""
    excerpt = f"array_join(slice(words, 1 + draw % size(words), 1 + (draw div 1024) % {EXCERPT_WORDS}), ' ')"
    ordered = sample.repartition(4 * TRAINING_SHARDS, "shard").sortWithinPartitions(
        "shard", "draw", "label"
    )
    augmented = ordered.withColumn("words", F.split("text", r"\s+")).selectExpr(
        "shard", "label", f"explode(array(text, {excerpt})) AS text"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_ngrams = NgramCounter(len(idf))
        for batch in batches:
            feature_chunks = [
                tf_idf(count_ngrams(texts), idf)
                for texts in iter_text_chunks(batch["text"])
            ]
            columns = pa.concat_arrays(
                [list_array(rows.offsets, rows.columns) for rows in feature_chunks]
            )
            values = pa.concat_arrays(
                [list_array(rows.offsets, rows.values) for rows in feature_chunks]
            )
            yield batch.drop_columns("text").append_column(
                "columns", columns
            ).append_column("values", values)

    return augmented.mapInArrow(
        extract_features,
        "shard int, label int, columns array<int>, values array<float>",
    )


def _to_sparse_rows(examples: pa.RecordBatch) -> SparseRows:
    offsets = examples["columns"].offsets.to_numpy()
    return SparseRows(
        offsets - offsets[0],
        *(examples[name].flatten().to_numpy() for name in ("columns", "values")),
    )


def _train_epoch(
    training: DataFrame, n_examples: int, optimizer: FtrlOptimizer, state: np.ndarray
) -> np.ndarray:
    """Train each shard starting from ``state``, and return the average state weighted by shard size."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        examples = pa.concat_batches(list(batches))
        total = np.zeros_like(state)
        for shard in examples["shard"].unique():
            shard_rows = examples.filter(pc.equal(examples["shard"], shard))
            total += (
                len(shard_rows)
                / n_examples
                * optimizer.learn(
                    state, _to_sparse_rows(shard_rows), shard_rows["label"].to_numpy()
                )
            )
        return total

    return sum_over_partitions(training, train_shards, state.shape).astype(np.float32)


def _calibrate_temperature(held_out: DataFrame, weights: np.ndarray) -> float:
    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _to_sparse_rows(batch).times(weights)
            yield pa.record_batch(
                {"label": batch["label"], "logits": pa.array(list(logits))}
            )

    scored = held_out.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, len(weights))
    return fit_temperature(logits, scored["label"].to_numpy())


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 3_000,
    n_passes: int = 3,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    text_column: str = "text",
    language_column: str = "lang",
    max_weights: int = 2**24,
) -> LanguageModel:
    """Fit a language classifier on rows with a non-null text and language; other rows and columns are ignored.

    ``texts_per_language`` caps the deduplicated sample used to fit the weights and the temperature. If there are no
    labelled rows, the model has no languages. ``max_weights`` caps the model size, since every task holds a copy:
    with the default, n-grams are hashed into fewer columns when there are more than 128 languages.
    """
    labelled = docs.select(
        F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).dropna()
    language_counts = dict(
        sorted(
            collect_bounded(
                labelled.groupBy("language").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    n_columns = 2 ** min(
        NGRAM_HASH_BITS, (max_weights // max(len(language_counts), 1)).bit_length() - 1
    )
    idf = _compute_idf(labelled, sum(language_counts.values()), n_columns)
    state = np.zeros((2, len(language_counts), n_columns), np.float32)
    if not language_counts:
        return LanguageModel((), idf, optimizer.weights(state), 1.0)

    examples = materialize(
        _build_training_examples(
            _sample(labelled, language_counts, texts_per_language), idf
        ).filter("size(columns) > 0")
    )
    training = examples.filter(F.col("shard") != CALIBRATION_SHARD)
    n_examples = training.count()
    for _ in range(n_passes):
        state = _train_epoch(training, n_examples, optimizer, state)
    weights = optimizer.weights(state)
    temperature = _calibrate_temperature(
        examples.filter(F.col("shard") == CALIBRATION_SHARD), weights
    )
    return LanguageModel(tuple(language_counts), idf, weights, temperature)
