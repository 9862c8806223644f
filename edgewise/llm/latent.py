"""Latent semantic analysis (LSA): the top right singular vectors of a passage-level TF-IDF matrix.

The matrix is never collected to the driver. Randomised subspace iteration (Halko, Martinsson and Tropp, 2011) only
needs the product of its Gram matrix with a tall, skinny matrix, which is computed per partition and then summed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.llm.text import (
    WordTokenizer,
    TokenizedTexts,
    iter_text_chunks,
    limit_batch_size,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from edgewise.totals import sum_over_partitions

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
N_TERMS = 2**19
PADDING_TERM = N_TERMS
OVERSAMPLING = 16
ROW_BATCH_SIZE = 256
PASSAGES_AT_ONCE = 8_192
OCCURRENCE_BATCH_SIZE = 8
# Caps the number of term vectors, since every task holds all of them. In a larger vocabulary, rare terms share vectors.
MAX_DIRECTIONS = 2**16


class Passages(NamedTuple):
    """Overlapping windows that cover whole texts. Each spans two consecutive ``strides`` rows starting at ``first``."""

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the term IDs of the selected passages, padded with ``PADDING_TERM``."""
        return np.hstack(
            [self.strides[self.first[indices]], self.strides[self.first[indices] + 1]]
        )


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return (hashes & np.uint64(N_TERMS - 1)).astype(np.int32)


def split_passages(words: TokenizedTexts, stride: int = STRIDE) -> Passages:
    """Start a passage every ``stride`` words. ``text`` and ``start`` are the indices of its text and first word."""
    n_words = np.diff(words.offsets)
    n_passages = np.where(n_words > 0, np.maximum(-(-n_words // stride) - 1, 1), 0)
    passage_offsets = lengths_to_offsets(n_passages)
    stride_offsets = lengths_to_offsets(n_passages + (n_words > 0))
    padded_terms = np.full(stride_offsets[-1] * stride, PADDING_TERM, np.int32)
    shift = stride_offsets[:-1] * stride - words.offsets[:-1]
    padded_terms[np.arange(len(words.hashes)) + np.repeat(shift, n_words)] = (
        hashes_to_term_ids(words.hashes)
    )
    text_indices = offsets_to_row_indices(passage_offsets)
    first = (
        stride_offsets[text_indices]
        + np.arange(len(text_indices))
        - passage_offsets[text_indices]
    )
    return Passages(
        padded_terms.reshape(-1, stride),
        first,
        text_indices,
        first * stride - shift[text_indices],
    )


def deduplicate_terms(terms: np.ndarray) -> np.ndarray:
    """Sort each row of terms and replace duplicates with ``PADDING_TERM``."""
    sorted_terms = np.sort(terms, axis=1)
    sorted_terms[:, 1:][sorted_terms[:, 1:] == sorted_terms[:, :-1]] = PADDING_TERM
    return sorted_terms


def count_terms(texts: DataFrame) -> np.ndarray:
    """Count the strides that contain each term. The ``PADDING_TERM`` entry holds the total number of strides."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        tokenizer = WordTokenizer()
        totals = np.zeros(N_TERMS + 1)
        n_strides = 0
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                strides = split_passages(tokenizer(chunk)).strides
                np.add.at(totals, deduplicate_terms(strides).reshape(-1), 1.0)
                n_strides += len(strides)
        totals[PADDING_TERM] = n_strides
        return totals

    limit_batch_size()
    return sum_over_partitions(texts.select("text"), count_partition, (N_TERMS + 1,))


def compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed, positive IDF from the output of ``count_terms``. ``PADDING_TERM`` gets 0."""
    idf = np.log((2 + counts[PADDING_TERM]) / (1 + counts)).astype(np.float32)
    idf[PADDING_TERM] = 0
    return idf


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, gather the corresponding rows of ``table`` and sum them."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), ROW_BATCH_SIZE):
        batch_sums = sums[start : start + ROW_BATCH_SIZE]
        for rows in indices[start : start + ROW_BATCH_SIZE].T:
            batch_sums += table.take(rows, axis=0)
    return sums


def _normalise(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
        :, None
    ]
    return vectors


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``row_of`` maps each term to its IDF-weighted row of ``vectors``. Row 0 is all zeros."""

    row_of: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Embed each passage as a unit vector, or as the zero vector if all of its terms are out of vocabulary."""
        stride_sums = _sum_rows(self.vectors, self.row_of.take(passages.strides))
        return _normalise(
            (stride_sums[:-1] + stride_sums[1:]).take(passages.first, axis=0)
        )

    def embed_rows(self, terms: np.ndarray) -> np.ndarray:
        """Like ``embed``, but for passages given as rows of term IDs."""
        first, second = (
            _sum_rows(self.vectors, half)
            for half in np.hsplit(self.row_of.take(terms), 2)
        )
        return _normalise(first + second)

    def embed_terms(self, terms: np.ndarray) -> np.ndarray:
        """Like ``embed``, but for the term IDs of a single passage of any length."""
        embedding = self.vectors[self.row_of[terms]].sum(axis=0)
        return embedding / max(np.linalg.norm(embedding), 1e-20)


def _stand_ins(vocabulary: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Map each term to the term whose vector it uses: itself or, in a large vocabulary, one with a similar IDF."""
    representatives = np.arange(N_TERMS + 1, dtype=np.int32)
    n_shared = MAX_DIRECTIONS // 2
    if len(vocabulary) > MAX_DIRECTIONS:
        rare_terms = vocabulary[np.argsort(idf[vocabulary], kind="stable")][
            MAX_DIRECTIONS - n_shared :
        ]
        buckets = np.arange(len(rare_terms)) * n_shared // len(rare_terms)
        representatives[rare_terms] = rare_terms[np.searchsorted(buckets, buckets)]
    return representatives


def _apply_gram_matrix(
    texts: DataFrame,
    idf: np.ndarray,
    representatives: np.ndarray,
    term_to_row: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Compute ``A' A block``. A has a TF-IDF row per passage, scaled to split a text's weight among its passages."""
    term_weights = np.concatenate([[0], idf[term_to_row > 0]])[:, None]
    weighted_block = (block * term_weights).astype(np.float32)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        tokenizer = WordTokenizer()
        product = np.zeros(weighted_block.shape)
        for batch in batches:
            text_weights = batch["weight"].to_numpy()
            for chunk in iter_text_chunks(batch["text"]):
                passages = split_passages(tokenizer(chunk))
                passages = passages._replace(
                    strides=representatives.take(passages.strides)
                )
                weights = (
                    text_weights[passages.text]
                    / np.bincount(passages.text)[passages.text]
                )
                for start in range(0, len(weights), PASSAGES_AT_ONCE):
                    rows = slice(start, start + PASSAGES_AT_ONCE)
                    first = passages.first[rows]
                    scales = weights[rows] / _squared_norms(passages.terms(rows), idf)
                    strides = term_to_row.take(
                        passages.strides[first[0] : first[-1] + 2]
                    )
                    _accumulate_passages(
                        product, weighted_block, strides, first - first[0], scales
                    )
                text_weights = text_weights[len(chunk) :]
        return product * term_weights

    return sum_over_partitions(texts, multiply_partition, block.shape)


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF row. A term's k-th repeat adds ``(2 k + 1) * idf**2``."""
    sorted_terms = np.sort(terms, axis=1)
    positions = np.arange(terms.shape[1], dtype=np.int8)
    repeats = positions - np.maximum.accumulate(
        (np.diff(sorted_terms, prepend=np.int32(-1)) != 0) * positions, axis=1
    )
    return (np.square(idf.take(sorted_terms)) * (2 * repeats + 1)).sum(axis=1)


def _accumulate_passages(
    product: np.ndarray,
    table: np.ndarray,
    strides: np.ndarray,
    first: np.ndarray,
    scales: np.ndarray,
) -> None:
    """Add ``C' diag(scales) C table`` to ``product``. Row i of C counts the terms in two strides from ``first[i]``.

    Passages overlap, so operating on strides processes each word once instead of twice.
    """
    scale_by_stride = np.zeros((len(strides) - 1, 1), np.float32)
    scale_by_stride[first, 0] = scales
    stride_sums = _sum_rows(table, strides)
    passage_vectors = stride_sums[:-1] + stride_sums[1:]
    passage_vectors *= scale_by_stride
    stride_updates = np.zeros((len(strides) + 1, table.shape[1]), np.float32)
    stride_updates[1:-1] = passage_vectors
    stride_updates[2:] += passage_vectors
    positions = np.flatnonzero(strides)
    keys = np.sort(
        strides.take(positions).astype(np.int64) << 32
        | positions // strides.shape[1] + 1
    )
    _scatter_add_rows(product, keys >> 32, stride_updates, keys.astype(np.int32))


def _scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, table: np.ndarray, sources: np.ndarray
) -> None:
    """A much faster ``np.add.at(totals, targets, table[sources])``. Requires sorted targets and a zero ``table[0]``.

    Uses a tree reduction: each target's rows are summed in small batches, repeatedly, until one row remains.
    """
    while len(targets):
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        sizes = np.diff(starts, append=len(targets))
        n_sums = -(-sizes // OCCURRENCE_BATCH_SIZE)
        offsets = lengths_to_offsets(n_sums) + 1
        indices = np.zeros(offsets[-1] * OCCURRENCE_BATCH_SIZE, np.int64)
        indices[
            np.arange(len(targets))
            + np.repeat(offsets[:-1] * OCCURRENCE_BATCH_SIZE - starts, sizes)
        ] = sources
        table = _sum_rows(table, indices.reshape(-1, OCCURRENCE_BATCH_SIZE))
        totals[targets[starts[n_sums == 1]]] += table[offsets[:-1][n_sums == 1]]
        remaining = np.flatnonzero(np.repeat(n_sums > 1, n_sums))
        targets = np.repeat(targets[starts], n_sums)[remaining]
        sources = remaining + 1


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    n_iterations: int = 1,
) -> LatentSpace:
    """Fit a truncated SVD to the passages of (text, weight) rows over ``vocabulary`` in ``n_iterations + 1`` passes."""
    representatives = _stand_ins(vocabulary, idf)
    term_to_row = np.zeros(N_TERMS + 1, np.int32)
    vocabulary = np.unique(representatives[vocabulary])
    term_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
    subspace_dim = min(rank + OVERSAMPLING, len(vocabulary))
    basis = np.random.default_rng(0).standard_normal(
        (len(vocabulary) + 1, subspace_dim)
    )
    for _ in range(n_iterations):
        basis = np.linalg.qr(
            _apply_gram_matrix(texts, idf, representatives, term_to_row, basis)
        ).Q
    eigvals, eigvecs = np.linalg.eigh(
        basis.T @ _apply_gram_matrix(texts, idf, representatives, term_to_row, basis)
    )
    leading = np.argsort(-eigvals)[:rank]
    leading = leading[eigvals[leading] > 1e-6 * eigvals.max()]
    vectors = (
        basis @ eigvecs[:, leading] * np.concatenate([[0], idf[vocabulary]])[:, None]
    )
    return LatentSpace(
        term_to_row[representatives],
        np.ascontiguousarray(vectors, np.float32),
        np.sqrt(eigvals[leading]),
    )
