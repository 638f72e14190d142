"""Latent semantic analysis (LSA) for short passages, using TF-IDF and a randomised SVD.

The SVD uses the single-pass Nyström method from Halko, Martinsson and Tropp, "Finding structure
with randomness" (SIAM Review 2011). Passages stay on the executors. Only term-by-dimension matrices
are collected to the driver, and feature hashing bounds the number of terms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id

from jobtally.llm.batches import Batches, map_batches, lengths_to_offsets, values_of
from jobtally.llm.words import Words, split_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Words are hashed to term ids starting at 1. Term 0 is end-of-text padding and has zero weight.
_NUM_TERMS = 1 << 18
_OVERSAMPLING = 10
_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_TILE = 256
_ROWS_IN_CACHE = 768
_PASSAGES_PER_PRODUCT = 1 << 13
_TASKS_PER_SUM = 128


class Passages(NamedTuple):
    """Sliding windows over texts, each two strides long and overlapping the next by one stride.

    Passage ``n`` consists of the term ids in rows ``first[n]`` and ``first[n] + 1`` of ``strides``.
    It begins at word ``start[n]`` of text ``text[n]``.
    """

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def part(self, selection: slice) -> Passages:
        """Return a slice of the passages."""
        return Passages(
            self.strides,
            self.first[selection],
            self.text[selection],
            self.start[selection],
        )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack([self.strides[self.first], self.strides[self.first + 1]])

    def terms_around(self, selection: np.ndarray, margin: int) -> np.ndarray:
        """Return the selected passages' term ids, plus ``margin`` strides of context per side."""
        rows = self.first[selection, None] + np.arange(-margin, 2 + margin)
        return self.strides.take(rows, axis=0, mode="clip").reshape(
            -1, rows.shape[1] * STRIDE
        )

    def vectors(self, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's TF-IDF vector, as a row of distinct term ids, and its L2 norm.

        Term frequency is binary so that a single repeated word cannot dominate the vector.
        """
        terms = np.sort(self.terms())
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return terms, np.sqrt(np.square(idf.take(terms)).sum(axis=1, keepdims=True))


class LatentSpace(NamedTuple):
    """An LSA projection: term ``t`` has weight ``idf[t]`` and contributes ``vectors[rows[t]]``."""

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return self.points(*passages.vectors(self.idf))

    def points(self, terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Sum the term vectors for each row of ``terms`` and divide by that row's norm."""
        rows = self.rows.take(terms)
        in_vocab = np.flatnonzero(rows > 0)
        counts = np.bincount(in_vocab // rows.shape[1], minlength=len(rows))
        embeddings = _sum_rows_by_segment(self.vectors, rows.take(in_vocab), counts)
        return np.divide(embeddings, norms, out=embeddings)


def split_passages(words: Words) -> Passages:
    """Split texts into passages. A short text yields one, and a text without words yields none."""
    word_counts = np.diff(words.offsets)
    stride_counts = np.where(
        word_counts > 0, np.maximum(2, -(-word_counts // STRIDE)), 0
    )
    stride_offsets = lengths_to_offsets(stride_counts)
    terms = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
    padding = np.repeat((stride_offsets * STRIDE - words.offsets)[:-1], word_counts)
    terms[np.arange(len(padding)) + padding] = _get_term_ids(words)
    stride_text_ids = np.repeat(np.arange(len(word_counts)), stride_counts)
    first = np.flatnonzero(stride_text_ids[:-1] == stride_text_ids[1:])
    text_ids = stride_text_ids[first]
    return Passages(
        terms.reshape(-1, STRIDE),
        first,
        text_ids,
        (first - stride_offsets[text_ids]) * STRIDE,
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term, treating each row's ``text`` as a document."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(_NUM_TERMS, np.int64)
        for batch in batches:
            words = split_words(batch["text"], plain=True)
            keys = np.sort(words.owners() * _NUM_TERMS + _get_term_ids(words))
            counts += np.bincount(
                keys[np.diff(keys, prepend=0) > 0] % _NUM_TERMS, minlength=_NUM_TERMS
            )
            counts[0] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_doc_frequencies, "term bigint, texts bigint"
    )
    doc_frequencies = (
        partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(_NUM_TERMS)
    counts[doc_frequencies["term"].to_numpy()] = doc_frequencies["texts"].to_numpy()
    return np.r_[0, 1 + np.log((1 + counts[0]) / (1 + counts[1:]))].astype(np.float32)


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, dimensions: int
) -> LatentSpace:
    """Fit a latent space from the leading right singular vectors of the passage-term matrix.

    Only terms in ``vocabulary`` are used. The passages of each ``text`` are scaled by its ``weight``.
    """
    vocabulary = np.union1d(0, vocabulary)
    term_to_row = np.zeros(_NUM_TERMS, np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))
    shape = len(vocabulary), min(len(vocabulary), dimensions + _OVERSAMPLING)
    random_basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal(shape, np.float32)
    ).Q
    sketch = _gram_product(texts, idf, term_to_row, random_basis).astype(np.float64)
    basis, factor = np.linalg.qr(sketch)
    gram = (
        factor
        @ np.linalg.pinv(random_basis.T @ sketch, _ROUNDING_TOLERANCE, hermitian=True)
        @ factor.T
    )
    rotation = np.linalg.eigh(gram).eigenvectors
    components = (basis @ rotation[:, ::-1][:, :dimensions]).astype(np.float32)
    return LatentSpace(idf, term_to_row, components * idf[vocabulary, None])


def _get_term_ids(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(_NUM_TERMS - 1)).astype(np.int32) + 1


def _sum_rows_by_segment(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` at ``indices`` in consecutive segments of the given ``lengths``.

    Segments of equal length are processed together, in tiles that fit in the CPU cache.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]), np.float32)
    offsets = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        segments = np.flatnonzero(lengths == length)
        ones = np.ones(length, np.float32)
        rows = indices.take(offsets[segments] + np.arange(length)[:, None])
        tile_width = max(1, _ROWS_IN_CACHE // length)
        for start in range(0, len(segments), tile_width):
            tile = slice(start, start + tile_width)
            gathered = matrix.take(rows[:, tile], axis=0)
            sums[segments[tile]] = (ones @ gathered.reshape(length, -1)).reshape(
                gathered.shape[1:]
            )
    return sums


def _add_product(
    product: np.ndarray, space: LatentSpace, passages: Passages, weights: np.ndarray
) -> None:
    """Add each passage's weighted embedding to ``product``, touching only the rows of its terms."""
    terms, norms = passages.vectors(space.idf)
    embeddings = space.points(terms, norms)
    embeddings *= np.square(weights[:, None], dtype=np.float32) / norms
    in_vocab = np.flatnonzero(space.rows.take(terms) > 0)
    keys = np.sort(
        terms.take(in_vocab).astype(np.int64) << 32 | in_vocab // PASSAGE_WORDS
    )
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=0) > 0)
    sums = _sum_rows_by_segment(
        embeddings, keys & 0xFFFFFFFF, np.diff(starts, append=len(keys))
    )
    unique_terms = keys[starts] >> 32
    product[space.rows[unique_terms]] += space.idf[unique_terms, None] * sums


def _gram_product(
    texts: DataFrame, idf: np.ndarray, term_to_row: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for passage matrix ``A``, summing per-task results by tile."""
    vocabulary = np.r_[0, np.flatnonzero(term_to_row)]
    space = LatentSpace(idf, term_to_row, basis * idf[vocabulary, None])

    def multiply_partition(batches: Batches) -> Batches:
        product = np.zeros_like(space.vectors)
        for batch in batches:
            passages = split_passages(split_words(batch["text"], plain=True))
            weights = values_of(batch["weight"])[passages.text]
            for start in range(0, len(weights), _PASSAGES_PER_PRODUCT):
                chunk = slice(start, start + _PASSAGES_PER_PRODUCT)
                _add_product(product, space, passages.part(chunk), weights[chunk])
        tile_starts = np.arange(0, len(product), _ROWS_PER_TILE)
        tiles = [
            product[start : start + _ROWS_PER_TILE].tobytes() for start in tile_starts
        ]
        yield pa.record_batch({"top": tile_starts, "values": tiles})

    def sum_tiles(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values, np.float32)
            for values in partials["values"].to_pylist()
        )
        return pa.table({"top": partials["top"][:1], "values": [total.tobytes()]})

    schema = "top bigint, values binary"
    partials = map_batches(texts, multiply_partition, schema)
    # Aggregate in two stages so that no single group receives the partial results of every task.
    bucketed = partials.withColumn("team", floor(spark_partition_id() / _TASKS_PER_SUM))
    subtotals = bucketed.groupBy("top", "team").applyInArrow(sum_tiles, schema)
    tiles = subtotals.groupBy("top").applyInArrow(sum_tiles, schema).toArrow()
    buffer = b"".join(tiles.sort_by("top")["values"].to_pylist())
    return np.frombuffer(buffer, np.float32).reshape(basis.shape)
