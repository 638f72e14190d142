"""Exact top-k maximum inner product search, using a precomputed table of distances to pivots.

Based on Micó, Oncina and Vidal's LAESA (1994). By the triangle inequality, the distance between a
query and a row is at least the difference between their distances to any pivot. Since
``2 q·x = |q|² + |x|² - |q - x|²``, the largest of these lower bounds gives an upper bound on the
score. Rows are scored in descending order of that bound until no remaining row can enter the top k.

Rows and queries are cogrouped in bounded-size blocks, so neither side is broadcast or fully loaded
into memory.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import build_list_array, values_of, with_batch_udf
from jobtally.llm.corpus import sample_distinct_rows
from jobtally.llm.exchange import store

# Below this squared norm, inner products cannot overflow int64.
_SQUARED_LENGTH_LIMIT = 2.0**62
_ROUNDING_TOLERANCE = 1e-9
_INITIAL_STEP_SIZE = 32
_RESULT_SCHEMA = "query_id bigint, query bigint, id bigint, score bigint"


class PivotTable(NamedTuple):
    """Search index of ``count`` materialized ``rows``, each with its ``distances`` to ``pivots``."""

    rows: DataFrame
    count: int
    pivots: np.ndarray


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def build_pivot_table(
    vectors: DataFrame, pivots: int = 32, pivot_sample_size: int = 2048
) -> PivotTable:
    """Build a search index over rows with an integer ``id`` and an integer array ``vector``.

    The ``pivots`` are selected from at most ``pivot_sample_size`` rows; they affect search speed,
    never the result. A row is dropped if its id, its vector or any component is null, or if the
    vector's norm reaches 2³¹, as scores could overflow. Short vectors are zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    row_count, width = valid_vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = sample_distinct_rows(valid_vectors.select("vector"), pivot_sample_size)
    pivot_vectors = _select_farthest_pivots(
        _to_matrix(sample["vector"].combine_chunks(), width or 0), pivots
    )

    def compute_distances(batch: pa.Array) -> pa.Array:
        distances = pivot_distances(
            _to_matrix(batch, pivot_vectors.shape[1]), pivot_vectors
        )
        return build_list_array(
            distances.T.ravel(), np.full(len(batch), len(pivot_vectors))
        )

    indexed = with_batch_udf(
        valid_vectors, "distances", "array<double>", compute_distances, "vector"
    )
    return PivotTable(store(indexed), row_count, pivot_vectors)


def search_top_k(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    block_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Queries have the same schema as the index input, and never match a row with their own id. Ranks
    start at 1, and ties go to the smaller id. Identical queries are deduplicated, different vectors
    sharing an id are searched separately, and duplicate indexed rows each get their own rank.
    """
    if k < 1:
        raise UsageError("k must be at least 1")
    distinct_queries = store(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    num_row_blocks = max(1, math.ceil(table.count / block_rows))
    num_query_blocks = max(1, math.ceil(distinct_queries.count() / block_queries))

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block_id = pmod(F.hash("id", "vector", spark_partition_id()), lit(num_blocks))
        other_block_ids = sequence(lit(0), lit(num_other_blocks - 1))
        replicated = df.withColumn(block_col, block_id).withColumn(
            other_col, explode(other_block_ids)
        )
        return replicated.groupBy("row_block", "query_block")

    candidates = (
        group_by_block_pair(
            table.rows, "row_block", num_row_blocks, "query_block", num_query_blocks
        )
        .cogroup(
            group_by_block_pair(
                distinct_queries,
                "query_block",
                num_query_blocks,
                "row_block",
                num_row_blocks,
            )
        )
        .applyInArrow(partial(_search_cell, table.pivots, k), _RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "id", "score")


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per pivot and one column per vector."""
    return np.array([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots])


class Block(NamedTuple):
    """In-memory block of indexed rows, with squared norms (``squares``) and pivot ``distances``."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows, and the number of rows scored."""
        diffs = self.distances - query_distances[:, None]
        distance_bounds = np.abs(diffs, out=diffs).max(axis=0)
        squared_norm_sums = self.squares + float(query @ query)
        tolerance = _ROUNDING_TOLERANCE * (
            squared_norm_sums + query_distances.max() ** 2
        )
        score_bounds = (squared_norm_sums - distance_bounds**2) / 2 + tolerance
        candidates = np.argsort(-score_bounds)
        candidates = candidates[self.ids[candidates] != query_id]
        ids = self.ids[:0]
        scores = self.ids[:0]
        num_scored = 0
        while len(candidates):
            batch, candidates = np.split(
                candidates, [max(_INITIAL_STEP_SIZE, num_scored)]
            )
            ids = np.r_[ids, self.ids[batch]]
            scores = np.r_[scores, self.vectors[batch] @ query]
            num_scored += len(batch)
            if len(ids) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                candidates = candidates[score_bounds[candidates] >= kth_score]
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices], num_scored


def _search_cell(
    pivots: np.ndarray, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    vectors = _to_matrix(rows["vector"].combine_chunks(), pivots.shape[1])
    query_vectors = _to_matrix(queries["vector"].combine_chunks(), pivots.shape[1])
    distances = values_of(rows["distances"].combine_chunks().flatten()).reshape(
        -1, len(pivots)
    )
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    block = Block(rows["id"].to_numpy(), vectors, squared_norms, distances.T.copy())
    query_ids = queries["id"].to_numpy()
    query_keys = queries["query"].to_numpy()
    results = [np.empty((4, 0), np.int64)]
    query_distance_matrix = pivot_distances(query_vectors, pivots).T
    for query_id, query_key, query, query_distances in zip(
        query_ids, query_keys, query_vectors, query_distance_matrix
    ):
        ids, scores, _ = block.search(query_id, query, query_distances, k)
        results.append(np.broadcast_arrays(query_id, query_key, ids, scores))
    return pa.table(
        list(np.hstack(results)), names=["query_id", "query", "id", "score"]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_vectors.filter(
        isnotnull("id") & (squared_norm < _SQUARED_LENGTH_LIMIT)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padding or truncating each row to ``width``.

    Truncation does not affect scores, as the dropped components would only be multiplied by zero.
    """
    lengths = values_of(vectors.value_lengths())
    mask = np.arange(max(width, lengths.max(initial=0))) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = values_of(vectors.flatten())
    return matrix[:, :width]


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting at the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < max_pivots:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        if not min_distances.any():
            break
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)
