"""Tests for pivot-based top-k inner product search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from jobtally.llm.top_k import (
    Block,
    build_pivot_table,
    pivot_distances,
    quantise,
    search_top_k,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import table


def vectors(spark, rows):
    return table(spark, rows, id=pa.int64(), vector=pa.list_(pa.int64()))


def find_top_k_brute_force(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        for rank, (negated_score, row_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, row_id, -negated_score


@pytest.mark.parametrize(
    ("width", "largest"), [(2, 3), (5, 1000), (48, 300), (3, 10**9)]
)
def test_top_k_is_exact_across_blocks_and_ties(huge_spark, width, largest):
    values = np.random.default_rng(width).integers(-largest, largest, (700, width))
    values[::3] = values[0]
    rows = list(enumerate(values.tolist()))
    index = build_pivot_table(vectors(huge_spark, rows), pivots=8)
    queries_df = vectors(huge_spark, rows[::23])
    top_k_df = search_top_k(index, queries_df, 10, block_rows=250, block_queries=12)
    assert_rows_equal(top_k_df, list(find_top_k_brute_force(rows, rows[::23], 10)))


def test_bounds_prune_most_rows_of_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (40, 32))
    points = centroids[np.arange(4000) % 40] + rng.integers(-30, 30, (4000, 32))
    distances = pivot_distances(points, points[:16])
    block = Block(np.arange(4000), points, np.square(points).sum(axis=1), distances)
    _, scores, num_scored = block.search(777, points[777], distances[:, 777], 10)
    assert (
        list(scores)
        == sorted(np.delete(points, 777, axis=0) @ points[777], reverse=True)[:10]
    )
    assert num_scored < 400


def test_handles_invalid_variable_length_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**40, 0])]
    queries = [(1, [1, 2]), (1, [0, 0]), (9, [1, 1, 1, 1])]
    df = vectors(spark, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS distances", "'x' AS score"
    )
    top_k_df = search_top_k(
        build_pivot_table(df), vectors(spark, queries * 2 + invalid_rows), 10
    )
    assert_rows_equal(top_k_df, list(find_top_k_brute_force(valid_rows, queries, 10)))


@pytest.mark.parametrize(("rows", "queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, rows, queries):
    index = build_pivot_table(vectors(spark, [(1, [1])] * rows))
    assert_rows_equal(search_top_k(index, vectors(spark, [(1, [1])] * queries), 3), [])


def test_quantise_rounds_down_and_returns_null_for_non_finite_or_out_of_range_values(
    spark,
):
    values = [0.5, -0.0001, None, float("nan"), float("-inf"), 1e30]
    df = table(spark, [(values,)], embedding=pa.list_(pa.float32()))
    assert_rows_equal(
        df.select(quantise("embedding", 1024)), [([512, -1, None, None, None, None],)]
    )
