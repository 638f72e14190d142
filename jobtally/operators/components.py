"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks the nodes in a new random order and merges every node into the lowest-ranked node
it is known to be connected to. Using direct neighbors alone shrinks any graph by a constant factor,
so even a long chain needs only a logarithmic number of iterations. This implementation also uses
all nodes reachable within one chunk of edges, which avoids many small final iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from jobtally.operators.skew import get_hot_key_threshold, join_dimension
from jobtally.sources.scratch import materialize, materialize_with_metrics
from jobtally.sources.sizes import SizedDataFrame, materialize_with_size


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node id) and the component ``size``.

    ``edges`` has columns ``a`` and ``b``. Edges are undirected and may contain duplicates.
    """
    mappings = []
    for iteration in count():
        canonical_edges = edges.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mappings.append(
            materialize_with_size(
                _choose_representatives(edges, metrics["edges"], iteration)
            )
        )
        edges = _relabel(edges, mappings[-1], "a", "b")

    # Later mappings are smaller, so compose them first and join to the nodes only once.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = materialize_with_size(
            _relabel(mappings[-1].rows, later_mapping, "leader")
        )
    labelled = nodes.select("node", col("node").alias("label"))
    if mappings:
        labelled = materialize(_relabel(labelled, mappings[0], "label"))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(
        labelled, materialize_with_size(components), ["label"], like=labelled
    ).drop("label")


def _choose_representatives(
    edges: DataFrame, edge_count: int, iteration: int
) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-ranked node connected to it in any chunk."""
    chunk_size = get_hot_key_threshold(edges.sparkSession)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[rank_a, rank_b][first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    rank_cols = [
        xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
        for endpoint in "ab"
    ]
    return (
        edges.select("a", "b", *rank_cols)
        .coalesce(math.ceil(edge_count / chunk_size))
        .mapInArrow(contract_partition, "node bigint, leader bigint, rank bigint")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _relabel(
    materialized_df: DataFrame, mapping: SizedDataFrame, *columns: str
) -> DataFrame:
    df = materialized_df
    for column in columns:
        lookup = mapping.select(col("node").alias(column), col("leader").alias("new"))
        joined = join_dimension(df, lookup, [column], "left", like=materialized_df)
        df = joined.withColumn(column, coalesce("new", column)).drop("new")
    return df
