"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007). The 64
bits are split into more than ``max_distance`` blocks, so fingerprints within that distance match
on all but at most ``max_distance`` blocks and share a bucket keyed by the matching ones.
Fingerprints are deduplicated first, and each bucket emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
import random
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import Batches, map_batches, values_of, with_scalar_udf
from jobtally.llm.corpus import (
    corpus_order,
    document_key,
    packed,
    unpack_row,
    sanitize_text,
)
from jobtally.llm.exchange import salted_join, store
from jobtally.operators.components import connected_components
from jobtally.sources.scratch import staging_folder

_BITS = 64
_SEED = 42
_TYPICAL_BUCKET_SIZE = 128
_MAX_TABLES = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ``shingle_words``-word shingles, after ASCII lowercasing. A shorter text is a single shingle,
    and null or blank text has fingerprint 0. Fingerprints are connected if they differ in at most
    ``max_distance`` bits. ``component_id`` is the smallest id in the connected component, or null
    if all its ids are null, and ``component_size`` is its row count. Duplicate rows are preserved.
    ``tile_size`` limits the work per task and does not affect the result.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance, tile_size
    )
    return salted_join(
        fingerprints.drop("document"), groups, "fingerprint", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    _, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance, tile_size
    )
    canonical_keys = groups.filter("holds_first").select("first.document")
    rows = packed(docs, document_key().alias("document")).dropDuplicates(["document"])
    return unpack_row(rows.join(canonical_keys, "document", "left_semi"))


def fingerprint(shingle_words: int, text: bytes) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int,
    folder: str | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect similar distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Templated texts cause skewed buckets, which are split again on different blocks for as long as
    that saves comparisons. Buckets that are still too large are compared in tiles.
    """
    fan_out = max_distance + 1
    bucket_size = col("copies")
    root_bucket = fingerprints.withColumns({"bucket": lit(0), "copies": lit(math.inf)})
    entries = _split_buckets(
        root_bucket, block_masks(fingerprints.count(), max_distance)
    )
    edge_dfs = []
    for level in count(1):
        should_split = (bucket_size > fan_out * tile_size) & (
            bucket_size * fan_out**0.5 < col("came_from")
        )
        bucket_counts = entries.groupBy("bucket", "came_from").agg(
            F.count("*").alias("copies")
        )
        bucket_stats = bucket_counts.select(
            "bucket", bucket_size, should_split.alias("divide")
        )
        skewed_buckets = store(bucket_stats.filter(bucket_size > tile_size), folder)
        joined = salted_join(
            entries, skewed_buckets, "bucket", "left", spread_by=["fingerprint"]
        )
        leaf_entries = joined.filter(~col("divide").eqNullSafe(True))
        edge_dfs.append(
            store(
                _compare_within_buckets(leaf_entries, max_distance, tile_size), folder
            )
        )
        if skewed_buckets.filter("divide").isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        entries_to_split = store(joined.filter("divide"), folder)
        entries = _split_buckets(
            entries_to_split, block_masks(0, max_distance, seed=level)
        )


def block_masks(n_fingerprints: int, max_distance: int, seed: int = 0) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``max_distance`` match on at least one.

    ``seed`` controls how bits are assigned to blocks. More blocks mean more tables with longer
    keys, so this uses the fewest blocks that keep typical buckets small.
    """
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _TYPICAL_BUCKET_SIZE * 2 ** (_BITS * (1 - max_distance / n_blocks))
        and math.comb(n_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        n_blocks += 1
    shuffled_bits = random.Random(seed).sample(range(_BITS), _BITS)
    block_bits = [
        sum(1 << bit for bit in shuffled_bits[block::n_blocks])
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_bits, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and, per fingerprint, its component's ``first`` sort key."""
    if shingle_words < 1 or tile_size < 1 or not 0 <= max_distance < _BITS:
        raise UsageError(
            "shingles and tiles must not be empty, and max_distance must be 0 to 63"
        )
    keyed = docs.select("doc_id", "text", document_key().alias("document"))
    text = sanitize_text().cast("binary")
    simhash = partial(fingerprint, shingle_words)
    hashed = with_scalar_udf(keyed, "fingerprint", "bigint", simhash, text)
    fingerprints = store(hashed.drop("text"))
    with staging_folder(docs.sparkSession) as folder:
        aggregations = F.min(corpus_order("document")).alias("place"), F.count(
            "*"
        ).alias("copies")
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(*aggregations), folder
        )
        edges = find_hamming_edges(
            distinct_fingerprints, max_distance, tile_size, folder
        )
        first_sort_key = coalesce("first", "place")
        components = _summarize_components(distinct_fingerprints, edges, folder)
        groups = distinct_fingerprints.join(components, "fingerprint", "left").select(
            "fingerprint",
            "copies",
            first_sort_key.alias("first"),
            coalesce("component_size", "copies").alias("component_size"),
            (col("place") == first_sort_key).alias("holds_first"),
        )
        return fingerprints, store(groups)


def _summarize_components(
    distinct_fingerprints: DataFrame, edges: DataFrame, folder: str
) -> DataFrame:
    """Return the component's ``first`` sort key and size for the few fingerprints with an edge."""
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    labelled = connected_components(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    members = store(distinct_fingerprints.join(labelled, "fingerprint"), folder)
    component_stats = members.groupBy("component").agg(
        F.min("place").alias("first"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("copies"),
    )
    assignments = members.select("fingerprint", "component")
    joined = salted_join(
        assignments,
        store(component_stats, folder),
        "component",
        spread_by=["fingerprint"],
    )
    return joined.select("fingerprint", "first", "component_size")


def _split_buckets(entries: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each entry into one child ``bucket`` per mask; ``came_from`` is the parent's size."""
    bits = col("fingerprint")
    child_buckets = [
        xxhash64("bucket", lit(mask), bits.bitwiseAND(mask)) for mask in masks
    ]
    return entries.select(
        "fingerprint",
        explode(array(child_buckets)).alias("bucket"),
        col("copies").alias("came_from"),
    )


def _compare_within_buckets(
    entries: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return the edges within each bucket, splitting large buckets into tiles compared pairwise."""
    n_tiles = ceil(col("copies") / tile_size)
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    other_tiles = array_remove(sequence(lit(0), n_tiles - 1), tile)
    cell = xxhash64("bucket", least(tile, "other"), greatest(tile, "other"))
    cells = (
        entries.withColumn("other", explode_outer(other_tiles))
        .select("fingerprint", cell.alias("cell"))
        .repartition("cell")
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(_link_cells, max_distance)
    return map_batches(cells.select("members"), find_edges, "a bigint, b bigint")


def _link_cells(max_distance: int, batches: Batches) -> Batches:
    """Compare fingerprints within each cell and link each to the smallest in its component."""
    for batch in batches:
        members = values_of(batch["members"].flatten()).view(np.uint64)
        sizes = values_of(batch["members"].value_lengths())
        cell_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        active = np.arange(len(members))
        for offset in count(1):
            active = active[active + offset < cell_end[active]]
            if not len(active):
                break
            distances = np.bitwise_count(members[active] ^ members[active + offset])
            matches = active[distances <= max_distance]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
