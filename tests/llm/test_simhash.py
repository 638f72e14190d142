"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from jobtally.llm import simhash
from jobtally.llm.queries import simhash_components
from jobtally.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from jobtally.operators.components import connected_components
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_numbered_documents,
    read_stored_rows,
    table,
)


def plain_fingerprint(text, size=4):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(1, len(words) - size + 1) if words else 0)
    shingles = [" ".join(words[start : start + size]).encode() for start in starts]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_min_ids(node_ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    min_ids = np.array(node_ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (next_min_ids := np.where(adjacency, min_ids, min_ids.max()).min(axis=1))
        != min_ids
    ).any():
        min_ids = next_min_ids
    return min_ids.tolist()


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_sample_dataset_components_match_brute_force(spark, sample_dir):
    ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        [f"{fingerprint:016x}" for fingerprint in fingerprints],
        find_component_min_ids(ids, fingerprints, 4),
    )
    assert_rows_equal(
        simhash_components(spark, sample_dir).drop("component_size"), list(expected)
    )


def test_groups_edge_case_long_and_duplicate_texts_with_custom_parameters(huge_spark):
    generator = TextGenerator(11)
    base_words = generator.words(120)
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]]) for i in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        generator.text(70_000),
        *variants,
        *["copy of this"] * 300,
    ]
    fingerprints = [plain_fingerprint(text, 3) for text in texts]
    min_ids = find_component_min_ids(range(len(texts)), fingerprints, 3)
    expected = list(
        zip(
            range(len(texts)),
            to_signed_int64(fingerprints),
            min_ids,
            map(min_ids.count, min_ids),
        )
    )
    assert_rows_equal(
        find_near_duplicate_groups(
            make_numbered_documents(huge_spark, texts), 3, 3, tile_size=8
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(0, 50), (3, 4), (3, 50), (4, 1024)]
)
def test_skewed_bucket_preserves_connectivity(huge_spark, max_distance, tile_size):
    rng = random.Random(12)
    shared_mask = block_masks(0, max(1, max_distance))[0]
    free_bits = [bit for bit in range(63, 0, -1) if not shared_mask >> bit & 1][
        : 18 + 2 * max_distance
    ]
    fingerprints = list(
        {sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(900)}
    )
    node_ids = to_signed_int64(fingerprints)
    df = table(huge_spark, list(zip(node_ids)), fingerprint=pa.int64())
    components_df = connected_components(
        df.toDF("node"), find_hamming_edges(df, max_distance, tile_size)
    )
    assert_rows_equal(
        components_df.drop("size"),
        list(
            zip(node_ids, find_component_min_ids(node_ids, fingerprints, max_distance))
        ),
    )


def test_fingerprints_sharing_a_block_are_rebucketed_and_preserve_connectivity(
    spark, monkeypatch
):
    rng, levels = random.Random(20), []
    varying_mask = ~block_masks(0, 4)[0] % 2**64
    fingerprints = [rng.getrandbits(64) & varying_mask for _ in range(1200)]
    for original in fingerprints[:600]:
        fingerprints.append(
            original ^ sum(1 << bit for bit in rng.sample(range(64), 5)) & varying_mask
        )
    fingerprints = list(set(fingerprints))
    node_ids = to_signed_int64(fingerprints)

    def block_masks_spy(num_fingerprints, max_distance, seed=0):
        levels.append(seed)
        return block_masks(num_fingerprints, max_distance, seed)

    monkeypatch.setattr(simhash, "block_masks", block_masks_spy)
    df = table(spark, list(zip(node_ids)), fingerprint=pa.int64())
    components_df = connected_components(
        df.toDF("node"), find_hamming_edges(df, 4, tile_size=16)
    )
    assert_rows_equal(
        components_df.drop("size"),
        list(zip(node_ids, find_component_min_ids(node_ids, fingerprints, 4))),
    )
    assert levels == [0, 1]


def test_clique_produces_linear_number_of_edges(spark):
    fingerprints = [(1 << a) | (1 << b) for a in range(40) for b in range(a)]
    edges_df = find_hamming_edges(
        table(spark, list(zip(fingerprints)), fingerprint=pa.int64()), 4, 1024
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 5 * len(fingerprints)


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10, 5), (10**8, 15), (10**10, 35), (10**20, 210)]
)
def test_block_masks_scale_with_corpus_size_without_false_negatives(
    fingerprints, tables
):
    masks = block_masks(fingerprints, 4)
    rng = random.Random(13)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(2, "other text"), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df, [(2, "A  b"), (None, "c"), (2, "other text"), (8, None)]
    )
