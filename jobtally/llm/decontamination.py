"""Detect verbatim or paraphrased benchmark items in a corpus to prevent test set contamination.

Every document passage is compared with the benchmark passages in a latent semantic space, and the
few similar candidates are then verified word by word. The benchmark is sent to the tasks in blocks
of bounded size, so the search does not shuffle any text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import Batches, map_batches
from jobtally.llm.corpus import digest, packed, unpack_row, sanitize_text
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    compute_idf,
)
from jobtally.llm.sharding import assign_shards
from jobtally.llm.words import Words, split_words
from jobtally.sources.scratch import staging_folder
from jobtally.sources.sizes import materialize_with_size

_TRAILING_WORDS = 4
_SCORES_PER_TILE = 1 << 18
_CANDIDATES_PER_TILE = 256
_LEAKS_SCHEMA = "key binary, item_id bigint, overlap double, answer_found boolean"


class LeakRule(NamedTuple):
    """Thresholds for flagging a document passage as a leak of a benchmark passage.

    Their cosine similarity must reach ``min_cosine``. Their longest common subsequence (LCS) must
    have ``min_words`` words and cover ``min_overlap`` of the benchmark passage, or
    ``min_overlap_with_answer`` if the item's answer appears nearby. A shared n-gram of ``min_run``
    words is sufficient regardless of overlap.
    """

    min_cosine: float = 0.2
    min_words: int = 8
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13

    def may_be_met(
        self, num_common: int | np.ndarray, length: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether matching ``num_common`` of ``length`` words could satisfy the rule."""
        meets_overlap = num_common / length >= self.min_overlap_with_answer
        return (num_common >= self.min_words) & (
            meets_overlap | (num_common >= self.min_run)
        )


class BenchmarkIndex(NamedTuple):
    """Search index for one block of items. ``directions`` has one column vector per passage."""

    item_ids: list[int | None]
    words: Words
    answers: Words
    passages: Passages
    space: LatentSpace
    directions: np.ndarray

    def candidates(
        self, passages: Passages, rule: LeakRule
    ) -> Iterator[tuple[int, int]]:
        """Yield (document passage, benchmark passage) index pairs that may satisfy ``rule``."""
        embeddings = self.space.project(passages)
        width = max(1, self.directions.shape[1])
        query_terms = self.passages.terms()
        tile_rows = math.ceil(_SCORES_PER_TILE / width)
        lengths = np.count_nonzero(query_terms, axis=1)
        for offset in range(0, len(embeddings), tile_rows):
            cosines = embeddings[offset : offset + tile_rows] @ self.directions
            passage_idx, query_idx = np.divmod(
                offset * width + np.flatnonzero(cosines >= rule.min_cosine), width
            )
            # The number of query terms found nearby is an upper bound on the LCS length.
            max_lcs = _count_matching_terms(
                query_terms[query_idx],
                passages.terms_around(passage_idx, PASSAGE_WORDS // STRIDE),
            )
            is_candidate = rule.may_be_met(max_lcs, lengths[query_idx])
            yield from zip(
                passage_idx[is_candidate].tolist(), query_idx[is_candidate].tolist()
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    dimensions: int = 128,
    block_bytes: int = 1 << 19,
    blocks_per_pass: int = 8,
) -> DataFrame:
    """Add a ``leaks`` array of matched benchmark items and a ``contaminated`` flag to ``docs``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults
    to the item's last few words. Each leak has the ``item_id``, the highest ``overlap`` with any of
    the item's passages, and ``answer_found``. Case and punctuation around words are ignored.

    IDF weights are computed over all documents, and every document is searched in full. The
    benchmark is indexed in blocks of ``block_bytes``, and each task holds ``blocks_per_pass``
    blocks during one pass over the corpus. Each block's latent space has ``dimensions`` dimensions
    and is fitted on all passages of both the block and the corpus.

    All rows are preserved, and identical texts get identical results. Null and empty texts never
    match, nor do items shorter than ``rule.min_words``. Benchmark items are deduplicated.
    """
    if block_bytes < 1 or blocks_per_pass < 1:
        raise UsageError("block_bytes and blocks_per_pass must be at least 1")
    rows = packed(docs, sanitize_text().alias("text")).withColumn(
        "key", digest(col("text"))
    )
    texts = rows.select("key", "text")
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    ).distinct()
    idf = compute_idf(texts)
    text_bytes = _count_bytes(texts, "text")
    with staging_folder(docs.sparkSession) as folder:
        blocks = _split_into_blocks(items, block_bytes)
        matches = []
        for offset in range(0, len(blocks), blocks_per_pass):
            pass_blocks = blocks[offset : offset + blocks_per_pass]
            indexes = [
                index_benchmark(block, texts, text_bytes, idf, dimensions)
                for block in pass_blocks
            ]
            matches.append(store(_search_indexes(texts, indexes, rule), folder))
        leaks = materialize_with_size(
            _aggregate_leaks_by_text(reduce(DataFrame.union, matches))
        )
    if leaks.small:
        joined = rows.drop("text").join(leaks.for_join(), "key", "left")
    else:
        counts = count_by_key(texts, "key")
        joined = salted_join(
            rows.drop("text"), leaks.rows, "key", "left", counts=counts
        )
    return unpack_row(
        joined, contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
    )


def index_benchmark(
    items: DataFrame,
    corpus: DataFrame,
    corpus_bytes: int,
    idf: np.ndarray,
    dimensions: int,
) -> BenchmarkIndex:
    """Index ``items`` in a latent space, capping the total weight of ``corpus`` at theirs."""
    corpus_weight = math.sqrt(
        min(1.0, _count_bytes(items, "text") / max(1, corpus_bytes))
    )
    texts = items.select("text", lit(1.0).alias("weight")).union(
        corpus.select("text", lit(corpus_weight))
    )
    table = items.toArrow()
    words = split_words(table["text"].combine_chunks(), plain=True)
    answers = split_words(table["answer"].combine_chunks(), plain=True)
    passages = split_passages(words)
    space = fit_latent_space(texts, idf, passages.strides, dimensions)
    # Projection shrinks a vector's norm, so rescale to give exact copies a cosine similarity of 1.
    embeddings = space.project(passages)
    directions = embeddings / np.maximum(
        np.square(embeddings).sum(axis=1, keepdims=True), 1e-9
    )
    item_ids = table["item_id"].to_pylist()
    return BenchmarkIndex(item_ids, words, answers, passages, space, directions.T)


def common_subsequence_length(a: list[int], b: list[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm, using one bit per element of ``a``."""
    position_masks = defaultdict(int)
    for pos, element in enumerate(a):
        position_masks[element] |= 1 << pos
    unmatched = full_mask = (1 << len(a)) - 1
    for mask in filter(None, map(position_masks.get, b)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(a) - unmatched.bit_count()


def _count_matching_terms(
    query_terms: np.ndarray, context_terms: np.ndarray
) -> np.ndarray:
    """Count, for each row, the ``query_terms`` that appear in ``context_terms``."""
    counts = np.zeros(len(query_terms), np.int64)
    for offset in range(0, len(query_terms), _CANDIDATES_PER_TILE):
        tile = slice(offset, offset + _CANDIDATES_PER_TILE)
        is_present = (query_terms[tile, :, None] == context_terms[tile, None, :]).any(
            axis=2
        )
        counts[tile] = np.count_nonzero(query_terms[tile] * is_present, axis=1)
    return counts


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split ``items`` into blocks that exceed ``block_bytes`` by at most the longest item."""
    num_blocks = max(1, math.ceil(_count_bytes(items, "text", "answer") / block_bytes))
    packed_items = packed(items, "item_id", concat("text", "answer").alias("text"))
    sharded = assign_shards(packed_items, num_blocks, order_by=["item_id"])
    return [
        unpack_row(sharded.filter(col("shard") == block)) for block in range(num_blocks)
    ]


def _count_bytes(rows: DataFrame, *columns: str) -> int:
    return rows.agg(F.sum(octet_length(concat(*columns)) + 1)).first()[0] or 0


def _search_indexes(
    texts: DataFrame, indexes: Sequence[BenchmarkIndex], rule: LeakRule
) -> DataFrame:
    """Return the best match for each pair of input row and leaked benchmark item."""
    types = {"item_id": pa.int64(), "overlap": pa.float64(), "answer_found": pa.bool_()}
    schema = pa.schema({"key": pa.binary(), **types})

    def search(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], plain=True)
            passages, best = split_passages(words), {}
            for index in indexes:
                for text_idx, item_id, *score in _verify_candidates(
                    words, passages, index, rule
                ):
                    best[text_idx, item_id] = max(
                        score, best.get((text_idx, item_id), score)
                    )
            keys = batch["key"].to_pylist()
            leaks = [
                (keys[text_idx], item_id, *score)
                for (text_idx, item_id), score in best.items()
            ]
            if leaks:
                yield pa.record_batch(list(zip(*leaks)), schema=schema)

    return map_batches(texts, search, _LEAKS_SCHEMA)


def _verify_candidates(
    words: Words, passages: Passages, index: BenchmarkIndex, rule: LeakRule
) -> Iterator[tuple]:
    """Yield ``(text_idx, item_id, overlap, answer_found)`` for candidates that satisfy ``rule``."""
    for passage_idx, query_idx in index.candidates(passages, rule):
        text_idx = passages.text[passage_idx]
        item_idx = index.passages.text[query_idx]
        text = words.of_text(text_idx)
        start = passages.start[passage_idx]
        question = index.words.of_text(item_idx)
        query = question[index.passages.start[query_idx] :][:PASSAGE_WORDS]
        context = _get_context_window(text, start, len(query))
        lcs_length = common_subsequence_length(query.tolist(), context.tolist())
        overlap = lcs_length / len(query)
        if not rule.may_be_met(lcs_length, len(query)):
            continue
        answer = index.answers.of_text(item_idx)
        if not len(answer):
            answer = question[-_TRAILING_WORDS:]
        answer_context = _get_context_window(
            text, start, len(question) + len(answer) + PASSAGE_WORDS
        )
        answer_found = answer.tobytes() in answer_context.tobytes()
        min_overlap = rule.min_overlap_with_answer if answer_found else rule.min_overlap
        if overlap >= min_overlap or _has_common_ngram(query, context, rule.min_run):
            yield text_idx, index.item_ids[item_idx], overlap, answer_found


def _has_common_ngram(a: np.ndarray, b: np.ndarray, length: int) -> bool:
    b_bytes = b.tobytes()
    return any(
        a[pos : pos + length].tobytes() in b_bytes for pos in range(len(a) - length + 1)
    )


def _get_context_window(text: np.ndarray, start: int, margin: int) -> np.ndarray:
    return text[max(0, start - margin) : start + PASSAGE_WORDS + margin]


def _aggregate_leaks_by_text(matches: DataFrame) -> DataFrame:
    max_scores = [F.max(name).alias(name) for name in ("overlap", "answer_found")]
    leak = struct("item_id", "overlap", "answer_found")
    return (
        matches.groupBy("key", "item_id")
        .agg(*max_scores)
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
