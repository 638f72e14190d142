"""Remove passages that occur verbatim more than once in the corpus.

Each text is split into half-window blocks, so every window contains a full block, its *anchor*.

1. Index the blocks and probe the index with the block-length word n-gram at every position.
   A block matched from any position other than its own may be part of a duplicate.
2. Expand each such block in both directions into all the windows it anchors. This finds every
   occurrence of a duplicate window, so counting the candidate windows identifies the duplicates.
3. Merge overlapping duplicate windows into maximal spans and remove them.

Occurrences are never joined pairwise, so a passage with a million copies costs a million rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    transform,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import (
    Batches,
    build_list_array,
    map_batches,
    values_of,
    with_batch_udf,
    with_scalar_udf,
)
from jobtally.llm.corpus import digest, packed, unpack_row, sanitize_text
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.words import Words, split_words
from jobtally.operators.skew import get_shuffle_partitions
from jobtally.sources.scratch import staging_folder

_BLOCKS_PER_TASK = 2_000_000
_HASH_BASE = 0x9E3779B97F4A7C15
_RESULT_SCHEMA = (
    "struct<text: string, n_words: bigint, spans: array<struct<start: int, end: int>>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit window
    hashes. All occurrences are removed, including the first. Repeats within one text or across
    duplicate rows also count. Remaining whitespace in ``text`` is preserved. ``n_words`` and
    ``n_removed`` count the input and removed words, and ``removed_spans`` lists the maximal
    repeated spans as zero-based, end-exclusive word offsets.

    Every row is returned. Null texts stay null, and texts shorter than a window are unchanged.
    """
    if window < 1:
        raise UsageError("a window must have at least one word")
    rows = packed(docs, sanitize_text().alias("text")).withColumn(
        "key", digest(col("text"))
    )
    texts = rows.select("key", "text")
    with staging_folder(docs.sparkSession) as folder:
        distinct_texts = store(
            _hash_distinct_texts(texts, _block_length(window)), folder
        )
        hits = store(
            _find_repeated_blocks(texts, distinct_texts, _block_length(window), folder),
            folder,
        )
        misses = _find_unique_windows(texts, hits, window)
        repeats = store(hits.join(misses, "number", "left").drop("number"))
        joined = salted_join(
            rows.drop("text"), repeats, "key", "left", counts=distinct_texts
        )

    text = sanitize_text("row.text").cast("binary")
    deduplicated = with_scalar_udf(
        joined,
        "cut",
        _RESULT_SCHEMA,
        partial(_remove_repeated_spans, window),
        text,
        "hits",
        "misses",
    )
    span_lengths = transform("cut.spans", lambda span: span["end"] - span["start"])
    return unpack_row(
        deduplicated,
        text=coalesce("cut.text", "row.text"),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            span_lengths, lit(0).cast("bigint"), lambda total, n: total + n
        ),
        removed_spans=col("cut.spans"),
    )


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _hash_distinct_texts(texts: DataFrame, block: int) -> DataFrame:
    """Return the block hashes (``blocks``) and row count (``copies``) of each distinct text."""
    hashed = with_batch_udf(
        texts, "blocks", "array<bigint>", partial(_hash_blocks, block), "text"
    )
    aggregations = first("blocks").alias("blocks"), count("*").alias("copies")
    return hashed.groupBy("key").agg(*aggregations)


def _find_repeated_blocks(
    texts: DataFrame, distinct_texts: DataFrame, block: int, folder: str
) -> DataFrame:
    """Return one row per distinct text that contains repeated blocks.

    Each has a surrogate id (``number``), a row count (``copies``) and the block indices (``hits``).
    """
    blocks = distinct_texts.select(
        "key", "copies", posexplode("blocks").alias("at", "hash")
    )

    min_tasks = math.ceil(blocks.count() / _BLOCKS_PER_TASK)
    tasks = max(get_shuffle_partitions(texts.sparkSession), min_tasks)
    schema = "task int, probes boolean, hashes binary"
    packed_hashes = map_batches(
        texts.select("text"), partial(_partition_hashes, block, tasks), schema
    )
    partitioned = packed_hashes.repartitionById(tasks, "task").sortWithinPartitions(
        "probes"
    )
    anchors = store(map_batches(partitioned, _probe_index, "hash bigint"), folder)

    counts = count_by_key(blocks, "hash")
    return (
        salted_join(
            blocks, anchors, "hash", "left_semi", counts=counts, spread_by=["key"]
        )
        .groupBy("key", "copies")
        .agg(collect_list("at").alias("hits"))
        .withColumn("number", monotonically_increasing_id())
    )


def _rolling_hashes(words: Words, length: int) -> np.ndarray:
    """Return a polynomial hash of ``length`` words at each position, ignoring text boundaries."""
    n_words = len(words.hashes)
    powers = np.cumprod(np.full(n_words, _HASH_BASE, np.uint64))
    prefix_sums = np.cumulative_sum(words.hashes * powers, include_initial=True)
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )


def _hash_ngrams(
    texts: pa.Array, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and block-alignment flag of every ``block``-word n-gram."""
    words = split_words(texts)
    text_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + block <= words.offsets[1:][text_indices]
    )
    text_indices = text_indices[starts]
    is_aligned = (starts - words.offsets[text_indices]) % block == 0
    return _rolling_hashes(words, block)[starts], text_indices, is_aligned


def _hash_blocks(block: int, texts: pa.Array) -> pa.Array:
    hashes, text_indices, is_aligned = _hash_ngrams(texts, block)
    counts = np.bincount(text_indices[is_aligned], minlength=len(texts))
    return build_list_array(hashes[is_aligned].view(np.int64), counts)


def _partition_hashes(block: int, tasks: int, batches: Batches) -> Batches:
    """Range-partition block and probe hashes into per-task binary values, eight bytes per hash.

    Two copies of a hash are enough to detect a duplicate, so each batch emits at most two. This
    prevents skew from frequent passages.
    """
    bounds = np.arange(1, tasks, dtype=np.uint64) * np.uint64((2**64 - 1) // tasks)
    for batch in batches:
        hashes, _, is_aligned = _hash_ngrams(batch["text"], block)
        for is_probe, payload in (
            (False, np.sort(hashes[is_aligned])),
            (True, np.sort(hashes)),
        ):
            payload = np.r_[payload[:2], payload[2:][payload[2:] != payload[:-2]]]
            split_points = np.r_[0, np.searchsorted(payload, bounds), len(payload)]
            nonempty_tasks = np.flatnonzero(np.diff(split_points))
            offsets = (np.unique(split_points) * payload.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(payload)]
            yield pa.record_batch(
                {
                    "task": pa.array(nonempty_tasks, pa.int32()),
                    "probes": np.full(len(nonempty_tasks), is_probe),
                    "hashes": pa.Array.from_buffers(
                        pa.binary(), len(nonempty_tasks), buffers
                    ),
                }
            )


def _probe_index(batches: Batches) -> Batches:
    """Yield the block hashes matched by at least two probes.

    Blocks must arrive first to build the index. Probes are then streamed without being buffered.
    """
    blocks, index, hit_counts = [], None, None
    for batch in batches:
        packed_hashes = values_of(batch["hashes"])
        is_probe = values_of(batch["probes"])
        blocks.append(
            np.unique(np.frombuffer(b"".join(packed_hashes[~is_probe]), np.int64))
        )
        if not is_probe.any():
            continue
        if index is None:
            index = np.unique(np.concatenate(blocks))
            hit_counts = np.zeros(len(index), np.int64)
        probes = np.sort(np.frombuffer(b"".join(packed_hashes[is_probe]), np.int64))
        hit_counts += np.searchsorted(probes, index, "right") - np.searchsorted(
            probes, index, "left"
        )
    if index is not None:
        yield pa.record_batch({"hash": index[hit_counts > 1]})


def _get_candidate_window_starts(
    hits: np.ndarray, n_words: int, window: int
) -> np.ndarray:
    """Return the starting word offsets of windows whose first full block is in ``hits``."""
    block = _block_length(window)
    starts = (hits[:, None] * block - np.arange(block)).ravel()
    return starts[(starts >= 0) & (starts + window <= n_words)]


def _find_unique_windows(texts: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Return the starts of candidate windows that occur only once (``misses``) per text ``number``.

    Aggregating a single-row group preserves its position, so no join back is needed.
    """
    block = _block_length(window)

    def hash_candidate_windows(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"])
            hashes = _rolling_hashes(words, block).view(np.int64)
            hits_and_lengths = zip(values_of(batch["hits"]), np.diff(words.offsets))
            starts_by_text = [
                _get_candidate_window_starts(blocks, n_words, window)
                for blocks, n_words in hits_and_lengths
            ]
            text_indices = np.repeat(
                np.arange(len(batch)), list(map(len, starts_by_text))
            )
            starts = np.concatenate(starts_by_text)
            batch_offsets = words.offsets[text_indices] + starts
            hash_columns = {
                "head": hashes[batch_offsets],
                "tail": hashes[batch_offsets + window - block],
            }
            text_metadata = {
                name: values_of(batch[name])[text_indices]
                for name in ("number", "copies")
            }
            yield pa.record_batch({**hash_columns, **text_metadata, "start": starts})

    candidate_texts = texts.dropDuplicates(["key"]).join(hits, "key").drop("key")
    schema = "head bigint, tail bigint, number bigint, copies bigint, start bigint"
    return (
        map_batches(candidate_texts, hash_candidate_windows, schema)
        .groupBy("head", "tail")
        .agg(
            F.min("number").alias("number"),
            F.min("start").alias("start"),
            F.sum("copies").alias("places"),
        )
        .filter(col("places") == 1)
        .repartition("number")
        .groupBy("number")
        .agg(collect_list("start").alias("misses"))
    )


def _remove_repeated_spans(
    window: int, text: bytes, hits: np.ndarray | None, misses: np.ndarray | None
) -> dict:
    """Return the deduplicated text (``None`` if unchanged), input word count and removed spans."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    n_words = len(word_starts)
    repeat_starts = ()
    if hits is not None:
        candidate_starts = _get_candidate_window_starts(hits, n_words, window)
        repeat_starts = np.setdiff1d(candidate_starts, [] if misses is None else misses)
    if not len(repeat_starts):
        return {"text": None, "n_words": n_words, "spans": []}
    gaps = np.diff(repeat_starts) > window
    spans = np.c_[
        repeat_starts[np.r_[True, gaps]], repeat_starts[np.r_[gaps, True]] + window
    ]
    byte_offsets = np.r_[0, np.append(word_starts, len(text))[spans.ravel()], len(text)]
    deduplicated_text = b"".join(
        text[start:end] for start, end in byte_offsets.reshape(-1, 2)
    )
    return {
        "text": deduplicated_text,
        "n_words": n_words,
        "spans": list(map(tuple, spans.tolist())),
    }
