"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Texts are split into *words* (pre-tokens), which are deduplicated, encoded and joined back to their
positions. Word frequencies are heavily skewed, so the join has two paths: a bounded table of
frequent words is broadcast, and the remaining *rare* words are shuffled with their positions. Both
paths are exact, and their results are merged by position.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import (
    build_list_array,
    values_of,
    with_batch_udf,
    with_scalar_udf,
)
from jobtally.llm.corpus import digest, packed, sample_texts, unpack_row, sanitize_text
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.pretokens import WORD_PATTERN, split_texts
from jobtally.sources.scratch import staging_folder

_MAX_BROADCAST_WORD_BYTES = 32


class Vocabulary(NamedTuple):
    """Token ranks (also the token ids) and a pre-tokenizer ``pattern`` without capturing groups."""

    ranks: Mapping[bytes, int]
    pattern: str = WORD_PATTERN


def read_vocabulary(
    name: str, folder: str | None = None, pattern: str = WORD_PATTERN
) -> Vocabulary:
    """Read a file of base64 tokens and their ranks from ``folder`` (default: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise UsageError("name the vocabulary's folder, or set TOKENIZER_DIR")
    entries = filter(
        None, map(bytes.split, Path(folder, name).read_bytes().splitlines())
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    listed_words: int = 1 << 19,
    sample_documents: int = 50_000,
) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``token_ids``. No special tokens are used.

    Up to ``listed_words`` short words are broadcast, chosen by frequency in a sample of about
    ``sample_documents`` documents. Neither setting affects the output.

    All rows are preserved. Null and empty texts produce no tokens.
    """
    splitter = regex.compile(vocabulary.pattern)
    if splitter.groups or any(
        bytes([byte]) not in vocabulary.ranks for byte in range(256)
    ):
        raise UsageError(
            "a vocabulary needs all 256 bytes, and a pattern without capturing groups"
        )
    frequent = _find_frequent_words(
        sample_texts(docs, sample_documents), splitter, listed_words
    )
    with staging_folder(docs.sparkSession) as folder:
        encoded = store(_with_token_ids(frequent, vocabulary), folder).toArrow()
        lookup = docs.sparkSession.sparkContext.broadcast(
            encoded.sort_by([("copies", "descending")]).select(["word", "ids"])
        )
        rare_ids = store(_encode_rare_words(docs, vocabulary, splitter, lookup, folder))

    # The placeholder column keeps the struct non-empty after its text field is dropped.
    rows = packed(docs.withColumn("token_ids", lit(0)), sanitize_text().alias("text"))
    encode_indices = partial(_encode_word_indices, splitter, lookup)
    assemble = partial(_assemble_token_ids, lookup)
    indexed = with_batch_udf(rows, "outline", "binary", encode_indices, "text")
    without_text = indexed.select(
        col("row").dropFields("text").alias("row"),
        digest(col("text")).alias("key"),
        "outline",
    )
    joined = salted_join(without_text, rare_ids, "key", "left")
    input_cols = ("outline", "rare")
    tokenized = with_batch_udf(
        joined, "ids", "array<int>", assemble, *input_cols, fusable=True
    )
    return unpack_row(tokenized, token_ids=col("ids"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list, or one with a null or unknown id, decodes to null.
    """
    rows = packed(encoded, "token_ids")
    rows = with_batch_udf(
        rows, "bytes", "binary", make_decoder(vocabulary), "token_ids"
    )
    return unpack_row(rows, decoded=col("bytes"))


def make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build the batch function that :func:`decode_documents` uses to map token id lists to bytes.

    The vocabulary has a fixed size, so each task looks ids up locally, which preserves their order.
    """
    vocab_ids = pa.array(vocabulary.ranks.values(), pa.int64())
    token_bytes = pa.array(vocabulary.ranks.keys(), pa.binary())

    def decode(ids: pa.Array) -> pa.Array:
        tokens = token_bytes.take(pc.index_in(ids.flatten(), value_set=vocab_ids))
        lengths = values_of(ids.value_lengths().fill_null(0))
        return pc.if_else(
            ids.is_valid(), pc.binary_join(build_list_array(tokens, lengths), b""), None
        )

    return decode


def encode_word(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """BPE-encode ``word`` by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap of candidate merges keeps this fast for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of 0 marks a merged-away segment or the sentinel.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merges = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _lookup_word_indices(words: pa.ListArray, listed: Broadcast) -> np.ndarray:
    """Return each word's 1-based index in the broadcast table, or 0 if it is absent.

    The hash table is built on the smaller side of the join.
    """
    encoded = words.flatten().dictionary_encode()
    codes = values_of(
        pc.index_in(listed.value["word"], value_set=encoded.dictionary).fill_null(-1)
    )
    indices = np.zeros(len(encoded.dictionary), np.int32)
    matched = np.flatnonzero(codes >= 0)
    indices[codes[matched]] = matched + 1
    return indices[values_of(encoded.indices)]


def _with_token_ids(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``word``, packed as 32-bit integers."""

    def encode(word: bytes) -> bytes:
        return array("i", encode_word(vocabulary.ranks, word)).tobytes()

    return with_scalar_udf(words, "ids", "binary", encode, col("word").cast("binary"))


def _find_frequent_words(
    sample: DataFrame, splitter: regex.Pattern, max_words: int
) -> DataFrame:
    pretokenize = partial(split_texts, splitter)
    pretokenized = with_batch_udf(sample, "words", "array<string>", pretokenize, "text")
    return (
        pretokenized.select(explode_outer("words").alias("word"))
        .filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
        .groupBy("word")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .orderBy(desc("copies"), "word")
        .limit(max_words)
        .repartition(sample.sparkSession.sparkContext.defaultParallelism)
    )


def _encode_rare_words(
    docs: DataFrame,
    vocabulary: Vocabulary,
    splitter: regex.Pattern,
    listed: Broadcast,
    folder: str,
) -> DataFrame:
    """Return each distinct text's ``key`` and its rare words' token ids, in order, as ``rare``."""

    def extract_rare_words(texts: pa.Array) -> pa.Array:
        words = split_texts(splitter, texts)
        is_rare = pa.array(_lookup_word_indices(words, listed) == 0)
        text_indices = values_of(words.value_parent_indices().filter(is_rare))
        return build_list_array(
            words.flatten().filter(is_rare),
            np.bincount(text_indices, minlength=len(texts)),
        )

    texts = docs.select(sanitize_text().alias("text"))
    distinct_texts = store(
        with_batch_udf(texts, "words", "array<string>", extract_rare_words, "text")
        .groupBy(digest(col("text")).alias("key"))
        .agg(first("words").alias("words"), count("*").alias("copies"))
        .withColumn("number", monotonically_increasing_id()),
        folder,
    )
    occurrences = distinct_texts.select(
        "number", posexplode("words").alias("at", "word")
    )
    encoded = store(
        _with_token_ids(count_by_key(occurrences, "word"), vocabulary), folder
    )
    ordered_ids = (
        salted_join(occurrences, encoded, "word", spread_by=["number"])
        .repartition("number")
        .groupBy("number")
        .agg(sort_array(collect_list(struct("at", "ids")))["ids"].alias("rare"))
    )
    return distinct_texts.join(ordered_ids, "number", "left").select(
        "key", "copies", "rare"
    )


def _encode_word_indices(
    splitter: regex.Pattern, listed: Broadcast, texts: pa.Array
) -> pa.Array:
    """Encode each text as a compressed sequence of indices into the broadcast word table.

    Frequent words have small indices, so byte-shuffled data compresses to a third of the text size.
    """
    words = split_texts(splitter, texts)
    compressor = zstandard.ZstdCompressor(1)
    index_bytes = _lookup_word_indices(words, listed).view(np.uint8).reshape(-1, 4)
    per_text = np.split(index_bytes, values_of(words.offsets)[1:-1])
    return pa.array(
        [compressor.compress(chunk.T.tobytes()) for chunk in per_text], pa.binary()
    )


def _assemble_token_ids(
    listed: Broadcast, outlines: pa.Array, rare: pa.Array
) -> pa.Array:
    """Expand compressed word indices to token ids, filling in the ``rare`` words in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    index_bytes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in values_of(outlines)
    ]
    indices = np.hstack(index_bytes).T.copy().view(np.int32).ravel() - 1
    rare_positions = np.flatnonzero(indices < 0)
    indices[rare_positions] = len(listed.value) + np.arange(len(rare_positions))
    ids_per_word = pa.concat_arrays([*listed.value["ids"].chunks, rare.flatten()]).take(
        indices
    )
    ids_per_text = values_of(
        pc.binary_join(
            build_list_array(ids_per_word, [chunk.shape[1] for chunk in index_bytes]),
            b"",
        )
    )
    return build_list_array(
        np.frombuffer(b"".join(ids_per_text), np.int32),
        [len(blob) // 4 for blob in ids_per_text],
    )
