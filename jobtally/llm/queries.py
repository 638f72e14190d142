"""Queries that run each operator on a full dataset table, with digests for comparing runs."""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    exp,
    flatten,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from jobtally.llm.batches import values_of, with_batch_udf
from jobtally.llm.bpe import make_decoder, encode_documents, read_vocabulary
from jobtally.llm.chat import format_chats, parse_turns, extract_loss_texts
from jobtally.llm.corpus import read_corpus_table, sanitize_text
from jobtally.llm.decontamination import find_leaks
from jobtally.llm.pii import find_personal_data
from jobtally.llm.quality import score_quality, train_quality_model
from jobtally.llm.sharding import assign_shards
from jobtally.llm.simhash import find_near_duplicate_groups
from jobtally.llm.substring_dedup import remove_repeated_passages
from jobtally.llm.top_k import build_pivot_table, quantise, search_top_k

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
COUNTED_KINDS = ("email", "ip", "card", "phone")
PASS_THRESHOLD = 0.3


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight contiguous shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    return assign_shards(_read_documents(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        crc32(sanitize_text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 35+ words; return per-document word counts and an output digest."""
    normalized_text = trim(regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the four main kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their coverage."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from 0 to 1, mapping the model's threshold to ``PASS_THRESHOLD``."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, training_labels(spark, data_dir))
    log_odds = col("quality_margin") + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    scored = score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        (1 / (1 + exp(-log_odds))).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= PASS_THRESHOLD).cast("int"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of four.
    """
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other embeddings by inner product for each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantise("embedding", 1024).alias("vector")
    )
    matches = search_top_k(
        build_pivot_table(vectors), vectors.filter(col("id") % 100 == 0), k=10
    )
    return matches.withColumnRenamed("id", "vec_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(_read_documents(spark, data_dir)).drop("token_ids")


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of ids and decoded text."""
    vocabulary = read_vocabulary(VOCABULARY_FILE)
    decode = make_decoder(vocabulary)

    # Compute all three results in one UDF so that it runs in the worker that assembles the ids.
    def hash_and_decode(ids: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(tokens.astype("<u4")).hexdigest()
            for tokens in values_of(ids)
        ]
        return pa.StructArray.from_arrays(
            [ids, digests, decode(ids)], ["ids", "digest", "decoded"]
        )

    encoded = encode_documents(docs.select("doc_id", "text"), vocabulary)
    return_type = "struct<ids: array<int>, digest: string, decoded: binary>"
    return with_batch_udf(
        encoded, "trip", return_type, hash_and_decode, "token_ids"
    ).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        col("trip.digest").alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        col("trip.ids").alias("token_ids"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then hash each conversation's re-parsed turns and loss span text."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    text = col("text")
    part = struct(
        "part", text, extract_loss_texts(text, col("loss_spans")).alias("loss")
    )
    chats = (
        format_chats(turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length(text)).alias("formatted_chars"),
        )
        .withColumn(
            "turns",
            transform(parse_turns(array_join("parts.text", "")), serialize_turn),
        )
    )
    loss_text = array_join(flatten("parts.loss"), "")
    return chats.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the fixed 20% of ids held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
