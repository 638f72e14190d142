"""Tests shared across operators: data skew handling and parity with reference SQL."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from jobtally.llm import queries
from jobtally.llm.bpe import encode_documents, read_vocabulary
from jobtally.llm.decontamination import find_leaks
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.quality import score_quality, train_quality_model
from jobtally.llm.sharding import assign_shards
from jobtally.llm.substring_dedup import remove_repeated_passages
from jobtally.sources.sizes import BROADCAST_SETTING
from jobtally.specs import get_spec_sql
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpora import TextGenerator, make_numbered_documents, table

TEXTS = [TextGenerator(seed).text(40) for seed in range(3)]

INTERNAL_COLUMN_NAMES = (
    """row key document salt table_key copies at line lines keys place first number part
    order ids rare outline cut found margin hits c0 fingerprint""".split()
)
OUTPUT_COLUMN_NAMES = (
    "repeated_lines SHARD n_words masked_text leaks accepted token_ids".split()
)


@pytest.fixture
def unaided_spark(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    return session


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def score_documents(docs):
    labels_df = table(
        docs.sparkSession, [(0, 0), (1, 1)], doc_id=pa.int64(), quality=pa.int32()
    )
    return score_quality(docs, train_quality_model(docs, labels_df))


def checked_for_leaks(docs):
    return find_leaks(
        docs,
        make_numbered_documents(docs.sparkSession, TEXTS[:1]).toDF("item_id", "text"),
    )


def encoded(docs):
    return encode_documents(docs, read_vocabulary(queries.VOCABULARY_FILE))


def shard_documents(docs):
    return assign_shards(docs, 2)


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, checked_for_leaks, encoded]
)
def test_duplicate_rows_do_not_cause_partition_skew(unaided_spark, operator):
    duplicates_df = unaided_spark.range(0, 12_000, 1, 16).selectExpr(
        "7L AS doc_id", "'fine' AS text"
    )
    assert largest_task_share(operator(store(duplicates_df))) < 0.6


@pytest.mark.parametrize(
    "query",
    [queries.balanced_shards, queries.repeated_passages, queries.best_inner_products],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_tables_equal(
        query(spark, sample_dir), run_sql(get_spec_sql(query), sample_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(unaided_spark, how):
    skewed_df = unaided_spark.range(9_000).withColumn(
        "key", expr("if(id % 3 > 0, -1, id)")
    )
    counts_df = count_by_key(skewed_df, "key").filter("key < 6000")
    joined_df = salted_join(skewed_df, counts_df, "key", how, spread_by=["id"])
    assert_tables_equal(
        joined_df, skewed_df.join(counts_df, "key", how).select(joined_df.columns)
    )
    assert largest_task_share(joined_df) < 1 / 2
