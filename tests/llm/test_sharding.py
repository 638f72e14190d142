"""Tests that shards are contiguous, balanced and numbered without gaps."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from jobtally.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import TextGenerator, documents, make_numbered_documents


@pytest.fixture
def unmerged_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_document_is_assigned_to_shard_containing_its_midpoint(spark):
    rows = [(4, "é😀"), (None, "abc"), (1, None), (2, ""), (9, "x" * 26)]
    assert_rows_equal(
        assign_shards(documents(spark, rows), 4).drop("text"),
        [(None, 4, 0, 0), (1, 1, 0, 1), (2, 1, 0, 2), (4, 7, 0, 3), (9, 27, 2, 0)],
    )


def test_cumulative_sums_carry_across_batches_and_partitions(unmerged_spark):
    generator = TextGenerator(2)
    texts = [generator.text(generator.pick.choice([0, 5, 50, 400])) for _ in range(500)]
    sharded_pdf = (
        assign_shards(make_numbered_documents(unmerged_spark, texts), 13)
        .orderBy("doc_id")
        .toPandas()
    )
    doubled_midpoints = 2 * sharded_pdf["size"].cumsum() - sharded_pdf["size"]
    assert list(sharded_pdf.text) == texts
    assert list(sharded_pdf.shard) == list(
        doubled_midpoints * 13 // (2 * sharded_pdf["size"].sum())
    )
    assert list(sharded_pdf.slot) == list(sharded_pdf.groupby("shard").cumcount())
    size_deviations = (
        sharded_pdf.groupby("shard")["size"].sum() - sharded_pdf["size"].sum() / 13
    )
    assert size_deviations.abs().max() <= sharded_pdf["size"].max()


def test_duplicate_rows_are_balanced_across_shards_with_unique_slots(unmerged_spark):
    sharded_df = assign_shards(documents(unmerged_spark, [(7, "same")] * 40), 4)
    assert_rows_equal(
        sharded_df.select("shard", "slot"), [divmod(n, 10) for n in range(40)]
    )


def test_write_shards_preserves_order_and_does_not_overwrite(spark, tmp_path):
    sharded_df = assign_shards(
        make_numbered_documents(spark, ["d", "c", "b", "a"]), 2, order_by=["text"]
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    texts_by_shard = [
        pq.read_table(tmp_path / f"out/shard={n}")["text"].to_pylist() for n in range(2)
    ]
    assert texts_by_shard == [["a", "b"], ["c", "d"]]
    with pytest.raises(Exception, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "out"))
