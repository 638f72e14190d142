"""Tests that folder topics assign stable partitions and offsets, which auditing relies on."""

from __future__ import annotations

import pytest

from jobtally.audits.topic import audit_partitions
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.plans.publish import publish
from jobtally.plans.topic_care import quarantine
from jobtally.sources.datasets import read_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.topics import FolderTopic
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.faults import inject_task_failures
from tests.rows import event, make_df

NEAR_DUPLICATE_EVENTS = [event("2024-03-01 10:00:00", "view") for _ in range(2)]


def test_partition_offsets_stay_contiguous_across_sends(spark, sample_dir, tmp_path):
    path = f"{tmp_path}/topic"
    tracking_df = read_table(spark, sample_dir, "tracking")
    sent_count = publish(tracking_df, FolderTopic(spark, path)).messages
    topic = FolderTopic(spark, path)
    first_batch = set(collect_sorted_rows(topic.read()))
    topic.send(
        inject_task_failures(topic.read().select("msg_key", "msg_value").repartition(5))
    )
    end_offsets = topic.end_offsets()
    assert sum(end_offsets) == 2 * sent_count and first_batch < set(
        collect_sorted_rows(topic.read())
    )
    assert_rows_equal(
        audit_partitions(topic.read()).drop("top_key", "top_key_messages"),
        [
            (partition, end, 0, 0, end - 1, 0, 0)
            for partition, end in enumerate(end_offsets)
        ],
    )
    key_partitions = set(
        collect_sorted_rows(topic.read().select("msg_key", "msg_partition"))
    )
    assert len(key_partitions) == len(dict(key_partitions))


def test_quarantine_does_not_deduplicate_equal_payloads_at_different_offsets(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish(make_df(spark, "tracking", NEAR_DUPLICATE_EVENTS), topic)
    quarantine(
        topic.read(), INITIAL_WATERMARK, f"{tmp_path}/clean", f"{tmp_path}/rejects"
    )
    rejected_df = FolderTable.find(spark, f"{tmp_path}/rejects").read()
    assert_rows_equal(rejected_df.select("msg_offset", "copies"), [(0, 1), (1, 1)])


def test_audit_and_quarantine_require_offsets(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic", partitions=None)
    publish(make_df(spark, "tracking", NEAR_DUPLICATE_EVENTS), topic)
    with pytest.raises(Exception, match="needs messages with offsets"):
        audit_partitions(topic.read()).collect()
    with pytest.raises(Exception, match="needs messages with offsets"):
        quarantine(
            topic.read(), INITIAL_WATERMARK, f"{tmp_path}/clean", f"{tmp_path}/rejects"
        )
