"""Tests for the scheduled publish and load jobs: watermarks, reruns, crashes and replays."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from jobtally.errors import ConcurrentWriteError, MissingTableError
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.operators.messages import (
    KEYED_FORMAT,
    NORMALIZED_FORMAT,
    PLAIN_FORMAT,
    with_payload,
)
from jobtally.plans.load import (
    load,
    load_hourly_facts,
    publish_and_load,
    reload_deduplicated,
    tracking_to_warehouse,
)
from jobtally.plans.preview import facts_to_load, messages_to_publish
from jobtally.plans.publish import (
    publish,
    publish_new,
    publish_tracking_events,
    summarize_messages_by_job,
)
from jobtally.plans.topic_care import quarantine, write_deduplicated_messages
from jobtally.sources import fact_tables
from jobtally.sources.datasets import open_dataset_table, read_table
from jobtally.sources.fact_tables import FolderFactTable
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.topics import FolderTopic
from tests.compare import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.faults import SimulatedCrash, crash, crash_at_commit, inject_task_failures
from tests.rows import event, make_df, make_message, parse_utc, write_dataset

NINE, TEN, ELEVEN = (f"2024-03-01 {hour:02d}:00:00" for hour in (9, 10, 11))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def open_facts(spark, tmp_path):
    return lambda: FolderFactTable(spark, str(tmp_path / "facts"))


@pytest.fixture
def jobs(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", jobs=[{"id": 1, "company_id": "7"}])
    return open_dataset_table(spark, data_dir, "jobs")


def tracking(spark, *timestamps):
    return make_df(spark, "tracking", [event(ts) for ts in timestamps])


def messages(spark, *timestamps):
    return make_df(
        spark, "topic_messages", [make_message(ts, bid=2) for ts in timestamps]
    )


def test_serializes_plain_and_normalized_messages(spark, topic):
    tracking_df = make_df(
        spark, "tracking", [event("2024-03-01T10:00:00.123999Z", job_id=2**40)]
    )
    for message_format in (PLAIN_FORMAT, NORMALIZED_FORMAT):
        assert publish(tracking_df, topic, message_format=message_format).messages == 1
    sent_rows = topic.read().orderBy("msg_value").collect()
    common_fields = {
        "job_id": 2**40,
        "custom_track": "click",
        "bid": 0.0,
        "source": "cassandra",
    }
    null_fields = dict.fromkeys(["campaign_id", "group_id", "publisher_id"])
    assert [json.loads(row.msg_value) for row in sent_rows] == [
        {"ts": "2024-03-01 10:00:00.123", **common_fields, **null_fields},
        {"ts": "2024-03-01T10:00:00.123999Z", **common_fields},
    ]
    assert {row.msg_key for row in sent_rows} == {str(2**40)}


def test_publish_is_noop_without_new_events(spark, topic):
    assert publish(tracking(spark, TEN, "junk"), topic, parse_utc(TEN)) == (
        parse_utc(TEN),
        0,
        None,
    )
    assert not Path(topic.path).exists()


def test_watermark_advances_only_after_successful_send(
    spark, topic, tmp_path, monkeypatch
):
    state_path = str(tmp_path / "state")
    assert publish_new(tracking(spark, NINE), topic, state_path) == (
        INITIAL_WATERMARK,
        1,
        parse_utc(NINE),
    )
    tracking_df = tracking(spark, NINE, TEN, TEN)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(topic, "send", crash)
        publish_new(tracking_df, topic, state_path)
    assert publish_new(tracking_df, topic, state_path) == (
        parse_utc(NINE),
        2,
        parse_utc(TEN),
    )
    assert publish_new(tracking_df, topic, state_path) == (parse_utc(TEN), 0, None)
    assert_rows_equal(
        summarize_messages_by_job(topic.read()).select("job_id", "messages"), [(1, 3)]
    )


def test_load_appends_only_events_strictly_after_watermark(spark, open_facts, jobs):
    assert load(messages(spark, TEN), open_facts(), jobs) == (
        INITIAL_WATERMARK,
        parse_utc(TEN),
        1,
        False,
    )
    messages_df = messages(spark, TEN, TEN, NINE, f"{TEN}.001")
    assert load(messages_df, open_facts(), jobs).appended == 1
    files = open_facts().read().inputFiles()
    assert load(messages_df, open_facts(), jobs).appended == 0
    assert open_facts().read().inputFiles() == files
    assert_rows_equal(
        open_facts().read().select("hours", "clicks", "company_id"), [(10, 1, 7)] * 2
    )


def test_watermark_is_recomputed_only_after_external_writes(
    spark, open_facts, jobs, monkeypatch
):
    load(messages(spark, TEN), open_facts(), jobs)
    with monkeypatch.context() as patch:
        patch.setattr(fact_tables, "greatest_time", crash)
        assert open_facts().mark() == parse_utc(TEN)
    shift_expr = "updated_at + INTERVAL 1 HOUR AS updated_at"
    open_facts().append(
        open_facts().read().selectExpr("* EXCEPT (updated_at)", shift_expr)
    )
    assert open_facts().mark() == parse_utc(ELEVEN)


def test_crashed_load_commits_nothing_and_can_be_retried(spark, open_facts, jobs):
    load(messages(spark, NINE), open_facts(), jobs)
    messages_df = messages(spark, NINE, TEN, ELEVEN)
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        load(messages_df, open_facts(), jobs)
    assert open_facts().unused_folders()
    assert (open_facts().mark(), open_facts().read().count()) == (parse_utc(NINE), 1)
    load(messages_df, open_facts(), jobs)
    assert_rows_equal(
        open_facts().read().select("hours", "clicks"), [(9, 1), (10, 1), (11, 1)]
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, odd_dir, topic, open_facts
):
    publish_result = publish(
        inject_task_failures(read_table(spark, odd_dir, "tracking")), topic
    )
    job_table = open_dataset_table(spark, odd_dir, "jobs")
    load_result = load(inject_task_failures(topic.read()), open_facts(), job_table)
    facts_df = open_facts().read().drop("id")
    assert (publish_result.messages, load_result.appended) == (
        topic.read().count(),
        facts_df.count(),
    )
    assert_tables_equal(facts_df, tracking_to_warehouse(spark, odd_dir))


def test_concurrent_loads_from_same_watermark_conflict(spark, open_facts, jobs):
    first, second = open_facts(), open_facts()
    load(messages(spark, TEN), first, jobs)
    with pytest.raises(ConcurrentWriteError):
        load(messages(spark, TEN), second, jobs)
    assert open_facts().read().count() == 1


def test_jobs_optional_allows_missing_but_not_corrupt_table(
    spark, open_facts, tmp_path, caplog
):
    job_table = open_dataset_table(spark, str(tmp_path), "jobs")
    with pytest.raises(MissingTableError):
        load(messages(spark, TEN), open_facts(), job_table)
    assert load(
        messages(spark, TEN), open_facts(), job_table, jobs_optional=True
    ).jobs_missing
    assert "does not exist" in caplog.text
    # Deliberately write an invalid Parquet file.
    Path(job_table.path).write_text("this is no table")
    with pytest.raises(Exception, match="jobs.parquet"):
        load(messages(spark, ELEVEN), open_facts(), job_table, jobs_optional=True)
    assert_rows_equal(open_facts().read().select("clicks", "company_id"), [(1, 0)])


def test_nothing_is_loaded_when_publishing_fails(
    spark, topic, open_facts, jobs, monkeypatch
):
    publish(tracking(spark, NINE), topic)
    monkeypatch.setattr(topic, "send", crash)
    with pytest.raises(SimulatedCrash):
        publish_and_load(tracking(spark, TEN), topic, open_facts(), jobs)
    assert open_facts().is_empty()


def test_deduplicates_only_keyed_events(spark, topic, open_facts, jobs, tmp_path):
    near_duplicates_df = tracking(spark, TEN, TEN)
    for message_format in (KEYED_FORMAT, KEYED_FORMAT, KEYED_FORMAT, PLAIN_FORMAT):
        publish(near_duplicates_df, topic, message_format=message_format)
    load(topic.read(), open_facts(), jobs, once_per_key=True)
    assert_rows_equal(open_facts().read().select("clicks"), [(4,)])
    reloaded_table = reload_deduplicated(
        topic.read(), jobs.read(), str(tmp_path / "reloaded")
    )
    assert_rows_equal(
        reloaded_table.read().select("clicks", "copies_dropped"), [(4, 4)]
    )


def test_accepted_and_quarantined_counts_sum_to_topic_count(spark, odd_dir, tmp_path):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    clean_path = str(tmp_path / "clean")
    rejected_path = str(tmp_path / "rejected")
    counts = quarantine(messages_df, parse_utc("2024-02-26"), clean_path, rejected_path)
    assert sum(counts.values()) == messages_df.count() and all(counts.values())
    assert FolderTable.find(spark, clean_path).read().count() == counts.pop("ok")
    reason_counts_df = (
        FolderTable.find(spark, rejected_path).read().groupBy("reason").sum("copies")
    )
    assert dict(collect_sorted_rows(reason_counts_df)) == counts


def test_deduplicated_topic_can_be_loaded(spark, topic, open_facts, jobs):
    write_deduplicated_messages(messages(spark, TEN, TEN, ELEVEN), topic.path)
    load(topic.read(), open_facts(), jobs)
    assert_rows_equal(open_facts().read().select("hours", "clicks"), [(10, 1), (11, 1)])


def test_dry_runs_match_job_output(spark, odd_dir):
    assert_tables_equal(
        facts_to_load(spark, odd_dir), load_hourly_facts(spark, odd_dir)
    )
    preview_df = with_payload(messages_to_publish(spark, odd_dir)).drop(
        "msg_value", "well_formed"
    )
    assert_tables_equal(preview_df, publish_tracking_events(spark, odd_dir))


def test_session_time_zone_does_not_affect_facts(spark, odd_dir):
    non_utc_spark = spark.newSession()
    non_utc_spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_tables_equal(
        load_hourly_facts(non_utc_spark, odd_dir), load_hourly_facts(spark, odd_dir)
    )
