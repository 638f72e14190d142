"""Streaming jobs with multiple micro-batches, out-of-order data, restarts and crashes."""

from __future__ import annotations

import hashlib
import random
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobtally.catalog import all_queries
from jobtally.operators.facts import compact_facts
from jobtally.plans.load import load
from jobtally.sources.datasets import open_dataset_table, table_path
from jobtally.sources.fact_tables import FolderFactTable
from jobtally.sources.topics import FolderTopic
from jobtally.specs import get_spec_sql
from jobtally.streaming.budget_alerts import BudgetAlerts, stream_campaign_budgets
from jobtally.streaming.bursts import BurstDetector
from jobtally.streaming.cleaning import Deduplicator, RejectMonitor
from jobtally.streaming.closing import HourlyWindowFinalizer
from jobtally.streaming.ingest import load_stream, publish_stream
from jobtally.streaming.pairs import ClickConversionMatcher
from jobtally.streaming.runner import drain, start_periodic_query
from jobtally.streaming.windows import HourlyJobAggregator, PublisherTrafficAggregator
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql, select
from tests.faults import crash_at_commit
from tests.feed import StreamFeeder
from tests.rows import event, make_df, make_message, make_raw_message, write_dataset


def assert_matches_batch_query(result_df, query_name, data_dir):
    expected = run_sql(get_spec_sql(all_queries()[query_name]), data_dir)
    assert expected.num_rows
    assert_tables_equal(result_df.select(expected.column_names), expected)


def split_table_rows(data_dir, table_name, num_batches):
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    batch_size = len(rows) // num_batches + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def feed_with_crashes(feeder, data_dir, make_writer, num_commits):
    """Stream a table in batches, crashing and restarting once for each batch after the first.

    Each crash is injected one commit later than in the previous batch.
    """
    first_batch, *remaining_batches = split_table_rows(
        data_dir, feeder.name, num_commits + 1
    )
    feeder.add(first_batch).drain(make_writer())
    for commit_number, batch in enumerate(remaining_batches, start=1):
        writer = make_writer()
        with crash_at_commit(commit_number, after=True):
            with pytest.raises(StreamingQueryException, match="injected crash"):
                feeder.add(batch).drain(writer)
        feeder.drain(make_writer())


@pytest.mark.parametrize(
    ("job", "source", "commits", "query_name"),
    [
        (HourlyJobAggregator, "topic_messages", 1, "stream_hourly_windows"),
        (
            PublisherTrafficAggregator,
            "topic_messages",
            1,
            "stream_sliding_publisher_traffic",
        ),
        (Deduplicator, "topic_messages", 1, "stream_dedup_messages"),
        (RejectMonitor, "topic_messages", 2, "stream_reject_monitor"),
        (HourlyWindowFinalizer, "topic_messages", 3, "stream_close_hours"),
        (BurstDetector, "tracking", 2, "stream_click_bursts"),
    ],
)
def test_stream_output_matches_batch_query_after_crashes(
    spark, odd_dir, tmp_path, job, source, commits, query_name
):
    finalizer_kwargs = {
        "jobs": open_dataset_table(spark, odd_dir, "jobs"),
        "partitions": (),
    }

    def make_job():
        return job(
            spark,
            str(tmp_path / "live"),
            **(finalizer_kwargs if job is HourlyWindowFinalizer else {}),
        )

    feed_with_crashes(
        StreamFeeder(spark, tmp_path, source),
        odd_dir,
        lambda: make_job().writer,
        commits,
    )
    assert_matches_batch_query(make_job().read(), query_name, odd_dir)


def test_streaming_loader_deduplicates_by_key_across_replay(spark, empty_dir, tmp_path):
    facts = FolderFactTable(spark, f"{tmp_path}/facts")
    jobs = open_dataset_table(spark, empty_dir, "jobs")
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")

    def send_and_load(keys):
        feeder.add(
            [make_message("2024-03-01 10:00:00", create_time=key) for key in keys]
        )
        feeder.drain(lambda df: load_stream(df, facts, jobs, once_per_key=True))

    with crash_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        send_and_load("aab")
    send_and_load("abc")
    assert_rows_equal(facts.read().select("clicks"), [(2,), (1,)])


def test_uncommitted_topic_files_are_not_loaded(spark, empty_dir, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    feeder.add([event("2024-03-01 10:00:00")]).drain(
        lambda df: publish_stream(df, topic)
    )
    (committed_file,) = (tmp_path / "topic").glob("*.parquet")
    shutil.copyfile(
        committed_file, committed_file.with_name("part-of-a-lost-task.parquet")
    )
    facts = FolderFactTable(spark, f"{tmp_path}/facts")
    jobs = open_dataset_table(spark, empty_dir, "jobs")
    drain(load_stream(topic.read_stream(), facts, jobs), f"{tmp_path}/loaded")
    assert_rows_equal(facts.read().select("clicks"), [(1,)])


def test_matches_are_found_across_batches_and_replays(spark, odd_dir, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    job = ClickConversionMatcher(spark, f"{tmp_path}/out")
    for batch in split_table_rows(odd_dir, "tracking", 2):
        feeder.add(batch).drain(job.writer)
        feeder.lose_last_commit()
    assert_matches_batch_query(job.read(), "stream_click_conversion_pairs", odd_dir)


def test_matcher_drops_events_older_than_watermark(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    job = ClickConversionMatcher(
        spark, str(tmp_path / "out"), lateness=timedelta(days=1)
    )
    for event_type, minute in [("click", 10), ("conversion", 11)]:
        rows = [
            event(f"2024-03-0{day} 10:{minute}:00", event_type, uid=f"day {day}")
            for day in (1, 9)
        ]
        feeder.add(rows).drain(job.writer)
    assert_rows_equal(job.read().select("uid", "lag_ms"), [("day 9", 60_000)])


def test_deduplicator_drops_events_older_than_watermark(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    job = Deduplicator(spark, str(tmp_path / "out"), lateness=timedelta(days=2))
    for days, expected_dropped in [([9], 0), ([1, 8, 9], 1)]:
        feeder.add(
            [make_message(f"2024-03-0{day} 10:00:00", job_id=day) for day in days]
        )
        assert feeder.drain(job.writer) == expected_dropped
    assert_rows_equal(job.read().select("job_id"), [(8,), (9,)])


def test_each_alert_fires_once_in_batch_that_reaches_threshold(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", campaigns=[{"id": 5, "budget_total": "10"}]
    )
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")

    def make_job():
        campaigns = open_dataset_table(spark, data_dir, "campaigns")
        return BudgetAlerts(spark, str(tmp_path / "alerts"), campaigns)

    def send_click(bid):
        return feeder.add([make_message("2024-03-01 10:00:00", campaign_id=5, bid=bid)])

    send_click(5).drain(make_job().writer)
    with crash_at_commit(2), pytest.raises(StreamingQueryException):
        send_click(6).drain(make_job().writer)
    send_click(1).drain(make_job().writer)
    expected = [
        (5, 50, 10.0, 12.0, 5.0),
        (5, 80, 10.0, 12.0, 11.0),
        (5, 100, 10.0, 12.0, 11.0),
    ]
    assert_rows_equal(make_job().read(), expected)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_final_alerts_match_total_spend(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected_sql = """SELECT id, pct, read_amount(budget_total) AS budget, sum(bid)
        FROM message_events JOIN campaigns ON id = campaign_id, unnest([50, 80, 100]) AS t(pct)
        WHERE custom_track = 'click' AND bid > 0 AND budget > 0
        GROUP BY 1, 2, 3 HAVING 100 * sum(bid) >= pct * budget"""
    alerts_df = stream_campaign_budgets(spark, data_dir)
    assert_rows_equal(alerts_df.drop("spend_at_alert"), select(expected_sql, data_dir))


def test_late_click_merges_two_sessions_across_midnight(spark, tmp_path):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 10) + timedelta(seconds=10 * n) for n in range(11)
    ]
    clicks = [event(ts, uid="a", bid=1) for ts in timestamps]
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    job = BurstDetector(spark, str(tmp_path / "bursts"))
    feeder.add(clicks[:5] + clicks[6:]).drain(job.writer)
    assert_rows_equal(job.read(), [])
    feeder.add([clicks[5]]).drain(job.writer)
    assert_rows_equal(job.read(), [("a", timestamps[0], timestamps[-1], 11, 11.0)])


def test_finalized_windows_are_immutable_and_future_dated_events_finalize_none(
    spark, empty_dir, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    jobs = open_dataset_table(spark, empty_dir, "jobs")
    job = HourlyWindowFinalizer(spark, str(tmp_path / "hours"), jobs, partitions=[0])
    event_ts = "2024-03-01 10:00:00"
    future_ts = "2030-01-01 05:00:00"
    feeder.add(
        [make_message(event_ts), make_message(future_ts, arrival=event_ts)]
    ).drain(job.writer)
    assert_rows_equal(job.final.read(), [])
    feeder.add(
        [
            make_message(event_ts, arrival="2024-03-01 12:59:59"),
            make_message("2024-03-01 13:00:00"),
        ]
    )
    feeder.drain(job.writer)
    feeder.add([make_message(event_ts, arrival="2024-03-01 12:00:00")]).drain(
        job.writer
    )
    expected = [
        (10, "final", 2),
        (10, "correction", 1),
        (13, "open", 1),
        (5, "correction", 1),
    ]
    assert_rows_equal(job.read().select("hours", "status", "clicks"), expected)


def test_running_stream_preserves_dead_letter_payloads(spark, tmp_path):
    # Intentionally truncated JSON.
    malformed_json = ' {"ts": "2024-'
    feeder = StreamFeeder(spark, tmp_path, "topic_messages").add(
        [make_message("2024-03-01 10:00:00")]
    )
    job = RejectMonitor(spark, str(tmp_path / "rejects"))
    query = start_periodic_query(
        job.writer(feeder.stream()), feeder.checkpoint, timedelta(milliseconds=100)
    )
    try:
        feeder.add([make_raw_message(malformed_json)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.dead_letters.read().select("msg_value", "outcome"),
        [(malformed_json, "bad_json")],
    )


def test_both_loaders_deduplicate_reformatted_resends_and_keep_all_keyless_events(
    spark, empty_dir, tmp_path
):
    event_ts = "2024-03-01 10:00:00"
    jobs = open_dataset_table(spark, empty_dir, "jobs")
    invalid_message = make_message("2024-03-01T10:00:00", create_time="b")
    first_batch = [
        make_message(event_ts, create_time="a"),
        invalid_message,
        make_message(event_ts),
        make_message(event_ts),
    ]
    second_batch = [
        *[make_message(f"{event_ts}.000", create_time=key) for key in "ab"],
        make_message(event_ts),
    ]
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    stream_facts = FolderFactTable(spark, f"{tmp_path}/live")
    for batch in (first_batch, second_batch):
        feeder.add(batch).drain(
            lambda df: load_stream(df, stream_facts, jobs, once_per_key=True)
        )
    batch_facts = FolderFactTable(spark, f"{tmp_path}/batch")
    load(
        make_df(spark, "topic_messages", first_batch + second_batch),
        batch_facts,
        jobs,
        once_per_key=True,
    )
    for facts in (stream_facts, batch_facts):
        assert_rows_equal(compact_facts(facts.read()).select("clicks"), [(5,)])


def get_change_files(table):
    return set(table.changes.read().inputFiles())


@pytest.mark.parametrize(
    ("job", "changed_keys"),
    [(HourlyJobAggregator, 1), (PublisherTrafficAggregator, 4), (RejectMonitor, 1)],
)
def test_late_message_writes_only_affected_keys(spark, tmp_path, job, changed_keys):
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    stream_job = job(spark, f"{tmp_path}/live")
    initial_messages = [
        make_message(f"2024-03-01 {hour:02}:00:00") for hour in range(24)
    ]
    feeder.add(initial_messages).drain(stream_job.writer)
    files_before = get_change_files(stream_job.table)
    feeder.add([make_message("2024-03-01 03:10:00")]).drain(stream_job.writer)
    assert files_before < get_change_files(stream_job.table)
    assert (
        spark.read.parquet(*get_change_files(stream_job.table) - files_before).count()
        == changed_keys
    )
    snapshot = stream_job.read().toArrow()
    stream_job.table.compact()
    assert_tables_equal(stream_job.read(), snapshot)
    assert stream_job.table.changes.read().count() == len(snapshot)


def test_merging_two_bursts_writes_only_affected_rows(spark, tmp_path):
    timestamps = [datetime(2024, 3, 1) + timedelta(seconds=10 * n) for n in range(61)]
    rows = [
        event(ts, uid=uid, bid=1)
        for uid in "abc"
        for ts in timestamps
        if ts != timestamps[30]
    ]
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    job = BurstDetector(spark, f"{tmp_path}/live")
    feeder.add(rows).drain(job.writer)
    files_before = get_change_files(job.table)
    feeder.add([event(timestamps[30], uid="a", bid=1)]).drain(job.writer)
    changes_df = spark.read.parquet(*get_change_files(job.table) - files_before).select(
        "uid", "started", "clicks"
    )
    assert_rows_equal(changes_df, [("a", timestamps[0], 61), ("a", timestamps[31], 0)])
    assert_rows_equal(
        job.read().select("uid", "clicks"), [("a", 61), *[("b", 30), ("c", 30)] * 2]
    )


def test_burst_detection_handles_out_of_order_clicks(spark, tmp_path):
    rng = random.Random(8)
    start = datetime(2024, 3, 1, 23, 45)
    rows = [
        event(
            start + timedelta(seconds=rng.randrange(1800)),
            uid=uid,
            bid=rng.randrange(3),
        )
        for uid, num_clicks in {"a": 250, "b": 400, "c": 900}.items()
        for _ in range(num_clicks)
    ]
    feeder = StreamFeeder(spark, tmp_path, "tracking")
    job = BurstDetector(spark, f"{tmp_path}/live")
    rng.shuffle(rows)
    for batch in (rows[:700], [], rows[700:1500], rows[1500:1540], rows[1540:]):
        feeder.add(batch).drain(job.writer)
    data_dir = write_dataset(tmp_path / "all", tracking=rows)
    assert_matches_batch_query(job.read(), "stream_click_bursts", data_dir)


@pytest.mark.parametrize(
    ("idle_batches", "ten_o_clock"),
    [(5, [("final", 2)]), (1, [("final", 1), ("correction", 1)])],
)
def test_lagging_partition_delays_window_finalization_until_idle(
    spark, empty_dir, tmp_path, idle_batches, ten_o_clock
):
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    jobs = open_dataset_table(spark, empty_dir, "jobs")
    for partition in (0, 1):
        job = HourlyWindowFinalizer(
            spark,
            f"{tmp_path}/live",
            jobs,
            partitions=[0, 1],
            idle_batches=idle_batches,
        )
        messages = [
            make_message("2024-03-01 10:00:00"),
            make_message("2024-03-01 15:00:00", "view"),
        ]
        feeder.add([{**row, "msg_partition": partition} for row in messages]).drain(
            job.writer
        )
    assert_rows_equal(job.read().select("status", "clicks"), ten_o_clock)


def read_state_store(spark, feeder, **options):
    return spark.read.load(feeder.checkpoint, "statestore", **options)


def test_deduplicator_state_stores_only_hashes_of_valid_events(spark, tmp_path):
    valid_message = make_message("2024-03-01 10:00:00")
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    feeder.add([valid_message, valid_message, make_raw_message("no event")])
    feeder.drain(Deduplicator(spark, f"{tmp_path}/live").writer)
    (state,) = read_state_store(spark, feeder).collect()
    assert tuple(state.key) == (
        hashlib.sha256(valid_message["msg_value"].encode()).digest(),
    )
    assert not any(state.value)


def test_only_hot_key_conversions_are_replicated_across_salt_buckets(
    huge_spark, tmp_path
):
    uids = [*["robot"] * 36, "reader"]
    clicks = [event("2024-03-01 10:00:00", uid=uid) for uid in uids]
    conversions = [
        event("2024-03-01 10:30:00", "conversion", uid=uid) for uid in set(uids)
    ]
    job = ClickConversionMatcher(huge_spark, f"{tmp_path}/live")
    assert job.plan_shares(make_df(huge_spark, "tracking", clicks)) == {"robot": 3}
    feeder = StreamFeeder(huge_spark, tmp_path, "tracking")
    for batch in (clicks, conversions):
        feeder.add(batch).drain(
            ClickConversionMatcher(huge_spark, f"{tmp_path}/live").writer
        )
    assert_rows_equal(job.read().select("uid"), list(zip(uids)))
    state_counts_df = (
        read_state_store(huge_spark, feeder, joinSide="right")
        .groupBy("value.uid")
        .count()
    )
    assert_rows_equal(state_counts_df, [("reader", 2), ("robot", 6)])
