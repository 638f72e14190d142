"""Tests for JDBC tables, using Spark's bundled Derby in memory instead of a database server."""

from __future__ import annotations

import uuid
from contextlib import closing

import pytest

from jobtally.errors import ConcurrentWriteError, MissingTableError
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.plans.load import load
from jobtally.plans.warehouse import database_warehouse, populate_warehouse
from jobtally.sources.fact_tables import DatabaseFactTable, FolderFactTable
from jobtally.sources.locations import Locations
from jobtally.sources.tables import MicroBatchId
from jobtally.streaming.ingest import load_stream
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.faults import crash
from tests.feed import StreamFeeder
from tests.rows import fact, make_df, make_message, parse_utc

TEN_AM = "2024-03-01 10:00:00.123"

CREATE_FACTS_SQL = """CREATE TABLE "facts" (
    "id" INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "job_id" INT, "dates" VARCHAR(10),
    "hours" INT, "publisher_id" INT, "campaign_id" INT, "group_id" INT, "company_id" INT,
    "clicks" INT, "conversion" INT, "qualified_application" INT, "disqualified_application" INT,
    "spend_hour" DOUBLE CHECK ("spend_hour" >= 0), "bid_set" DOUBLE, "sources" VARCHAR(20),
    "updated_at" TIMESTAMP)"""


@pytest.fixture
def url(spark):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as conn:
        conn.createStatement().execute(CREATE_FACTS_SQL)
    return jdbc_url


@pytest.fixture
def facts(spark, url):
    return Locations(spark).facts(f"{url}#facts")


@pytest.fixture
def jobs(spark, url):
    jobs_df = make_df(
        spark, "jobs", [{"id": 1, "company_id": "7"}, {"id": 900, "title": "Cook"}]
    )
    return populate_warehouse(spark, database_warehouse(spark, url), {"jobs": jobs_df})[
        "jobs"
    ]


def messages(spark, *bids):
    rows = [
        make_message(TEN_AM, bid=bid, job_id=job_id)
        for job_id, bid in enumerate(bids, start=1)
    ]
    return make_df(spark, "topic_messages", rows)


def test_load_resumes_from_stored_watermark(spark, facts, jobs):
    assert load(messages(spark, 2, 3), facts, jobs) == (
        INITIAL_WATERMARK,
        parse_utc(TEN_AM),
        2,
        False,
    )
    assert load(messages(spark, 2, 3), facts, jobs) == (
        parse_utc(TEN_AM),
        parse_utc(TEN_AM),
        0,
        False,
    )
    stored_df = facts.read().select("job_id", "company_id", "spend_hour")
    assert_rows_equal(stored_df, [(1, 7, 2.0), (2, 0, 3.0)])


@pytest.mark.parametrize(("first", "stored"), [("00.400", 0), ("00.500", 1)])
@pytest.mark.parametrize("target", ["database", "folder"])
def test_second_precision_table_does_not_duplicate_or_skip_events(
    spark, url, jobs, tmp_path, monkeypatch, target, first, stored
):
    # Derby has no timestamp type without fractional seconds, so stub the column's precision.
    monkeypatch.setattr(DatabaseFactTable, "fraction_digits", lambda *_: 0)
    FolderFactTable(spark, f"{tmp_path}/facts", whole_seconds=True)
    location = f"{url}#facts" if target == "database" else f"{tmp_path}/facts"
    rows = [
        make_message(f"2024-03-01 10:00:{first}"),
        make_message("2024-03-01 10:00:00.700"),
    ]
    for batch_rows in (rows[:1], rows[:1], rows, rows):
        load(
            make_df(spark, "topic_messages", batch_rows),
            Locations(spark).facts(location),
            jobs,
        )
    facts = Locations(spark).facts(location)
    assert_rows_equal(
        facts.read().selectExpr("clicks", "second(updated_at)"), [(1, stored), (1, 1)]
    )
    assert facts.mark() == parse_utc("2024-03-01 10:00:00.700")


def test_reads_timestamp_precision_from_database(facts):
    assert facts.fraction_digits("updated_at") == 9


def test_load_with_stale_watermark_appends_nothing(spark, facts, jobs):
    load(messages(spark, 2), facts, jobs)
    with pytest.raises(ConcurrentWriteError):
        facts.append_load(facts.read().drop("id"), INITIAL_WATERMARK, parse_utc(TEN_AM))
    assert facts.read().count() == 1


def test_load_resumes_watermark_and_ids_from_prepopulated_table(spark, url, jobs):
    existing_fact = fact(
        "2024-02-01", id=40, updated_at=parse_utc("2024-02-01 10:00:00.000001")
    )
    inputs = {"hourly_facts": make_df(spark, "hourly_facts", [existing_fact])}
    populate_warehouse(spark, database_warehouse(spark, url), inputs)
    facts = Locations(spark).facts(f"{url}#hourly_facts")
    assert load(messages(spark, 2), facts, jobs).mark == existing_fact["updated_at"]
    assert_rows_equal(
        facts.read().select("id", "dates"), [(40, "2024-02-01"), (41, "2024-03-01")]
    )


def test_constraint_violation_rolls_back_append_and_drops_staging_table(
    spark, url, facts, jobs
):
    with pytest.raises(Exception, match="constraint"):
        load(messages(spark, 2, -1, 3), facts, jobs)
    assert facts.read().isEmpty() and facts.mark() == INITIAL_WATERMARK
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert collect_sorted_rows(spark.read.jdbc(url, user_tables_query)) == [
        ("facts",),
        ("jobs",),
    ]


def test_upsert_by_id_and_partitioned_read_with_column_pruning(spark, jobs):
    jobs.upsert(
        make_df(spark, "jobs", [{"id": 1, "title": "Baker"}, {"id": 2}]), ["id"]
    )
    titles_df = jobs.create().read().select("id", "title")
    assert_rows_equal(titles_df, [(1, "Baker"), (2, None), (900, "Cook")])
    assert "numPartitions=16" in get_physical_plan(
        titles_df
    ) and "description" not in get_physical_plan(titles_df)


def test_missing_table_and_missing_database_raise_different_errors(spark, url, facts):
    with pytest.raises(MissingTableError):
        Locations(spark).table(f"{url}#jobs", "jobs").read()
    unreachable_table = Locations(spark).table(f"{url}-other#jobs", "jobs")
    with pytest.raises(Exception, match="not found|FAILED_JDBC"):
        load(messages(spark, 2), facts, unreachable_table, jobs_optional=True)


def test_micro_batch_replay_is_idempotent(spark, facts, jobs, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "topic_messages")
    original_append = facts.append

    def build_writer(stream_df):
        return load_stream(stream_df, facts, jobs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="injected crash"
    ):
        patch.setattr(
            facts, "append", lambda df, batch: crash(original_append(df, batch))
        )
        feeder.add([make_message(TEN_AM)]).drain(build_writer)
    feeder.add([make_message("2024-03-01 09:00:00")]).drain(build_writer)
    assert_rows_equal(facts.read().select("hours", "clicks"), [(9, 1), (10, 1)])
    assert not facts.has_applied(MicroBatchId("another stream", 0))
