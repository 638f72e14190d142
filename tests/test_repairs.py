"""Table maintenance: backfills, restatements, compaction, merges and warehouse setup."""

from __future__ import annotations

from datetime import date

import pytest

from jobtally.errors import PrimaryKeyError, SchemaMismatchError
from jobtally.operators.facts import control_totals
from jobtally.plans.compact import (
    compact,
    merge_new_events,
    open_merged_table,
    seed_merged_table,
)
from jobtally.plans.repair import backfill, copy_facts, fold_days, restate_companies
from jobtally.plans.warehouse import populate_warehouse, folder_warehouse
from jobtally.sources.folder_table import FolderTable
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.faults import SimulatedCrash, crash_at_commit
from tests.rows import event, fact, make_df, make_message, parse_utc

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
HIGH_WATERMARK = parse_utc("2024-03-03 10:30:00")


@pytest.fixture
def stored(spark):
    rows = [
        fact(str(FIRST), clicks=1, spend_hour=4.0, bid_set=4.0, company_id=6),
        fact(str(FIRST), clicks=3, spend_hour=4.0, bid_set=1.3, company_id=7),
        fact(str(FIRST), 24, clicks=5, company_id=7),
        fact(
            str(THIRD),
            clicks=2,
            spend_hour=2.0,
            company_id=7,
            updated_at=HIGH_WATERMARK,
        ),
        fact("soon", clicks=9),
    ]
    return make_df(spark, "hourly_facts", rows)


@pytest.fixture
def facts(stored, tmp_path):
    return copy_facts(stored, str(tmp_path / "facts"))


@pytest.fixture
def jobs(spark):
    return make_df(spark, "jobs", [{"id": 1, "company_id": "7"}])


def test_backfill_overwrites_only_its_date_range_and_preserves_watermark(
    spark, facts, jobs
):
    timestamps = [f"{FIRST} 23:59:59.999", f"{SECOND} 00:00:00", "2024-03-04 00:00:00"]
    tracking_df = make_df(spark, "tracking", [event(ts) for ts in timestamps])
    untouched_files = facts.read([str(FIRST), "undated"]).inputFiles()
    for _ in range(2):
        backfill(tracking_df, facts, jobs, SECOND, THIRD)
        backfilled_df = facts.read([str(SECOND), str(THIRD)])
        assert_rows_equal(
            backfilled_df.select("dates", "hours", "clicks"), [(str(SECOND), 0, 1)]
        )
    assert facts.read([str(FIRST), "undated"]).inputFiles() == untouched_files
    assert facts.mark() == HIGH_WATERMARK


def test_watermark_persists_after_its_rows_are_deleted(spark, facts, jobs):
    backfill(make_df(spark, "tracking", []), facts, jobs, THIRD, THIRD)
    restate_companies(facts, jobs)
    assert (
        facts.read().filter("updated_at IS NOT NULL").isEmpty()
        and facts.mark() == HIGH_WATERMARK
    )


def test_restatement_updates_only_company_id_and_is_idempotent(facts, jobs):
    rows_before = collect_sorted_rows(facts.read().drop("company_id"))
    changed_df = restate_companies(facts, jobs)
    assert_rows_equal(
        changed_df.select("dates", "old_company_id"), [(str(FIRST), 6), ("soon", 0)]
    )
    assert_rows_equal(facts.read().drop("company_id"), rows_before)
    assert_rows_equal(facts.read().select("company_id").distinct(), [(7,)])
    assert restate_companies(facts, jobs).isEmpty()


def test_in_place_compaction_preserves_totals_and_invalid_rows(facts):
    def collect_totals():
        return collect_sorted_rows(
            control_totals(facts.read(), ["dates"]).drop("fact_rows")
        )

    totals_before = collect_totals()
    for _ in range(2):
        fold_days(facts, FIRST, THIRD)
        compacted_df = facts.read([str(FIRST)]).select(
            "hours", "clicks", "bid_set", "company_id"
        )
        assert_rows_equal(compacted_df, [(10, 4, 2.0, 7), (24, 5, None, 7)])
    assert (collect_totals(), facts.mark()) == (totals_before, HIGH_WATERMARK)


def test_rejects_reversed_date_range_and_copy_to_existing_table(stored, facts):
    with pytest.raises(ValueError, match="after"):
        fold_days(facts, THIRD, FIRST)
    with pytest.raises(ValueError, match="already"):
        copy_facts(stored, facts.path)


def test_failed_compaction_preserves_previous_table(spark, stored, tmp_path):
    target_path = str(tmp_path / "compacted")
    quarantine_path = str(tmp_path / "aside")
    rows_before = collect_sorted_rows(
        compact(stored, target_path, quarantine_path).read()
    )
    assert_rows_equal(
        FolderTable.find(spark, quarantine_path).read().select("clicks"), [(5,), (9,)]
    )
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        compact(stored.limit(1), target_path, quarantine_path)
    target_df = FolderTable.find(spark, target_path).read()
    assert_rows_equal(target_df, rows_before)
    assert all("/dates=2024-03-0" in path for path in target_df.inputFiles())


def test_repeated_compaction_preserves_measures(stored, tmp_path):
    target_path = str(tmp_path / "compacted")
    quarantine_path = str(tmp_path / "aside")
    first_df = compact(stored, target_path, quarantine_path).read()
    second_df = compact(first_df, target_path, quarantine_path).read()
    assert_rows_equal(
        second_df.drop("merged_rows"), collect_sorted_rows(first_df.drop("merged_rows"))
    )


def test_merge_increments_existing_hours_idempotently(spark, stored, jobs, tmp_path):
    target = open_merged_table(spark, str(tmp_path / "merged"))
    seed_merged_table(target, stored)
    untouched_files = target.read([str(FIRST)]).inputFiles()
    messages = [
        make_message(f"{THIRD} {time}", bid=4)
        for time in ("10:30:00", "10:45:00", "11:00:00")
    ]
    for _ in range(2):
        merge_new_events(make_df(spark, "topic_messages", messages), target, jobs)
        assert_rows_equal(
            target.read().select("hours", "clicks", "bid_set", "merge_action"),
            [(10, 4, 2.0, "kept"), (10, 3, 2.0, "updated"), (11, 1, 4.0, "inserted")],
        )
    assert target.read([str(FIRST)]).inputFiles() == untouched_files


def test_populate_warehouse_upserts_by_id_and_rejects_invalid_input(spark, tmp_path):
    def upsert_companies(df):
        warehouse = folder_warehouse(spark, str(tmp_path))
        return populate_warehouse(spark, warehouse, {"companies": df})[
            "companies"
        ].read()

    def make_companies(*pairs):
        return make_df(
            spark, "companies", [{"id": key, "name": name} for key, name in pairs]
        )

    upsert_companies(make_companies((1, "one"), (2, "two")))
    for invalid_df in (
        make_companies((None, "none")),
        make_companies((4, "a"), (4, "b")),
    ):
        with pytest.raises(PrimaryKeyError, match="companies"):
            upsert_companies(invalid_df)
    with pytest.raises(SchemaMismatchError, match="logo"):
        upsert_companies(make_companies((5, "five")).drop("logo"))
    result_df = upsert_companies(make_companies((2, "new"), (3, "three")))
    assert_rows_equal(
        result_df.select("id", "name"), [(1, "one"), (2, "new"), (3, "three")]
    )
