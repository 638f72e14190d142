"""Tests that invoice deductions are applied in order and match hand-calculated amounts."""

from __future__ import annotations

from datetime import date

from jobtally.plans.invoices import bill_dataset
from jobtally.sources.folder_table import FolderTable
from tests.compare import assert_rows_equal
from tests.rows import event, write_dataset

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def click(ts, bid, uid=None):
    return event(ts, bid=bid, uid=uid, campaign_id=2, publisher_id=3)


def test_nothing_is_refunded_or_billed_twice(any_spark, tmp_path):
    # Expected amounts per click: gross, repeated, outside_dates, over_bid, over_budget, billed.
    clicks = [
        (click("2024-02-27 23:50:00", 9, "a"), (9, 0, 9, 0, 0, 0)),
        (click("2024-02-28 00:10:00", 9, "a"), (9, 9, 0, 0, 0, 0)),
        (click("2024-02-28 00:20:00", 9, "a"), (9, 0, 0, 4.5, 0, 4.5)),
        (click("2024-03-01 10:00:00", 3), (3, 0, 0, 0, 0, 3)),
        (click("2024-03-01 10:00:00", 3), (3, 3, 0, 0, 0, 0)),
        (click("2024-03-02 10:00:00", -5), (0, 0, 0, 0, 0, 0)),
        (click("2024-03-03 10:00:00", 6), (6, 0, 0, 1.5, 2, 2.5)),
        (click("2024-03-04 10:00:00", 1), (1, 0, 0, 0, 1, 0)),
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        tracking=[row for row, _ in clicks],
        jobs=[{"id": 1, "start_date": "2024-02-28 00:00:00", "end_date": "n/a"}],
        publishers=[{"id": 3, "max_bid": "4.5"}],
        campaigns=[{"id": 2, "budget_total": "10", "company_id": "7"}],
    )
    for _ in range(2):
        invoices_df = bill_dataset(any_spark, data_dir, f"{tmp_path}/bills").read()
    ledger_df = FolderTable.find(any_spark, f"{tmp_path}/bills/ledger").read()
    expected_entries = [
        (row["create_time"], *map(float, amounts)) for row, amounts in clicks
    ]
    assert_rows_equal(
        ledger_df.drop("campaign_id", "month_start", "company_id"), expected_entries
    )
    assert_rows_equal(
        invoices_df,
        [
            (2, FEBRUARY, 7, 3, 27.0, 9.0, 9.0, 4.5, 0.0, 4.5),
            (2, MARCH, 7, 5, 13.0, 3.0, 0.0, 1.5, 3.0, 5.5),
        ],
    )
