"""Tests that audits account for invalid rows, using hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from jobtally.audits.gates import require_dimensions
from jobtally.audits.warehouse import compute_fragmentation, summarize_loads
from jobtally.errors import EmptyDimensionError
from jobtally.journeys.verdicts import compute_turnaround
from jobtally.models.invalid_traffic import traffic_scores
from jobtally.sources.datasets import read_tables
from tests.compare import assert_rows_equal
from tests.rows import event, fact, make_df, parse_utc

TEN_AM = "2024-03-01 10:00:00"
FIRST_LOAD = parse_utc("2024-03-01 11:00:00")
SECOND_LOAD = parse_utc("2024-03-02 00:00:00")

FACTS = [
    fact("2024-03-01", 10, clicks=1, spend_hour=2.0, updated_at=FIRST_LOAD),
    fact("2024-03-01", 10, clicks=2, updated_at=FIRST_LOAD),
    fact("2024-02-30", 10, clicks=4, updated_at=FIRST_LOAD),
    fact("2024-03-01", 24, clicks=8, spend_hour=5.0, updated_at=SECOND_LOAD),
    fact("2024-03-01", 24, updated_at=SECOND_LOAD),
    fact("2024-03-02", None),
]


def test_load_summary_includes_loads_with_only_invalid_rows(spark):
    event_hour = datetime(2024, 3, 1, 10)
    assert_rows_equal(
        summarize_loads(make_df(spark, "hourly_facts", FACTS)),
        [
            (datetime(2024, 3, 1, 11), 3, event_hour, event_hour, 7, 0, 2.0, 0, 1),
            (datetime(2024, 3, 2), 2, None, None, 8, 0, 5.0, 0, 2),
            (None, 1, None, None, 0, 0, 0.0, 0, 1),
        ],
    )


def test_fragmentation_counts_invalid_hour_rows_before_and_after_compaction(spark):
    expected = [(date(2024, 3, 1), 4, 3, 4 / 3), (date(2024, 3, 2), 1, 1, 1.0)]
    assert_rows_equal(
        compute_fragmentation(make_df(spark, "hourly_facts", FACTS)), expected
    )


def test_turnaround_counts_applications_without_visitor_id_separately(spark):
    rows = [
        event(TEN_AM, "conversion", uid=uid, campaign_id=2) for uid in ("a", "", None)
    ]
    rows += [
        event(TEN_AM, "conversion", campaign_id=3),
        event(TEN_AM, "qualified", uid=""),
    ]
    counts_df = compute_turnaround(make_df(spark, "tracking", rows)).drop(
        "median_hours", "longest_hours"
    )
    assert_rows_equal(counts_df, [(2, 1, 0, 1, 2), (3, 0, 0, 0, 1)])


def test_traffic_scores_include_publishers_with_only_anonymous_clicks(spark):
    rows = [
        event(TEN_AM, publisher_id=4),
        event(TEN_AM, publisher_id=4),
        event(TEN_AM, uid="a"),
    ]
    scores_df = traffic_scores(make_df(spark, "tracking", rows))
    assert_rows_equal(
        scores_df.select("entity", "entity_id", "clicks", "unjudged_clicks", "flagged"),
        [
            ("visitor", "a", 1, 0, False),
            ("publisher", "0", 1, 0, False),
            ("publisher", "4", 0, 2, False),
        ],
    )


def test_require_dimensions_reports_dimensions_without_valid_keys(spark, null_dir):
    with pytest.raises(EmptyDimensionError, match="for: campaign, group$"):
        require_dimensions(*read_tables(spark, null_dir, "jobs", "publishers"))
