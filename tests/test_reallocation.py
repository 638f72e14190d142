"""Tests that bid and budget proposals match a grid search and satisfy all constraints."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd

from jobtally.models.reallocation import allocate, budget_reallocation, plan_week
from tests.compare import assert_rows_equal, assert_tables_equal, select
from tests.rows import fact, make_df


def grid_search_max_qualified(offers, budget):
    """Return the maximum qualified applications over a grid of bids and two-offer budget splits."""
    budget_grid = np.linspace(0, budget, 201)[:, None]
    qualified_by_offer = []
    for offer in offers:
        bids = np.linspace(offer["lowest_bid"], offer["highest_bid"], 201)
        spend_multiplier = (bids / offer["current_bid"]) ** (1 + offer["elasticity"])
        clicks = (
            np.minimum(budget_grid, offer["current_spend"] * spend_multiplier) / bids
        )
        qualified_by_offer.append(offer["rate"] * clicks.max(axis=1))
    return (qualified_by_offer[0] + qualified_by_offer[1][::-1]).max()


def test_allocation_matches_grid_search_optimum(spark):
    rng = random.Random(4)
    budgets = {campaign: rng.uniform(5, 500) for campaign in range(40)}
    offers = {
        campaign: [
            {
                "campaign_id": campaign,
                "publisher_id": publisher,
                "current_bid": (bid := rng.uniform(0.5, 4)),
                "current_spend": rng.uniform(20, 150),
                "rate": rng.uniform(0.01, 0.2),
                "elasticity": rng.uniform(0.1, 1),
                "lowest_bid": bid / 2,
                "highest_bid": bid * rng.choice([0.5, 1, 2]),
            }
            for publisher in (1, 2)
        ]
        for campaign in budgets
    }
    plan_df = allocate(
        spark.createDataFrame(
            pd.DataFrame([offer for pair in offers.values() for offer in pair])
        ),
        spark.createDataFrame(
            list(budgets.items()), "campaign_id long, weekly_budget double"
        ),
    )
    totals = plan_df.toPandas().groupby("campaign_id").sum()
    for campaign, budget in budgets.items():
        assert totals.proposed_budget[campaign] <= budget * (1 + 1e-9)
        grid_max = grid_search_max_qualified(offers[campaign], budget)
        assert (
            grid_max * (1 - 1e-6)
            <= totals.expected_qualified[campaign]
            <= grid_max * 1.02
        )


def test_proposals_respect_budgets_and_bid_limits(spark, sample_dir):
    plan_pdf = budget_reallocation(spark, sample_dir).toPandas()
    assert len(plan_pdf) and plan_pdf.notna().all(axis=None)
    proposed_totals = plan_pdf.groupby("campaign_id").proposed_budget.transform("sum")
    assert (proposed_totals <= plan_pdf.weekly_budget * (1 + 1e-9)).all()
    limits_sql = "SELECT id, read_amount(min_bid) AS low, read_amount(max_bid) AS high FROM publishers"
    for publisher, min_bid, max_bid in select(limits_sql, sample_dir):
        bids = plan_pdf.proposed_bid[plan_pdf.publisher_id == publisher]
        assert bids.between(min_bid or 0, max_bid or np.inf).all()


def test_plans_only_active_campaigns_with_remaining_budget(huge_spark):
    overrides = {
        1: {"budget_total": "120", "end_date": "2024-03-15 00:00:00"},
        2: {"budget_total": "100"},
        3: {"budget_total": "no limit"},
        4: {"budget_total": "900", "end_date": "2024-03-01 00:00:00"},
        5: {"budget_total": "900", "is_active": "0"},
    }
    campaigns = [
        {"id": key, "is_active": "1", **fields} for key, fields in overrides.items()
    ]
    facts = [
        fact(
            "2024-03-01",
            campaign_id=campaign,
            publisher_id=publisher,
            clicks=25,
            spend_hour=50.0,
        )
        for campaign in overrides
        for publisher in (1, None)
    ]
    plan_df = plan_week(
        make_df(huge_spark, "hourly_facts", facts),
        make_df(huge_spark, "campaigns", campaigns),
        make_df(
            huge_spark, "publishers", [{"id": 1, "is_active": "1", "max_bid": "n/a"}]
        ),
        date(2024, 3, 2),
    )
    proposals_df = plan_df.select(
        "week_start", "campaign_id", "weekly_budget", "proposed_budget"
    )
    assert_rows_equal(proposals_df, [(date(2024, 3, 2), 1, 10.0, 10.0)])


def plan_three_campaigns(spark, facts, publisher_is_active="1"):
    campaigns = [
        {"id": key, "is_active": "1", "budget_total": "460"} for key in (1, 2, 3)
    ]
    return plan_week(
        make_df(spark, "hourly_facts", facts),
        make_df(spark, "campaigns", campaigns),
        make_df(spark, "publishers", [{"id": 1, "is_active": publisher_is_active}]),
        date(2024, 3, 2),
    )


HISTORY = [
    fact("2024-03-01", campaign_id=1, publisher_id=1, clicks=30, spend_hour=60.0),
    fact("2023-08-01", campaign_id=2, publisher_id=1, clicks=10, spend_hour=20.0),
]


def test_uses_old_history_and_falls_back_to_averages_for_new_campaigns(spark):
    plan_df = plan_three_campaigns(spark, HISTORY)
    assert_rows_equal(
        plan_df.select("campaign_id", "weekly_budget", "current_bid", "basis"),
        [
            (1, 100.0, 2.0, "own_history"),
            (2, 110.0, 2.0, "own_history"),
            (3, 115.0, 2.0, "publisher_averages"),
        ],
    )
    future_fact = fact(
        "2030-01-01", campaign_id=1, publisher_id=1, clicks=1, spend_hour=9.0
    )
    assert_tables_equal(plan_three_campaigns(spark, [*HISTORY, future_fact]), plan_df)


def test_reports_reason_when_campaign_cannot_be_planned(spark):
    plan_df = plan_three_campaigns(spark, HISTORY, publisher_is_active="0")
    expected = [(campaign, None, "no_usable_publisher") for campaign in (1, 2, 3)]
    assert_rows_equal(plan_df.select("campaign_id", "publisher_id", "basis"), expected)
