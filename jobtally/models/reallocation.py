"""Optimize next week's bids and budget allocation to maximize qualified applications per campaign.

On each publisher, a campaign gets ``clicks * (bid / current_bid) ** elasticity`` clicks a week, of
which a known share become qualified applications. At the optimum, the marginal cost of a qualified
application is equal across publishers. A single price per campaign therefore determines all its
bids, and bisection finds the price that exhausts the budget. Campaigns are independent, so each is
solved within a single row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from jobtally.functions.numbers import clamp, or_zero, sum_columns
from jobtally.functions.text import read_amount, parse_flag
from jobtally.models.publisher_effects import fit_bid_response
from jobtally.operators.facts import dated_facts
from jobtally.operators.once import with_computed_once
from jobtally.operators.skew import join_dimension
from jobtally.reports.budgets import parse_campaign_budgets
from jobtally.sources.datasets import read_tables
from jobtally.sources.scratch import materialize
from jobtally.sources.sizes import materialize_with_size

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.75
_DAILY_DECAY = WEEKLY_DECAY ** (1 / 7)

# A campaign with no end date spreads its remaining budget over this many weeks.
OPEN_ENDED_WEEKS = 4

# Fitted elasticities are clamped to these limits; the default applies when there is no fit.
ELASTICITY_LIMITS = (0.1, 1.0)
DEFAULT_ELASTICITY = 0.5

# A bid changes by at most this factor per week, unless the publisher's bid limits require more.
MAX_BID_CHANGE = 2.0

# Prior strength, in clicks, for smoothing a qualified application rate towards its parent rate.
PRIOR_CLICKS = 50

_BISECTION_ITERATIONS = 30


def plan_week(
    facts: DataFrame, campaigns: DataFrame, publishers: DataFrame, first_day: date
) -> DataFrame:
    """Build proposals for the week from ``first_day``, for each active campaign with budget left.

    All facts before that day are used, weighted by recency. The ``basis`` of a campaign's proposals
    is its ``own_history`` with active publishers, falling back to ``publisher_averages``. If neither
    is available, the campaign gets a single row marked ``no_usable_publisher``. A
    ``proposed_budget`` of 0 means that the publisher should be paused.
    """
    age_days = datediff(lit(first_day), "event_day")
    weight = F.pow(_DAILY_DECAY, age_days - 1)
    history = materialize(
        dated_facts(facts)
        .filter(age_days > 0)
        .groupBy("campaign_id", "publisher_id")
        .agg(
            F.sum("spend").alias("spent"),
            *[
                F.sum(weight * col(name)).alias(name)
                for name in ("clicks", "qualified", "spend")
            ],
            _weighted_weeks(greatest(F.max(age_days), lit(7))).alias("weeks"),
        )
    )
    budgets = materialize(_compute_weekly_budgets(history, campaigns, first_day))
    paid_history = history.filter((col("clicks") > 0) & (col("spend") > 0))
    bid_response = fit_bid_response(facts.filter(col("dates") < str(first_day)))
    publisher_params = materialize_with_size(
        _compute_publisher_params(paid_history, bid_response, publishers)
    )

    bid_params = publisher_params.select(
        "publisher_id", "publisher_rate", "elasticity", "min_bid", "max_bid"
    )
    history_offers = materialize(
        _with_offer(
            join_dimension(
                paid_history, bid_params, ["publisher_id"], like=paid_history
            )
        )
    )
    cold_start_campaigns = budgets.join(
        history_offers, "campaign_id", "left_anti"
    ).select("campaign_id")
    average_offers = (
        _with_offer(publisher_params.rows).agg(collect_list("offer")).scalar()
    )
    fallback_offers = cold_start_campaigns.withColumn("offers", average_offers).select(
        "campaign_id", inline("offers")
    )
    proposals = allocate(
        history_offers.select("campaign_id", "offer.*").unionByName(fallback_offers),
        budgets,
    )
    basis = (
        when(isnull("publisher_id"), "no_usable_publisher")
        .when(col("borrowed"), "publisher_averages")
        .otherwise("own_history")
    )
    return (
        budgets.join(proposals.drop("weekly_budget"), "campaign_id", "left")
        .join(
            cold_start_campaigns.withColumn("borrowed", lit(True)),
            "campaign_id",
            "left",
        )
        .select(
            lit(first_day).alias("week_start"), *proposals.columns, basis.alias("basis")
        )
    )


def _weighted_weeks(days: Column) -> Column:
    """Sum the decay weights of the last ``days``, in weeks, to normalize weighted sums to rates."""
    return (1 - F.pow(_DAILY_DECAY, days)) / (1 - _DAILY_DECAY) / 7


def _compute_weekly_budgets(
    history: DataFrame, campaigns: DataFrame, first_day: date
) -> DataFrame:
    """Compute weekly budgets by pacing each campaign's unspent budget evenly over its remaining days."""
    start = greatest("first_day", lit(first_day))
    end = coalesce("last_day", date_add(start, 7 * OPEN_ENDED_WEEKS - 1))
    days_in_week = datediff(least(end, lit(first_day + timedelta(days=6))), start) + 1
    remaining_budget = col("budget") - greatest("spent", lit(0.0))
    return (
        parse_campaign_budgets(campaigns)
        .join(
            history.groupBy("campaign_id").agg(*sum_columns("spent")),
            "campaign_id",
            "left",
        )
        .filter(col("active") & (remaining_budget > 0) & (days_in_week > 0))
        .select(
            "campaign_id",
            (remaining_budget * days_in_week / (datediff(end, start) + 1)).alias(
                "weekly_budget"
            ),
        )
    )


def _smoothed_rate(prior_rate: Column) -> Column:
    qualified = greatest("qualified", lit(0))
    return (qualified + PRIOR_CLICKS * prior_rate) / (col("clicks") + PRIOR_CLICKS)


def _compute_publisher_params(
    paid_history: DataFrame, bid_response: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Compute totals, rate, elasticity and bid limits per active publisher with a valid bid range."""
    overall_rate = paid_history.agg(
        (F.abs(F.sum("qualified")) + 1) / (F.sum("clicks") + 1)
    ).scalar()
    bid_limits = publishers.filter(parse_flag("is_active")).select(
        col("id").alias("publisher_id"),
        read_amount("min_bid").alias("min_bid"),
        read_amount("max_bid").alias("max_bid"),
    )
    max_bid = col("max_bid")
    return (
        paid_history.groupBy("publisher_id")
        .agg(*sum_columns("clicks", "qualified", "spend", "weeks"))
        .withColumn("publisher_rate", _smoothed_rate(overall_rate))
        .join(bid_response.select("publisher_id", "elasticity"), "publisher_id", "left")
        .join(bid_limits, "publisher_id")
        .filter(
            max_bid.isNull() | ((max_bid > 0) & (max_bid >= or_zero(col("min_bid"))))
        )
    )


def _with_offer(totals: DataFrame) -> DataFrame:
    """Add the ``offer`` struct for :func:`allocate`, built from totals and publisher parameters."""
    bid = col("spend") / col("clicks")
    min_bid = col("min_bid")
    max_bid = col("max_bid")
    elasticity = clamp(
        coalesce("elasticity", lit(DEFAULT_ELASTICITY)), *ELASTICITY_LIMITS
    )
    offer = struct(
        "publisher_id",
        bid.alias("current_bid"),
        (col("spend") / col("weeks")).alias("current_spend"),
        _smoothed_rate(col("publisher_rate")).alias("rate"),
        elasticity.alias("elasticity"),
        clamp(bid / MAX_BID_CHANGE, min_bid, max_bid).alias("lowest_bid"),
        clamp(bid * MAX_BID_CHANGE, min_bid, max_bid).alias("highest_bid"),
    )
    return totals.withColumn("offer", offer)


def allocate(offers: DataFrame, budgets: DataFrame) -> DataFrame:
    """Allocate each campaign's ``weekly_budget`` across its ``offers``, one per listed publisher.

    An offer has a ``current_bid`` and weekly ``current_spend``, a ``rate`` of qualified
    applications per click, an ``elasticity``, and a ``lowest_bid`` and ``highest_bid``.
    """
    budget = col("weekly_budget")
    offer = col("offer")
    low = col("price.low")
    high = col("price.high")

    def total_spend(price: Column) -> Column:
        return aggregate(
            "offers", lit(0.0), lambda acc, o: acc + _projected_spend(o, price)
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        midpoint = (bounds["low"] + bounds["high"]) / 2
        within_budget = total_spend(midpoint) <= budget
        return when(within_budget, bounds.withField("low", midpoint)).otherwise(
            bounds.withField("high", midpoint)
        )

    max_price = array_max(
        transform("offers", lambda o: o["highest_bid"] / _bid_slope(o))
    )
    initial_bounds = struct(lit(0.0).alias("low"), max_price.alias("high"))
    campaign_offers = offers.groupBy("campaign_id").agg(
        sort_array(collect_list(struct(*offers.drop("campaign_id").columns))).alias(
            "offers"
        )
    )
    priced_campaigns = with_computed_once(
        campaign_offers.join(budgets, "campaign_id"),
        price=aggregate(
            sequence(lit(1), lit(_BISECTION_ITERATIONS)), initial_bounds, bisect_bounds
        ),
    )
    # Interpolate so that a publisher that becomes cost-effective between the two price bounds gets
    # the leftover budget.
    interpolation_weight = try_divide(
        budget - total_spend(low), total_spend(high) - total_spend(low)
    )
    spend = _projected_spend(offer, low) + col("rest") * (
        _projected_spend(offer, high) - _projected_spend(offer, low)
    )
    clicks = col("proposed_budget") / col("proposed_bid")
    return (
        priced_campaigns.withColumn("rest", clamp(interpolation_weight, 0, 1))
        .withColumn("offer", explode("offers"))
        .withColumns({"proposed_bid": _bid(offer, high), "proposed_budget": spend})
        .select(
            "campaign_id",
            "offer.publisher_id",
            "weekly_budget",
            "offer.current_bid",
            "offer.current_spend",
            "proposed_bid",
            "proposed_budget",
            clicks.alias("expected_clicks"),
            (clicks * offer["rate"]).alias("expected_qualified"),
        )
    )


def _bid_slope(offer: Column) -> Column:
    return offer["rate"] * offer["elasticity"] / (1 + offer["elasticity"])


def _bid(offer: Column, price: Column) -> Column:
    """Return the bid whose marginal cost per qualified application is ``price``, within bid limits."""
    return clamp(price * _bid_slope(offer), offer["lowest_bid"], offer["highest_bid"])


def _projected_spend(offer: Column, price: Column) -> Column:
    """Return the weekly spend at ``price``, or 0 if the lowest bid exceeds a click's expected value."""
    spend_multiplier = F.pow(
        _bid(offer, price) / offer["current_bid"], 1 + offer["elasticity"]
    )
    is_cost_effective = price * offer["rate"] >= offer["lowest_bid"]
    return when(is_cost_effective, offer["current_spend"] * spend_multiplier).otherwise(
        0.0
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 5)
) -> DataFrame:
    """Propose a week's bids and each campaign's budget split across publishers."""
    tables = read_tables(spark, data_dir, "hourly_facts", "campaigns", "publishers")
    return plan_week(*tables, first_day)
