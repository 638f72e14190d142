"""Advertiser spend and performance reports by job, month, city and hierarchy level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.functions.text import read_id
from jobtally.functions.times import week_start
from jobtally.operators.facts import dated_facts
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table, read_tables
from jobtally.sources.scratch import materialize
from jobtally.sources.sizes import materialize_with_size

HIERARCHY = ("company_id", "campaign_id", "group_id", "job_id")


def daily_funnel(facts: DataFrame) -> DataFrame:
    """Compute daily totals and unit costs per job; a ratio is null if its denominator is 0."""
    reviewed_count = col("qualified") + col("disqualified")
    return (
        dated_facts(facts)
        .groupBy("job_id", "event_day")
        .agg(
            *sum_columns("clicks", "conversions", "qualified", "disqualified", "spend")
        )
        .withColumns(
            {
                "cost_per_click": try_divide("spend", "clicks"),
                "conversion_rate": try_divide("conversions", "clicks"),
                "cost_per_conversion": try_divide("spend", "conversions"),
                "qualified_rate": try_divide("qualified", reviewed_count),
            }
        )
    )


def monthly_statement(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each company's totals per calendar month, with the previous month's spend."""
    company_names = companies.select("id", "name").toDF("company_id", "company_name")
    month_window = Window.partitionBy("company_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        dated_facts(facts)
        .groupBy("company_id", trunc("event_day", "month").alias("month_start"))
        .agg(
            count_distinct("job_id").alias("jobs"),
            *sum_columns("clicks", "conversions", "spend"),
        )
        .join(company_names, "company_id", "left")
        .select(
            "company_id",
            "month_start",
            "company_name",
            "jobs",
            "clicks",
            "conversions",
            "spend",
            when(is_consecutive, lag("spend").over(month_window)).alias(
                "previous_spend"
            ),
        )
    )


def weekly_top_jobs(facts: DataFrame, jobs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` jobs per company and week, ranked by applications, then clicks.

    Spark applies the rank limit within each task before the window shuffle, so a company with
    very many jobs does not cause skew.
    """
    rank_window = Window.partitionBy("company_id", "week_start").orderBy(
        desc("conversions"), desc("clicks"), "job_id"
    )
    return (
        dated_facts(facts)
        .groupBy("company_id", week_start("event_day").alias("week_start"), "job_id")
        .agg(*sum_columns("conversions", "clicks", "spend"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(jobs.select("id", "title").toDF("job_id", "title"), "job_id", "left")
        .select(
            "company_id",
            "week_start",
            "place",
            "job_id",
            "title",
            "conversions",
            "clicks",
            "spend",
        )
    )


def hierarchy_totals(facts: DataFrame) -> DataFrame:
    """Compute totals at each ``depth``, from grand total (0) to job (4); rolled-up ids are null."""
    measures = ("clicks", "conversions", "spend")
    # Pre-aggregate to job level so the rollup does not expand every fact row five times.
    job_totals = dated_facts(facts).groupBy(*HIERARCHY).agg(*sum_columns(*measures))
    levels = [HIERARCHY[:depth] for depth in range(1, len(HIERARCHY) + 1)]
    depth = len(HIERARCHY) - bit_count(grouping_id())
    subtotals = job_totals.groupingSets(levels, *HIERARCHY).agg(
        depth.alias("depth"), *sum_columns(*measures)
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = job_totals.agg(lit(0).alias("depth"), *sum_columns(*measures))
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth",
        *HIERARCHY,
        *map(or_zero, measures),
        try_divide("spend", "clicks").alias("cost_per_click"),
    )


def spend_by_city(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Allocate each job's spend and applications evenly to its cities, or to city 0 if it has none."""
    job_cities = materialize(
        locations.select(
            read_id("job_id").alias("job_id"), read_id("city_id").alias("city_id")
        )
        .dropna()
        .distinct()
    )
    job_totals = materialize_with_size(
        dated_facts(facts)
        .groupBy("job_id")
        .agg(*sum_columns("spend", "conversions"))
        .join(
            job_cities.groupBy("job_id").agg(count("*").alias("cities")),
            "job_id",
            "left",
        )
    )
    jobs_without_city = job_totals.rows.filter(col("cities").isNull()).withColumns(
        {"city_id": lit(0), "cities": lit(1)}
    )
    return (
        join_dimension(job_cities, job_totals, ["job_id"], like=job_cities)
        .unionByName(jobs_without_city)
        .groupBy("city_id")
        .agg(
            count("*").alias("jobs"),
            F.sum(col("spend") / col("cities")).alias("spend"),
            F.sum(col("conversions") / col("cities")).alias("conversions"),
        )
    )


def job_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily clicks, applications, qualification outcomes and unit costs."""
    return daily_funnel(read_table(spark, data_dir, "hourly_facts"))


def company_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's monthly totals alongside the previous month's spend."""
    return monthly_statement(*read_tables(spark, data_dir, "hourly_facts", "companies"))


def top_jobs_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each advertiser's top three jobs per week by applications."""
    return weekly_top_jobs(*read_tables(spark, data_dir, "hourly_facts", "jobs"))


def spend_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the grand total and drill-down subtotals by company, campaign, group and job."""
    return hierarchy_totals(read_table(spark, data_dir, "hourly_facts"))


def city_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each job's spend and applications across its cities without double counting."""
    return spend_by_city(*read_tables(spark, data_dir, "hourly_facts", "job_locations"))
