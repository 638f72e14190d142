"""Tests for the models: holdout accuracy, no data leakage, and valid output on edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from jobtally.models import propensity
from jobtally.models.forecast import forecast_week, publisher_click_forecast
from jobtally.models.invalid_traffic import invalid_traffic_scores, traffic_scores
from jobtally.models.new_jobs import new_job_conversion_estimate
from jobtally.models.recommend import _score_candidates, job_recommendations, recommend
from jobtally.models.segments import (
    SHARE_COLUMNS,
    job_traffic_segments,
    cluster_jobs_by_traffic,
)
from jobtally.sources.datasets import read_tables
from jobtally.sources.sizes import materialize_with_size
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    select,
)
from tests.rows import event, fact, make_df, parse_utc

CUT = "2024-03-18"

LABELLED_CLICKS_SQL = f"""SELECT create_time, EXISTS (
        FROM valid_events later
        WHERE later.custom_track = 'conversion' AND (later.uid, later.job_id) = (c.uid, c.job_id)
            AND later.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
    )::INT
    FROM valid_events c WHERE custom_track = 'click' AND uid <> '' AND event_time >= '{CUT}'"""
NEW_JOBS_SQL = """SELECT jobs.id, count(*) FILTER (custom_track = 'click') AS clicks,
        count(*) FILTER (custom_track = 'conversion') AS conversions
    FROM jobs LEFT JOIN valid_events ON jobs.id = job_id
    WHERE loose_time(start_date) >= '2024-02-19' GROUP BY 1"""


def test_propensity_ranks_held_out_clicks_and_is_calibrated(spark, large_sample_dir):
    scored_df = propensity.conversion_propensity(spark, large_sample_dir)
    pdf = scored_df.toPandas()
    n_pos = pdf.converted.sum()
    n_neg = (1 - pdf.converted).sum()
    auc = (pdf.score.rank()[pdf.converted == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.62
    assert pdf.score.mean() == pytest.approx(pdf.converted.mean(), rel=0.2)
    assert propensity.quality(scored_df).auc == pytest.approx(auc, abs=1e-3)


def test_propensity_has_correct_labels_and_no_data_leakage(
    huge_spark, odd_dir, tmp_path
):
    tracking_df, jobs_df = read_tables(huge_spark, odd_dir, "tracking", "jobs")
    scored_df = propensity.conversion_propensity(huge_spark, odd_dir)
    assert_rows_equal(scored_df.drop("score"), select(LABELLED_CLICKS_SQL, odd_dir))
    model_path = str(tmp_path / "model")
    train_df = propensity.build_click_examples(
        tracking_df.where(col("ts") < CUT), jobs_df
    )
    propensity.train(train_df, parse_utc(CUT), model_path)
    holdout_df = propensity.build_click_examples(
        tracking_df.where(col("ts") >= CUT), jobs_df
    )
    assert_tables_equal(propensity.score(holdout_df, model_path), scored_df)


def test_new_job_rates_beat_pooled_baseline(spark, large_sample_dir):
    ((pooled_rate,),) = select(
        """SELECT count(*) FILTER (custom_track = 'conversion')
            / count(*) FILTER (custom_track = 'click')
        FROM jobs JOIN valid_events ON jobs.id = job_id
        WHERE (loose_time(start_date) >= '2024-02-19') IS NOT TRUE""",
        large_sample_dir,
    )
    pdf = (
        new_job_conversion_estimate(spark, large_sample_dir)
        .where("clicks > 0")
        .toPandas()
    )

    def weighted_squared_error(predicted):
        return (pdf.clicks * (predicted - pdf.conversions / pdf.clicks) ** 2).sum()

    assert weighted_squared_error(pdf.predicted_rate) <= 0.95 * weighted_squared_error(
        pooled_rate
    )


def test_every_new_job_gets_a_valid_rate(spark, odd_dir):
    valid_df = new_job_conversion_estimate(spark, odd_dir).where(
        "predicted_rate BETWEEN 0 AND 1"
    )
    assert_rows_equal(valid_df.drop("predicted_rate"), select(NEW_JOBS_SQL, odd_dir))


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    pdf = publisher_click_forecast(spark, large_sample_dir).toPandas()
    errors = (
        pdf[["forecast_clicks", "last_week_clicks"]]
        .sub(pdf.actual_clicks, axis=0)
        .abs()
    )
    assert errors.forecast_clicks.sum() < errors.last_week_clicks.sum()


def test_forecast_follows_weekly_seasonality_and_ignores_target_week(spark):
    monday = date(2024, 2, 26)
    daily_clicks = [50, 40, 40, 40, 30, 10, 5]
    history = [
        fact(str(monday + timedelta(n)), clicks=daily_clicks[n % 7])
        for n in range(-42, 0)
    ]
    facts_df = make_df(
        spark, "hourly_facts", [*history, fact(str(monday), clicks=9999)]
    )
    forecast_pdf = forecast_week(facts_df, monday).orderBy("forecast_day").toPandas()
    assert list(forecast_pdf.forecast_clicks) == pytest.approx(daily_clicks)


def test_forecast_includes_thirty_week_old_facts(spark):
    monday = date(2024, 2, 26)
    rows = [
        fact(str(monday - timedelta(weeks=30)), clicks=1000, publisher_id=1),
        fact(str(monday - timedelta(weeks=1)), clicks=10, publisher_id=2),
    ]
    forecast_df = forecast_week(make_df(spark, "hourly_facts", rows), monday)
    old_weight = 0.85**29 / (1 + 0.85**29)
    assert_rows_equal(
        forecast_df.where("forecast_clicks > 0").select(
            "publisher_id", "forecast_day", "forecast_clicks"
        ),
        [(1, monday, 1000 * old_weight), (2, monday, 10 + 990 * old_weight)],
    )


def test_every_publisher_with_history_gets_seven_forecasts(spark, odd_dir):
    expected_sql = """SELECT publisher_id, DATE '2024-02-26' + n::INT AS day,
            coalesce(sum(clicks) FILTER (event_day = DATE '2024-02-26' + n::INT), 0)::BIGINT AS a,
            coalesce(sum(clicks) FILTER (event_day = DATE '2024-02-19' + n::INT), 0)::BIGINT AS b
        FROM dated_facts, range(7) AS days(n) GROUP BY 1, 2 HAVING min(event_day) < '2024-02-26'"""
    valid_df = publisher_click_forecast(spark, odd_dir).where(
        "forecast_clicks BETWEEN 0 AND 1e9"
    )
    assert_rows_equal(valid_df.drop("forecast_clicks"), select(expected_sql, odd_dir))


def get_clicked_jobs(data_dir, time_predicate):
    jobs_by_uid = defaultdict(set)
    clicks_sql = "SELECT uid, job_id FROM valid_events WHERE custom_track = 'click' AND uid <> ''"
    for uid, job in select(f"{clicks_sql} AND event_time {time_predicate}", data_dir):
        jobs_by_uid[uid].add(job)
    return jobs_by_uid


def get_validated_recommendations(spark, data_dir):
    """Return the clicked jobs and ranked recommendations for each visitor.

    Assert that each visitor gets as many distinct, unclicked jobs as are available, up to five.
    """
    clicked = get_clicked_jobs(data_dir, f"< '{CUT}'")
    all_jobs = set().union(*clicked.values())
    recs = {uid: {} for uid in clicked}
    for uid, rank, job in collect_sorted_rows(job_recommendations(spark, data_dir)):
        assert job in all_jobs and job not in clicked[uid] and job not in recs[uid]
        recs[uid][job] = rank
    for uid, ranks in recs.items():
        assert (
            sorted(ranks.values())
            == [1, 2, 3, 4, 5][: len(all_jobs) - len(clicked[uid])]
        )
    return clicked, recs


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    clicked, recs = get_validated_recommendations(spark, large_sample_dir)
    holdout = get_clicked_jobs(large_sample_dir, f">= '{CUT}'")
    visitor_counts = Counter(job for jobs in clicked.values() for job in jobs)
    popular = sorted(visitor_counts, key=lambda job: (-visitor_counts[job], job))
    baseline = {
        uid: list(islice((j for j in popular if j not in clicked[uid]), 5))
        for uid in clicked
    }

    def count_hits(recs_by_uid):
        return sum(
            not holdout[uid].isdisjoint(jobs) for uid, jobs in recs_by_uid.items()
        )

    assert count_hits(recs) > count_hits(baseline)
    assert len(set().union(*recs.values())) > len(visitor_counts) / 4


def test_co_clicked_jobs_rank_above_popular_jobs(spark):
    clicked = {f"fan {n}": range(100, 130) for n in range(5)} | {"a": [1, 2], "b": [1]}
    rows = [
        event("2024-03-01 10:00:00", uid=uid, job_id=n)
        for uid in clicked
        for n in clicked[uid]
    ]
    recs_df = recommend(make_df(spark, "tracking", rows), parse_utc(CUT)).where(
        "uid = 'b'"
    )
    assert_rows_equal(
        recs_df.drop("uid"), [(1, 2), (2, 100), (3, 101), (4, 102), (5, 103)]
    )


def test_least_similar_neighbor_of_popular_job_contributes_to_score(any_spark):
    clicked = {f"fan {n}": [1, n] for n in range(100, 140)}
    clicked |= {"a": [2, 50], "b": [2, 139], "both": [1, 2]}
    rows = [
        event("2024-03-01 10:00:00", uid=uid, job_id=n)
        for uid in clicked
        for n in clicked[uid]
    ]
    recs_df = recommend(make_df(any_spark, "tracking", rows), parse_utc(CUT)).where(
        "uid = 'both'"
    )
    assert_rows_equal(
        recs_df.drop("uid"), [(1, 139), (2, 50), (3, 100), (4, 101), (5, 102)]
    )


def get_validated_job_scores(spark, clicked, edges):
    """Return scored jobs per visitor, asserting that the top five match brute-force scoring."""
    visits = [(uid, job) for uid, jobs in clicked.items() for job in jobs]
    similarities = [(*edge, Decimal(count) / 10**5) for edge, count in edges.items()]
    similarity_df = spark.createDataFrame(
        similarities, "source bigint, job_id bigint, likeness decimal(8, 7)"
    )
    visits_df = spark.createDataFrame(visits, "uid string, job_id bigint")
    scores_by_uid = defaultdict(list)
    for uid, job, score in _score_candidates(
        visits_df, materialize_with_size(similarity_df), 5
    ).collect():
        scores_by_uid[uid].append((-score, job))
    for uid, jobs in clicked.items():
        expected = Counter()
        for source, job, similarity in similarities:
            if source in jobs and job not in jobs:
                expected[job] += similarity
        assert (
            sorted(scores_by_uid[uid])[:5]
            == sorted((-expected[job], job) for job in expected)[:5]
        )
    return scores_by_uid


def test_pruning_long_tail_candidates_preserves_top_recommendations(any_spark):
    rng = random.Random(1)
    edges = {(source, job): 1 for source in (1, 2) for job in range(100, 600)}
    edges |= {
        (source, 100 + 10 * source + n): 50 for source in (1, 2) for n in range(6)
    }
    for source in range(3, 15):
        jobs = rng.sample(range(15, 130), rng.choice([3, 16, 17, 60, 110]))
        edges |= {(source, job): int(rng.paretovariate(source / 4)) for job in jobs}
    edges |= {(job, source): count for (source, job), count in edges.items()}
    clicked = {f"fan {n}": {*rng.sample(range(1, 15), 1 + n % 5)} for n in range(150)}
    clicked |= {"both": {1, 2}, "keen": set(range(1, 125))}
    assert len(get_validated_job_scores(any_spark, clicked, edges)["both"]) <= 32


def test_recommends_remaining_jobs_when_few_are_unclicked(huge_spark, odd_dir):
    _, recs = get_validated_recommendations(huge_spark, odd_dir)
    assert {0, 5} < set(map(len, recs.values()))


def test_segments_meet_explained_variance_threshold(spark, large_sample_dir):
    pdf = job_traffic_segments(spark, large_sample_dir).toPandas()
    shares = pdf[list(SHARE_COLUMNS)]
    inertia = np.square(
        shares - shares.groupby(pdf.segment).transform("mean")
    ).values.sum()
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert inertia <= 0.6 * np.square(shares - shares.mean()).values.sum()


def test_jobs_with_equal_traffic_shares_get_same_segment(spark):
    clicks = [("05:59:59", "true")] * 5 + [("18:00:00", "True")] * 15
    rows = [
        event(f"2024-03-01 {time}", md=mobile, job_id=job)
        for job, count in {1: 20, 2: 20, 3: 19}.items()
        for time, mobile in clicks[:count]
    ]
    expected = [(job, 20, 0.25, 0.0, 0.0, 0.75, 0.25, 0) for job in (1, 2)]
    assert_rows_equal(
        cluster_jobs_by_traffic(make_df(spark, "tracking", rows)), expected
    )


def test_flags_bots_and_click_farms_but_not_legitimate_visitors(spark):
    def make_clicks(uid, publisher, count, interval_seconds, browsers=1):
        return [
            event(
                datetime(2024, 3, 1) + timedelta(seconds=n * interval_seconds),
                **{
                    "uid": uid,
                    "publisher_id": publisher,
                    "bid": 1,
                    "ua": f"b{n % browsers}",
                },
            )
            for n in range(count)
        ]

    rows = make_clicks("robot", 2, 60, 2) + make_clicks("farm", 2, 60, 600, browsers=12)
    rows += make_clicks("keen reader", 1, 60, 600)
    for n in range(60):
        rows += make_clicks(f"reader {n}", 1, 3, 20)
        rows.append(event("2024-03-02 10:00:00", "conversion", uid=f"reader {n}"))
    flagged_df = traffic_scores(make_df(spark, "tracking", rows)).where("flagged")
    assert_rows_equal(
        flagged_df.select("entity", "entity_id", "disputed_spend"),
        [
            ("visitor", "robot", 60.0),
            ("visitor", "farm", 60.0),
            ("publisher", "2", 120.0),
        ],
    )


def test_invalid_traffic_visitor_and_publisher_totals_reconcile(huge_spark, odd_dir):
    scores_df = invalid_traffic_scores(huge_spark, odd_dir).where(
        "score BETWEEN 0 AND 1"
    )
    totals_df = (
        scores_df.groupBy("entity")
        .sum("clicks", "spend", "disputed_spend")
        .drop("entity")
    )
    first_totals, second_totals = collect_sorted_rows(totals_df)
    clicks_sql = "FROM valid_events WHERE custom_track = 'click' AND uid <> ''"
    assert first_totals == second_totals
    assert [first_totals[:2]] == select(
        f"SELECT count(*), sum(price) {clicks_sql}", odd_dir
    )
