"""Sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from jobtally.sketches.delivery_lag import approx_delivery_lag
from jobtally.sketches.heavy_clickers import approx_heavy_clickers, find_heavy_clickers
from jobtally.sketches.reach import (
    approx_audience_overlap,
    approx_campaign_reach,
    approx_rolling_reach,
    audience_overlap,
    rolling_reach,
    write_daily_sketches,
    open_visitor_sketch_table,
)
from tests.compare import assert_rows_equal, collect_sorted_rows, select
from tests.rows import event, make_df

CLICKS_FROM_CLAUSE = "FROM valid_events WHERE uid <> '' AND custom_track = 'click'"


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, exact, scale=None):
    assert abs(estimate - exact) <= max(2, 0.05 * (scale or exact)), (estimate, exact)


def generate_clicks(spark, num_rows, uid, publisher="1"):
    constant_exprs = [
        "'2024-03-01 10:00:00' AS ts",
        "1L AS job_id",
        "'click' AS custom_track",
    ]
    id_exprs = [f"string({uid}) AS uid", f"bigint({publisher}) AS publisher_id"]
    return spark.range(num_rows, numPartitions=40).selectExpr(
        *constant_exprs, *id_exprs
    )


def test_campaign_reach(spark, data_dir):
    uids_by_group = defaultdict(list)
    columns = "coalesce(campaign_id, 0), coalesce(publisher_id, 0), uid"
    for campaign, publisher, uid in select(
        f"SELECT {columns} {CLICKS_FROM_CLAUSE}", data_dir
    ):
        uids_by_group[campaign, publisher].append(uid)
        uids_by_group[campaign, None].append(uid)
    for campaign, publisher, clicks, reach in collect_sorted_rows(
        approx_campaign_reach(spark, data_dir)
    ):
        uids = uids_by_group.pop((campaign, publisher))
        assert clicks == len(uids)
        assert_close(reach, len(set(uids)))
    assert not uids_by_group


def test_rolling_reach(spark, data_dir):
    uids_by_publisher_day = defaultdict(lambda: defaultdict(list))
    events_sql = "coalesce(publisher_id, 0), event_time::DATE, uid FROM valid_events WHERE uid <> ''"
    for publisher, day, uid in select(f"SELECT {events_sql}", data_dir):
        uids_by_publisher_day[publisher][day].append(uid)
    rows = collect_sorted_rows(approx_rolling_reach(spark, data_dir))
    assert len(rows) == sum(map(len, uids_by_publisher_day.values()))
    for publisher, day, count, *estimates in rows:
        uids_by_day = uids_by_publisher_day[publisher]
        assert count == len(uids_by_day[day])
        for estimate, window_days in zip(estimates, (1, 7, math.inf)):
            window_uids = [
                uids
                for event_day, uids in uids_by_day.items()
                if 0 <= (day - event_day).days < window_days
            ]
            assert_close(estimate, len(set().union(*window_uids)))


def test_daily_sketches_append_new_days_and_overwrite_existing_days(spark, tmp_path):
    sketch_table = open_visitor_sketch_table(spark, str(tmp_path))
    for day, uids in [(1, "ab"), (2, "b"), (2, "bc")]:
        rows = [event(f"2024-03-0{day} 10:00:00", uid=uid) for uid in uids]
        write_daily_sketches(make_df(spark, "tracking", rows), sketch_table)
    assert_rows_equal(
        rolling_reach(sketch_table.read()).select("events", "reach_7d"),
        [(2, 2), (2, 3)],
    )


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for publisher, uid in select(
        f"SELECT publisher_id, uid {CLICKS_FROM_CLAUSE}", data_dir
    ):
        audiences[publisher].add(uid)
    rows = collect_sorted_rows(approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(filter(None, audiences)), 2)
    )
    for a, b, union_size, intersection_size in rows:
        assert_close(union_size, len(audiences[a] | audiences[b]))
        assert_close(
            intersection_size,
            len(audiences[a] & audiences[b]),
            scale=len(audiences[a] | audiences[b]),
        )


def test_audience_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    clicks_df = generate_clicks(
        spark, 400_000, uid="id % 300000", publisher="1 + id DIV 200000"
    )
    ((_, _, union_size, intersection_size),) = collect_sorted_rows(
        audience_overlap(clicks_df)
    )
    assert_close(union_size, 300_000)
    assert_close(intersection_size, 100_000, scale=300_000)


def test_heavy_clickers(spark, data_dir):
    exact_counts = Counter(
        uid for (uid,) in select(f"SELECT uid {CLICKS_FROM_CLAUSE}", data_dir)
    )
    total = exact_counts.total()
    rows = collect_sorted_rows(approx_heavy_clickers(spark, data_dir))
    assert {uid for uid in exact_counts if exact_counts[uid] >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for uid, clicks, total_clicks in rows:
        assert total_clicks == total
        assert abs(clicks - exact_counts[uid]) <= 0.0005 * total <= exact_counts[uid]


def test_finds_heavy_clicker_at_exact_threshold_in_high_cardinality_input(spark):
    uid_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2500 = 1 THEN -2 ELSE id END"
    ((found_uid, clicks, _),) = collect_sorted_rows(
        find_heavy_clickers(generate_clicks(spark, 500_000, uid_expr))
    )
    assert found_uid == "-1" and 500 <= clicks <= 750


def test_delivery_lag(spark, data_dir):
    lags_by_day = defaultdict(list)
    columns = "msg_time::DATE, (epoch_us(msg_time) - epoch_us(event_time)) / 1e6"
    for day, lag in select(f"SELECT {columns} FROM message_events", data_dir):
        lags_by_day[day].append(lag)
    for day, count, *estimates, max_lag in collect_sorted_rows(
        approx_delivery_lag(spark, data_dir)
    ):
        lags = sorted(lags_by_day.pop(day))
        assert (count, max_lag) == (len(lags), lags[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]
    assert not lags_by_day
