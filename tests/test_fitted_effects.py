"""Tests for removal effects and publisher lift against naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from jobtally.journeys.markov import markov_publisher_attribution, removal_effects
from jobtally.models.publisher_effects import publisher_lift_by_job_mix
from jobtally.sources.datasets import read_table
from tests.compare import assert_rows_equal, select
from tests.rows import event, make_df, write_dataset


def click_paths(data_dir):
    events_by_visitor = defaultdict(list)
    events_query = """SELECT uid, event_time, create_time, custom_track, coalesce(publisher_id, 0)
        FROM valid_events WHERE uid <> ''"""
    for uid, ts, _, event_type, publisher in sorted(
        select(events_query, data_dir), key=lambda row: row[:3]
    ):
        events_by_visitor[uid].append((ts, event_type, publisher))
    for events in events_by_visitor.values():
        conversion_ts = min(
            (ts for ts, event_type, _ in events if event_type == "conversion"),
            default=None,
        )
        path = [
            publisher
            for ts, event_type, publisher in events
            if event_type == "click" and ts <= (conversion_ts or ts)
        ]
        if path:
            yield ["start", *path, "success" if conversion_ts else "failure"]


def conversion_probability(paths, removed_publisher=None):
    state_index = {
        state: n for n, state in enumerate({state for path in paths for state in path})
    }
    transition_counts = np.zeros((len(state_index), len(state_index)))
    for path in paths:
        for source, target in zip(path, path[1:]):
            transition_counts[state_index[source], state_index[target]] += (
                source != removed_publisher
            )
    transition_matrix = transition_counts / transition_counts.sum(
        axis=1, keepdims=True
    ).clip(min=1)
    transition_matrix[state_index["success"], state_index["success"]] = 1
    return float(
        np.linalg.matrix_power(transition_matrix, 2**16)[
            state_index["start"], state_index["success"]
        ]
    )


def expected_removal_effects(data_dir):
    paths = list(click_paths(data_dir))
    path_counts = Counter(publisher for path in paths for publisher in set(path[1:-1]))
    baseline_probability = conversion_probability(paths)
    effects = {
        p: 1 - conversion_probability(paths, p) / baseline_probability
        for p in path_counts
    }
    conversions_per_effect = sum(path[-1] == "success" for path in paths) / sum(
        effects.values()
    )
    return [
        (p, path_counts[p], effect, effect * conversions_per_effect)
        for p, effect in effects.items()
    ]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_removal_effects(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_rows_equal(
        markov_publisher_attribution(spark, data_dir),
        expected_removal_effects(data_dir),
    )


def test_removal_effects_with_skewed_visitors(huge_spark, odd_dir):
    effects_df = removal_effects(read_table(huge_spark, odd_dir, "tracking"))
    assert_rows_equal(effects_df, expected_removal_effects(odd_dir))


def test_removal_effects_with_many_publishers_and_cyclic_path(spark, tmp_path):
    rng = random.Random(7)
    start = datetime(2024, 3, 1)
    paths = [[rng.randrange(150) for _ in range(rng.randint(1, 5))] for _ in range(200)]
    paths += [list(range(150)), [1, 2, 3] * 300]
    rows = [
        event(start + timedelta(seconds=step), uid=str(visitor), publisher_id=publisher)
        for visitor, path in enumerate(paths)
        for step, publisher in enumerate(path)
    ]
    rows += [
        event("2024-03-02 00:00:00", "conversion", uid=str(n)) for n in range(0, 202, 3)
    ]
    data_dir = write_dataset(tmp_path, tracking=rows)
    assert_rows_equal(
        markov_publisher_attribution(spark, data_dir),
        expected_removal_effects(data_dir),
    )


def test_removal_effects_are_zero_without_conversions(spark):
    clicks_df = make_df(
        spark, "tracking", [event("2024-03-01 10:00:00", uid="a", publisher_id=3)]
    )
    assert_rows_equal(removal_effects(clicks_df), [(3, 1, 0.0, 0.0)])


@pytest.mark.parametrize(
    ("session", "dataset"), [("spark", "sample_dir"), ("huge_spark", "odd_dir")]
)
def test_publisher_lift(request, session, dataset):
    data_dir = request.getfixturevalue(dataset)
    job_publisher_totals = select(
        """SELECT job_id, publisher_id, sum(clicks)::BIGINT AS c, sum(conversion)::BIGINT AS v
        FROM dated_facts GROUP BY 1, 2 HAVING c > 0 AND v >= 0""",
        data_dir,
    )
    jobs, publishers, clicks, conversions = map(np.array, zip(*job_publisher_totals))
    baseline_rate = conversions.sum() / clicks.sum()

    def sum_by_key(keys, values):
        return np.array([values[keys == key].sum() for key in keys])

    factor = np.ones(len(job_publisher_totals))
    for keys in [jobs, publishers] * 10:
        factor = (1 + sum_by_key(keys, conversions)) / (
            1 + baseline_rate * sum_by_key(keys, clicks * factor)
        )
    clicks = sum_by_key(publishers, clicks)
    conversions = sum_by_key(publishers, conversions)
    columns = [
        publishers,
        clicks,
        conversions,
        conversions / (baseline_rate * clicks),
        factor,
    ]
    expected = set(zip(*[column.tolist() for column in columns]))
    assert_rows_equal(
        publisher_lift_by_job_mix(request.getfixturevalue(session), data_dir), expected
    )
