"""The large-input code paths scan their input only once, including hot key detection."""

from __future__ import annotations

import pytest

from jobtally.audits.charges import repeat_charges
from jobtally.backoffice.job_dimension import flatten_jobs
from jobtally.journeys.attribution import last_clicks, linear_credit
from jobtally.journeys.markov import removal_effects
from jobtally.models import propensity
from jobtally.models.invalid_traffic import traffic_scores
from jobtally.operators.timeline import along_timelines
from jobtally.sources.datasets import read_table, read_tables


def with_row_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@pytest.mark.parametrize(
    "job", [last_clicks, linear_credit, repeat_charges, removal_effects, traffic_scores]
)
def test_raw_tracking_is_scanned_once(huge_spark, odd_dir, job):
    source_df = read_table(huge_spark, odd_dir, "tracking")
    tracking_df, row_counter = with_row_counter(source_df)
    job(tracking_df).toArrow()
    assert row_counter.value == source_df.count()


def test_jobs_are_scanned_once_across_three_dimension_joins(huge_spark, sample_dir):
    table_names = ("jobs", "companies", "campaigns", "job_groups")
    source_df, *dimension_dfs = read_tables(huge_spark, sample_dir, *table_names)
    jobs_df, row_counter = with_row_counter(source_df)
    assert len(flatten_jobs(jobs_df, *dimension_dfs).toArrow()) == row_counter.value


def test_click_outcomes_are_computed_in_one_window_pass(
    huge_spark, odd_dir, monkeypatch
):
    row_counters = []

    def along_timelines_spy(*args, **kwargs):
        df, row_counter = with_row_counter(along_timelines(*args, **kwargs))
        row_counters.append(row_counter)
        return df

    monkeypatch.setattr(propensity, "along_timelines", along_timelines_spy)
    tables = read_tables(huge_spark, odd_dir, "tracking", "jobs")
    examples = propensity.build_click_examples(*tables).toArrow()
    assert [row_counter.value for row_counter in row_counters] == [len(examples)]
