"""Query tests on realistic, edge-case, null and empty data, using reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtally.catalog import all_queries
from jobtally.specs import get_spec_sql
from tests.compare import assert_tables_equal, get_physical_plan, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_spec_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

FIXTURE_COMBINATIONS = [
    ("spark", "sample_dir"),
    ("spark", "odd_dir"),
    ("huge_spark", "odd_dir"),
    ("spark", "null_dir"),
    ("spark", "empty_dir"),
]


@pytest.fixture(scope="module")
def started(request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_items = [
        item for item in request.session.items if "started" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for item in selected_items:
            params = item.callspec.params
            inputs = map(
                request.getfixturevalue, (params["session"], params["dataset"])
            )
            futures[item.nodeid] = pool.submit(run_query, params["name"], *inputs)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("session", "dataset"), FIXTURE_COMBINATIONS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_join(
    request, started, name, session, dataset
):
    result, plan = started[request.node.nodeid].result()
    assert_tables_equal(
        result, run_sql(get_spec_sql(QUERIES[name]), request.getfixturevalue(dataset))
    )
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(("session", "dataset"), FIXTURE_COMBINATIONS[-2:])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_null_or_empty_input(
    request, started, name, session, dataset
):
    result, _ = started[request.node.nodeid].result()
    assert result.num_rows == 0
