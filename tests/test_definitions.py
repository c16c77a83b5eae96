"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barlake.definitions import load_sql_definitions
from barlake.operators.slices import SLICE_ROWS_SETTING
from tests.support import TINY_SLICE_ROWS, assert_same_rows, run_sql

MODULES = (
    "operators.queries",
    "operators.steps",
    "plans.queries",
    "incremental.queries",
    "streaming.queries",
    "quality.queries",
    "indicators.queries",
    "market.queries",
    "similarity.queries",
)
DEFINITIONS = load_sql_definitions()
QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(import_module(f"barlake.{module}")).items()
    if name in DEFINITIONS and function.__module__ == f"barlake.{module}"
}


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_data, request):
    """Run the selected queries on edge case data with tiny slices and yield futures by name.

    The queries run concurrently because each spends most of its time waiting on small jobs.
    """
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, TINY_SLICE_ROWS)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "awkward_results" in item.fixturenames
    ]

    def run_query(name):
        return QUERIES[name](session, awkward_data).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition_on_edge_cases(
    awkward_results, awkward_data, name
):
    expected = run_sql(DEFINITIONS[name], awkward_data)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)
