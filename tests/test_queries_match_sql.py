"""Verify that every query with a SQL spec returns exactly the same rows as that spec."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, run_sql
from tillhouse.sql_specs import get_spec_sql, statements

PACKAGES = ("layers", "plans", "quality", "analytics", "risk", "streaming")
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in inspect.getmembers(
        importlib.import_module(f"tillhouse.{package}.queries"), inspect.isfunction
    )
    if name in statements()
}

# Run the edge-case dataset without broadcasts, to simulate large tables, in a non-UTC time zone.
CONF_BY_DATASET = {
    "small_dir": {},
    "odd_dir": NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "America/New_York"},
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def answers(request, spark):
    """Run the selected queries concurrently and return the data directory and futures by name."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    query_names = [case["name"] for case in cases if case["answers"] == request.param]
    with ThreadPoolExecutor(8) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(answers, name):
    data_dir, futures = answers
    assert_same_rows(futures[name].result(), run_sql(data_dir, get_spec_sql(name)))
