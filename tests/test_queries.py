"""Test every catalogue query against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import LARGE_DATA_CONF, write_data_folder
from tests.comparison import assert_matches_sql
from tillbook.queries.catalogue import catalogue
from tillbook.session import temporary_settings

QUERIES = catalogue()


def run_selected_queries(request, spark, data_dir):
    """Concurrently run the queries for the selected tests that use the calling fixture.

    Returns a function that checks a query's result against its reference SQL, if any, and
    returns that result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return QUERIES[name].run(spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}

    def check_query(name):
        result = futures[name].result()
        if QUERIES[name].sql:
            assert_matches_sql(result, QUERIES[name].sql, data_dir)
        return result

    return check_query


@pytest.fixture(scope="module")
def check_on_sample(request, spark, data_root):
    return run_selected_queries(request, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def check_on_awkward(request, spark, awkward_dir):
    with temporary_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def check_on_empty(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_data_folder(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_on_sample_data(check_on_sample, name):
    check_on_sample(name)


@pytest.mark.parametrize("name", QUERIES)
def test_on_edge_case_data_in_fractional_offset_time_zone(check_on_awkward, name):
    assert check_on_awkward(name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(check_on_empty, name):
    assert check_on_empty(name).num_rows <= 1
