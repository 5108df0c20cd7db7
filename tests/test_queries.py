"""Compare built-in queries with their reference SQL on the standard and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kithgraph.plans.scratch import scratch_scope
from kithgraph.queries.catalog import all_queries, sql_of
from tests.builders import FORCE_SKEW_CONF, session_settings
from tests.compare import assert_same_table, run_sql
from tests.odd_tables import write_tables

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]
EMPTY_INPUT_RESULTS = {
    "network_summary": [(0, 0, 0, None, 0, 0, 0, None)],
}


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Yield a future per selected query. Queries run concurrently because Spark is mostly idle on small tables."""

    def run_query(name):
        with scratch_scope(spark):
            return QUERIES[name](spark, folder).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def folder(request, spark, tmp_path_factory):
    if request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        with session_settings(
            spark, FORCE_SKEW_CONF if request.param == "odd_dir" else {}
        ):
            yield request.getfixturevalue(request.param)


@pytest.mark.parametrize("folder", ["data_dir"], indirect=True)
class TestOnTheTables:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_reference_sql(self, results, folder, name):
        assert_same_table(
            results[name].result(), run_sql(sql_of(QUERIES[name]), folder)
        )


@pytest.mark.parametrize("folder", ["odd_dir"], indirect=True)
class TestOnOddRowsWhenEveryKeyIsHot:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_reference_sql(self, results, folder, name):
        assert_same_table(
            results[name].result(), run_sql(sql_of(QUERIES[name]), folder)
        )
