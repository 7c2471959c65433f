"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from submart.crosscheck import build_crosscheck_sql
from submart.queries import QUERIES
from submart.runtime import changed_settings
from tests.comparing import assert_tables_equal, run_reference_query

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if build_crosscheck_sql(name)]

# Override the library's session defaults. Disabling auto-broadcast exercises the plans used for large tables,
# and results must not depend on the time zone, ANSI mode or the library's tuning.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}
SPARK_CONF_BY_SOURCE = {
    "awkward_source": {},
    "sample_source": NON_DEFAULT_SPARK_CONF,
    "empty_source": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_SOURCE)
def source(request, spark) -> Iterator[str]:
    with changed_settings(spark, SPARK_CONF_BY_SOURCE[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, source) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Queries run concurrently because one alone leaves cores idle on small tables."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, source).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(source, results, name):
    assert_tables_equal(results[name].result(), run_reference_query(name, source))


@pytest.mark.parametrize(
    "core",
    [
        "transactions_clean",
        "dq_issues",
        "dm_sales_performance",
        "mrr_monthly",
        "ltv_cash",
        "warehouse_reload",
    ],
)
def test_core_queries_match_reference_sql_on_edge_case_sample(spark, odd_source, core):
    assert_tables_equal(
        QUERIES[core](spark, odd_source), run_reference_query(core, odd_source)
    )
