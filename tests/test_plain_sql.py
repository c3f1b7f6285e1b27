"""Compare each query's result with its reference SQL, where one is defined."""

import pytest

from ledgersift.queries import catalog, get_reference_sql
from tests.comparing import assert_matches_sql
from tests.running import LARGE_SCALE_CONF, run_concurrently

QUERIES_WITH_SQL = [query for query in catalog().values() if get_reference_sql(query)]
CASES = {"sample": ("small_dir", {}), "odd": ("odd_dir", LARGE_SCALE_CONF)}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    fixture_name, conf = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    return data_dir, run_concurrently(spark, QUERIES_WITH_SQL, data_dir, conf)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, case, query):
    data_dir, get_result = case
    assert_matches_sql(spark, data_dir, query, get_result(query))
