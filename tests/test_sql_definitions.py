"""Run every catalog query on sample, edge-case and empty tables, comparing it with its SQL definition if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.operators.manifests import EmptyManifestError
from quotelake.plans.catalog import get_all_queries
from tests.comparison import assert_same_table, run_sql, sql_definitions

QUERIES = get_all_queries()
DEFINITIONS = sql_definitions()
REQUIRE_UPSTREAM_INPUT = {"bronze_to_silver", "silver_to_gold", "ticker_to_gold"}


@pytest.fixture(scope="module", params=["sample_tables", "awkward", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Yield futures for the selected queries by name. They run concurrently as they mostly idle on small inputs."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def run_query(name):
        return QUERIES[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, results, awkward):
    has_input = run_sql("FROM quote_history LIMIT 1", tables).num_rows > 0
    if name in REQUIRE_UPSTREAM_INPUT and not has_input:
        assert isinstance(results[name].exception(), EmptyManifestError)
    elif name in DEFINITIONS:
        assert_same_table(results[name].result(), run_sql(DEFINITIONS[name], tables))
    else:
        # The edge-case tables contain no co-moving pairs.
        expects_rows = has_input and (name, tables) != (
            "approx_comoving_pairs",
            awkward,
        )
        assert (results[name].result().num_rows > 0) == expects_rows
