"""Every named query with a SQL definition returns exactly the same result as that SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.cli import get_named_queries
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()
_SQL_CONSTANT_OVERRIDES = {
    "approx_audience_overlap": "AUDIENCE_OVERLAP_SQL",
    "stream_activity_counts": "CURRENT_ACTIVITY_COUNTS_SQL",
    "stream_cf_error_monitor": "DAILY_CF_ERROR_SQL",
}


def _get_sql_definition(query_name: str) -> str | None:
    constant_name = _SQL_CONSTANT_OVERRIDES.get(
        query_name, f"{query_name.removeprefix('stream_').upper()}_SQL"
    )
    return getattr(sys.modules[QUERIES[query_name].__module__], constant_name, None)


QUERIES_WITH_SQL = [name for name in QUERIES if _get_sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling, small_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    setups = {"sample": (spark, small_dir), "odd": (shuffling, odd_dir)}

    def compare_with_sql(name: str, tables: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), _get_sql_definition(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
