"""Compare each deterministic query with its straightforward reference SQL, evaluated in DuckDB."""

import pytest

from guestlist.plans.catalog import all_queries
from guestlist.plans.expected_sql import load_expected_sql
from tests.comparing import assert_same_rows, duckdb_rows

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if load_expected_sql(query)
]


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    expected = duckdb_rows(data_dir, load_expected_sql(query))
    assert expected, "the data does not exercise this query"
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, data_root, query):
    assert_matches_sql(spark, query, str(data_root / "sf0.01"))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("small_limits")
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(spark, query, awkward_dir)
