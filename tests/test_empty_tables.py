"""Tests that every query handles empty input tables."""

import pytest

from guestlist.plans.catalog import all_queries
from guestlist.plans.expected_sql import load_expected_sql
from tests.builders import write_tables
from tests.comparing import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_query_on_empty_tables(spark, empty_dir, query):
    sql = load_expected_sql(query)
    assert_same_rows(
        query(spark, empty_dir), duckdb_rows(empty_dir, sql) if sql else []
    )
