"""Check that every query with a reference SQL implementation returns the same result as that SQL."""

import pytest

from counterflow.catalog import discover_queries
from counterflow.plain_sql import load_sql_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
SQL = load_sql_queries()


def assert_query_matches_sql(spark, name, input_dir):
    expected = run_sql(SQL[name], input_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, rough_dir, name):
    assert_query_matches_sql(spark, name, rough_dir)


@pytest.mark.parametrize(
    "name",
    [
        "write_station_series",
        "refresh_tiers",
        "daily_report_from_store",
    ],
)
def test_matches_sql_with_distributed_file_operations(
    spark, many_files, rough_dir, name
):
    assert_query_matches_sql(spark, name, rough_dir)
