"""Tests that each job with a SQL definition returns the same result as that query."""

import pytest

from askmart.catalog import get_all_jobs, get_sql_definitions
from tests.support import assert_rows_equal, query_duckdb, get_duckdb_columns


@pytest.mark.parametrize("name", get_sql_definitions())
def test_job_matches_sql_definition(spark, data_dir, name):
    query = get_sql_definitions()[name]
    result_df = get_all_jobs()[name](spark, data_dir)
    assert result_df.columns == get_duckdb_columns(data_dir, query)
    assert_rows_equal(result_df, query_duckdb(data_dir, query))
