"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from tests.compare import QUERIES, SQL_STATEMENTS, assert_same_table, run_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_on_edge_cases(spark, awkward_archive, configure, name):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_same_table(
        QUERIES[name](spark, awkward_archive).toArrow(),
        run_sql(SQL_STATEMENTS[name], awkward_archive),
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_on_sample_tables(spark, sample_tables, name):
    assert_same_table(
        QUERIES[name](spark, sample_tables).toArrow(),
        run_sql(SQL_STATEMENTS[name], sample_tables),
    )
