"""Compare named queries with their SQL equivalents in DuckDB: schema, rows and row order."""

import re

import pytest
from flatmart.plans import equivalent_sql, named_queries, warehouse
from tests.helpers import assert_rows_equal, connect_duckdb, get_physical_plan

STATEMENTS = equivalent_sql()
QUERIES = named_queries()
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}
SLOW_OPERATORS = "EvalPython|InPandas|CartesianProduct|NestedLoopJoin"


def check(spark, data_dir, query, statement):
    expected = connect_duckdb(data_dir).sql(statement)
    result_df = query(spark, data_dir)

    duckdb_types = [str(data_type).lower() for data_type in expected.types]
    assert result_df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in zip(expected.columns, duckdb_types)
    ]
    is_sorted = bool(re.search(r"^ORDER BY", statement, re.MULTILINE))
    assert_rows_equal(result_df, expected.fetchall(), ordered=is_sorted)
    assert not re.search(SLOW_OPERATORS, get_physical_plan(result_df))


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_messy_data(spark, messy_dir, name):
    check(spark, messy_dir, QUERIES[name], STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_with_broadcast_disabled(
    spark, small_dir, no_broadcast, name
):
    check(spark, small_dir, QUERIES[name], STATEMENTS[name])


def test_adhoc_sql_resolves_star_tables_by_short_name(spark, messy_dir):
    ctes = """
        WITH resale AS (FROM resale_fact), location AS (FROM dim_location),
             flat AS (FROM dim_flat), lease AS (FROM dim_lease), time AS (FROM dim_time)
    """
    statement = f"{ctes} FROM ({warehouse.LEADING_TYPES_SQL})"
    check(spark, messy_dir, warehouse.star_adhoc_sql, statement)
