"""Compare each query that has a SQL equivalent with DuckDB on typical, edge-case and empty data."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from stallbook.catalog import discover_queries
from stallbook.session import run_concurrently
from stallbook.statements import load_statement, list_statement_names
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()

# Surrogate key columns whose generated values may differ from the reference SQL.
_ALL_IDS = ["order_id", "product_id", "craftsman_id", "customer_id"]
IGNORED_ID_COLUMNS = {
    "warehouse_load": _ALL_IDS,
    "warehouse_initial_load": _ALL_IDS,
    "upsert_craftsman": ["craftsman_id"],
    "upsert_product": ["product_id"],
    "upsert_customer": ["customer_id"],
    "unused_member_purge": ["member_id"],
    "mart_full_rebuild": ["id"],
    "stream_customer_upsert": ["customer_id"],
    "stream_fact_upsert": ["order_id"],
    "stream_parked_order_retry": _ALL_IDS,
    "stream_mart_refresh": ["id"],
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    def assert_query_matches(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        if "member_id" in IGNORED_ID_COLUMNS.get(name, []):
            # member_id is unique only within its dimension.
            result_df = result_df.withColumn(
                "member_id", F.concat("dimension", "member_id")
            )
        assert_matches_sql(
            result_df, data_dir, load_statement(name), IGNORED_ID_COLUMNS.get(name, [])
        )

    run_concurrently(
        spark,
        *(
            partial(assert_query_matches, data_dir)
            for data_dir in (small_dir, odd_dir, empty_dir)
        )
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - list_statement_names()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
