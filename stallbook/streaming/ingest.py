"""Streaming ingestion of source rows into deduplicated feed tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.joins import lookup_join
from stallbook.schemas import (
    ACCEPTED_ORDERS,
    FEED,
    REJECTED_ORDERS,
    S2_ORDERS,
    S2_PRODUCTS,
    TableSpec,
)
from stallbook.session import run_concurrently
from stallbook.sources.feeds import accepted, get_rejected_rows
from stallbook.streaming.runner import StreamRunner, deduplicate_stream

CATALOGUE_ORDERS = TableSpec("catalogue_orders", FEED.fields)
_ORDERS_SEEN = TableSpec(
    "catalogue_orders_seen", S2_ORDERS.fields, clustered_by=("product_id",)
)
_PRODUCTS_SEEN = replace(
    _ORDERS_SEEN, name="catalogue_products_seen", fields=S2_PRODUCTS.fields
)
TABLES = (
    ACCEPTED_ORDERS,
    REJECTED_ORDERS,
    CATALOGUE_ORDERS,
    _ORDERS_SEEN,
    _PRODUCTS_SEEN,
)


def ingest_orders(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Deduplicate ``feed`` and append each row to either the accepted orders or the quarantine."""

    def route_batch(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            runner.spark,
            partial(runner.table(ACCEPTED_ORDERS).append, accepted(batch_df), tag),
            partial(
                runner.table(REJECTED_ORDERS).append, get_rejected_rows(batch_df), tag
            ),
        )

    return runner.start("ingest", deduplicate_stream(feed), route_batch)


def _filter_by_product_id_range(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to the product id range of ``batch_df``; an empty batch yields no rows."""
    bounds = batch_df.agg(F.min("product_id"), F.max("product_id")).first()
    return stored_df.where(F.col("product_id").between(*bounds))


def join_catalogue(
    runner: StreamRunner, orders: DataFrame, products: DataFrame
) -> StreamingQuery:
    """Join source 2's orders and products in any arrival order and append the distinct feed rows.

    A match can arrive at any time, so both sides are retained indefinitely. Spark's stream-stream
    join would hold all orders for a hot product in one task's state. Instead, state is stored in
    tables, and each micro-batch joins its new rows to the other side. Compaction sorts the tables
    by product id, so scans skip files outside the batch's product id range.
    """
    seen_orders = runner.table(_ORDERS_SEEN)
    seen_products = runner.table(_PRODUCTS_SEEN)
    join_keys = S2_PRODUCTS.business_key

    def join_batch(batch_df: DataFrame, tag: str) -> None:
        new_orders = batch_df.where("is_order").select(*S2_ORDERS.columns)
        new_products = batch_df.where("NOT is_order").select(*S2_PRODUCTS.columns)
        candidate_products = _filter_by_product_id_range(
            seen_products.read(), new_orders
        ).unionByName(new_products)
        new_order_matches = lookup_join(new_orders, candidate_products, join_keys)
        seen_order_matches = lookup_join(
            _filter_by_product_id_range(seen_orders.read(), new_products),
            new_products,
            join_keys,
        )
        # Write the matches first: the joins assume that neither state table contains this batch.
        runner.table(CATALOGUE_ORDERS).append(
            new_order_matches.unionByName(seen_order_matches), tag
        )
        run_concurrently(
            runner.spark,
            partial(seen_orders.append, new_orders, tag),
            partial(seen_products.append, new_products, tag),
        )

    combined_stream = orders.withColumn("is_order", F.lit(True)).unionByName(
        products.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    return runner.start("catalogue", deduplicate_stream(combined_stream), join_batch)
