"""Analysis of customers' top categories and craftsmen: ties and month-over-month changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import order_month, report_period
from stallbook.mart.rows import preference_counts
from stallbook.operators.ranking import most_frequent
from stallbook.schemas import CUSTOMER
from stallbook.scratch import materialize_in_small_tasks
from stallbook.sources.warehouse import Warehouse


def favourites_with_ties(warehouse: Warehouse) -> DataFrame:
    """Return each customer's top category and craftsman, with their order and tie counts."""
    # Group by order count first, so the row with the highest count also carries its tie count.
    tie_groups = (
        preference_counts(warehouse.orders(without=CUSTOMER))
        .groupBy("customer_id", F.col("orders").alias("level"))
        .agg(
            F.min("product_type").alias("top_product_category"),
            F.count("product_type").alias("tied_categories"),
            F.min("craftsman_id").alias("top_craftsman"),
            F.count("craftsman_id").alias("tied_craftsmen"),
        )
    )

    def build_top_aggregates(
        value_col: str, orders_col: str, ties_col: str
    ) -> list[Column]:
        top = F.max(F.when(F.col(ties_col) > 0, F.struct("level", value_col, ties_col)))
        return [
            top[value_col].alias(value_col),
            F.coalesce(top["level"], F.lit(0)).alias(orders_col),
            F.coalesce(top[ties_col], F.lit(0)).alias(ties_col),
        ]

    favourites = tie_groups.groupBy("customer_id").agg(
        F.sum(F.col("level") * F.col("tied_craftsmen")).alias("orders"),
        *build_top_aggregates(
            "top_product_category", "category_orders", "tied_categories"
        ),
        *build_top_aggregates("top_craftsman", "craftsman_orders", "tied_craftsmen"),
    )
    customer_ids = warehouse.members(CUSTOMER).select("customer_id")
    return materialize_in_small_tasks(favourites.join(customer_ids, "customer_id"))


def monthly_top_categories(warehouse: Warehouse) -> DataFrame:
    """Return each customer's top category for each month and for their previous active month."""
    counts = warehouse.dated().per_member(
        CUSTOMER, [order_month(), "product_type"], F.count("*").alias("orders")
    )
    monthly_top = (
        counts.where(F.isnotnull("product_type"))
        .groupBy("customer_id", "month")
        .agg(
            most_frequent("product_type", "orders").alias("top_product_category"),
            F.max("orders").alias("category_orders"),
            F.sum("orders").alias("typed_orders"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return monthly_top.select(
        "customer_id",
        report_period(),
        "top_product_category",
        "category_orders",
        "typed_orders",
        F.lag("top_product_category").over(customer_window).alias("previous_category"),
    )
