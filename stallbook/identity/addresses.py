"""Reconstruct the address history that is lost when customer dimension rows are overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import complete
from stallbook.schemas import CUSTOMER


def build_address_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history from orders. Each version is valid until the next starts.

    If a customer has several addresses on one day, the maximum value is kept. This leaves one row
    per day, so each customer's window partition is bounded by the number of calendar days.
    """
    business_key = CUSTOMER.business_key
    daily_addresses = (
        feed.where(complete([*business_key, "customer_address", "order_created_date"]))
        .groupBy(*business_key, F.col("order_created_date").alias("valid_from"))
        .agg(F.max("customer_address").alias("customer_address"))
    )
    window = Window.partitionBy(*business_key).orderBy("valid_from")
    address_changed = ~F.equal_null(
        "customer_address", F.lag("customer_address").over(window)
    )
    return (
        daily_addresses.withColumn("moved", address_changed)
        .where("moved")
        .select(
            *business_key,
            F.row_number().over(window).alias("version"),
            "customer_address",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )
