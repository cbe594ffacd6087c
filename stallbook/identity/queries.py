"""Built-in customer identity queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from stallbook.identity.addresses import build_address_history
from stallbook.identity.linkage import link_customers
from stallbook.schemas import CUSTOMER
from stallbook.sources.feeds import read_extracts, union_sources
from stallbook.sources.tables import read_table


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's address history from the source orders."""
    return build_address_history(union_sources(read_extracts(spark, data_dir)))


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely dimension member for each feed customer with an unmatched key."""
    feed = union_sources(read_extracts(spark, data_dir))
    return link_customers(feed, read_table(spark, data_dir, CUSTOMER))
