"""Entry points for queries that conform the source extracts in ``data_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import ACCEPTED_ORDERS, FEED, REJECTED_ORDERS
from stallbook.scratch import new_scratch_path, staged
from stallbook.session import run_concurrently
from stallbook.sources import feeds
from stallbook.sources.tables import publish


def _read_conformed_source(
    spark: SparkSession, data_dir: str, source: feeds.Source
) -> DataFrame:
    return feeds.conform(
        feeds.read_extracts(spark, data_dir, [source]), source
    ).distinct()


def wide_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows from source 1: a single denormalized table."""
    return _read_conformed_source(spark, data_dir, feeds.WIDE_SOURCE)


def catalogue_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows from source 2: orders joined to the product catalogue."""
    return _read_conformed_source(spark, data_dir, feeds.CATALOGUE_SOURCE)


def star_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows from source 3: orders joined to craftsmen and customers."""
    return _read_conformed_source(spark, data_dir, feeds.STAR_SOURCE)


def partner_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct feed rows from source 4: external partner orders joined to customers."""
    return _read_conformed_source(spark, data_dir, feeds.PARTNER_SOURCE)


def unified_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated union of all four sources to a single table."""
    feed = feeds.build_unified_feed(feeds.read_extracts(spark, data_dir))
    return publish(feed, output or new_scratch_path(spark, "feed"), FEED.name)


def load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected rows separately and return the rejects with ``null_columns``."""
    output = output or new_scratch_path(spark, "feed")
    with staged(feeds.build_unified_feed(feeds.read_extracts(spark, data_dir))) as feed:
        _, rejects = run_concurrently(
            spark,
            partial(publish, feeds.accepted(feed), output, ACCEPTED_ORDERS.name),
            partial(
                publish, feeds.get_rejected_rows(feed), output, REJECTED_ORDERS.name
            ),
        )
    return rejects
