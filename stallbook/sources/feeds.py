"""Conform the four order sources, each with its own schema, to the 19-column feed schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import schemas
from stallbook.functions.keys import complete, null_columns
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.repeats import staged_distinct
from stallbook.schemas import FEED, ORDER_KEY, TableSpec
from stallbook.sources.tables import read_table

# Source extracts keyed by table name.
Extracts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Source:
    """An order table and the lookup tables that enrich it, each joined on its business key."""

    number: int
    orders: TableSpec
    lookups: tuple[TableSpec, ...] = ()

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return (self.orders, *self.lookups)


WIDE_SOURCE = Source(1, schemas.S1_ORDERS)
CATALOGUE_SOURCE = Source(2, schemas.S2_ORDERS, (schemas.S2_PRODUCTS,))
STAR_SOURCE = Source(3, schemas.S3_ORDERS, (schemas.S3_CRAFTSMEN, schemas.S3_CUSTOMERS))
PARTNER_SOURCE = Source(4, schemas.S4_ORDERS, (schemas.S4_CUSTOMERS,))

SOURCES = (WIDE_SOURCE, CATALOGUE_SOURCE, STAR_SOURCE, PARTNER_SOURCE)
SOURCES_WITH_LOOKUPS = tuple(source for source in SOURCES if source.lookups)


def read_extracts(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> Extracts:
    """Read the tables of ``sources`` using their declared schemas."""
    specs = (spec for source in sources for spec in source.tables)
    return {spec.name: read_table(spark, data_dir, spec) for spec in specs}


def conform(extracts: Extracts, source: Source) -> DataFrame:
    """Conform one source's orders to the feed schema, keeping duplicates.

    Orders with no match in a lookup table are dropped, and orders with several distinct matches
    produce one row per match. Lookups are deduplicated first so exact duplicates cause no fan-out.
    """
    orders = extracts[source.orders.name]
    for spec in source.lookups:
        orders = lookup_join(orders, extracts[spec.name].distinct(), spec.business_key)
    return orders.selectExpr(*FEED.columns)


def union_sources(extracts: Extracts) -> DataFrame:
    """Union all conformed sources, keeping duplicates and adding each row's ``source`` number."""
    return union_all(
        conform(extracts, source).withColumn("source", F.lit(source.number))
        for source in SOURCES
    )


def build_unified_feed(extracts: Extracts) -> DataFrame:
    """Union and deduplicate the conformed rows of all sources."""
    return union_all(conform(extracts, source) for source in SOURCES).distinct()


def staged_feed(extracts: Extracts) -> AbstractContextManager[DataFrame]:
    """Stage the rows of :func:`build_unified_feed` for writing, shuffling only likely duplicates.

    Lookups are deduplicated when conformed, so duplicate feed rows come from separate order rows
    that match on the columns common to all order tables. Those columns identify the duplicate
    candidates without a join.
    """
    specs = [source.orders for source in SOURCES]
    common_cols = [
        name for name in FEED.columns if all(name in spec.columns for spec in specs)
    ]
    orders = union_all(extracts[spec.name].select(*common_cols) for spec in specs)
    return staged_distinct(union_sources(extracts).drop("source"), orders)


def accepted(feed: DataFrame) -> DataFrame:
    """Return rows loadable as facts: all three business keys and the order date are non-null."""
    return feed.where(complete(ORDER_KEY))


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return rows with nulls in the order key, listing those columns in ``null_columns``."""
    return feed.where(~complete(ORDER_KEY)).withColumn(
        "null_columns", null_columns(ORDER_KEY)
    )
