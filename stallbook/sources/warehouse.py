"""Storage and query interfaces for the star schema of one fact table and three dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.operators.bitmaps import distinct_ids
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.merge import ACTION
from stallbook.schemas import (
    CHANGE_LOGS,
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LOAD_TIME,
    ORDER_KEY,
    PRODUCT,
    WAREHOUSE_TABLES,
    Dimension,
    TableSpec,
)
from stallbook.scratch import materialize_in_small_tasks
from stallbook.session import run_concurrently
from stallbook.sources.tables import Table, open_existing_table, open_table, read_table

Dimensions = Mapping[Dimension, DataFrame]

# Join products last because they add the most columns to the shuffled rows.
_JOIN_ORDER = (CRAFTSMAN, CUSTOMER, PRODUCT)

# Minimum average facts per product-craftsman pair at which enriching the pairs first pays off.
MIN_FACTS_PER_PAIR = 4


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Read the three dimension tables in ``folder``."""
    return {dimension: read_table(spark, folder, dimension) for dimension in DIMENSIONS}


def get_referenced_ids(facts: DataFrame) -> Dimensions:
    """Return the distinct ids referenced by ``facts`` for each dimension, using a single scan."""
    id_columns = [spec.id for spec in DIMENSIONS]
    references = facts.unpivot([], id_columns, "column", "id")
    referenced_ids = materialize_in_small_tasks(
        distinct_ids(references, "id", "column")
    )
    return {
        spec: referenced_ids.where(F.col("column") == spec.id).select(
            F.col("id").alias(spec.id)
        )
        for spec in DIMENSIONS
    }


def join_dimensions(
    facts: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dimensions``, optimized for results that include text attributes.

    Three sequential joins carry text columns through two shuffles of the facts. To avoid that,
    each product-craftsman pair is enriched once and joined to the facts last. ``how`` is
    'inner' or 'left'.
    """

    def enrich(df: DataFrame, *specs: Dimension) -> DataFrame:
        for spec in specs:
            df = lookup_join(df, dimensions[spec], [spec.id], how)
        return df

    join_keys = [PRODUCT.id, CRAFTSMAN.id]
    pair_counts = materialize_in_small_tasks(facts.groupBy(*join_keys).count())
    (facts_per_pair,) = pair_counts.agg(F.zeroifnull(F.avg("count"))).first()
    if facts_per_pair < MIN_FACTS_PER_PAIR:
        return enrich(facts, *_JOIN_ORDER)
    enriched_pairs = enrich(pair_counts.select(*join_keys), CRAFTSMAN, PRODUCT)
    return lookup_join(
        enrich(facts, CUSTOMER), enriched_pairs, join_keys, how, nulls_match=True
    )


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the warehouse. An *order* is a fact with a match in all three dimensions."""

    facts: DataFrame
    dimensions: Dimensions
    _unmerged: Callable[[], Warehouse] | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Warehouse:
        def load_unmerged() -> Warehouse:
            tables = (
                open_existing_table(spark, folder, spec) for spec in WAREHOUSE_TABLES
            )
            dfs_by_spec = {table.spec: table.read_unmerged() for table in tables}
            return cls(dfs_by_spec.pop(FACT), dfs_by_spec)

        return cls(
            read_table(spark, folder, FACT),
            read_dimensions(spark, folder),
            load_unmerged,
        )

    def superset(self) -> Warehouse:
        """Return a view that skips applying pending merges and may also include superseded rows."""
        return self._unmerged() if self._unmerged else self

    def where(self, condition: Column) -> Warehouse:
        """Return a copy with the facts filtered by ``condition``."""
        return replace(self, facts=self.facts.where(condition))

    def dated(self) -> Warehouse:
        """Exclude facts with a null created date."""
        return self.where(F.isnotnull("order_created_date"))

    def created_before(self, cutoff: date) -> Warehouse:
        """Filter to facts created before ``cutoff``."""
        return self.where(F.col("order_created_date") < cutoff)

    def as_of(self, cutoff: date | datetime) -> Warehouse:
        """Filter to facts and dimension members loaded at or before ``cutoff``."""
        is_loaded = F.col(LOAD_TIME) <= timestamp_literal(cutoff)
        dimensions = {spec: df.where(is_loaded) for spec, df in self.dimensions.items()}
        return Warehouse(self.facts.where(is_loaded), dimensions)

    def of_customers(self, customers: DataFrame) -> Warehouse:
        """Filter to facts for the given distinct ``customers``."""
        ids = customers.select(CUSTOMER.id)
        return replace(
            self, facts=lookup_join(self.facts, ids, [CUSTOMER.id], "left_semi")
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension, renaming its load time column to avoid a clash with the fact's."""
        return self.dimensions[dimension].withColumnRenamed(
            LOAD_TIME, dimension.load_time
        )

    def orders(self, without: Dimension | None = None) -> DataFrame:
        """Return all orders joined to their dimensions.

        ``without`` skips one dimension so that the caller can join it after aggregating.
        """
        df = self.facts
        for dimension in _JOIN_ORDER:
            if dimension != without:
                df = lookup_join(df, self.members(dimension), [dimension.id])
        return df

    def per_member(
        self, dimension: Dimension, group_by: Sequence[Column | str], *measures: Column
    ) -> DataFrame:
        """Aggregate order ``measures`` by member and ``group_by``, then join ``dimension``.

        Joining after aggregation saves a shuffle of the facts and avoids hot keys, provided that
        ``group_by`` has low cardinality, such as months or categories.
        """
        totals = (
            self.orders(without=dimension)
            .groupBy(dimension.id, *group_by)
            .agg(*measures)
        )
        return totals.join(self.members(dimension), dimension.id)


@dataclass(frozen=True)
class WarehouseStore:
    """The target folder for loads: the star schema, the staged feed and its quarantine."""

    spark: SparkSession
    folder: str
    _tables: dict[TableSpec, Table] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> WarehouseStore:
        """Create an empty warehouse in ``folder``."""
        run_concurrently(
            spark, *(Table(spark, folder, spec).create for spec in WAREHOUSE_TABLES)
        )
        return cls(spark, folder)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, origin: str | None = None
    ) -> WarehouseStore:
        """Open the warehouse in ``folder``.

        Missing tables are initialized from ``origin``, which is never modified.
        """
        for spec in WAREHOUSE_TABLES:
            open_table(spark, folder, spec, origin)
        return cls(spark, folder)

    def table(self, spec: TableSpec) -> Table:
        return self._tables.setdefault(spec, Table(self.spark, self.folder, spec))

    def change_log(self) -> DataFrame:
        """Return every value overwritten by a load, with its new value and the load time."""
        return union_all(self.table(log).read() for log in CHANGE_LOGS.values()).drop(
            "version"
        )

    def read(self) -> Warehouse:
        return Warehouse.read(self.spark, self.folder)

    def facts_with_actions(self, since: int) -> DataFrame:
        """Return all facts with dimension business keys and actions after version ``since``."""
        facts = self.table(FACT).read_with_actions(since, "stored_order_id")
        dimension_keys = {
            spec: self.table(spec).read().select(spec.id, *spec.business_key)
            for spec in DIMENSIONS
        }
        facts = join_dimensions(facts, dimension_keys, "left")
        id_columns = [
            "order_id",
            "product_id",
            "craftsman_id",
            "customer_id",
            "stored_order_id",
        ]
        return facts.select(
            *id_columns, *ORDER_KEY, *FACT.attributes, LOAD_TIME, ACTION
        )

    def last_ids(self) -> Mapping[str, int]:
        """Return the high-water mark of each of the four id columns.

        Includes the fact table's foreign keys, so a new member cannot match orphaned facts.
        """
        tables = map(self.table, WAREHOUSE_TABLES)
        max_ids = run_concurrently(
            self.spark, *(table.greatest_ids for table in tables)
        )
        return {
            column: max(ids.get(column, 0) for ids in max_ids) for column in FACT.ids
        }
