"""Predefined load queries over the extracts and the warehouse in ``data_dir``.

``data_dir`` is read-only. Queries write to ``output``, which defaults to a new directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import NEXT_LOAD_TIME, STATUS_LOG_END
from stallbook.functions.dates import timestamp_literal
from stallbook.functions.keys import GENERIC_KEY_COLUMNS, complete
from stallbook.operators.joins import union_all
from stallbook.operators.merge import ACTION, INSERTED
from stallbook.plans.load import load_warehouse, upsert
from stallbook.plans.members import (
    assign_sequential_ids,
    resolve_surrogate_keys,
    deduplicate_members,
)
from stallbook.plans.milestones import compute_milestones
from stallbook.plans.rehearsal import simulate_load_restart
from stallbook.plans.repair import CUSTOMER_ID_MAP, merge_duplicate_customers
from stallbook.plans.retention import (
    MEMBER_ARCHIVE,
    to_archive_schema,
    purge_unused_members,
)
from stallbook.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    FEED,
    LOAD_TIME,
    PRODUCT,
    STATUS_LOG,
    Dimension,
)
from stallbook.scratch import new_scratch_path, staged
from stallbook.sources.feeds import read_extracts, union_sources, build_unified_feed
from stallbook.sources.tables import Table, open_table, publish, read_table
from stallbook.sources.warehouse import Warehouse, WarehouseStore, read_dimensions


def _open_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> WarehouseStore:
    return WarehouseStore.open(
        spark, output or new_scratch_path(spark, "warehouse"), origin=data_dir
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Run the whole load; return every fact with its members' keys and its merge action."""
    store = _open_store(spark, data_dir, output)
    version = store.table(FACT).version()
    load_warehouse(read_extracts(spark, data_dir), store, load_time)
    return store.facts_with_actions(version)


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Load the extracts into an empty warehouse; return the facts joined to their dimensions."""
    store = WarehouseStore.create(spark, output or new_scratch_path(spark, "warehouse"))
    load_warehouse(read_extracts(spark, data_dir), store, load_time)
    return store.read().orders().select(*FEED.columns, LOAD_TIME)


def warehouse_load_changed_only(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Run the load, writing only new or changed rows; return the merge counts per table."""
    store = _open_store(spark, data_dir, output)
    extracts = read_extracts(spark, data_dir)
    return load_warehouse(extracts, store, load_time, changed_only=True).counts()


def load_change_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Run the load; return its change log, with every overwritten value and its replacement."""
    store = _open_store(spark, data_dir, output)
    load_warehouse(read_extracts(spark, data_dir), store, load_time)
    return (
        store.change_log()
        .where(F.col(LOAD_TIME) == timestamp_literal(load_time))
        .drop(LOAD_TIME)
    )


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Interrupt a load before the fact merge and rerun it twice; return row counts per run."""
    store = _open_store(spark, data_dir, output)
    return simulate_load_restart(read_extracts(spark, data_dir), store, load_time)


def _upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    load_time: datetime,
    spec: Dimension,
) -> DataFrame:
    output = output or new_scratch_path(spark, "warehouse")
    table = open_table(spark, output, spec, origin=data_dir)
    version = table.version()
    last_id = table.last_id(
        *(Table(spark, folder, FACT) for folder in (data_dir, output))
    )
    # Duplicates don't affect which row is selected, so a plain union of the sources is enough.
    feed = union_sources(read_extracts(spark, data_dir))
    with staged(deduplicate_members(feed, spec)) as members:
        upsert(table, members, load_time, last_id=last_id)
    return table.read_with_actions(version)


def upsert_craftsman(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Upsert source craftsmen into their dimension, keyed on name and email."""
    return _upsert(spark, data_dir, output, load_time, CRAFTSMAN)


def upsert_product(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Upsert source products into their dimension, keyed on name, description and price."""
    return _upsert(spark, data_dir, output, load_time, PRODUCT)


def upsert_customer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Upsert source customers into their dimension, keyed on name and email."""
    return _upsert(spark, data_dir, output, load_time, CUSTOMER)


def winning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address and birthday a load would store per customer, with the order date."""
    return deduplicate_members(union_sources(read_extracts(spark, data_dir)), CUSTOMER)


def fact_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row with its surrogate keys resolved against the pre-load dimensions."""
    id_cols = [spec.id for spec in DIMENSIONS]
    feed = build_unified_feed(read_extracts(spark, data_dir))
    return resolve_surrogate_keys(feed, read_dimensions(spark, data_dir)).select(
        F.col("order_id").alias("source_order_id"),
        "order_created_date",
        *FACT.attributes,
        *id_cols,
        complete(id_cols).alias("resolved"),
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gap-free, deterministic ids to members that are not yet in the dimensions."""
    feed = union_sources(read_extracts(spark, data_dir))
    return assign_sequential_ids(feed, read_dimensions(spark, data_dir))


def duplicate_customer_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge customers with the same name and email; return a summary per remaining customer."""
    output = output or new_scratch_path(spark, "warehouse")
    customers, facts = (
        open_table(spark, output, spec, data_dir) for spec in (CUSTOMER, FACT)
    )
    id_map = Table(spark, output, CUSTOMER_ID_MAP)
    return merge_duplicate_customers(customers, facts, id_map).summary()


def unused_member_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = NEXT_LOAD_TIME,
) -> DataFrame:
    """Archive members that no fact references, then load; return every member with its action."""
    purged_store = _open_store(spark, data_dir, output)
    purge_unused_members(purged_store)

    store = WarehouseStore.open(spark, purged_store.folder)
    versions = {spec: store.table(spec).version() for spec in DIMENSIONS}
    load_warehouse(read_extracts(spark, data_dir), store, load_time)

    archive = store.table(MEMBER_ARCHIVE).read()
    parts = [
        archive.withColumns({"stored_id": F.col("member_id"), ACTION: F.lit("purged")})
    ]
    action = F.when(F.col(ACTION) == INSERTED, INSERTED).otherwise("retained")
    for spec, version in versions.items():
        members = (
            store.table(spec).read_with_actions(version).withColumn(ACTION, action)
        )
        parts.append(to_archive_schema(members, spec, "stored_id", ACTION))
    columns = ["dimension", "member_id", "stored_id", *GENERIC_KEY_COLUMNS, ACTION]
    return union_all(part.select(*columns) for part in parts)


def order_milestones(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = STATUS_LOG_END,
) -> DataFrame:
    """Publish when each order from source 1 reached each status, and the time spent in it."""
    milestones = compute_milestones(read_table(spark, data_dir, STATUS_LOG), as_of)
    return publish(
        milestones, output or new_scratch_path(spark, "warehouse"), "f_order_milestones"
    )
