"""Predefined streaming queries over the tables in ``data_dir``.

Each query processes the available files, stops, and returns its stored result. When rerun with
the same ``output``, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.defaults import NEXT_LOAD_TIME, STATUS_LOG_END
from stallbook.functions.dates import utc_now
from stallbook.mart.store import MartStore
from stallbook.operators.merge import ACTION
from stallbook.plans.load import insert_missing_members
from stallbook.schemas import (
    ACCEPTED_ORDERS,
    CUSTOMER,
    FACT,
    FEED,
    LOAD_TIME,
    PRODUCT,
    REJECTED_ORDERS,
    S1_ORDERS,
    S2_ORDERS,
    S2_PRODUCTS,
    S3_ORDERS,
    STATUS_LOG,
)
from stallbook.scratch import new_scratch_path
from stallbook.session import small_tasks
from stallbook.sources.tables import Table, open_table, read_table
from stallbook.sources.warehouse import WarehouseStore, read_dimensions
from stallbook.streaming import alerts, ingest, tallies, upserts
from stallbook.streaming.runner import StreamRunner, read_stream


def _create_runner(spark: SparkSession, output: str | None) -> StreamRunner:
    return StreamRunner(spark, output or new_scratch_path(spark, "stream"))


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest source 1 and return the valid and quarantined rows with an ``accepted`` flag."""
    runner = _create_runner(spark, output)
    ingest.ingest_orders(
        runner, read_stream(spark, data_dir, S1_ORDERS)
    ).awaitTermination()
    accepted_df, rejected_df = (
        runner.table(spec)
        .read()
        .select(*FEED.columns, F.lit(is_accepted).alias("accepted"))
        for spec, is_accepted in ((ACCEPTED_ORDERS, True), (REJECTED_ORDERS, False))
    )
    return accepted_df.unionByName(rejected_df)


def stream_order_catalogue_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Conform source 2 to the feed schema by joining its order and product streams."""
    runner = _create_runner(spark, output)
    orders, products = (
        read_stream(spark, data_dir, spec) for spec in (S2_ORDERS, S2_PRODUCTS)
    )
    ingest.join_catalogue(runner, orders, products).awaitTermination()
    return runner.table(ingest.CATALOGUE_ORDERS).read()


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert source 1 into the customer dimension and return it with each row's merge action."""
    runner = _create_runner(spark, output)
    customers = open_table(spark, runner.folder, CUSTOMER, origin=data_dir)
    feed = read_stream(spark, data_dir, S1_ORDERS)
    fact_tables = (Table(spark, folder, FACT) for folder in (data_dir, runner.folder))
    upserts.upsert_customers(runner, feed, customers, *fact_tables).awaitTermination()
    return customers.read_with_actions(since=0).drop(LOAD_TIME)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert source 1 facts, deferring those with unknown members; return facts with actions."""
    runner = _create_runner(spark, output)
    facts = open_table(spark, runner.folder, FACT, origin=data_dir)
    feed = read_stream(spark, data_dir, S1_ORDERS)
    upserts.upsert_facts(
        runner, feed, read_dimensions(spark, data_dir), facts
    ).awaitTermination()
    return facts.read_with_actions(since=0, stored_id="stored_order_id").select(
        FACT.id, "stored_order_id", *FACT.business_key, *FACT.attributes, ACTION
    )


def stream_parked_order_retry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert source 1 facts, insert the missing dimension members, and retry the deferred rows.

    Returns the facts with their dimension business keys, matching a batch load of source 1.
    """
    runner = _create_runner(spark, output)
    store = WarehouseStore.open(spark, runner.folder, origin=data_dir)
    facts = store.table(FACT)
    feed = read_stream(spark, data_dir, S1_ORDERS)
    upserts.upsert_facts(
        runner, feed, store.read().dimensions, facts
    ).awaitTermination()

    deferred_orders = runner.table(upserts.DEFERRED_ORDERS).read()
    insert_missing_members(store, deferred_orders, utc_now())
    upserts.retry_deferred_orders(runner, store.read().dimensions, facts)
    return store.facts_with_actions(since=0).drop(LOAD_TIME)


def stream_mart_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the customer mart from a stream of facts."""
    runner = _create_runner(spark, output)
    mart = MartStore(spark, runner.folder)
    facts = read_stream(spark, data_dir, FACT)
    dimensions = read_dimensions(spark, data_dir)
    with small_tasks(read_table(spark, data_dir, FACT)):
        upserts.maintain_mart(runner, facts, dimensions, mart).awaitTermination()
    return mart.rows.read()


def stream_status_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of source 3's orders by month and current status."""
    runner = _create_runner(spark, output)
    tallies.count_statuses(
        runner, read_stream(spark, data_dir, S3_ORDERS)
    ).awaitTermination()
    return runner.table(tallies.MONTHLY_STATUS_COUNTS).read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate revenue and commission by day and category from a stream of facts."""
    runner = _create_runner(spark, output)
    facts = read_stream(spark, data_dir, FACT)
    products = read_table(spark, data_dir, PRODUCT)
    tallies.aggregate_daily_revenue(runner, facts, products).awaitTermination()
    return runner.table(tallies.DAILY_REVENUE).read()


def stream_customer_order_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps longer than a week."""
    runner = _create_runner(spark, output)
    tallies.sessionize_orders(
        runner, read_stream(spark, data_dir, FACT)
    ).awaitTermination()
    return runner.table(tallies.ORDER_BURSTS).read()


def stream_stalled_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: int = 14,
    as_of: date = NEXT_LOAD_TIME.date(),
) -> DataFrame:
    """Return the alerts raised and cleared up to ``as_of`` for source 1's stalled orders."""
    monitor = alerts.StalledOrderWatch(
        _create_runner(spark, output), lambda: as_of, patience
    )
    return _run_monitor(monitor, read_stream(spark, data_dir, S1_ORDERS))


def stream_status_log_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patience: int = 14,
    as_of: date = STATUS_LOG_END.date(),
) -> DataFrame:
    """Return stalled order alerts from source 1's status log, which covers holds and reopenings."""
    monitor = alerts.StatusLogMonitor(
        _create_runner(spark, output), lambda: as_of, patience
    )
    return _run_monitor(monitor, read_stream(spark, data_dir, STATUS_LOG))


def _run_monitor(monitor: alerts.StalledOrderWatch, orders: DataFrame) -> DataFrame:
    monitor.start(orders).awaitTermination()
    # Deadlines can expire even if no new files have arrived.
    monitor.check()
    return monitor.runner.table(monitor.alerts_table).read()
