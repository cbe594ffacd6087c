"""Streaming upserts into the customer dimension, the fact table and the mart.

Rows are deduplicated by key across the whole stream, so a late-arriving stale row never overwrites
a newer one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stallbook.functions.dates import utc_now
from stallbook.functions.keys import complete, null_columns
from stallbook.mart.rows import (
    MEMBER_LOAD_TIME,
    merge_order_counts,
    order_counts,
    rows_from_counts,
)
from stallbook.mart.store import MartStore
from stallbook.operators.joins import lookup_join
from stallbook.operators.merge import ACTION, UPDATED, build_replacement_changes
from stallbook.plans.load import compute_fact_stats, upsert
from stallbook.plans.members import (
    resolve_surrogate_keys,
    deduplicate_facts,
    deduplicate_members,
)
from stallbook.schemas import (
    BIGINT,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT,
    FEED,
    LOAD_TIME,
    MONEY_TOTAL,
    STATUS_COUNTS,
    TEXT,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)
from stallbook.scratch import staged
from stallbook.session import run_concurrently
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Dimensions, Warehouse
from stallbook.streaming.runner import StreamRunner

DEFERRED_ORDERS = TableSpec("parked_orders", FEED.fields + required(unresolved=TEXT))
_LATEST_ORDER_STATES = TableSpec(
    "winning_order_states",
    tuple(field for field in FACT.fields if field.name not in (FACT.id, LOAD_TIME)),
    merge_key=FACT.business_key,
    clustered_by=FACT.clustered_by,
)
_MART_COUNTS = TableSpec(
    "customer_mart_counts",
    required(customer_id=BIGINT, by_days=BooleanType())
    + optional(
        month=DATE, days=BIGINT, product_type=TEXT, partner=BIGINT, turnover=MONEY_TOTAL
    )
    + optional(**dict.fromkeys(("priced", "count_order", *STATUS_COUNTS), BIGINT))
    + optional(**{MEMBER_LOAD_TIME: TIMESTAMP}),
    merge_key=("customer_id",),
    clustered_by=("customer_id", "partner"),
)
TABLES = (DEFERRED_ORDERS, _LATEST_ORDER_STATES, _MART_COUNTS)


def upsert_customers(
    runner: StreamRunner, feed_df: DataFrame, customers_table: Table, *facts: Table
) -> StreamingQuery:
    """Upsert the feed's customers into the dimension. Spark state holds the latest row per key.

    New customers are never assigned an ID referenced by ``facts``, so they cannot inherit the
    orphaned orders of a missing customer.
    """

    def upsert_batch(latest_df: DataFrame, _batch_tag: str) -> None:
        upsert(
            customers_table,
            latest_df,
            utc_now(),
            last_id=customers_table.last_id(*facts),
        )

    return runner.start(
        "customers", deduplicate_members(feed_df, CUSTOMER), upsert_batch
    )


def _get_unresolved_rows(resolved: DataFrame) -> DataFrame:
    business_key = FACT.business_key
    unresolved_df = resolved.where(~complete(business_key)).withColumn(
        "unresolved", null_columns(business_key)
    )
    return unresolved_df.withColumns(
        {spec.id: F.col(f"source_{spec.id}") for spec in DIMENSIONS}
    )


def _merge_facts(runner: StreamRunner, resolved: DataFrame, facts: Table) -> None:
    # Track the stream's latest states separately from the fact table, because the first streamed
    # row for a key overwrites the stored fact even if that fact has a more advanced status.
    states_table = runner.table(_LATEST_ORDER_STATES)
    incoming_df = deduplicate_facts(resolved)
    date_filter, _ = compute_fact_stats(incoming_df)
    existing_df = (
        states_table.read()
        .where(date_filter)
        .join(incoming_df, list(FACT.business_key), "left_semi")
    )
    with staged(
        deduplicate_facts(incoming_df.drop("feed_rows").unionByName(existing_df))
    ) as latest_df:
        run_concurrently(
            runner.spark,
            partial(states_table.merge, latest_df.withColumn(ACTION, F.lit(UPDATED))),
            partial(upsert, facts, latest_df, utc_now(), within=date_filter),
        )


def upsert_facts(
    runner: StreamRunner, feed_df: DataFrame, dimensions: Dimensions, facts: Table
) -> StreamingQuery:
    """Upsert the feed into the fact table.

    Rows with no date or no matching member in ``dimensions`` are appended unchanged to the deferred
    orders table, with the missing key columns listed in ``unresolved``.
    """

    def upsert_batch(resolved: DataFrame, batch_tag: str) -> None:
        run_concurrently(
            runner.spark,
            partial(
                runner.table(DEFERRED_ORDERS).append,
                _get_unresolved_rows(resolved),
                batch_tag,
            ),
            partial(_merge_facts, runner, resolved, facts),
        )

    return runner.start(
        "facts",
        feed_df,
        upsert_batch,
        lambda batch_df: resolve_surrogate_keys(batch_df, dimensions),
    )


def retry_deferred_orders(
    runner: StreamRunner, dimensions: Dimensions, facts: Table
) -> None:
    """Upsert deferred orders whose dimension members have since been loaded.

    Run this only while the stream is stopped. Rows are removed from the deferred table last, so an
    interrupted retry can be completed by rerunning it.
    """
    deferred_table = runner.table(DEFERRED_ORDERS)
    with staged(resolve_surrogate_keys(deferred_table.read(), dimensions)) as resolved:
        _merge_facts(runner, resolved, facts)
        deferred_table.replace(_get_unresolved_rows(resolved))


def maintain_mart(
    runner: StreamRunner, facts: DataFrame, dimensions: Dimensions, mart: MartStore
) -> StreamingQuery:
    """Incrementally refresh the mart for each batch's customers without rereading earlier facts.

    Medians and modes cannot be updated from a mart row alone, so the underlying counts are stored
    in a separate table that each batch adds to.
    """
    counts_table = runner.table(_MART_COUNTS)

    def count_orders(batch_df: DataFrame) -> DataFrame:
        return order_counts(Warehouse(batch_df, dimensions), CUSTOMER)

    def refresh_mart(incoming_df: DataFrame, batch_tag: str) -> None:
        with staged(incoming_df.select(CUSTOMER.id).distinct()) as customer_ids_df:

            def filter_to_batch_customers(df: DataFrame) -> DataFrame:
                return lookup_join(df, customer_ids_df, [CUSTOMER.id], "left_semi")

            totals_df = merge_order_counts(
                filter_to_batch_customers(counts_table.read()).unionByName(incoming_df),
                CUSTOMER,
            )
            # A replayed batch is not counted twice; it reuses the rows written by its first attempt.
            written_df = counts_table.merge(
                build_replacement_changes(customer_ids_df, totals_df), batch_tag
            )
            counts_df = filter_to_batch_customers(
                written_df.where(F.isnotnull("count_order")).drop(ACTION)
            )
            with mart.stage(
                rows_from_counts(counts_df, dimensions[CUSTOMER]), customer_ids_df
            ) as staged_df:
                mart.replace_customers(customer_ids_df, staged_df)

    return runner.start("mart", facts, refresh_mart, count_orders)
