"""Full rebuilds and incremental refreshes of the stored mart.

The mart is always written before the load is logged. A job that fails in between reprocesses the
same delta on its next run. Recomputing a customer is idempotent: it yields the same rows and ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.mart.constraints import count_violations
from stallbook.mart.delta import get_candidate_customer_ids
from stallbook.mart.rows import (
    DELTA_LOAD_TIME,
    MEMBER_LOAD_TIME,
    candidate_rows,
    changed_candidate_rows,
)
from stallbook.mart.store import MartStore
from stallbook.operators.merge import ACTION, INSERTED, KEPT, UPDATED
from stallbook.schemas import CUSTOMER
from stallbook.scratch import materialize, staged
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse

# Status reported by a completed refresh.
REFRESH_STATUS = "increment datamart"


@dataclass(frozen=True)
class RefreshReport:
    """The result of one refresh. ``version`` is the mart table's version before the refresh."""

    mart: MartStore
    version: int
    old_mark: date
    new_mark: date
    delta_orders: int
    delta_customers: int

    def rows(self) -> DataFrame:
        """Return the stored mart with each row labelled 'inserted', 'updated' or 'kept'."""
        return self.mart.rows.read_with_actions(self.version).drop("stored_id")

    def delta_size(self) -> list[Column]:
        """Return the delta's order and customer counts as literal columns."""
        return [
            F.lit(self.delta_orders).cast("long").alias("delta_orders"),
            F.lit(self.delta_customers).cast("long").alias("delta_customers"),
        ]

    def summary(self) -> DataFrame:
        """Return one row with the watermarks, delta size and mart row counts by action."""
        return self.rows().agg(
            F.lit(REFRESH_STATUS).alias("status"),
            F.lit(self.old_mark).alias("old_mark"),
            F.lit(self.new_mark).alias("new_mark"),
            *self.delta_size(),
            *(
                F.count_if(F.col(ACTION) == action).alias(f"{action}_rows")
                for action in (INSERTED, UPDATED, KEPT)
            ),
        )


def _publish(mart: MartStore, candidates: DataFrame, run_date: date) -> None:
    latest_load = candidates.agg(F.max(MEMBER_LOAD_TIME).cast("date"))
    _, (watermark,) = run_concurrently(
        mart.spark, partial(mart.replace_all, candidates), latest_load.first
    )
    mart.log_load(watermark or run_date)


def rebuild_mart(warehouse: Warehouse, mart: MartStore, run_date: date) -> None:
    """Build the mart from the whole warehouse, quarantine invalid rows, and log the load."""
    with mart.stage(candidate_rows(warehouse)) as candidates:
        _publish(mart, candidates, run_date)


def rebuild_mart_if_valid(
    warehouse: Warehouse, mart: MartStore, run_date: date
) -> DataFrame:
    """Rebuild the mart only if every row is valid; otherwise leave the mart and log unchanged.

    Returns the violation count per rule and whether the mart was ``published``.
    """
    with mart.stage(candidate_rows(warehouse)) as candidates:
        violations = materialize(count_violations(candidates))
        all_valid = violations.where(F.col("bad_rows") > 0).isEmpty()
        if all_valid:
            _publish(mart, candidates, run_date)
    return violations.withColumn("published", F.lit(all_valid))


def recompute_customers(
    warehouse: Warehouse, mart: MartStore, customers: DataFrame
) -> None:
    """Recompute all mart rows for the distinct ``customers`` from their full order history."""
    with mart.stage(
        candidate_rows(warehouse.of_customers(customers)), customers
    ) as candidates:
        mart.replace_customers(customers, candidates)


def apply_delta(warehouse: Warehouse, mart: MartStore, run_date: date) -> RefreshReport:
    """Recompute the customers changed since the logged watermark, without logging the load.

    Customers are pre-filtered using only ids and load times, and their history then goes through
    the star join once. The new watermark is the date of the delta's latest dimension load, or
    ``run_date`` if the delta is empty.
    """
    old_watermark = mart.mark()
    version = mart.rows.version()
    with (
        staged(get_candidate_customer_ids(warehouse, old_watermark)) as customer_ids,
        mart.stage(
            changed_candidate_rows(warehouse.of_customers(customer_ids), old_watermark),
            customer_ids,
        ) as candidates,
    ):
        customer_count, order_count, new_watermark = candidates.agg(
            F.count_distinct(CUSTOMER.id),
            F.sum("delta_orders"),
            F.to_date(F.max(DELTA_LOAD_TIME)),
        ).first()
        if customer_count:
            mart.replace_customers(
                candidates.select(CUSTOMER.id).distinct(), candidates
            )
    return RefreshReport(
        mart,
        version,
        old_watermark,
        new_watermark or run_date,
        order_count or 0,
        customer_count,
    )


def refresh_mart(
    warehouse: Warehouse, mart: MartStore, run_date: date
) -> RefreshReport:
    """Incrementally refresh the mart from the warehouse, then log the new watermark."""
    report = apply_delta(warehouse, mart, run_date)
    mart.log_load(report.new_mark)
    return report
