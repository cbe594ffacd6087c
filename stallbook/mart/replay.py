"""Refresh sequences for backfilling past run dates and simulating a restart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import total
from stallbook.mart.refresh import apply_delta, refresh_mart
from stallbook.mart.store import MartStore
from stallbook.operators.joins import union_all
from stallbook.schemas import LOAD_TIME
from stallbook.sources.warehouse import Warehouse


def _mart_totals() -> list[Column]:
    return [
        F.count("*").alias("mart_rows"),
        F.coalesce(F.sum("count_order"), F.lit(0)).alias("total_orders"),
        total("customer_money_spend").alias("total_spend"),
    ]


def replay_refreshes(
    warehouse: Warehouse, mart: MartStore, run_dates: Sequence[date]
) -> DataFrame:
    """Run one refresh per date, using the warehouse as of the start of that date.

    Returns one row per run with its delta size, logged watermark and resulting mart totals.
    """
    summaries = []
    for run_date in sorted(run_dates):
        report = refresh_mart(warehouse.as_of(run_date), mart, run_date)
        summaries.append(
            mart.rows.read().agg(
                F.lit(run_date).alias("run_date"),
                *report.delta_size(),
                F.lit(report.new_mark).alias("logged_date"),
                *_mart_totals(),
            )
        )
    return union_all(summaries)


def simulate_refresh_restart(
    warehouse: Warehouse, mart: MartStore, run_date: date
) -> DataFrame:
    """Refresh three times and summarize the stored mart and load log after each run.

    Run 1 stops before logging the load. Runs 2 and 3 complete, using only persisted state.
    """
    summaries = []
    for run_number, job in enumerate(
        (apply_delta, refresh_mart, refresh_mart), start=1
    ):
        job(warehouse, mart, run_date)
        log_stats = mart.log.read().agg(
            F.struct(
                F.count("*").alias("log_rows"),
                F.max(LOAD_TIME).alias("latest_log_date"),
            )
        )
        totals = mart.rows.read().agg(F.lit(run_number).alias("run"), *_mart_totals())
        summaries.append(totals.withColumn("log", log_stats.scalar()))
    return union_all(summaries).select("*", "log.*").drop("log")
