"""Simulate recovery from an interrupted load. Run this on a copy of the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.operators.joins import union_all
from stallbook.plans.load import WarehouseLoader, load_warehouse
from stallbook.schemas import LOAD_TIME, WAREHOUSE_TABLES
from stallbook.sources.feeds import Extracts
from stallbook.sources.warehouse import WarehouseStore


def _count_table_rows(
    store: WarehouseStore, run: int, load_time: datetime
) -> DataFrame:
    counts = [
        F.count("*").alias("total_rows"),
        F.count_if(F.col(LOAD_TIME) == timestamp_literal(load_time)).alias(
            "stamped_rows"
        ),
    ]
    table_counts = (
        store.table(spec).read().agg(F.lit(spec.name).alias("table_name"), *counts)
        for spec in WAREHOUSE_TABLES
    )
    return union_all(table_counts).withColumn("run", F.lit(run))


def simulate_load_restart(
    extracts: Extracts, store: WarehouseStore, load_time: datetime
) -> DataFrame:
    """Run the load three times and return each table's row counts after each run.

    The counts cover all rows, new rows and rows stamped with ``load_time``. Run 1 stops after the
    dimension merges, run 2 restarts from the beginning and completes, and run 3 repeats the load.
    """
    run_counts = [_count_table_rows(store, 0, load_time)]

    WarehouseLoader.stage(extracts, store, load_time).merge_dimensions()
    run_counts.append(_count_table_rows(store, 1, load_time))

    for run in (2, 3):
        reopened_store = WarehouseStore.open(store.spark, store.folder)
        load_warehouse(extracts, reopened_store, load_time)
        run_counts.append(_count_table_rows(reopened_store, run, load_time))

    previous_total = F.lag("total_rows").over(
        Window.partitionBy("table_name").orderBy("run")
    )
    return (
        union_all(run_counts)
        .withColumn("new_rows", F.col("total_rows") - previous_total)
        .where(F.col("run") > 0)
        .select("run", "table_name", "total_rows", "new_rows", "stamped_rows")
    )
