"""Merge overlapping or nearby date ranges (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_close_ranges(
    ranges: DataFrame, key: str, max_gap_days: int, *measures: Column
) -> DataFrame:
    """Merge each key's ``first_date`` to ``last_date`` ranges at most ``max_gap_days`` apart.

    All ranges for a key go to one task, so pre-aggregate raw events to one range per day.
    """
    window = Window.partitionBy(key).orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "_starts", F.datediff("first_date", prev_max_end) > max_gap_days
        )
        .withColumn("_run", F.count_if("_starts").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *measures,
        )
        .drop("_run")
    )
