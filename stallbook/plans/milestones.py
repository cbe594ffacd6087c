"""The fulfilment fact table: when each order reached each status, and the time spent in it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.status import DONE, STATUSES, UNFINISHED, progress

_SECONDS_PER_DAY = 86_400


def compute_milestones(status_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per order from the status events before ``as_of``, ignoring any with nulls.

    A status lasts until the order's next event, or until ``as_of`` for the last one. Events with
    the same timestamp are sorted in lifecycle order, with unknown statuses just before 'done'. An
    order is ``reopened`` if it returns to an unfinished status after being done.

    Events are pre-aggregated by order and day to mitigate skew, so even an order id with a large
    share of all events is spread across partitions.
    """
    status = F.col("order_status")
    time = F.col("status_dttm")
    milestone_cols = {name: f"{name.replace(' ', '_')}_dttm" for name in STATUSES}
    duration_cols = {name: f"days_{name.replace(' ', '_')}" for name in UNFINISHED}
    sort_key = F.struct(time, status == DONE, progress() == 0, progress(), status)

    def seconds_in_status(end: Column, status_name: str) -> Column:
        return F.zeroifnull(
            F.when(status == status_name, end - time).cast("decimal(24,6)")
        )

    daily_summary = (
        status_log.select("order_id", status, time)
        .dropna()
        .where(time < timestamp_literal(as_of))
        .distinct()
        .withColumn("day", time.cast("date"))
        .withColumn(
            "end",
            F.lead(time).over(Window.partitionBy("order_id", "day").orderBy(sort_key)),
        )
        .groupBy("order_id", "day")
        .agg(
            F.min(time).alias("first_report"),
            F.max(time).alias("status_dttm"),
            F.max_by(status, sort_key).alias("order_status"),
            F.max(F.when(status.isin(UNFINISHED), time)).alias("last_unfinished"),
            *(
                F.min(F.when(status == name, time)).alias(column)
                for name, column in milestone_cols.items()
            ),
            *(
                F.sum(seconds_in_status(F.col("end"), name)).alias(column)
                for name, column in duration_cols.items()
            ),
        )
    )
    next_event_time = F.lead("first_report").over(
        Window.partitionBy("order_id").orderBy("day")
    )
    seconds = {
        column: F.col(column) + seconds_in_status(F.col("end"), name)
        for name, column in duration_cols.items()
    }
    reopened = F.max("last_unfinished") > F.min(milestone_cols[DONE])
    return (
        daily_summary.withColumn(
            "end", F.coalesce(next_event_time, timestamp_literal(as_of))
        )
        .groupBy("order_id")
        .agg(
            *(F.min(column).alias(column) for column in milestone_cols.values()),
            F.max_by(status, "day").alias("current_status"),
            *(
                (F.sum(s).cast("double") / _SECONDS_PER_DAY).alias(column)
                for column, s in seconds.items()
            ),
            F.coalesce(reopened, F.lit(False)).alias("reopened"),
        )
    )
