"""Alerts for stalled orders, whose status has not changed for too long.

Each status report is dated from its own row or file, and the clock is injected. An order's alerts
depend only on its own reports and that clock, so they are independent of batching, arrival order
and restarts, and an incorrect date cannot affect other orders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import WindowSpec

from stallbook.functions.keys import folded
from stallbook.functions.status import DONE, STATUSES, progress
from stallbook.operators.joins import union_all
from stallbook.operators.merge import build_replacement_changes
from stallbook.schemas import BIGINT, DATE, TEXT, TIMESTAMP, TableSpec, required
from stallbook.scratch import staged
from stallbook.streaming.runner import StreamRunner

# No further updates are expected after these statuses. All others, e.g. 'on hold', are monitored.
TERMINAL_STATUSES = (DONE, "cancelled")

ORDER_ALERTS = TableSpec(
    "order_alerts",
    required(order_id=BIGINT, event=TEXT, event_date=DATE)
    + required(order_status=TEXT, status_since=DATE, quiet_days=BIGINT),
    merge_key=("order_id",),
)
_REPORTS = TableSpec(
    "order_status_reports",
    required(order_id=BIGINT, order_status=TEXT, day=DATE),
    clustered_by=("order_id",),
)
_CLOCK = TableSpec("order_alerts_clock", required(day=DATE))

STATUS_LOG_ALERTS = replace(ORDER_ALERTS, name="status_log_alerts")
_LOG_REPORTS = replace(
    _REPORTS,
    name="status_log_reports",
    fields=_REPORTS.fields + required(last_seen=TIMESTAMP),
)
_LOG_CLOCK = replace(_CLOCK, name="status_log_alerts_clock")

TABLES = (ORDER_ALERTS, _REPORTS, _CLOCK, STATUS_LOG_ALERTS, _LOG_REPORTS, _LOG_CLOCK)


@dataclass(frozen=True)
class StalledOrderWatch:
    """Maintains ``order_alerts`` as of the date returned by ``today``.

    An alert is 'raised' on the first day an open order has had the same status for more than
    ``patience`` days, and 'cleared' on the day of its next status. Duplicate and stale statuses
    are ignored. An alert is retracted if a late report shows that the status changed in time.
    """

    runner: StreamRunner
    today: Callable[[], date]
    patience: int = 14

    alerts_table: ClassVar[TableSpec] = ORDER_ALERTS
    _reports_table: ClassVar[TableSpec] = _REPORTS
    _clock_table: ClassVar[TableSpec] = _CLOCK

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start monitoring a file stream of ``orders``.

        Each row reports 'created' on its created date and its status on its completion date. If
        the completion date is null, the file's arrival date is used instead.
        """
        arrival_date = F.expr(
            "date(convert_timezone('UTC', _metadata.file_modification_time)) AS landed"
        )
        status_df = orders.select(
            "order_id",
            "order_created_date",
            "order_completion_date",
            "order_status",
            arrival_date,
        )
        return self.runner.start("alerts", status_df, self._take, self._reports)

    def check(self, new_reports: DataFrame | None = None) -> None:
        """Recompute alerts for orders in ``new_reports`` and orders affected by a clock change."""
        today = self.today()
        reports = self.runner.table(self._reports_table).read()
        clock = self.runner.table(self._clock_table)
        (last_checked,) = clock.read().first() or [None]
        affected_dfs = [] if new_reports is None else [new_reports]
        if last_checked not in (None, today):
            date_range = sorted([last_checked, today])
            deadline = F.date_add("day", self.patience + 1)
            affected_dfs.append(
                reports.where(
                    F.col("day").between(*date_range) | deadline.between(*date_range)
                )
            )
        if affected_dfs:
            with staged(
                union_all(affected_dfs).select("order_id").distinct()
            ) as order_ids:
                alerts = self._alerts(
                    reports.join(order_ids, "order_id", "left_semi"), today
                )
                self.runner.table(self.alerts_table).merge(
                    build_replacement_changes(order_ids, alerts)
                )
        if last_checked != today:
            clock.replace(self.runner.spark.range(1).select(F.lit(today).alias("day")))

    def _take(self, reports: DataFrame, tag: str) -> None:
        self.runner.table(self._reports_table).append(reports, tag)
        self.check(reports)

    def _reports(self, batch_df: DataFrame) -> DataFrame:
        created = F.col("order_created_date")
        completed = F.col("order_completion_date")
        status = folded("order_status")
        # A completion date closes an order regardless of its status.
        status = F.when(
            completed.isNull() | status.isin(*TERMINAL_STATUSES), status
        ).otherwise(DONE)
        arrival_date = F.greatest(created, F.least("landed", F.lit(self.today())))
        status_date = F.when(completed.isNull(), arrival_date).otherwise(
            F.greatest(created, completed)
        )
        reports = F.stack(F.lit(2), F.lit(STATUSES[0]), created, status, status_date)
        return _get_earliest_reports(
            batch_df.select("order_id", reports.alias("order_status", "day"))
        )

    def _news(self, reports: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return the status transitions and the window that sequences them within each order."""
        rank = _status_rank()
        window = Window.partitionBy("order_id").orderBy("day", *_status_sort_keys())
        max_prior_rank = F.zeroifnull(
            F.max(rank).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        is_transition = (max_prior_rank < len(STATUSES)) & (
            (rank == 0) | (rank > max_prior_rank)
        )
        return (
            _get_earliest_reports(reports)
            .withColumn("is_news", is_transition)
            .where("is_news"),
            window,
        )

    def _alerts(self, reports: DataFrame, today: date) -> DataFrame:
        transitions, window = self._news(reports.where(F.col("day") <= today))
        return (
            transitions.withColumns(
                {
                    "deadline": F.date_add("day", self.patience + 1),
                    "next_day": F.lead("day").over(window),
                    "next_status": F.lead("order_status").over(window),
                }
            )
            .where(
                ~_is_terminal_status()
                & (F.coalesce("next_day", F.lit(today)) >= F.col("deadline"))
            )
            .selectExpr(
                "order_id",
                "day AS status_since",
                "stack(2, 'raised', deadline, order_status, 'cleared', next_day, next_status)"
                " AS (event, event_date, order_status)",
            )
            .where(F.isnotnull("event_date"))
            .withColumn("quiet_days", F.datediff("event_date", "status_since"))
        )


class StatusLogMonitor(StalledOrderWatch):
    """Maintains ``status_log_alerts`` from a source with timestamped statuses.

    Event times distinguish late reports from status regressions, so every status change counts as
    a transition: resuming after a hold resets the timer, and reopened orders are monitored again.
    """

    alerts_table = STATUS_LOG_ALERTS
    _reports_table = _LOG_REPORTS
    _clock_table = _LOG_CLOCK

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start monitoring the status log stream ``orders``. Incomplete reports are ignored."""
        return self.runner.start("log_alerts", orders, self._take, self._reports)

    def _reports(self, batch_df: DataFrame) -> DataFrame:
        status = folded("order_status")
        day = F.col("status_dttm").cast("date")
        reports = batch_df.groupBy(
            "order_id", status.alias("order_status"), day.alias("day")
        )
        return reports.agg(F.max("status_dttm").alias("last_seen")).dropna()

    def _news(self, reports: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return each order's end-of-day status on days it changed, and the per-order window."""
        status = F.col("order_status")
        daily_statuses = reports.groupBy("order_id", "day").agg(
            (F.min(status) != F.max(status)).alias("changed"),
            F.max_by(status, F.struct("last_seen", *_status_sort_keys())).alias(
                "order_status"
            ),
        )
        window = Window.partitionBy("order_id").orderBy("day")
        is_transition = F.col("changed") | ~status.eqNullSafe(
            F.lag(status).over(window)
        )
        return (
            daily_statuses.withColumn("is_news", is_transition).where("is_news"),
            window,
        )


def _is_terminal_status() -> Column:
    return F.col("order_status").isin(*TERMINAL_STATUSES)


def _status_rank() -> Column:
    return F.when(_is_terminal_status(), len(STATUSES)).otherwise(progress())


def _status_sort_keys() -> list[Column]:
    """Return tie-breakers for simultaneous statuses: open first, then unknown, then terminal."""
    return [
        _is_terminal_status(),
        _status_rank() == 0,
        _status_rank(),
        F.col("order_status"),
    ]


def _get_earliest_reports(reports: DataFrame) -> DataFrame:
    return (
        reports.dropna()
        .groupBy("order_id", "order_status")
        .agg(F.min("day").alias("day"))
    )
