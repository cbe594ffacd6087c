"""Storage for the mart's three tables: published rows, quarantined rows and the load log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.mart.constraints import IS_VALID, check_constraints, split_valid
from stallbook.operators.ids import staged_with_ids
from stallbook.operators.merge import (
    ACTION,
    INSERTED,
    UPDATED,
    build_replacement_changes,
)
from stallbook.schemas import LOAD_LOG, LOAD_TIME, MART, MART_QUARANTINE
from stallbook.session import run_concurrently, small_tasks
from stallbook.sources.tables import Table

# Watermark used when the load log is empty; it predates every load.
INITIAL_WATERMARK = date(1900, 1, 1)


def _with_stored_ids(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add existing ids from ``stored_df`` to ``df``, matching on customer and period.

    ``df`` is partitioned by customer, so periods are compared with a range condition. An equality
    would shuffle the wide rows by period and scatter each customer's months, which only compress
    well when co-located.
    """
    stored_ids = stored_df.selectExpr(
        "customer_id AS _customer", "report_period AS _period", MART.id
    )
    join_condition = F.expr(
        "customer_id = _customer AND report_period BETWEEN _period AND _period"
    )
    return df.join(stored_ids, join_condition, "left").drop("_customer", "_period")


class MartStore:
    """The customer mart tables stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows = Table(spark, folder, MART)
        self.quarantine = Table(spark, folder, MART_QUARANTINE)
        self.log = Table(spark, folder, LOAD_LOG)

    def set_up(self) -> None:
        """Drop and recreate all three tables.

        The log is reset first so that an emptied mart is never left with a stale watermark.
        """
        self.log.create()
        run_concurrently(self.spark, self.rows.create, self.quarantine.create)

    def mark(self) -> date:
        """Return the watermark. The next refresh reads changes from the start of this date."""
        (watermark,) = self.log.read().agg(F.max(LOAD_TIME)).first()
        return watermark or INITIAL_WATERMARK

    def log_load(self, day: date) -> None:
        """Log ``day`` as a watermark: the mart includes everything loaded before it."""
        next_id = F.coalesce(F.max("id"), F.lit(0)) + 1
        self.log.append(
            self.log.read().agg(next_id.alias("id"), F.lit(day).alias(LOAD_TIME))
        )

    @contextmanager
    def stage(
        self, candidates: DataFrame, of: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Validate ``candidates``, assign ids to valid rows, and stage the result for publishing.

        If ``of`` lists the distinct customers being replaced, their existing periods keep their ids.
        """
        df = check_constraints(candidates)
        business_key = list(MART.business_key)
        if of is not None:
            stored_df = self.rows.read().join(of, list(MART.merge_key), "left_semi")
            action = F.when(F.isnull(MART.id), INSERTED).otherwise(UPDATED)
            df = _with_stored_ids(df, stored_df).withColumn(ACTION, action)
        last_id = self.rows.last_id()
        with small_tasks(df), staged_with_ids(
            df, MART.id, business_key, last_id, IS_VALID
        ) as staged_df:
            yield staged_df

    def replace_all(self, staged_df: DataFrame) -> None:
        """Overwrite the mart with the valid rows of ``staged_df`` and the quarantine with the rest.

        The mart is written first, so both tables are unchanged if its ids fail validation.
        """
        valid_df, invalid_df = split_valid(staged_df)
        self.rows.replace(valid_df)
        self.quarantine.replace(invalid_df)

    def replace_customers(self, customers: DataFrame, staged_df: DataFrame) -> None:
        """Replace all rows for the distinct ``customers`` without rewriting other customers' rows.

        Rows that become invalid move to the quarantine; rows that become valid move to the mart.
        """
        valid_df, invalid_df = split_valid(staged_df)
        customer_ids = customers.select(*MART.merge_key)
        self.rows.merge(build_replacement_changes(customer_ids, valid_df))
        self.quarantine.merge(
            build_replacement_changes(customer_ids, invalid_df.drop(ACTION))
        )
