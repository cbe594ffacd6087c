"""Select the top-ranked rows per group, reducing each group map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the ``order_by`` values of the maximum row per key, plus any extra ``measures``.

    Rows are compared column by column. Strings compare by code point and nulls rank lowest.
    """
    max_rows = df.groupBy(*key).agg(
        F.max(F.struct(*order_by)).alias("_best"), *measures
    )
    return max_rows.select("*", "_best.*").drop("_best")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values; ties go to the smallest."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(F.negative(count_col), value_col))
    )[value_col]


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies a limit of up to 1,000 within each task before the shuffle, so a large group
    is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(position_col, row_number).where(F.col(position_col) <= limit)
