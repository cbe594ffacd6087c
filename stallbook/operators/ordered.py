"""Running totals, exact medians and sequence generation for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.scratch import materialize

_NUMBERS_PER_BLOCK = 10_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of ``amounts`` over ``order_by``, which must be unique per group.

    Adds ``<name>``, the sum up to and including the row, and ``<name>_total``, the group total.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, and each partition is offset by the subtotals of the preceding ones. The partitioned
    data is materialized because the range boundaries are sampled and would otherwise differ
    between the two passes.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": F.struct(*group_by) if group_by else F.lit(0),
                "_slice": F.spark_partition_id(),
                **amounts,
            }
        )
    )
    partition_key = ["_group", "_slice"]
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*partition_key).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = subtotals.select(
        *partition_key,
        *(
            F.sum(name).over(preceding_window).alias(f"_start_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.coalesce(f"_start_{name}", F.lit(0)) + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        partitioned.join(offsets, partition_key)
        .withColumns(sums)
        .drop(*partition_key, *(f"_start_{name}" for name in amounts))
    )


def _median_from_ranks(value_col: str) -> Column:
    """Return an aggregate that averages the two middle values by cumulative count (``_rank``)."""
    lower, upper = (
        f"min(if(2 * _rank {op} _rank_total, {value_col}, NULL))" for op in (">=", ">")
    )
    return F.expr(f"({lower} + {upper}) / 2")


def histogram_median(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    *measures: Column,
) -> DataFrame:
    """Compute each group's ``median`` of ``value_col`` weighted by ``count_col``, and ``measures``.

    The median ignores nulls. Each group's histogram is sorted in one task, so use this for
    low-cardinality values such as days. With many small groups it is several times faster than
    Spark's ``median``, which builds and serializes a hash map per group.
    """
    window = Window.partitionBy(*group_by).orderBy(value_col)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col(count_col)))
    ranks = {
        name: non_null_count.over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in (
            ("_rank", Window.currentRow),
            ("_rank_total", Window.unboundedFollowing),
        )
    }
    grouped = histogram.withColumns(ranks).groupBy(*group_by)
    return grouped.agg(_median_from_ranks(value_col).alias("median"), *measures)


def exact_median(
    df: DataFrame, group_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's exact median of ``value`` at any cardinality, ignoring nulls."""
    counts = (
        df.where(value.isNotNull()).groupBy(*group_by, value.alias("_value")).count()
    )
    ranked = running_totals(counts, ["_value"], {"_rank": F.col("count")}, group_by)
    return ranked.groupBy(*group_by).agg(_median_from_ranks("_value").alias(output_col))


def explode_sequence(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to ``count_col``, which must be positive.

    Long sequences are split into blocks and repartitioned across the cluster before being exploded.
    """
    block_starts = F.sequence(F.lit(1), count_col, F.lit(_NUMBERS_PER_BLOCK))
    block = F.sequence(
        "_start", F.least(count_col, F.col("_start") + (_NUMBERS_PER_BLOCK - 1))
    )
    return (
        df.withColumn("_start", F.explode(block_starts))
        .repartition(*df.columns, "_start")
        .withColumn(output_col, F.explode(block))
        .drop("_start")
    )
