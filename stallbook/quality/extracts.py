"""Data quality checks for raw extracts: column profiling and join integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import complete, concat_matching_names
from stallbook.operators.joins import lookup_join, union_all
from stallbook.schemas import BIGINT, ORDER_KEY, TEXT, TableSpec
from stallbook.sources.feeds import (
    SOURCES,
    SOURCES_WITH_LOOKUPS,
    Extracts,
    Source,
    union_sources,
)


def _with_match_counts(extracts: Extracts, source: Source) -> DataFrame:
    """Return a source's orders with a match count column per lookup table, null if unmatched."""
    orders = extracts[source.orders.name]
    for spec in source.lookups:
        counts = (
            extracts[spec.name]
            .groupBy(*spec.business_key)
            .agg(F.count("*").alias(spec.name))
        )
        orders = lookup_join(orders, counts, spec.business_key, "left")
    return orders


def orphan_orders(extracts: Extracts) -> DataFrame:
    """Return orders that a load drops for having no match in the lookups listed in ``missing``."""

    def find_orphans(source: Source) -> DataFrame:
        lookups = sorted(spec.name for spec in source.lookups)
        return (
            _with_match_counts(extracts, source)
            .where(~complete(lookups))
            .select(
                F.lit(source.number).alias("source"),
                "order_id",
                "order_created_date",
                "craftsman_id",
                "product_id",
                "customer_id",
                concat_matching_names({name: F.isnull(name) for name in lookups}).alias(
                    "missing"
                ),
            )
        )

    return union_all(map(find_orphans, SOURCES_WITH_LOOKUPS))


def find_duplicate_lookup_keys(extracts: Extracts) -> DataFrame:
    """Return duplicate lookup keys with counts of rows, distinct versions and affected orders."""

    def find_duplicates(source: Source, spec: TableSpec) -> DataFrame:
        key = list(spec.business_key)
        duplicates = (
            extracts[spec.name]
            .where(complete(key))
            .groupBy(*spec.columns)
            .count()
            .groupBy(*key)
            .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
            .where(F.col("copies") > 1)
        )
        order_counts = extracts[source.orders.name].groupBy(*key).count()
        return duplicates.join(order_counts, key, "left").select(
            F.lit(spec.name).alias("table_name"),
            *(
                column if column in key else F.lit(None).cast(BIGINT).alias(column)
                for column in ("product_id", "craftsman_id", "customer_id")
            ),
            "copies",
            "versions",
            F.coalesce("count", F.lit(0)).alias("order_rows"),
        )

    return union_all(
        find_duplicates(source, spec) for source in SOURCES for spec in source.lookups
    )


def reconcile_row_counts(extracts: Extracts) -> DataFrame:
    """Count each source's rows at every step from the raw order table to the fact keys.

    Joined row counts are computed by multiplying match counts, which avoids join fan-out.
    """

    def count_joined_rows(source: Source) -> DataFrame:
        match_count = reduce(
            mul, (F.col(spec.name) for spec in source.lookups), F.lit(1)
        )
        return _with_match_counts(extracts, source).agg(
            F.lit(source.number).alias("source"),
            F.count("*").alias("raw_rows"),
            F.count_if(match_count.isNull()).alias("orphan_rows"),
            F.sum(match_count).alias("joined_rows"),
        )

    key_counts = (
        union_sources(extracts)
        .distinct()
        .groupBy(
            "source", F.when(complete(ORDER_KEY), F.struct(*ORDER_KEY)).alias("key")
        )
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("distinct_rows"),
            F.sum(F.when(F.isnull("key"), F.col("count"))).alias("rejected_rows"),
            F.count("key").alias("fact_keys"),
        )
    )
    return (
        union_all(map(count_joined_rows, SOURCES))
        .join(key_counts, "source", "left")
        .fillna(0)
    )


def profile_columns(extracts: Extracts) -> DataFrame:
    """Compute null and exact distinct counts for every column.

    String columns also get counts of padded and empty values, and their maximum length. Each
    table is scanned once and unpivoted to one row per cell, so all columns share one shuffle.
    """

    def unpivot(
        df: DataFrame, table_name: str, exprs: Sequence[str], weight: int
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', {field.dataType == TEXT}, CAST({expr} AS STRING)"
            for field, expr in zip(extracts[table_name].schema, exprs)
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(exprs)}, {stack_args}) AS (column_name, is_text, value)",
            f"{weight} AS weight",
        )

    cell_dfs = []
    for table_name, df in extracts.items():
        cell_dfs.append(unpivot(df, table_name, df.columns, weight=1))
        # Add a zero-weight placeholder row so that an empty table's columns are still profiled.
        placeholder = df.sparkSession.range(1, numPartitions=1)
        cell_dfs.append(
            unpivot(placeholder, table_name, ["NULL"] * len(df.columns), weight=0)
        )

    key = ["table_name", "column_name", "is_text"]
    value_counts = (
        union_all(cell_dfs).groupBy(*key, "value").agg(F.sum("weight").alias("rows"))
    )
    value, is_text = F.col("value"), F.col("is_text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        value_counts.groupBy(*key)
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.when(is_text, count_rows_where(value != F.trim(value))).alias(
                "padded_rows"
            ),
            F.when(is_text, count_rows_where(value == "")).alias("empty_rows"),
            F.when(is_text, F.max(F.length(value))).alias("max_length"),
        )
        .drop("is_text")
    )
