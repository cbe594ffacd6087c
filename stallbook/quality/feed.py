"""Checks for conflicting feed records, which a load resolves by keeping one record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import GENERIC_KEY_COLUMNS, complete, generic_key_columns
from stallbook.functions.money import total
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import max_row_per_key
from stallbook.schemas import DIMENSIONS, FACT, ORDER_KEY, Dimension
from stallbook.sources.feeds import SOURCES, accepted


def get_member_versions(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct versions of each member in the feed, including incomplete keys."""
    return feed.select(*dimension.business_key, *dimension.attributes).distinct()


def find_conflicting_members(feed: DataFrame) -> DataFrame:
    """Return business keys with conflicting attribute values, across all dimensions."""
    member_structs = (
        F.struct(
            F.lit(spec.member).alias("dimension"),
            *generic_key_columns(spec),
            complete(spec.business_key).alias("complete"),
            F.array(
                *(F.col(column).cast("string") for column in spec.attributes)
            ).alias("version"),
        )
        for spec in DIMENSIONS
    )
    key = ["dimension", *GENERIC_KEY_COLUMNS]
    return (
        feed.select("order_created_date", F.inline(F.array(*member_structs)))
        .where("complete")
        .groupBy(*key, "version")
        .agg(F.count("*").alias("rows"), F.max("order_created_date").alias("latest"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("versions"),
            F.sum("rows").alias("feed_rows"),
            F.max("latest").alias("last_order_date"),
        )
        .where(F.col("versions") > 1)
    )


def find_fact_key_collisions(feed: DataFrame) -> DataFrame:
    """Return fact keys shared by multiple feed rows, with the state that a load would keep."""
    # Most keys are unique, so prefilter on hash counts before grouping by the wide composite key.
    hashed_rows = accepted(feed).withColumn("key_hash", F.xxhash64(*ORDER_KEY))
    duplicate_hashes = hashed_rows.groupBy("key_hash").count().where("count > 1")
    candidate_keys = max_row_per_key(
        lookup_join(hashed_rows, duplicate_hashes, ["key_hash"], "left_semi"),
        ORDER_KEY,
        FACT.attributes,
        F.count("*").alias("feed_rows"),
        F.count_distinct("order_id").alias("source_order_ids"),
        F.count_distinct(F.struct(*FACT.attributes)).alias("states"),
    )
    return candidate_keys.where(F.col("feed_rows") > 1)


def compute_source_overlap(source_rows: DataFrame) -> DataFrame:
    """Aggregate orders by the exact set of sources they appear in. Requires a ``source`` column."""
    state = F.struct(*FACT.attributes)
    source_labels = (
        F.when(F.bool_or(F.col("source") == source.number), str(source.number))
        for source in SOURCES
    )
    return (
        accepted(source_rows)
        .groupBy(*ORDER_KEY)
        .agg(
            F.concat_ws("+", *source_labels).alias("sources"),
            (F.min(state) != F.max(state)).alias("disputed"),
        )
        .groupBy("sources")
        .agg(
            F.count("*").alias("orders"),
            total().alias("order_value"),
            F.count_if("disputed").alias("disputed_orders"),
        )
    )
