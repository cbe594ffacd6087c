"""Derive dimension members and facts from feed rows: deduplication and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.keys import (
    GENERIC_KEY_COLUMNS,
    complete,
    business_key_hash,
    generic_key_columns,
)
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.ordered import running_totals
from stallbook.operators.ranking import max_row_per_key
from stallbook.schemas import DIMENSIONS, FACT, Dimension
from stallbook.sources.warehouse import Dimensions


def deduplicate_members(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest order's attributes per complete business key; ties go to the greatest."""
    key = dimension.business_key
    order_by = ["order_created_date", *dimension.attributes]
    return max_row_per_key(feed.where(complete(key)), key, order_by)


def resolve_surrogate_keys(feed: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace source member ids with surrogate keys, or null where the business key has no match.

    A key that is duplicated in a dimension resolves to its smallest id. Source ids are preserved
    as ``source_craftsman_id`` and so on. The joins use business key hashes, so the key strings are
    not shuffled unless the caller selects them.
    """
    df = feed.withColumnsRenamed({spec.id: f"source_{spec.id}" for spec in DIMENSIONS})
    hash_cols = {spec: f"_{spec.member}_key" for spec in DIMENSIONS}
    df = df.withColumns(
        {name: business_key_hash(spec) for spec, name in hash_cols.items()}
    )
    for spec, name in hash_cols.items():
        members = dimensions[spec].groupBy(business_key_hash(spec).alias(name))
        df = lookup_join(
            df, members.agg(F.min(spec.id).alias(spec.id)), [name], "left"
        ).drop(name)
    return df


def deduplicate_facts(resolved: DataFrame) -> DataFrame:
    """Keep one row per complete fact key, by latest completion and then greatest status.

    ``feed_rows`` holds the number of input rows with that key.
    """
    key = FACT.business_key
    return max_row_per_key(
        resolved.where(complete(key)),
        key,
        FACT.attributes,
        F.count("*").alias("feed_rows"),
    )


def assign_sequential_ids(feed: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Assign ids to new business keys in key order, continuing from each dimension's maximum id."""

    def build_member_key(spec: Dimension) -> Column:
        key = F.struct(
            F.lit(spec.member).alias("dimension"), *generic_key_columns(spec)
        )
        return F.when(complete(spec.business_key), key).alias("key")

    feed_keys = feed.select(
        F.explode(F.array(*map(build_member_key, DIMENSIONS))).alias("key")
    )
    stored_keys = (df.select(build_member_key(spec)) for spec, df in dimensions.items())
    new_keys = (
        feed_keys.withColumn("stored", F.lit(False))
        .union(union_all(stored_keys).withColumn("stored", F.lit(True)))
        .where(F.isnotnull("key"))
        .select("key.*", "stored")
        .groupBy("dimension", *GENERIC_KEY_COLUMNS)
        .agg(F.bool_or("stored").alias("stored"))
        .where("NOT stored")
    )
    last_id = F.coalesce(
        *(
            F.when(F.col("dimension") == spec.member, df.agg(F.max(spec.id)).scalar())
            for spec, df in dimensions.items()
        ),
        F.lit(0),
    )
    numbered = running_totals(
        new_keys, GENERIC_KEY_COLUMNS, {"position": F.lit(1)}, ["dimension"]
    )
    return numbered.select(
        "dimension", (last_id + F.col("position")).alias("new_id"), *GENERIC_KEY_COLUMNS
    )
