"""Keyed merge operators. Each returns only the affected rows, tagged with an ``action``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import left_join_stored
from stallbook.schemas import TableSpec

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REMOVED = "removed"
KEPT = "kept"


def upsert_outcomes(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, changed_only: bool = False
) -> DataFrame:
    """Compute the per-row outcome of upserting ``incoming`` into ``stored``.

    ``incoming`` must have one row per business key. Every matched stored row is marked 'updated'
    and takes the incoming attributes, with its previous values in ``old``. With ``changed_only``,
    it is marked 'unchanged' if the attributes are equal. New keys are marked 'inserted' and have
    no id yet.
    """
    key = spec.business_key
    attributes = spec.attributes
    joined = left_join_stored(
        incoming.select(*key, *attributes),
        stored.select(*key, spec.id, F.struct(*attributes).alias("old")),
        key,
    )
    row_id, old = (F.col("stored")[name].alias(name) for name in (spec.id, "old"))
    action = F.lit(UPDATED)
    if changed_only:
        action = F.when(old == F.struct(*attributes), UNCHANGED).otherwise(action)
    action = F.when(F.isnull("stored"), INSERTED).otherwise(action)
    return joined.select(row_id, old, *key, *attributes, action.alias(ACTION))


def overwritten_values(outcomes: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode ``outcomes`` to one row per changed attribute, with old and new values as strings."""
    column_changes = (
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id).alias("row_id"),
            F.lit(column).alias("column_name"),
            F.col("old")[column].cast("string").alias("old_value"),
            F.col(column).cast("string").alias("new_value"),
        )
        for column in spec.attributes
    )
    updated = outcomes.where(F.col(ACTION) == UPDATED).select(
        "*", F.inline(F.array(*column_changes))
    )
    return updated.where(~F.equal_null("old_value", "new_value"))


def build_replacement_changes(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a change set that replaces all stored rows matching the merge ``keys`` with ``rows``.

    If ``rows`` has no ``action`` column, the action defaults to 'inserted'.
    """
    if ACTION not in rows.columns:
        rows = rows.withColumn(ACTION, F.lit(INSERTED))
    return rows.unionByName(
        keys.withColumn(ACTION, F.lit(REMOVED)), allowMissingColumns=True
    )
