"""Generate surrogate ids without a single-task bottleneck, and validate them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.bitmaps import bitmap_agg, bitmap_block
from stallbook.schemas import TableSpec
from stallbook.scratch import staged

# monotonically_increasing_id has a row counter in this many low bits and the partition id above.
_COUNTER_BITS = 33


@contextmanager
def staged_with_ids(
    rows: DataFrame,
    id_column: str,
    key: Sequence[str],
    last_id: int,
    eligible: str = "true",
) -> Iterator[DataFrame]:
    """Stage ``rows``, assigning sequential ids after ``last_id`` to ``eligible`` rows without one.

    Rows are numbered within each partition as it is written, ordered by the unique ``key`` so task
    retries are deterministic. Each partition is then offset by the counts of preceding partitions.
    This requires no shuffle and leaves no gaps.
    """
    if id_column not in rows.columns:
        rows = rows.withColumn(id_column, F.lit(None).cast("long"))
    needs_id = F.isnull(id_column) & F.expr(eligible)
    serial = F.when(needs_id, F.monotonically_increasing_id())
    with staged(
        rows.sortWithinPartitions(~needs_id, *key).withColumn("_serial", serial)
    ) as staged_df:
        partition_expr = f"int(shiftright(_serial, {_COUNTER_BITS}))"
        new_df = staged_df.where("_serial IS NOT NULL")
        counts = dict(new_df.groupBy(F.expr(partition_expr)).count().collect())
        preceding_counts = (
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0))
        )
        start_ids = ", ".join(
            f"{start_id}L"
            for start_id in accumulate(preceding_counts, initial=last_id + 1)
        )
        new_id = F.expr(
            f"array({start_ids})[{partition_expr}] + _serial % {1 << _COUNTER_BITS}"
        )
        yield staged_df.withColumn(id_column, F.coalesce(id_column, new_id)).drop(
            "_serial"
        )


def greatest_ids(rows: DataFrame, *columns: str) -> dict[str, int]:
    """Return the maximum of each id column, with a lower bound of 0."""
    max_ids = rows.agg(*map(F.max, columns)).first()
    return {column: max(value or 0, 0) for column, value in zip(columns, max_ids)}


def require_unique_ids(
    rows: DataFrame, spec: TableSpec, is_taken: Column | None = None
) -> dict[str, int]:
    """Raise ``ValueError`` if an id is null, duplicated or already used according to ``is_taken``.

    Returns the :func:`greatest_ids` of the table's id columns, computed in the same pass.
    Ids are shuffled as bitmaps: a block with more rows than set bits contains a duplicate.
    """
    any_taken = F.bool_or(F.lit(False) if is_taken is None else is_taken)
    measures = F.count("*").alias("_rows"), any_taken.alias("_taken")

    def is_invalid(distinct_count: Column | int) -> Column:
        return F.isnull(spec.id) | (F.col("_rows") > distinct_count) | F.col("_taken")

    blocks = rows.groupBy(bitmap_block(spec.id)).agg(
        bitmap_agg(spec.id),
        *measures,
        *(F.max(column).alias(column) for column in spec.ids),
    )
    any_invalid = F.bool_or(is_invalid(F.bit_count("_bits")))
    has_conflict, *max_ids = blocks.agg(any_invalid, *map(F.max, spec.ids)).first()
    if has_conflict:
        conflicts = rows.groupBy(spec.id).agg(*measures).where(is_invalid(1))
        (conflict,) = conflicts.agg(F.max(F.struct("_rows", spec.id))).first()
        raise ValueError(
            f"{conflict[0]} {spec.name} rows have the id {conflict[1]}, which is not free"
        )
    return {column: max(value or 0, 0) for column, value in zip(spec.ids, max_ids)}
