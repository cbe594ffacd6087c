"""Exact deduplication of wide, mostly unique rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.projections import select_once
from stallbook.scratch import staged

MAX_BROADCAST_HASHES = 2_000_000


@contextmanager
def staged_distinct(
    rows: DataFrame, origins: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the equivalent of ``rows.distinct()``, valid only inside the ``with`` block.

    A row whose hash occurs once is unique and skips the shuffle. Only the remaining rows are
    compared in full. Falls back to ``distinct()`` if too many hashes repeat to broadcast them.

    If ``rows`` is expensive to compute, pass ``origins`` to count the hashes on instead. It must
    have a subset of the columns, and contain the values of every duplicated row at least twice.
    """
    origins = rows if origins is None else origins
    row_hash = F.xxhash64(*origins.columns)
    hash_counts = origins.groupBy(row_hash.alias("_hash")).count()
    with staged(hash_counts.where("count > 1").select("_hash")) as duplicate_hashes:
        if duplicate_hashes.count() > MAX_BROADCAST_HASHES:
            yield rows.distinct()
            return
        projected = select_once(rows, *rows.columns)
        unique_rows, possible_duplicates = (
            projected.join(
                F.broadcast(duplicate_hashes), row_hash == F.col("_hash"), how
            )
            for how in ("left_anti", "left_semi")
        )
        yield unique_rows.unionByName(possible_duplicates.distinct())
