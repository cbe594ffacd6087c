"""Bitmap-encoded sets of surrogate ids. Ids are dense, so each row packs up to 64 of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BITMAPS = 2_000_000


def bitmap_block(id_column: str) -> Column:
    """Return the index of the block of 64 consecutive ids containing each id, as ``_block``."""
    return F.shiftright(id_column, 6).alias("_block")


def bitmap_agg(id_column: str) -> Column:
    """Aggregate a block's ids into the bitmap ``_bits``, with one bit set per id present."""
    return F.expr(f"bit_or(shiftleft(1L, int({id_column} & 63))) AS _bits")


def build_bitmaps(
    df: DataFrame, id_column: str, *group_keys: Column | str
) -> DataFrame:
    """Encode ``id_column`` as bitmaps, with one row per block and ``group_keys`` value."""
    return df.groupBy(bitmap_block(id_column), *group_keys).agg(bitmap_agg(id_column))


def in_bitmap(id_column: str) -> Column:
    """Return a join condition matching an id to the bitmaps that contain it."""
    return F.expr(
        f"shiftright({id_column}, 6) = _block AND bit_get(_bits, int({id_column} & 63)) = 1"
    )


def distinct_ids(df: DataFrame, id_column: str, *group_keys: str) -> DataFrame:
    """Return the distinct non-null ids per group. Only bitmaps are shuffled."""
    bit_positions = build_bitmaps(df, id_column, *group_keys).selectExpr(
        "*", "explode(sequence(0, 63)) AS _place"
    )
    set_bits = bit_positions.where("bit_get(_bits, _place) = 1")
    return set_bits.select(
        *group_keys, F.expr("shiftleft(_block, 6) + _place").alias(id_column)
    )


def split_by_ids(
    df: DataFrame, ids: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose id is in ``ids`` and the remaining rows.

    Avoids shuffling ``df`` unless ``ids`` produces too many bitmaps to broadcast.
    """
    bitmaps = build_bitmaps(ids, id_column)
    if bitmaps.count() > MAX_BROADCAST_BITMAPS:
        return df.join(ids, id_column, "left_semi"), df.join(
            ids, id_column, "left_anti"
        )
    bitmaps = F.broadcast(bitmaps)
    join_condition = in_bitmap(id_column)
    return df.join(bitmaps, join_condition, "left_semi"), df.join(
        bitmaps, join_condition, "left_anti"
    )
