"""Pre-filter a large table with a Bloom filter so that a join avoids shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import staged

# Minimum table size, in total and per lookup key, for the Bloom filter to be worth building.
MIN_ROWS = 1_000_000
MIN_ROWS_PER_KEY = 2

# Each block is eight 64-bit words. At ten bits per key, the false positive rate is about 1%.
KEYS_PER_BLOCK = 50
MAX_BROADCAST_BLOCKS = 1_000_000
_WORDS = [f"_word{index}" for index in range(8)]


@contextmanager
def possible_matches(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield all ``rows`` whose ``key`` is in ``keys``, plus possible false positives.

    The result is valid only inside the ``with`` block. The keys are broadcast as a Bloom filter of
    bounded size. Once it saturates, the false positive rate rises, but there are never false
    negatives. Both inputs are counted first.
    """
    row_count = rows.count()
    if row_count < MIN_ROWS or row_count < MIN_ROWS_PER_KEY * (
        key_count := keys.count()
    ):
        yield rows
        return
    block_count = min(key_count // KEYS_PER_BLOCK + 1, MAX_BROADCAST_BLOCKS)
    key_hash = F.xxhash64(
        *(F.col(column).cast(rows.schema[column].dataType) for column in key)
    )
    # Shuffle raw hashes without pre-aggregating: a task's hashes for a block are smaller than it.
    block_id = F.pmod("_hash", F.lit(block_count))
    hashes = keys.select(key_hash.alias("_hash")).repartition(block_id)
    words = (F.bit_or(mask).alias(word) for word, mask in _bits(F.col("_hash")).items())
    with staged(hashes.groupBy(block_id.alias("_block")).agg(*words)) as bloom_filter:
        in_block = F.pmod(key_hash, F.lit(block_count)) == F.col("_block")
        bits_set = (
            mask.bitwiseAND(F.col(word)) != 0 for word, mask in _bits(key_hash).items()
        )
        yield rows.join(F.broadcast(bloom_filter), [in_block, *bits_set], "left_semi")


def _bits(key_hash: Column) -> dict[str, Column]:
    """Return the key's single-bit mask for each word of a Bloom filter block."""
    positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(len(_WORDS))
    )
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORDS, positions)
    }
