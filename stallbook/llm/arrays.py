"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The three SplitMix64 constants: odd multipliers with well-distributed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of roughly ``target_size``.

    Size is measured on ``column``: its byte length, list length or integer value, by type.
    """
    for batch in batches:
        row_sizes = batch[column]
        if pa.types.is_list(row_sizes.type):
            row_sizes = pc.list_value_length(row_sizes)
        elif not pa.types.is_integer(row_sizes.type):
            row_sizes = pc.binary_length(row_sizes)
        slice_ids = (
            lengths_to_offsets(row_sizes.fill_null(0).to_numpy())[:-1] // target_size
        )
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of ``texts``, which must be non-null."""
    return code_points("".join(texts.to_pylist())), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 ``values`` so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MIX_MULTIPLIER
    return values ^ (values >> 31)


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time.

    Equal spans have equal hashes, regardless of their position or source sequence.
    """

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = self._powers(_HASH_BASE, len(values))
        terms *= values
        np.cumsum(terms, out=self._sums[1:])
        self._inverses = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        return np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_bits(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )
