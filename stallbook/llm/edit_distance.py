"""Vectorized, banded bit-parallel edit distance for batches of string pairs."""

from __future__ import annotations

import numpy as np

# The band of 2 * edits + 1 diagonals must fit into one 64-bit word.
MAX_SUPPORTED_EDITS = 31

_CELLS_PER_STEP = 1 << 15


def banded_distances(
    characters: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return the Levenshtein distance of each string pair, capped at ``max_edits + 1``.

    String ``i`` is ``characters[offsets[i] : offsets[i + 1]]``. ``left`` and ``right`` hold the
    string indices of each pair.

    Only diagonals within ``max_edits`` of the main diagonal can yield a distance within the limit.
    For each pair, bit vectors encode the deltas between adjacent cells of this band in the current
    column, shifting down one row per column (Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances", 2003). The distance is tracked along the diagonal that
    ends in the last cell. It never decreases, so a pair exits early once it exceeds ``max_edits``.

    In most columns no diagonal increases and the bit vectors are unchanged, so each pair skips to
    the next column with an increase. The lookahead grows as the number of active pairs shrinks.
    """
    row_starts = offsets[left]
    row_ends = offsets[left + 1]
    column_starts = offsets[right]
    n_columns = offsets[right + 1] - column_starts
    length_diff = row_ends - row_starts - n_columns
    # A diagonal that starts above the first row accumulates its initial cost before reaching it.
    distances = np.where(
        np.abs(length_diff) > max_edits, max_edits + 1, np.maximum(length_diff, 0)
    )
    final_diagonal = np.maximum(length_diff + max_edits, 0).astype(np.uint64)

    diagonals = np.arange(-max_edits, max_edits + 1)
    bits = np.uint64(1) << np.arange(len(diagonals), dtype=np.uint64)
    band_mask = bits.sum()
    vertical_pos = np.full(len(left), bits[max_edits:].sum())
    vertical_neg = np.zeros(len(left), np.uint64)

    active = np.arange(len(left))
    cursors = np.zeros(len(left), np.int64)
    while len(
        active := active[
            (distances[active] <= max_edits) & (cursors[active] < n_columns[active])
        ]
    ):
        column = cursors[active, None]
        last_column = n_columns[active, None] - 1
        lookahead = (
            min(
                (last_column - column).max(),
                _CELLS_PER_STEP // (len(active) * len(bits)),
            )
            + 1
        )
        next_columns = np.minimum(column + np.arange(lookahead), last_column)
        row_start = row_starts[active, None, None]
        row_end = row_ends[active, None, None]
        cells = row_start + next_columns[..., None] + diagonals
        column_chars = characters[column_starts[active, None] + next_columns]
        is_match = characters.take(cells, mode="clip") == column_chars[..., None]
        match_masks = (is_match & (cells >= row_start) & (cells < row_end)) @ bits

        vp = vertical_pos[active]
        vn = vertical_neg[active]
        diagonal_zero = (
            (((match_masks.T & vp) + vp) ^ vp) | match_masks.T | vn
        ) & band_mask
        should_stop = diagonal_zero != band_mask
        should_stop[-1] = True
        stop_index = should_stop.argmax(axis=0), np.arange(len(active))
        d0, cursors[active] = diagonal_zero[stop_index], next_columns.T[stop_index] + 1

        hp = vn | ~(d0 | vp)
        vertical_pos[active] = ((d0 & vp) | ~((d0 >> 1) | hp)) & band_mask
        vertical_neg[active] = (d0 >> 1) & hp
        distances[active] += (d0 >> final_diagonal[active]) & 1 == 0
    return distances
