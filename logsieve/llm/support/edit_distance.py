"""Vectorised, bounded edit distance for batches of string pairs."""

import numpy as np

from logsieve.llm.support.arrays import Ragged

# The band has 2 * MAX_EDITS + 1 diagonals, and must fit in a signed 64-bit word with a carry bit.
MAX_EDITS = 30
_COMPARISON_BATCH_SIZE = 2**18


def banded_distances(
    strings: Ragged, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Compute the Levenshtein distance between rows ``left[i]`` and ``right[i]``, capped at ``max_edits + 1``.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). A machine word holds the vertical deltas of
    one column of the band, and NumPy advances all pairs one column at a time. The distance is tracked on the diagonal
    that ends in the last cell. It never decreases, so a pair is pruned as soon as it exceeds ``max_edits``.
    """
    values = strings.values
    rows = strings.lengths[left]
    columns = strings.lengths[right]
    prefix = _match_lengths(
        values,
        strings.starts[left],
        strings.starts[right],
        np.minimum(rows, columns),
        1,
    )
    suffix = _match_lengths(
        values,
        strings.ends[left] - 1,
        strings.ends[right] - 1,
        np.minimum(rows, columns) - prefix,
        -1,
    )
    pattern_starts = strings.starts[left] + prefix
    text_starts = strings.starts[right] + prefix
    rows = rows - prefix - suffix
    columns = columns - prefix - suffix

    distances = np.minimum(np.abs(rows - columns), max_edits + 1)
    pairs = np.flatnonzero((distances <= max_edits) & (rows > 0) & (columns > 0))
    band = np.arange(2 * max_edits + 1)
    mask = 2 ** (2 * max_edits + 1) - 1
    upper_band_mask = 2**max_edits - 1
    vert_pos = np.full(len(pairs), mask ^ upper_band_mask)
    vert_neg = np.full(len(pairs), upper_band_mask)
    column = 0
    while len(pairs):
        row = band + (column - max_edits)
        chars = values.take(pattern_starts[pairs, None] + row, mode="clip")
        matches = (
            (chars == values[text_starts[pairs, None] + column])
            & (row >= 0)
            & (row < rows[pairs, None])
        ) @ 2**band
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distances[pairs] += ~diag_zero >> (max_edits + rows[pairs] - columns[pairs]) & 1
        column += 1
        is_active = (distances[pairs] <= max_edits) & (column < columns[pairs])
        pairs = pairs[is_active]
        vert_pos = vert_pos[is_active]
        vert_neg = vert_neg[is_active]
    return distances


def _match_lengths(
    values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive equal values from positions ``left`` and ``right`` in ``direction``, up to ``limits``."""
    lengths, pairs = np.zeros(len(limits), np.int64), np.flatnonzero(limits > 0)
    while len(pairs):
        num_steps = np.clip(
            _COMPARISON_BATCH_SIZE // len(pairs), 8, limits[pairs].max()
        )
        offsets = (lengths[pairs, None] + np.arange(num_steps)) * direction
        left_values, right_values = (
            values.take(start[pairs, None] + offsets, mode="clip")
            for start in (left, right)
        )
        run_lengths = np.logical_and.accumulate(
            left_values == right_values, axis=1
        ).sum(axis=1)
        lengths[pairs] += run_lengths
        pairs = pairs[(run_lengths == num_steps) & (lengths[pairs] < limits[pairs])]
    return np.minimum(lengths, limits)
