"""Anchor selection for byte windows. Identical windows always get the same anchor, and adjacent windows usually do.

This is winnowing (Schleimer, Wilkerson and Aiken, 2003): the anchor is the n-gram with the smallest hash.
"""

from typing import NamedTuple

import numpy as np

from logsieve.llm.support.arrays import Ragged, run_start_mask
from logsieve.llm.support.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64

_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor position: text row, start offset, window count and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(texts: Ragged, width: int, gram: int) -> AnchorRuns:
    """Return the anchor runs covering all ``width``-byte windows, in order. Starts are offsets into ``texts.values``."""
    n_windows = max(len(texts.values) - width + 1, 0)
    blocks = [
        _select_anchors(texts.values, offset, width, gram)
        for offset in range(0, n_windows, _BLOCK_SIZE)
    ]
    if not blocks:
        return AnchorRuns(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
    starts, positions, anchors = map(np.concatenate, zip(*blocks, strict=True))
    is_run_start = run_start_mask(positions)
    starts = starts[is_run_start]
    rows = texts.row_at(positions[is_run_start])
    anchors = anchors[is_run_start]
    ends = np.minimum(np.append(starts[1:], n_windows), texts.ends[rows] - width + 1)
    starts = np.maximum(starts, texts.starts[rows])
    non_empty = starts < ends
    return AnchorRuns(
        rows[non_empty],
        starts[non_empty],
        (ends - starts)[non_empty],
        mix64(anchors[non_empty]),
    )


def _select_anchors(
    content: np.ndarray, offset: int, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run starts, anchor positions and anchor hashes for one block of windows."""
    hashes = _gram_hashes(content[offset : offset + _BLOCK_SIZE + width - 1], gram)
    # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, width - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = np.flatnonzero(run_start_mask(minima))
    positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
    return starts + offset, positions + offset, hashes[positions]


def _gram_hashes(content: np.ndarray, gram: int) -> np.ndarray:
    word_hashes = mix64(sliding_uint64(content) + GOLDEN_RATIO_64)
    n_grams = len(content) - gram + 1
    hashes = word_hashes[gram - 8 : gram - 8 + n_grams].copy()
    for offset in range(0, gram - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_grams]
    return hashes
