"""Suffix array construction for a single shard, using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2005). A *bucket* is a range
of the suffix array whose suffixes share their first ``depth`` bytes, and a suffix's *pointer* is the start index of its
bucket. Pointers preserve suffix order, so a bucket is refined by sorting it by the pointers ``depth`` bytes ahead.
"""

import numpy as np

from logsieve.llm.support.arrays import slice_by_size, find_runs
from logsieve.llm.support.hashing import sliding_uint64

_GRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 2**13


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``data`` sorted by at least their next ``depth`` bytes, and each position's pointer.

    Suffixes with the same pointer share at least ``depth`` bytes. Initial buckets group equal 8-grams. Buckets are
    fully refined in small batches and pointers are updated immediately, so a later bucket that points into a fully
    refined one needs only a single step.
    """
    grams = sliding_uint64(data).byteswap()
    suffixes = np.argsort(grams)
    starts, sizes = find_runs(grams[suffixes])
    end = len(data)
    pointers = np.full(end + 1, -1)
    depths = np.full(end + 1, _GRAM_BYTES)
    pointers[suffixes] = np.repeat(starts, sizes)
    depths[end] = depth
    depths[suffixes[starts[sizes == 1]]] = depth

    for buckets in slice_by_size(sizes, _SUFFIX_BATCH_SIZE):
        slots = np.arange(
            starts[buckets.start], starts[buckets.start] + sizes[buckets].sum()
        )
        slots = slots[depths[suffixes[slots]] < depth]
        while len(slots):
            positions = suffixes[slots]
            current_depths = depths[positions]
            lookahead = np.minimum(positions + current_depths, end)
            keys = pointers[positions] * (end + 1) + pointers[lookahead]
            order = np.argsort(keys)
            run_starts, counts = find_runs(keys[order])
            new_depths = np.minimum(current_depths + depths[lookahead], depth)[order]
            new_depths[run_starts[counts == 1]] = depth
            suffixes[slots] = positions = positions[order]
            pointers[positions], depths[positions] = (
                np.repeat(slots[run_starts], counts),
                new_depths,
            )
            slots = slots[new_depths < depth]
    return suffixes, pointers[:end]


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected window starts in suffix order, and a mask of windows that differ from the previous one.

    Pointer reuse can separate suffixes that differ only beyond ``width``, so neighbours in different buckets are compared.
    """
    suffixes, pointers = sort_suffixes(data, width)
    starts = suffixes[is_start[suffixes]]
    grams = sliding_uint64(data)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = pointers[starts[1:]] != pointers[starts[:-1]]
    candidates = np.flatnonzero(is_group_start)[1:]
    for offset in [width - _GRAM_BYTES, *range(0, width - _GRAM_BYTES, _GRAM_BYTES)]:
        candidates = candidates[
            grams[starts[candidates] + offset] == grams[starts[candidates - 1] + offset]
        ]
    is_group_start[candidates] = False
    return starts, is_group_start
