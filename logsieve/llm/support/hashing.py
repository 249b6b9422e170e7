"""Vectorised 64-bit hashing of spans. Hashes depend only on content, so they are stable across tasks and runs."""

import numpy as np

from logsieve.llm.support.arrays import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, *values: np.ndarray | int) -> np.ndarray:
    """Mix additional integers into ``hashes``. The result depends on their order."""
    for value in values:
        hashes = mix64(
            hashes + np.atleast_1d(value).astype(np.uint64) * GOLDEN_RATIO_64
        )
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte spans in time linear in their total length. The hashes are usable as fingerprints."""
    words = sliding_uint64(data)
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_words = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, num_extra_words)
    offsets = concat_ranges(1, num_extra_words) * 8
    extra_words = (
        words[starts[span] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offsets, 8)]
    )
    np.add.at(hashes, span, combine_hashes(mix64(extra_words), offsets))
    return combine_hashes(hashes, lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` hashes. The inputs must already be well mixed."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)


class RollingHash:
    """Polynomial rolling hash that hashes any span of a sequence in constant time.

    Collisions can be constructed for long spans, so use it only to generate candidates that are then verified.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), GOLDEN_RATIO_64).cumprod() * values, out=self._sums[1:]
        )
        self._shifts = np.full(len(values) + 1, _GOLDEN_RATIO_MOD_INVERSE).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(
                (self._sums[starts + lengths] - self._sums[starts])
                * self._shifts[starts]
            ),
            lengths,
        )
