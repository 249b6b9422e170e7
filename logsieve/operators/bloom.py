"""Bloom filters for dropping non-matching rows before a join's shuffle.

A filter allocates one 64-bit word per expected hash, and each hash sets three bits in a single word, giving a false
positive rate of about 1 in 2,000. The size is capped because the filter is broadcast. Exceeding its capacity only
raises the false positive rate; the join still determines the exact matches.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# The high bits of a hash select the word. The 6-bit fields at these offsets select the bits to set.
_BIT_SHIFTS = (0, 6, 12)
# Size limits in address bits: 2 MB to 64 MB for an array, and up to 64 MB for a table.
_SMALLEST_ARRAY = 18
_LARGEST_ARRAY = 23
_LARGEST_TABLE = 22


@dataclass(frozen=True)
class BloomFilter:
    """A NumPy-backed Bloom filter for use inside tasks. Hashes must be uniformly distributed."""

    address_bits: int
    words: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame, hash_col: Column) -> Self:
        address_bits = min(
            max(materialized_df.count().bit_length(), _SMALLEST_ARRAY), _LARGEST_ARRAY
        )
        sparse = _build_filter_words(materialized_df, hash_col, address_bits).toArrow()
        words = np.zeros(2**address_bits, np.int64)
        words[sparse["address"].to_numpy()] = sparse["bits"].to_numpy()
        return cls(address_bits, words.view(np.uint64))

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that the filter might contain."""
        words = self.words[(hashes >> 64 - self.address_bits).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, *keys: str, largest: int = _LARGEST_TABLE
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose ``keys`` occur in ``build_df``, plus false positives.

    ``build_df`` should be materialized and must have the same key types. The filter has at most ``2**largest`` words.
    """
    address_bits = min(build_df.count().bit_length() + 1, largest)
    words = broadcast(_build_filter_words(build_df, xxhash64(*keys), address_bits))
    hash_col = xxhash64(*(probe_df[key] for key in keys))
    all_bits_set = _bit_mask(hash_col).bitwiseOR(words["bits"]) == words["bits"]
    return probe_df.join(
        words,
        (_word_index(hash_col, address_bits) == words["address"]) & all_bits_set,
        "semi",
    )


def _build_filter_words(
    df: DataFrame, hash_col: Column, address_bits: int
) -> DataFrame:
    return df.groupBy(_word_index(hash_col, address_bits).alias("address")).agg(
        bit_or(_bit_mask(hash_col)).alias("bits")
    )


def _word_index(hash_col: Column, address_bits: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - address_bits)


def _bit_mask(hash_col: Column) -> Column:
    bit_positions = (
        shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
