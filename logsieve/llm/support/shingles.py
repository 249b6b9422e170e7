"""Word shingle sets for measuring text similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsieve.llm.support.arrays import Ragged, run_start_mask, concat_ranges
from logsieve.llm.support.documents import is_ascii_space
from logsieve.llm.support.hashing import span_hashes, window_hashes


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    words = _hash_words(Ragged.of_bytes(pc.ascii_lower(texts)))
    # Zero-pad each text so that shingles never cross into the next text and short texts fill a whole window.
    starts = words.starts + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + len(words) * width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.of_lengths(
        window_hashes(padded, width)[concat_ranges(starts, counts)].view(np.int64),
        counts,
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.where(is_first_occurrence)


def _hash_words(texts: Ragged) -> Ragged:
    in_word = ~is_ascii_space(texts.values)
    continues_word = np.append(in_word & np.roll(in_word, 1), False)
    continues_word[texts.starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(
        span_hashes(texts.values, starts, last_indices - starts + 1),
        np.searchsorted(starts, texts.offsets),
    )
