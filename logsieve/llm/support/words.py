"""Batch tokenization and case folding for text in any Unicode script."""

import sys
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from logsieve.llm.support.arrays import Ragged, run_start_mask
from logsieve.llm.support.hashing import RollingHash

SPACE, SYMBOL, DIGIT, LETTER, IDEOGRAPH = range(5)

_KIND_PATTERNS = {
    SPACE: r"\s+",
    DIGIT: r"\p{N}+",
    LETTER: r"[\p{L}\p{M}]+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}


class Tokens(NamedTuple):
    """Token ``hashes`` for each text, with each token's kind and capitalisation flag."""

    hashes: Ragged
    kinds: np.ndarray
    capitalised: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into runs of letters, digits or symbols. Each Han or kana character is a separate token."""
    # Sharp s is the only common letter that expands to two letters in uppercase.
    code_points = Ragged.of_code_points(pc.replace_substring(texts, "ß", "ss"))
    folded, kinds = casefold_and_classify(code_points.values)
    is_boundary = np.append(run_start_mask(kinds) | (kinds == IDEOGRAPH), True)
    is_boundary[code_points.starts] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space_idx = np.flatnonzero(kinds[boundaries[:-1]] != SPACE)
    starts = boundaries[non_space_idx]
    ends = boundaries[non_space_idx + 1]
    is_upper = folded != code_points.values
    hashes = Ragged(
        RollingHash(folded).of(starts, ends - starts),
        np.searchsorted(starts, code_points.offsets),
    )
    return Tokens(hashes, kinds[starts], is_upper[starts] & ~is_upper[ends - 1])


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the ``tokenize`` hash of each word. Each word must be a single token."""
    return tokenize(pa.array(list(words), pa.string())).hashes.values


def casefold_and_classify(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded form and the kind of each code point."""
    packed = _code_point_table().take(code_points)
    return packed >> 8, packed.astype(np.uint8)


@cache
def _code_point_table() -> np.ndarray:
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = folded.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"\p{Cased}", all_chars):
        casefolded = match[0].casefold()
        folded[match.start()] = ord(
            casefolded if len(casefolded) == 1 else match[0].lower()[0]
        )
    kinds = np.full(len(folded), SYMBOL, np.uint32)
    for kind, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return folded << 8 | kinds
