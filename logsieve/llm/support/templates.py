"""Verbatim and template representations of a text. Templates replace numbers, names and units with placeholders."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logsieve.llm.support.arrays import Ragged, run_start_mask, concat_ranges
from logsieve.llm.support.hashing import mix64
from logsieve.llm.support.words import DIGIT, hash_words, tokenize

WORD, NUMBER, NAME, UNIT = range(4)
_UNIT_SYMBOL = 4

# English number words, keyed by value.
_NUMBER_WORDS = {
    **dict(
        enumerate(
            "zero one two three four five six seven eight nine ten eleven twelve".split()
        )
    ),
    **dict(
        enumerate(
            "thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split(), 13
        )
    ),
    **dict(
        zip(
            range(20, 100, 10),
            "twenty thirty forty fifty sixty seventy eighty ninety".split(),
            strict=True,
        )
    ),
    **{100: "hundred", 10**3: "thousand", 10**6: "million", 10**9: "billion"},
}

# Unit names (length, mass, volume, time, currency, etc.) mapped to their symbols. Symbols only count after a number.
_UNITS = {
    "millimeter millimetre": "mm",
    "centimeter centimetre": "cm",
    "meter metre": "m",
    "kilometer kilometre": "km kph",
    "inch inches": "",
    "foot feet": "ft",
    "yard": "yd",
    "mile": "mi mph",
    "milligram": "mg",
    "gram": "g",
    "kilogram": "kg",
    "ounce": "oz",
    "pound": "lb lbs",
    "ton tonne": "t",
    "milliliter millilitre": "ml",
    "liter litre": "l",
    "pint": "pt",
    "gallon": "gal",
    "second": "s sec",
    "minute": "min",
    "hour": "h hr hrs",
    "day": "",
    "week": "",
    "month": "",
    "year": "yr",
    "cent": "",
    "dollar": "usd",
    "euro": "eur",
    "rupee": "inr",
    "yen": "jpy",
    "degree": "",
    "percent": "",
    "watt": "w",
    "volt": "v",
    "joule": "j",
}

# Common English sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all also an and answer are as assume at because before both but by calculate can compute determine did do
    does during each every explain find first for from given he her his how however if in is it its last let my next
    no not now of on or our question she since so solve some suppose that the their then there these they this those to
    today was we what when where which while who why will with write yesterday you your
"""


class TokenRepresentation(NamedTuple):
    """The tokens of each text: the ``symbols`` used for matching, their ``kinds`` and their underlying ``values``."""

    symbols: Ragged
    kinds: np.ndarray
    values: np.ndarray


def build_representations(
    texts: pa.Array,
) -> tuple[TokenRepresentation, TokenRepresentation]:
    """Return the verbatim and template representations. Both ignore case, punctuation and whitespace.

    A capitalised word that is not in the lexicon is treated as a name. Adjacent placeholders of the same kind, as in
    "1,250" or "Mary Ann", are merged. The verbatim representation is also needed because names cannot be detected in
    an all-uppercase or all-lowercase copy.
    """
    tokens = tokenize(texts)
    is_word = tokens.kinds >= DIGIT
    words = tokens.hashes.where(is_word)
    kinds = np.select(
        [tokens.kinds == DIGIT, tokens.capitalised], [NUMBER, NAME], WORD
    ).astype(np.int8)[is_word]
    return TokenRepresentation(
        words, np.zeros_like(kinds), words.values
    ), _build_template(words, kinds)


def _build_template(words: Ragged, kinds: np.ndarray) -> TokenRepresentation:
    values = words.values.copy()
    lexicon = _get_lexicon()
    candidate_idx = np.flatnonzero(lexicon.endings[values.astype(np.uint16)])
    entry_idx = np.searchsorted(lexicon.hashes, values[candidate_idx]) % len(
        lexicon.hashes
    )
    in_lexicon = lexicon.hashes[entry_idx] == values[candidate_idx]
    matched_idx = candidate_idx[in_lexicon]
    entry_idx = entry_idx[in_lexicon]
    kinds[matched_idx], values[matched_idx] = (
        lexicon.kinds[entry_idx],
        lexicon.values[entry_idx],
    )

    is_text_start = np.zeros(len(kinds), bool)
    is_text_start[words.starts[words.lengths > 0]] = True
    symbol_idx = np.flatnonzero(kinds == _UNIT_SYMBOL)
    kinds[symbol_idx] = np.where(
        (kinds[symbol_idx - 1] == NUMBER) & ~is_text_start[symbol_idx], UNIT, WORD
    )

    run_starts = np.flatnonzero(run_start_mask(kinds) | (kinds == WORD) | is_text_start)
    run_positions = concat_ranges(0, np.diff(run_starts, append=len(kinds))).view(
        np.uint64
    )
    values = np.add.reduceat(values * (2 * run_positions + 1), run_starts)
    kinds = kinds[run_starts]
    placeholders = mix64(np.arange(1, 5, dtype=np.uint64))
    template = Ragged(
        np.where(kinds == WORD, values, placeholders[kinds]),
        np.searchsorted(run_starts, words.offsets),
    )
    return TokenRepresentation(template, kinds, values)


class _Lexicon(NamedTuple):
    """Known words, sorted by hash. ``endings`` is a prefilter on the low 16 hash bits that rejects most other words."""

    hashes: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    endings: np.ndarray


@cache
def _get_lexicon() -> _Lexicon:
    entries = {word: (WORD, word) for word in _SENTENCE_STARTERS.split()}
    entries |= {word: (NUMBER, str(value)) for value, word in _NUMBER_WORDS.items()}
    for names, symbols in _UNITS.items():
        unit = names.split()[0]
        entries |= {
            name + suffix: (UNIT, unit)
            for name in names.split()
            for suffix in ("", "s")
        }
        entries |= {symbol: (_UNIT_SYMBOL, unit) for symbol in symbols.split()}
    hashes, (kinds, canonical_forms) = hash_words(entries), zip(
        *entries.values(), strict=True
    )
    order = np.argsort(hashes)
    prefilter = np.zeros(2**16, bool)
    prefilter[hashes.astype(np.uint16)] = True
    return _Lexicon(
        hashes[order],
        np.array(kinds)[order],
        hash_words(canonical_forms)[order],
        prefilter,
    )
