"""Byte-level BPE encoding and decoding, with merges vectorised across each batch in NumPy.

The symbols of a batch's distinct words are stored in one flat array. Each round merges the lowest-ranked pair in every
word; ranks are looked up by binary search over the sorted pair keys. Encoding and decoding are map-only (no shuffle).
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from logsieve.errors import UnusableModelError
from logsieve.llm.support.arrays import Ragged, slice_by_size, concat_ranges, find_runs
from logsieve.workers import prepare_workers

# The byte-level pre-tokenization regex, parameterised by the letter and digit character classes.
_PRETOKENIZE_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

# Letters and digits added after Unicode 16, which the tokenizers library still treats as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)

_PRETOKENIZE_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(
        letter=rf"[\p{{L}}--{_RECENT_CHAR_CLASS}]",
        digit=rf"[\p{{N}}--{_RECENT_CHAR_CLASS}]",
    ),
    regex.V1,
)
# Fast path: produces the same splits for text that contains none of the recently added characters.
_FAST_PRETOKENIZE_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(letter=r"\p{L}", digit=r"\p{N}")
)
_RECENT_CHAR_PATTERN = regex.compile(rf"[^\x00-\xff](?<={_RECENT_CHAR_CLASS})")

_NO_RANK = np.iinfo(np.int32).max
_BYTES_PER_ROUND = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer. Their size depends on the tokenizer file, not on the corpus."""

    token_bytes: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_tokens: dict[str, int]

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Self:
        """Load a file saved by the tokenizers library from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Truncation, padding and post-processing are ignored. Any other setting that would change the ids is rejected.
        """
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        _check_supported(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {token_id: token.encode() for token, token_id in added.items()}
        id_to_bytes |= {
            ids[token]: token.translate(byte_decoder).encode("latin-1")
            for token in ids.keys() - added.keys()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
            .reshape(-1, 3)
            .T
        )
        _check_merge_order(left, right, merged, max(id_to_bytes) + 1)
        keys = _pair_key(left, right)
        order = np.argsort(keys)
        return cls(
            token_bytes=Ragged.of_bytes(
                pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)])
            ),
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_RANK).astype(np.int32),
            merged_ids=merged,
            added_tokens=added,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_key(left, right)
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_RANK
        )


class BytePairCodec:
    """Column functions that encode and decode with a broadcast ``Vocabulary``.

    Rows are processed independently, so duplicate rows, extra columns and empty tables need no special handling.
    Texts are never truncated.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids (empty for null or empty text). Added tokens in the text map to their own ids."""
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return encode_batch(texts, vocabulary.value)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each expression that uses the ids.
        return bpe_encode.asNondeterministic()(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text (empty for null). Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return decode_batch(id_lists, vocabulary.value)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single Python worker, returning a struct of the ``ids`` and the ``decoded`` text.

        With ``packed``, the ids use the binary format of training shards: little-endian unsigned 32-bit integers.
        """
        vocabulary = self._vocabulary

        @arrow_udf(
            f"struct<ids {'binary' if packed else 'array<int>'}, decoded string>"
        )
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts, vocabulary.value)
            fields = [
                _pack_token_ids(ids) if packed else ids,
                decode_batch(ids, vocabulary.value),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return bpe_round_trip.asNondeterministic()(make_valid_utf8(text))


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    texts = texts.fill_null("")
    chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_ROUND)
    encoded = [
        _encode(texts[chunk].to_pylist(), vocabulary).to_lists() for chunk in chunks
    ]
    return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()


def decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    decoded = []
    for chunk in slice_by_size(
        id_lists.value_lengths().fill_null(0).to_numpy(), _BYTES_PER_ROUND // 8
    ):
        ids = Ragged.of_lists(id_lists[chunk])
        ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary.token_bytes)))
        tokens = vocabulary.token_bytes.take(ids.values)
        decoded += (
            str(text.data, "utf-8", "replace")
            for text in Ragged(tokens.values, tokens.offsets[ids.offsets])
        )
    return pa.array(decoded, pa.string())


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    ids = Ragged.of_lists(id_lists)
    return Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()


def _encode(texts: list[str], vocabulary: Vocabulary) -> Ragged:
    splits = pa.chunked_array(
        [
            pa.array(words, pa.string())
            for words in _pretokenize(texts, vocabulary.added_tokens)
        ]
    )
    words = splits.combine_chunks().dictionary_encode()
    added_tokens = pa.array(vocabulary.added_tokens, pa.string())
    merged = _apply_merges(Ragged.of_bytes(words.dictionary), vocabulary)
    # Append a single-id row for each added token. Matching words use that row instead of their BPE result.
    id_lookup = Ragged.of_lengths(
        np.append(
            merged.values, np.fromiter(vocabulary.added_tokens.values(), np.int32)
        ),
        np.append(merged.lengths, np.ones(len(added_tokens), np.int64)),
    )
    added_idx = pc.index_in(words.dictionary, added_tokens).fill_null(-1).to_numpy()
    lookup_idx = np.where(
        added_idx < 0, np.arange(len(merged)), len(merged) + added_idx
    )
    ids = id_lookup.take(lookup_idx[words.indices.to_numpy()])
    return Ragged(ids.values, ids.offsets[np.cumsum([0, *map(len, splits.chunks)])])


def _pretokenize(
    texts: Iterable[str], added_tokens: Iterable[str]
) -> Iterator[list[str]]:
    longest_first = sorted(added_tokens, key=len, reverse=True)
    added_token_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    for text in texts:
        pattern = (
            _PRETOKENIZE_PATTERN
            if _RECENT_CHAR_PATTERN.search(text)
            else _FAST_PRETOKENIZE_PATTERN
        )
        words = []
        for i, segment in enumerate(added_token_pattern.split(text)):
            words += [segment] if i % 2 else pattern.findall(segment)
        yield words


def _apply_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of non-empty words. ``ranks[i]`` is the merge rank of symbols ``i`` and ``i + 1``."""
    symbols = vocabulary.byte_ids[words.values]
    positions = np.arange(len(words.values))
    is_last = _find_merge_boundaries(words, vocabulary)
    ranks = np.full(len(symbols), _NO_RANK, np.int32)
    stale_idx = np.flatnonzero(~is_last)
    tokens = np.full(len(symbols), -1, np.int32)
    while len(symbols):
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])
        ranks[is_last] = _NO_RANK
        starts = np.flatnonzero(np.roll(is_last, 1))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
        )
        is_active = min_ranks != _NO_RANK
        tokens[positions[~is_active]] = symbols[~is_active]

        pair_idx = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[pair_idx] = vocabulary.merged_ids[ranks[pair_idx]]
        is_last[pair_idx] = is_last[pair_idx + 1]
        is_active[pair_idx + 1] = False
        keep_idx = np.flatnonzero(is_active)
        symbols = symbols[keep_idx]
        positions = positions[keep_idx]
        ranks = ranks[keep_idx]
        is_last = is_last[keep_idx]
        merged_idx = np.searchsorted(keep_idx, pair_idx)
        stale_idx = np.concatenate([merged_idx - 1, merged_idx])
        stale_idx = stale_idx[~is_last[stale_idx]]
    return Ragged(tokens, words.offsets).where(tokens >= 0)


def _find_merge_boundaries(words: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Mark boundaries at word ends and between bytes never adjacent in a token, which splits up very long words."""
    token_bytes = vocabulary.token_bytes
    pair_idx = np.flatnonzero(np.diff(token_bytes.row_numbers()) == 0)
    is_unmergeable = np.ones((256, 256), bool)
    is_unmergeable[token_bytes.values[pair_idx], token_bytes.values[pair_idx + 1]] = (
        False
    )
    is_last = is_unmergeable[words.values, np.roll(words.values, -1)]
    is_last[words.ends - 1] = True
    return is_last


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaa"), starting with the leftmost."""
    _, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, lengths) % 2 == 0]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise UnusableModelError(
            "Only plain byte-level BPE tokenizers without normalisation are supported"
        )


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge creates a lower-ranked pair, so a word's lowest-ranked pairs can all be merged at once."""
    ranks = np.arange(len(merged))
    creation_ranks = np.full(vocab_size, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise UnusableModelError(
            "The tokenizer lists a merge before one that makes its parts"
        )
