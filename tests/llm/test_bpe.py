"""Test the NumPy BPE implementation against the ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsieve.errors import UnusableModelError
from logsieve.llm import queries
from logsieve.llm.bpe import BytePairCodec, Vocabulary, decode_batch, encode_batch
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_dirty_documents_df
from tests.support import assert_same_rows, collect_sorted_values

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0'a1.é😀中",
        "<|endoftext|>",
        "<|",
        "'s",
        "'LL",
        "'re",
        "aaa",
        "...",
        " the",
    ]
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def assert_matches_reference_tokenizer(texts, vocabulary):
    encoded = encode_batch(pa.array(texts, pa.string()), vocabulary)
    assert encoded.to_pylist() == [brute_force.token_ids(text) for text in texts]
    assert decode_batch(encoded, vocabulary).to_pylist() == [
        text or "" for text in texts
    ]


def test_query_matches_reference_tokenizer(corpus, corpus_texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := brute_force.token_ids(text)),
            "ids_sha256": brute_force.ids_digest(ids),
            "decoded_sha256": brute_force.sha256(text),
        }
        for doc_id, text in corpus_texts.items()
    ]
    assert_same_rows(corpus.run(queries.bpe_round_trip), expected)


def test_query_encodes_once_without_shuffle(corpus, capsys):
    queries.bpe_round_trip(corpus.spark, str(corpus.path)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("bpe_"), plan.count("Exchange")) == (1, 0)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join)))
def test_arbitrary_texts_match_reference_tokenizer(vocabulary, texts):
    assert_matches_reference_tokenizer(texts, vocabulary)


def test_pretokenization_matches_reference_for_unicode_planes_with_letters(vocabulary):
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert_matches_reference_tokenizer(texts, vocabulary)


def test_very_long_words_match_reference_tokenizer(vocabulary):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "etaoinshrdlu", "0123456789", "=-", "a")
    ]
    assert_matches_reference_tokenizer([*words, " " * 100_001 + "x"], vocabulary)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(vocabulary):
    rng = random.Random(0)
    id_lists = [
        [
            rng.randrange(rng.choice([256, 256, 51_000]))
            for _ in range(rng.randrange(12))
        ]
        for _ in range(3_000)
    ]
    expected = brute_force.library_tokenizer().decode_batch(
        id_lists, skip_special_tokens=False
    )
    decoded = decode_batch(
        pa.array([*id_lists, None, [None, -1, 50_256]], pa.list_(pa.int32())),
        vocabulary,
    )
    assert decoded.to_pylist() == [*expected, "", "<|endoftext|>"]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, {}], ids=["odd", "empty"])
def test_encodes_each_row_of_dirty_input_independently(spark, vocabulary, texts):
    df = make_dirty_documents_df(spark, texts)
    codec = BytePairCodec(spark, vocabulary)
    encoded_df = df.withColumn("encoded", codec.encode("text")).withColumn(
        "decoded", codec.decode("encoded")
    )
    expected = [
        (text, brute_force.token_ids(text), text or "", "mine")
        for text in collect_sorted_values(df, "text")
    ]
    assert (
        collect_sorted_values(encoded_df, "text", "encoded", "decoded", "ids")
        == expected
    )


def test_rejects_incompatible_tokenizers(tmp_path):
    with pytest.raises(UnusableModelError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
    # Reverse the merges to create a tokenizer with an invalid merge order.
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(UnusableModelError, match="lists a merge before"):
        Vocabulary.load("reversed.json", str(tmp_path))
