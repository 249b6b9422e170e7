"""Test sharded suffix-array deduplication against a brute-force reference that stores every window."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from logsieve.errors import InvalidOptionError
from logsieve.llm import queries
from logsieve.llm.substring_dedup import (
    assign_shards,
    decode_kept_bytes,
    remove_repeated_spans,
)
from logsieve.scratch import workspace
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_values


def run_substring_dedup(df, *options):
    rows = remove_repeated_spans(df, *options).collect()
    return {row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in rows}


def make_overlapping_texts(seed):
    """Build texts by concatenating random words, excerpts of shared passages and repeating patterns."""
    rng = random.Random(seed)
    passages = [random_text(60, i) for i in range(3)]

    def make_fragment():
        start = rng.randrange(150)
        periodic = rng.choice(["é", "ab", "the cat "]) * rng.randrange(150)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([31, 32, 95, 100, 250])
        ]
        return rng.choice(
            [
                random_text(rng.randrange(20), rng.randrange(10**9)),
                excerpt,
                excerpt,
                periodic,
            ]
        )

    return {
        doc_id: "".join(make_fragment() for _ in range(rng.randrange(6)))
        for doc_id in rng.sample(range(999), 250)
    }


def test_query_matches_brute_force(corpus, corpus_texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(corpus_texts[doc_id].encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": brute_force.sha256(kept_bytes),
        }
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_substrings(
            corpus_texts, 100
        ).items()
    ]
    assert_same_rows(corpus.run(queries.substring_dedup), expected)


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 2**18), (100, 1_500), (32, 700)]
)
def test_removes_same_spans_regardless_of_shard_size(spark, width, shard_bytes):
    texts = make_overlapping_texts(width + shard_bytes)
    assert run_substring_dedup(
        make_documents_df(spark, texts), width, shard_bytes
    ) == brute_force.remove_duplicate_substrings(texts, width)


def test_duplicates_must_reach_window_length_and_may_self_overlap(spark):
    passage = "".join(f"{i:04d}" for i in range(25))
    texts = {
        1: f"<{passage}>",
        2: f"({passage})",
        3: f"[{passage[:99]}]",
        4: "z" * 101,
        5: passage * 2,
    }
    spans_by_doc = {
        doc_id: spans
        for doc_id, (spans, _) in run_substring_dedup(
            make_documents_df(spark, texts)
        ).items()
    }
    assert spans_by_doc == {1: [], 2: [(1, 101)], 3: [], 4: [(1, 101)], 5: [(0, 200)]}


def test_handles_edge_case_texts_in_dirty_input(spark):
    assert run_substring_dedup(
        make_dirty_documents_df(spark, EDGE_CASE_TEXTS)
    ) == brute_force.remove_duplicate_substrings(EDGE_CASE_TEXTS, 100)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(make_documents_df(spark, {})) == {}


def test_line_shared_by_all_documents_does_not_skew_shards(spark):
    texts = {
        doc_id: f"{random_text(20, doc_id)} {random_text(12, -1)} {random_text(20, doc_id + 999)}"
        for doc_id in range(2, 400)
    }
    segments_df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS content"
    )
    with workspace(spark) as scratch:
        shards = assign_shards(segments_df, 100, 4_000, scratch).groupBy("shard")
        assert (
            max(
                collect_sorted_values(
                    shards.agg(F.sum(octet_length("content")).alias("bytes")), "bytes"
                )
            )
            < 16_000
        )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    passage = random_text(40, 1)
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, {1: f"{passage}é", 2: f"{passage}è!"})
    ).where("doc_id = 2")
    assert (
        deduped_df.select(decode_kept_bytes()).first()[0]
        == "\N{REPLACEMENT CHARACTER}!"
    )


def test_rejects_window_too_short_for_an_anchor(spark):
    with pytest.raises(InvalidOptionError):
        remove_repeated_spans(make_documents_df(spark, {}), min_bytes=5)
