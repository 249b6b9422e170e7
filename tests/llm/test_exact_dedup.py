"""Test chunk-based exact deduplication against full-text comparison."""

import pytest

from logsieve.errors import InvalidOptionError
from logsieve.llm import queries, sql
from logsieve.llm.exact_dedup import (
    ChunkingOptions,
    chunk_documents,
    find_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows, collect_sorted_values

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size")


def test_query_matches_reference_sql(corpus):
    assert_same_rows(
        corpus.run(queries.exact_dedup), corpus.select(sql.get_query_sql("exact_dedup"))
    )


def test_handles_edge_case_texts_in_dirty_input(spark):
    groups_df = find_exact_duplicates(make_dirty_documents_df(spark, EDGE_CASE_TEXTS))
    assert collect_sorted_values(
        groups_df, *GROUP_COLUMNS
    ) == brute_force.exact_duplicate_groups(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, {})).collect() == []


def test_normalises_only_ascii_whitespace(spark):
    texts = dict(
        enumerate(
            [
                "a b",
                "a \t\n\v\f\r b",
                " a b",
                "a b ",
                "a\xa0b",
                "a\x1cb",
                "A b",
                "ab",
                " ",
                "\n\n",
            ]
        )
    )
    assert collect_sorted_values(
        find_exact_duplicates(make_documents_df(spark, texts)), *GROUP_COLUMNS
    ) == brute_force.exact_duplicate_groups(texts)


def test_fingerprint_collisions_and_reordered_chunks_cause_no_false_positives(spark):
    text_a = random_text(60, 1)
    text_b = random_text(60, 2)
    texts = dict(
        enumerate(
            [
                text_a + text_b,
                text_b + text_a,
                text_a + text_b,
                text_a,
                text_a + text_a,
                *map(str, range(30)),
                "7",
            ]
        )
    )
    groups_df = find_exact_duplicates(
        make_documents_df(spark, texts), ChunkingOptions(32, 8, 64, fingerprint_bits=2)
    )
    assert collect_sorted_values(
        groups_df, *GROUP_COLUMNS
    ) == brute_force.exact_duplicate_groups(texts)


def test_chunk_size_is_bounded_and_insertion_changes_only_nearby_chunks(spark):
    text = random_text(20_000, 3) + "x" * 50_000
    texts = {1: text, 2: text[:500] + "inserted" + text[500:]}
    chunks = collect_sorted_values(
        chunk_documents(make_documents_df(spark, texts)), "doc_id", "start", "content"
    )
    original_chunks, edited_chunks = (
        [content for chunk_doc_id, _, content in chunks if chunk_doc_id == doc_id]
        for doc_id in texts
    )
    assert b"".join(original_chunks).decode() == text
    assert len(original_chunks) > 30
    assert max(map(len, original_chunks)) <= ChunkingOptions.max_bytes
    assert len(set(edited_chunks) - set(original_chunks)) <= 2


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(InvalidOptionError):
        ChunkingOptions(mean_bytes=16)
