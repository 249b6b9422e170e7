"""Test segment-join line deduplication against a brute-force comparison with all earlier lines."""

import random

import pytest

from logsieve.llm import queries
from logsieve.llm.line_dedup import (
    EditDistanceOptions,
    find_repeated_lines,
    remove_repeated_lines,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
)
from tests.support import collect_rows, collect_sorted_values


def make_texts_with_typos(seed):
    rng = random.Random(seed)
    lines = [random_text(rng.randint(1, 7), i) for i in range(25)] + [
        "",
        " \t",
        "ab" * 9,
        "é😀" * 7,
    ]
    lines += [f"page {rng.randrange(10**5)} of the report" for _ in range(60)]
    for _ in range(250):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return {
        -start: "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    }


@pytest.mark.parametrize(
    "closeness",
    [
        EditDistanceOptions(2, 12),
        EditDistanceOptions(3, 4),
        EditDistanceOptions(0, 1),
        EditDistanceOptions(2, 8, block_lines=1),
    ],
    ids=str,
)
def test_finds_near_duplicate_lines_regardless_of_hot_key_splitting(spark, closeness):
    texts = make_texts_with_typos(closeness.min_chars)
    actual = collect_rows(
        find_repeated_lines(make_documents_df(spark, texts), closeness)
    )
    expected = brute_force.find_duplicate_lines(
        texts, closeness.max_edits, closeness.min_chars
    )
    assert sorted((row["doc_id"], row["line_no"]) for row in actual) == sorted(expected)
    for row in actual:
        line_key, source_key = (row["doc_id"], row["line_no"]), (
            row["source_doc_id"],
            row["source_line_no"],
        )
        assert source_key < line_key
        assert row["edits"] == brute_force.edit_distance(
            *(
                texts[doc_id].split("\n")[line_no]
                for doc_id, line_no in (line_key, source_key)
            )
        )


def test_templated_lines_are_split_until_only_variable_parts_are_compared(spark):
    rng = random.Random(0)
    user_ids = [
        "".join(rng.choices("0123456789", k=rng.randint(4, 7))) for _ in range(400)
    ]
    texts = {
        doc_id: f"posted by user {user_id} in the forum"
        for doc_id, user_id in enumerate(user_ids)
    }
    duplicates_df = find_repeated_lines(
        make_documents_df(spark, texts), EditDistanceOptions(block_lines=2)
    )
    assert collect_sorted_values(duplicates_df, "doc_id", "line_no") == sorted(
        brute_force.find_duplicate_lines(dict(enumerate(user_ids)), 2, 0)
    )


def test_removes_near_duplicate_of_an_already_removed_line(spark):
    prefix = "subscribe to our weekly newsletter no. "
    texts = {
        1: f"{prefix}0000\n\nfirst",
        2: f"second\n{prefix}0011\n\n",
        3: f"{prefix}1111\nfirst\n{prefix}2222",
    }
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_values(
        deduped_df, "doc_id", "n_lines", "n_exact", "n_close", "removed_lines", "text"
    ) == [
        (1, 3, 0, 0, [], texts[1]),
        (2, 4, 0, 1, [1], "second\n\n"),
        (3, 3, 1, 1, [0, 1], f"{prefix}2222"),
    ]


def test_handles_edge_case_texts_in_dirty_input(spark):
    deduped_df = remove_repeated_lines(make_dirty_documents_df(spark, EDGE_CASE_TEXTS))
    emptied_docs = {6: (1, 0, ""), 7: (0, 1, ""), 2**63 - 1: (1, 0, "")}
    expected = [
        (doc_id, *emptied_docs.get(doc_id, (0, 0, text or "")))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert (
        collect_sorted_values(deduped_df, "doc_id", "n_exact", "n_close", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, {})).collect() == []


def test_query_returns_unique_lines_and_removal_counts_reconcile(corpus, corpus_texts):
    rows = corpus.run(queries.line_dedup)
    input_lines = [
        line
        for text in corpus_texts.values()
        for line in text.split("\n")
        if line.strip()
    ]
    output_lines = [
        line for row in rows for line in row["text"].split("\n") if line.strip()
    ]
    assert len(rows) == len(corpus_texts)
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(set(input_lines)) - sum(row["n_close"] for row in rows)
    )
    assert sum(row["n_exact"] for row in rows) == len(input_lines) - len(
        set(input_lines)
    )
