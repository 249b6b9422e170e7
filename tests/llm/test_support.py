"""Test the shared utilities against pure-Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from logsieve.llm.support.anchors import find_anchor_runs
from logsieve.llm.support.arrays import Ragged, slice_by_size
from logsieve.llm.support.components import connected_components, spanning_links
from logsieve.llm.support.documents import deduplicate_by_id, select_texts
from logsieve.llm.support.edit_distance import banded_distances
from logsieve.llm.support.hashing import span_hashes
from logsieve.llm.support.shingles import shingle_sets
from logsieve.llm.support.singletons import KeyOccurrences, count_singletons
from logsieve.llm.support.suffix_sort import group_equal_windows, sort_suffixes
from logsieve.operators.skew import split_groups_by_weight, with_group_totals
from logsieve.scratch import workspace
from logsieve.session import overridden
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    make_dirty_documents_df,
)
from tests.support import LARGE_INPUT_CONF, collect_sorted_values

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
COMPRESSIBLE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"abcdefghij", b"\xff" * 9]), min_size=1
).map(b"".join)


@deterministic_settings
@given(st.lists(st.none() | st.text()))
def test_ragged_round_trips_sliced_arrow_arrays(texts):
    column = pa.array(["before", *texts], pa.string())[1:]
    filled_texts = [text or "" for text in texts]
    assert Ragged.of_bytes(column).to_binary().to_pylist() == [
        text.encode() for text in filled_texts
    ]
    assert Ragged.of_code_points(column).to_lists().to_pylist() == [
        list(map(ord, text)) for text in filled_texts
    ]


def test_slices_cover_input_and_exceed_limit_by_at_most_one_element():
    sizes = np.array([0, 3, 3, 50, 0, 1, 4, 4, 4])
    chunks = [sizes[chunk_slice] for chunk_slice in slice_by_size(sizes, 6)]
    assert np.concatenate(chunks).tolist() == sizes.tolist()
    assert max(chunk[:-1].sum() for chunk in chunks) < 6


def test_span_hashes_do_not_collide_on_thue_morse_strings():
    word = bytes(97 + i.bit_count() % 2 for i in range(2**14))
    content = np.frombuffer(
        word + word.translate(bytes.maketrans(b"ab", b"ba")) + word, np.uint8
    )
    original_hash, complement_hash, duplicate_hash = span_hashes(
        content, np.arange(3) * len(word), np.full(3, len(word))
    )
    assert original_hash == duplicate_hash != complement_hash


@deterministic_settings
@given(
    st.lists(st.none() | st.text("aAbéÉ \t\n\x00\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, width):
    hashed_sets = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    exact_sets = [brute_force.shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 7, 30])
def test_banded_distances_match_capped_full_edit_distance(max_edits):
    rng, strings = random.Random(max_edits), []
    for _ in range(1_500):
        strings.append(
            text := "".join(
                rng.choices(rng.choice(["ab", "abc😀defg"]), k=rng.randrange(45))
            )
        )
        for _ in range(rng.randint(0, max_edits + 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "b"])
                + text[pos + rng.randint(0, 1) :]
            )
        strings.append(text)
    left_indices = np.arange(0, len(strings), 2)
    distances = banded_distances(
        Ragged.of_code_points(pa.array(strings)),
        left_indices,
        left_indices + 1,
        max_edits,
    )
    assert distances.tolist() == [
        min(brute_force.edit_distance(*strings[pos : pos + 2]), max_edits + 1)
        for pos in left_indices
    ]


@deterministic_settings
@given(COMPRESSIBLE_BYTES, st.integers(8, 40))
def test_sorts_suffixes_by_prefix_and_groups_equal_windows(content, width):
    array = np.frombuffer(content, np.uint8)
    suffixes, _ = sort_suffixes(array, width)
    windows = [
        content[pos : pos + width] for pos in suffixes if pos + width <= len(content)
    ]
    assert sorted(suffixes) == list(range(len(content)))
    assert windows == sorted(windows)
    _, is_group_start = group_equal_windows(
        array, np.arange(len(content)) + width <= len(content), width
    )
    assert is_group_start.tolist() == [
        window != previous for previous, window in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize("gram", [10, 33, 40])
def test_every_window_has_one_content_defined_anchor(gram):
    texts = [
        random_text(9_000, 1).encode(),
        b"",
        b"short",
        b"x" * 99,
        random_text(9_000, 1).encode()[7:],
        b"x" * 40,
    ]
    content = Ragged.of_bytes(pa.array(texts))
    runs = find_anchor_runs(content, 40, gram)
    anchor_by_window = {}
    window_counts = Counter()
    for row, run_start, count, anchor in zip(*runs, strict=True):
        window_counts[row] += count
        for start in range(run_start, run_start + count):
            assert (
                anchor_by_window.setdefault(
                    content.values[start : start + 40].tobytes(), anchor
                )
                == anchor
            )
    assert window_counts == {
        row: len(text) - 39 for row, text in enumerate(texts) if len(text) >= 40
    }


@pytest.mark.parametrize(
    "max_regions", [2**15, 7, 1], ids=["direct", "through_lanes", "one_region"]
)
def test_count_singletons_counts_keys_that_occur_once(spark, monkeypatch, max_regions):
    monkeypatch.setattr("logsieve.llm.support.singletons._MAX_REGIONS", max_regions)
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(map(str, rng.sample(range(3_000), 40)))
        for doc_id in range(-50, 50)
    }

    def extract_word_keys(batch):
        word_sets = shingle_sets(batch["text"], 1)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), word_sets.lengths)
        return KeyOccurrences(
            word_sets.values.view(np.uint64), doc_ids, np.zeros(len(doc_ids), int)
        )

    counts = Counter(word for text in texts.values() for word in text.split())
    expected = [
        (doc_id, [sum(counts[word] == 1 for word in text.split())])
        for doc_id, text in texts.items()
    ]
    singletons_df = count_singletons(
        make_documents_df(spark, texts).repartition(8, "doc_id"),
        extract_word_keys,
        10**7,
    )
    assert collect_sorted_values(singletons_df, "doc_id", "singletons") == expected


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (-7, -7),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = brute_force.components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    expected = sorted((node, root) for node, root in expected.items() if node != root)
    with workspace(spark) as scratch:
        components_df = connected_components(
            make_df(spark, "doc_id bigint, other_id bigint", edges), scratch
        )
        assert (
            collect_sorted_values(components_df, "doc_id", "component_id") == expected
        )
    assert list(zip(*spanning_links(*np.array(edges).T), strict=True)) == expected


def test_hot_key_is_spread_across_tasks_and_split_into_chunks(spark):
    skewed_df = spark.range(6_000).selectExpr("id", "if(id < 4000, -1, id) AS key")
    with overridden(spark, LARGE_INPUT_CONF):
        totals_df = with_group_totals(
            skewed_df, ["key"], ["id"], size=(F.sum, lit(1))
        ).withColumn("task", spark_partition_id())
        rows_per_task, size_counts = (
            Counter(column)
            for column in zip(
                *collect_sorted_values(totals_df, "task", "size"), strict=True
            )
        )
    assert size_counts == {4_000: 4_000, 1: 2_000}
    assert max(rows_per_task.values()) < 2_000
    rows_per_chunk = Counter(
        collect_sorted_values(
            split_groups_by_weight(skewed_df, ["key"], ["id"], lit(1), 100),
            "key",
            "piece",
        )
    )
    assert rows_per_chunk.total() == 6_000
    assert max(rows_per_chunk.values()) < 150


def test_keeps_max_text_for_duplicate_ids(spark):
    dirty_df = make_dirty_documents_df(spark, EDGE_CASE_TEXTS)
    assert dict(select_texts(dirty_df).collect()) == {
        doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert (
        deduplicate_by_id(dirty_df).count(),
        deduplicate_by_id(dirty_df).dtypes,
    ) == (len(EDGE_CASE_TEXTS), dirty_df.dtypes)


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    assert select_texts(invalid_df).first().text == "a\N{REPLACEMENT CHARACTER}b"
