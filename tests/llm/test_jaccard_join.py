"""Test the Jaccard similarity join and its token-group matrix against brute-force all-pairs comparison."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from logsieve.llm import jaccard_join, queries, sql
from logsieve.llm.jaccard_join import (
    SimilarityOptions,
    near_duplicate_components,
    find_similar_pairs,
)
from logsieve.llm.support.components import connected_components
from logsieve.scratch import workspace
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_documents_df,
    mutate_words,
)
from tests.support import assert_same_rows, collect_sorted_values


def expected_components(texts, similarity):
    components = brute_force.components(
        texts, brute_force.jaccard_pairs(texts, similarity.words, similarity.percent)
    )
    return [
        (
            doc_id,
            len(brute_force.shingles(texts[doc_id], similarity.words)),
            components[doc_id],
        )
        for doc_id in sorted(texts)
    ]


def actual_components(df, similarity):
    return collect_sorted_values(
        near_duplicate_components(df, similarity),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def make_near_duplicate_texts(seed):
    """Generate clusters of near-duplicate texts through successive small edits. Many share the same boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(50):
        variants = [
            random_text(rng.choice([3, 12, 33, 64, 130, 130]), cluster_id)
            + rng.choice(["", " " + random_text(15, 99)])
        ]
        for _ in range(rng.choice([1, 4, 30])):
            variants.append(
                mutate_words(rng.choice(variants) or "gone", rng.randint(0, 1), rng)
            )
        texts += variants
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_query_matches_reference_sql(corpus):
    assert_same_rows(
        corpus.run(queries.jaccard_components),
        corpus.select(sql.get_query_sql("jaccard_components")),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityOptions(3, 90), SimilarityOptions(5, 80)]
)
def test_near_duplicate_components_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts(similarity.words)
    assert actual_components(
        make_documents_df(spark, texts), similarity
    ) == expected_components(texts, similarity)


@pytest.mark.parametrize(
    "similarity", [SimilarityOptions(3, 90), SimilarityOptions(2, 50)]
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    texts = make_near_duplicate_texts(similarity.percent)
    pairs_df, classes_df = find_similar_pairs(
        make_documents_df(spark, texts), similarity
    )
    representatives = {
        class_id: texts[class_id]
        for class_id in collect_sorted_values(classes_df, "class_id")
    }
    expected = brute_force.jaccard_pairs(
        representatives, similarity.words, similarity.percent
    )
    assert len(expected) > 100
    assert collect_sorted_values(pairs_df, "doc_id", "other_id", "jaccard") == [
        (*pair, value) for pair, value in expected.items()
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(12, 0).split()
    texts = {1: " ".join(words[:11]), 2: " ".join(words), 3: " ".join(words[:10])}
    assert actual_components(
        make_documents_df(spark, texts), SimilarityOptions(3, 90)
    ) == [(1, 9, 1), (2, 10, 1), (3, 8, 3)]


def test_handles_edge_case_texts_in_dirty_input(spark):
    actual = actual_components(
        make_dirty_documents_df(spark, EDGE_CASE_TEXTS), SimilarityOptions()
    )
    assert actual == expected_components(EDGE_CASE_TEXTS, SimilarityOptions())


def test_empty_input_returns_no_rows(spark):
    assert actual_components(make_documents_df(spark, {}), SimilarityOptions()) == []


def test_large_near_duplicate_cluster_generates_few_candidates_per_document(spark):
    rng = random.Random(0)
    base_words = random_text(300, 0).split()
    texts = {}
    for doc_id in range(2_000):
        index = rng.randrange(len(base_words))
        texts[doc_id] = " ".join(
            [*base_words[:index], str(doc_id), *base_words[index:]]
        )
    with workspace(spark) as scratch:
        matrix = jaccard_join.TokenGroupMatrix(
            make_documents_df(spark, texts), SimilarityOptions(), scratch
        )
        initial_components_df = connected_components(
            matrix.spanning_links(matrix.likely_groups()), scratch
        )
        assert matrix.likely_groups().count() + matrix.possible_groups(
            apart_from=initial_components_df
        ).count() < 3 * len(texts)
        assert (
            max(
                collect_sorted_values(
                    matrix.own_groups().groupBy("group_id").count(), "count"
                )
            )
            < 200
        )


def test_hot_group_is_replicated_after_final_shuffle(spark, capsys):
    base_text = random_text(100, 0)
    documents_df = make_documents_df(
        spark, {doc_id: f"{base_text} {doc_id}" for doc_id in range(2_000)}
    )
    with workspace(spark) as scratch:
        matrix = jaccard_join.TokenGroupMatrix(
            documents_df, SimilarityOptions(), scratch
        )
        candidates_df = documents_df.select(
            "doc_id", lit(matrix.own_groups().first().group_id).alias("group_id")
        )
        bucket_sizes = Counter(
            collect_sorted_values(
                matrix.meetings(candidates_df).where("doc_id IS NULL"), "lane"
            )
        )
        matrix.spanning_links(candidates_df).explain()
    assert bucket_sizes.total() > 50
    assert 1 < max(bucket_sizes.values()) <= math.sqrt(bucket_sizes.total()) / 4 + 1
    assert re.findall("Generate|Exchange", capsys.readouterr().out)[:2] == [
        "Generate",
        "Exchange",
    ]


def test_bucket_count_and_size_scale_with_square_root_of_split_count(spark):
    bucket_sizes = collect_sorted_values(
        spark.range(10**6).toDF("piece").groupBy(jaccard_join._lane_id()).count(),
        "count",
    )
    assert len(bucket_sizes) <= 8_000
    assert max(bucket_sizes) <= 250
