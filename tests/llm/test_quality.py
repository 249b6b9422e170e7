"""Test importance resampling against held-out labels and expected sampling probabilities."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from logsieve.llm import queries
from logsieve.llm.corpus import read_table
from logsieve.llm.quality import (
    classify_and_resample,
    fit_importance_model,
    gumbel_top_k,
    compute_importance_weights,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    make_dirty_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_values

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifier_predicts_held_out_labels(corpus):
    documents_df, labels_df = (
        read_table(corpus.spark, corpus.path, name) for name in ("documents", "labels")
    )
    scored_df = classify_and_resample(
        documents_df, labels_df.where("doc_id % 2 = 0")
    ).join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95
    assert keep_rates[0] < 0.1


def test_query_samples_exactly_half_with_few_low_quality_documents(
    corpus, corpus_texts
):
    rows = corpus.run(queries.quality_resampling)
    low_quality_ids = {
        row["doc_id"]
        for row in corpus.select("SELECT doc_id FROM labels WHERE quality = 0")
    }
    sampled_ids = {row["doc_id"] for row in rows if row["sampled"]}
    assert sorted(row["draw"] for row in rows) == list(range(1, len(corpus_texts) + 1))
    assert len(sampled_ids) == len(corpus_texts) / 2
    assert len(sampled_ids & low_quality_ids) < 0.1 * len(low_quality_ids)


def test_weights_match_ngram_likelihood_ratios(spark):
    raw_texts = {1: "a b c", 2: "a b", 3: "c a d e"}
    num_buckets = 2**20
    ngrams_by_doc = {
        doc_id: [*text.split(), *zip(text.split(), text.split()[1:])]
        for doc_id, text in raw_texts.items()
    }
    raw_counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    target_counts = Counter(ngrams_by_doc[1])

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    model = fit_importance_model(
        make_documents_df(spark, raw_texts),
        make_documents_df(spark, {1: raw_texts[1]}),
        bits=20,
    )
    log_weights = dict(
        collect_sorted_values(
            compute_importance_weights(make_documents_df(spark, raw_texts), model),
            "doc_id",
            "log_weight",
        )
    )
    assert log_weights == pytest.approx(
        {
            doc_id: sum(map(log_ratio, ngrams))
            for doc_id, ngrams in ngrams_by_doc.items()
        }
    )


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(array(1, 2, 5)[id % 3]) AS log_weight"
    )
    input_dfs = weighted_df, weighted_df.repartition(7)
    samples = [
        collect_sorted_values(gumbel_top_k(df, 2_000).where("sampled"), "doc_id")
        for df in input_dfs
    ]
    assert samples[0] == samples[1]
    assert np.bincount(np.array(samples[0]) % 3) / 2_000 == pytest.approx(
        [1 / 8, 2 / 8, 5 / 8], abs=0.03
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1), (5, 1), (9, 1), (9, 0), (None, 1), (3, None), (4, 7), (404, 1)]],
)
def test_handles_edge_case_texts_and_labels_in_dirty_input(spark, labels):
    labels_df = with_clashing_columns(make_df(spark, LABEL_SCHEMA, labels))
    scored_df = classify_and_resample(
        make_dirty_documents_df(spark, EDGE_CASE_TEXTS), labels_df
    )
    assert collect_sorted_values(scored_df, "doc_id") == list(EDGE_CASE_TEXTS)
    assert collect_sorted_values(
        scored_df.where("score IS NULL AND NOT kept"), "doc_id"
    ) == [-5, 0, 1, 2]
    assert collect_sorted_values(scored_df.where("sampled"), "draw") == list(
        range(1, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_and_resample(
            make_documents_df(spark, {}), make_df(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
