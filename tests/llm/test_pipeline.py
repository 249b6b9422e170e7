"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    make_dirty_documents_df,
    mutate_words,
)
from tests.support import collect_sorted_values

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_EDGE_CASE_DROPS = {
    "language_id": {-5, 0, 1, 2, 8},
    "exact_dedup": {0, 2, 6, 10, 2**63 - 1},
    "near_dedup": {4, 6, 7, 10, 2**63 - 1},
    "decontamination": set(),
    "tokenization": set(),
}


def labelled(df):
    return df.withColumns({"lang": lit("xx"), "source": lit(None).cast("string")})


def test_pipeline_drops_the_documents_each_stage_targets(spark, tmp_path):
    clean_texts = {doc_id: random_text(200, doc_id) for doc_id in range(20)}
    benchmark_text = random_text(30, 99)
    bad_texts = {
        20: "1234 !!! 5678",
        21: clean_texts[1].replace(" ", "\n"),
        22: mutate_words(clean_texts[2], 2, random.Random(0)),
        23: f"{random_text(100, 23)} {benchmark_text}",
    }
    labelled(make_documents_df(spark, clean_texts | bad_texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    tokens = collect_sorted_values(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids", "round_trips"
    )
    assert tokens == [
        (doc_id, brute_force.token_ids(text), True)
        for doc_id, text in clean_texts.items()
    ]


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, {}], ids=["odd", "empty"])
def test_stage_handles_dirty_input(corpus, name, texts):
    input_df = labelled(make_dirty_documents_df(corpus.spark, texts))
    output_df = STAGES[name](corpus.spark, input_df, str(corpus.path))
    assert collect_sorted_values(output_df, "doc_id") == sorted(
        texts.keys() - EXPECTED_EDGE_CASE_DROPS[name]
    )
    assert name == "tokenization" or output_df.dtypes == input_df.dtypes
