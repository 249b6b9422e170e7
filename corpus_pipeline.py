"""Corpus preprocessing pipeline: language filtering, exact and near dedup, decontamination and BPE tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is checkpointed as
Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most one stage.

The four filter stages preserve all input columns, regardless of their names. They drop rows with a null ``doc_id``
and deduplicate on ``doc_id``. Every stage processes long texts without truncation and returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from logsieve.llm.bpe import BytePairCodec, Vocabulary
from logsieve.llm.corpus import read_table
from logsieve.llm.decontamination import drop_contaminated
from logsieve.llm.exact_dedup import drop_exact_duplicates
from logsieve.llm.jaccard_join import SimilarityOptions, drop_near_duplicates
from logsieve.llm.language import fit_text_model, filter_by_language
from logsieve.llm.support.documents import select_texts
from logsieve.scratch import workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or in a language not present in ``lang``."""
    return filter_by_language(docs, fit_text_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingle Jaccard >= 0.8). Blank documents are kept."""
    return drop_near_duplicates(docs, SimilarityOptions(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a round-trip check for each ``doc_id``. Null text yields no tokens."""
    codec = BytePairCodec(spark, Vocabulary.load())
    return (
        select_texts(docs)
        .withColumn("trip", codec.round_trip("text"))
        .select(
            "doc_id",
            col("trip.ids").alias("token_ids"),
            size("trip.ids").cast("bigint").alias("n_tokens"),
            (col("trip.decoded") == col("text")).alias("round_trips"),
        )
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))
