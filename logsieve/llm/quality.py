"""Importance resampling to select documents that resemble a target corpus.

Based on Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023). Two hashed
bag-of-n-grams models are fitted, one on the target text and one on the whole raw corpus. A document's importance weight
is its likelihood ratio under the two, and the Gumbel top-k trick samples in proportion to the weights, without
replacement. The log weight per feature also serves as a quality score.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    try_divide,
    xxhash64,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.basics import uniform
from logsieve.llm.support.arrays import Ragged, concat_ranges
from logsieve.llm.support.counting import count_features
from logsieve.llm.support.documents import map_texts, select_texts
from logsieve.llm.support.hashing import window_hashes
from logsieve.llm.support.words import tokenize
from logsieve.operators.ranks import with_running_totals
from logsieve.scratch import workspace

_REPETITION_LOOKBACK = 4
_THRESHOLD_STEP = 0.01
_HOLDOUT_FRACTION = 0.25


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios for each of the ``2**bits`` feature buckets."""

    bits: int
    log_ratios: np.ndarray


def fit_importance_model(
    raw: DataFrame, target: DataFrame, bits: int = 16
) -> ImportanceModel:
    """Fit an importance model from the feature counts of all raw and target documents.

    The target model is smoothed towards the raw one, so a feature absent from both is neutral, and an empty target
    gives every document the same weight.
    """
    if not 1 <= bits <= 22:
        raise InvalidOptionError(
            f"A model is broadcast, so it may have 1 to 22 bits, not {bits}"
        )
    examples = (
        select_texts(raw)
        .withColumn("class_no", lit(0))
        .union(select_texts(target).withColumn("class_no", lit(1)))
    )
    n_buckets = 2**bits
    raw_counts, target_counts = count_features(
        examples, partial(_extract_features, bits=bits), 2, n_buckets
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    return ImportanceModel(bits, np.log(target_probs / raw_probs))


def compute_importance_weights(
    documents: DataFrame, model: ImportanceModel
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``log_weight`` and ``score`` (log weight per feature) for each document."""
    log_ratios = documents.sparkSession.sparkContext.broadcast(model.log_ratios)
    bits = model.bits

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = _extract_features(batch["text"], bits)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_features": sum(ngrams.lengths for ngrams in features),
                "log_weight": sum(
                    ngrams.sums(log_ratios.value[ngrams.values]) for ngrams in features
                ),
            }
        )

    weights = map_texts(
        select_texts(documents),
        score_batch,
        "doc_id bigint, n_features bigint, log_weight double",
    )
    return weights.withColumn("score", try_divide("log_weight", "n_features"))


def gumbel_top_k(weights: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample by ``log_weight``, returning each ``doc_id`` with its 1-based rank ``draw`` and a ``sampled`` flag.

    The noise is a hash of the seed and the id, so the sample is stable across retries and repartitioning, and a larger
    sample is a superset of a smaller one. Ranks are exact and computed by key range. Ties go to the smaller id.
    """
    noise = -log(-log(uniform(lit("gumbel"), lit(seed), col("doc_id"))))
    keyed = weights.select(
        "doc_id", (-col("log_weight") - noise).alias("key"), lit(1).alias("draws")
    )
    rank = col("draws_so_far")
    ranked = with_running_totals(keyed, [], ["key", "doc_id"], ["draws"])
    return ranked.select(
        "doc_id", rank.alias("draw"), (rank <= sample_size).alias("sampled")
    )


def fit_threshold(labelled: DataFrame) -> float:
    """Return the ``score`` threshold that best separates ``quality`` 0 from 1, or ``-inf`` if either class is missing.

    A score is a mean of log ratios, so the histogram collected to the driver has a few thousand bins at most.
    """
    binned = labelled.where("score IS NOT NULL").groupBy(
        floor(col("score") / _THRESHOLD_STEP).alias("bin")
    )
    histogram = binned.agg(count_if(col("quality") == 0), count_if(col("quality") == 1))
    bins, negatives, positives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 3).T
    )
    if not (negatives.any() and positives.any()):
        return -math.inf
    split = np.argmin(np.append(0, np.cumsum(positives - negatives)[:-1]))
    return (
        float(bins[split - 1] + 1 + bins[split]) / 2 * _THRESHOLD_STEP
        if split
        else -math.inf
    )


def classify_and_resample(
    documents: DataFrame,
    labels: DataFrame,
    fraction: float = 0.5,
    seed: int = 0,
    max_target: int = 1_000_000,
) -> DataFrame:
    """Score documents, classify them by quality, and sample a ``fraction`` of them.

    Returns the columns of ``compute_importance_weights`` and ``gumbel_top_k``, plus the classifier's ``kept`` flag.

    The target is the documents whose ``quality`` in ``labels`` is 1, randomly capped at ``max_target``. Their ids are
    broadcast to avoid shuffling text. The raw model covers all documents. A quarter of the labelled documents is held
    out to fit the threshold. Labels other than 0 and 1 are ignored, and conflicting labels resolve to the lower one.

    A null, empty or blank text has no score and is not kept. Long texts are not truncated. Rows with a null id are
    dropped, duplicate ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise InvalidOptionError(
            f"The share to sample must be from 0 to 1, not {fraction}"
        )
    with workspace(documents.sparkSession) as work:
        doc_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        doc_labels = work.save(
            doc_labels.withColumn(
                "held_out", uniform(lit(seed), col("doc_id")) < _HOLDOUT_FRACTION
            )
        )
        texts = select_texts(documents)
        target_ids = _sample_at_most(
            doc_labels.where("quality = 1 AND NOT held_out"), max_target
        )
        model = fit_importance_model(
            texts, texts.join(broadcast(work.save(target_ids)), "doc_id", "semi")
        )
        weights = work.save(compute_importance_weights(texts, model))
        threshold = fit_threshold(weights.join(doc_labels.where("held_out"), "doc_id"))
        classified = weights.withColumn(
            "kept", coalesce(col("score") >= threshold, lit(False))
        )
        return work.result(
            classified.join(
                gumbel_top_k(weights, round(fraction * weights.count()), seed), "doc_id"
            )
        )


def _sample_at_most(df: DataFrame, max_rows: int) -> DataFrame:
    sampled = df.select("doc_id").where(
        uniform(lit("target"), col("doc_id")) * df.count() < max_rows
    )
    return sampled.orderBy(xxhash64("doc_id")).limit(max_rows)


def _extract_features(texts: pa.Array, bits: int) -> list[Ragged]:
    """Return the hash buckets of each text's token unigrams and bigrams.

    A bag of bigrams cannot detect local repetition, so bigrams repeated within the lookback window map to bucket 0.
    """
    tokens = tokenize(texts).hashes
    counts = np.maximum(tokens.lengths - 1, 0)
    bigrams = window_hashes(tokens.values, 2)[concat_ranges(tokens.starts, counts)]
    positions = concat_ranges(0, counts)
    is_repeat = np.zeros(len(bigrams), bool)
    for lag in range(1, _REPETITION_LOOKBACK + 1):
        is_repeat |= (bigrams == np.roll(bigrams, lag)) & (positions >= lag)
    bigrams[is_repeat] = 0
    features = [tokens, Ragged.of_lengths(bigrams, counts)]
    return [
        Ragged((hashes.values >> np.uint64(64 - bits)).view(np.int64), hashes.offsets)
        for hashes in features
    ]
