"""Corpus-wide counts of hashed features."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.support.arrays import Ragged
from logsieve.llm.support.documents import split_batches
from logsieve.workers import map_partitions

# Maps a batch of texts to one ``Ragged`` of bucket indices per feature type, each with one row per text.
FeatureExtractor = Callable[[pa.Array], list[Ragged]]


def count_features(
    df: DataFrame, extract_features: FeatureExtractor, num_classes: int, buckets: int
) -> np.ndarray:
    """Build a ``num_classes`` by ``buckets`` count matrix from the ``text`` and zero-based ``class_no`` columns.

    Each task computes partial counts and Spark sums them, so only the final totals are collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes * buckets, np.int64)
        for batch in split_batches(batches):
            class_offsets = batch["class_no"].to_numpy().astype(np.int64) * buckets
            for features in extract_features(batch["text"]):
                np.add.at(
                    counts,
                    np.repeat(class_offsets, features.lengths) + features.values,
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts = map_partitions(
        df.select("class_no", "text"), count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(num_classes * buckets, np.int64)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(num_classes, buckets)
