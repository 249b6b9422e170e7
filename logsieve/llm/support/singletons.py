"""Detection of singletons: hashed keys that occur only once in a corpus.

Most shingles, segments and anchors are singletons and cannot be part of any match. Detecting them up front, from a few
bytes per key, lets downstream joins shuffle text only where a key repeats.

A corpus has about as many keys as words, too many to shuffle one row per key. Each task therefore deduplicates its keys
and packs them into one row per bucket. Within a bucket, a key is identified by a 32-bit fingerprint. A collision can
miss a singleton, which costs extra work downstream, but never produces a false positive.

With millions of buckets, those rows would hold one key each, and every task would send a hot key to the same bucket.
Each task therefore partitions its keys into a bounded number of *regions*. A region with several buckets has as many
*lanes*: intermediate groups that each deduplicate the rows from a subset of tasks and repartition them into buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from logsieve.llm.support.arrays import (
    Ragged,
    run_start_mask,
    find_runs,
    stable_argsort,
)
from logsieve.llm.support.documents import split_batches
from logsieve.llm.support.hashing import mix64
from logsieve.operators.skew import get_shuffle_partitions
from logsieve.workers import map_groups, map_partitions

_KEYS_PER_BUCKET = 2**19
_MAX_REGIONS = 2**15
_REPEATED = -1

_KEYS_SCHEMA = "bucket bigint, checks binary, doc_ids binary, parts binary"
_COUNTS_SCHEMA = "bucket bigint, doc_ids binary, parts binary, counts binary"


class KeyOccurrences(NamedTuple):
    """Parallel arrays of each occurrence's well-mixed hash, document id and zero-based part (e.g. line) index."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    parts: np.ndarray


def count_singletons(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], KeyOccurrences],
    expected_keys: int,
) -> DataFrame:
    """Return a row per document with singletons: ``doc_id``, the ``parts`` with any, and their ``singletons`` counts.

    ``expected_keys`` determines the number of buckets, keeping bucket size independent of corpus size.
    """
    min_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        expected_keys // _KEYS_PER_BUCKET + 1,
    )
    num_lanes = math.ceil(min_buckets / _MAX_REGIONS)
    num_regions = math.ceil(min_buckets / num_lanes)
    pack = partial(
        _bucket_by_key,
        buckets=num_regions,
        check_type=np.uint32 if num_lanes == 1 else np.uint64,
    )

    def pack_partition_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pack, _buffer_keys(map(extract, split_batches(batches))))

    def split_regions(
        regions_df: DataFrame, rebucket: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        if num_lanes == 1:
            return regions_df
        # A retried task may pack its keys into different rows, so derive the lane from the partition id, not the row.
        lanes_df = regions_df.withColumn("lane", spark_partition_id() % num_lanes)
        return map_groups(
            lanes_df,
            ["bucket", "lane"],
            partial(rebucket, buckets=num_regions * num_lanes),
            schema,
        )

    bucketed_keys = split_regions(
        map_partitions(texts, pack_partition_keys, _KEYS_SCHEMA),
        _rebucket_keys,
        _KEYS_SCHEMA,
    )
    counts = map_groups(
        bucketed_keys,
        ["bucket"],
        partial(_count_bucket_singletons, buckets=num_regions),
        _COUNTS_SCHEMA,
    )
    counts = split_regions(counts, _rebucket_counts, _COUNTS_SCHEMA)
    return map_groups(
        counts,
        ["bucket"],
        _tally,
        "doc_id bigint, parts array<int>, singletons array<int>",
    )


def _buffer_keys(key_batches: Iterable[KeyOccurrences]) -> Iterator[KeyOccurrences]:
    def flush() -> KeyOccurrences:
        combined = KeyOccurrences(*map(np.concatenate, zip(*buffer, strict=True)))
        buffer.clear()
        return combined

    buffer, count = [], 0
    for keys in key_batches:
        buffer.append(keys._replace(parts=keys.parts.astype(np.int32)))
        count += len(keys.hashes)
        if count >= _KEYS_PER_BUCKET:
            count = 0
            yield flush()
    if count:
        yield flush()


def _bucket_by_key(
    keys: KeyOccurrences, buckets: int, check_type: type
) -> pa.RecordBatch:
    earlier, later = _find_adjacent_duplicates(keys.hashes, np.argsort(keys.hashes))
    keys.parts[earlier] = _REPEATED
    # Preserve the input order so that each document's keys stay contiguous and its id compresses well.
    hashes, doc_ids, parts = (np.delete(values, later) for values in keys)
    return _pack_buckets(
        (hashes >> 32) * buckets >> 32,
        checks=hashes.astype(check_type),
        doc_ids=doc_ids,
        parts=parts,
    )


def _rebucket_keys(lane: pa.Table, buckets: int) -> pa.Table:
    hashes, doc_ids, parts = _unpack_bucket(
        lane, checks=np.uint64, doc_ids=np.int64, parts=np.int32
    )
    return pa.Table.from_batches(
        [
            _bucket_by_key(
                KeyOccurrences(hashes, doc_ids, parts.copy()), buckets, np.uint32
            )
        ]
    )


def _count_bucket_singletons(bucket: pa.Table, buckets: int) -> pa.Table:
    fingerprints, doc_ids, parts = _unpack_bucket(
        bucket, checks=np.uint32, doc_ids=np.int64, parts=np.int32
    )
    is_singleton = parts != _REPEATED
    is_singleton[
        np.concatenate(
            _find_adjacent_duplicates(fingerprints, stable_argsort(fingerprints))
        )
    ] = False
    doc_ids = doc_ids[is_singleton]
    parts = parts[is_singleton]
    run_starts, counts = find_runs(doc_ids, parts)
    return _bucket_by_document(
        doc_ids[run_starts], parts[run_starts], counts.astype(np.int32), buckets
    )


def _rebucket_counts(lane: pa.Table, buckets: int) -> pa.Table:
    return _bucket_by_document(
        *_unpack_bucket(lane, doc_ids=np.int64, parts=np.int32, counts=np.int32),
        buckets
    )


def _find_adjacent_duplicates(
    keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and second key of each duplicate pair that is adjacent in ``order``."""
    duplicates = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicates - 1], order[duplicates]


def _bucket_by_document(
    doc_ids: np.ndarray, parts: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.Table:
    bucket_ids = mix64(doc_ids.view(np.uint64)) % np.uint64(buckets)
    return pa.Table.from_batches(
        [_pack_buckets(bucket_ids, doc_ids=doc_ids, parts=parts, counts=counts)]
    )


def _tally(bucket: pa.Table) -> pa.Table:
    doc_ids, parts, counts = _unpack_bucket(
        bucket, doc_ids=np.int64, parts=np.int32, counts=np.int32
    )
    order = np.lexsort((parts, doc_ids))
    run_starts, _ = find_runs(doc_ids[order], parts[order])
    doc_ids = doc_ids[order[run_starts]]
    parts = parts[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts, dtype=np.int32)
    doc_starts, lengths = find_runs(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "parts": Ragged.of_lengths(parts, lengths).to_lists(),
            "singletons": Ragged.of_lengths(counts, lengths).to_lists(),
        }
    )


def _pack_buckets(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = stable_argsort(bucket)
    starts, lengths = find_runs(bucket[order])
    packed = {
        name: Ragged.of_lengths(values[order], lengths).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int64)} | packed)


def _unpack_bucket(bucket: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        Ragged.of_bytes(bucket[name], dtype).values for name, dtype in dtypes.items()
    ]
