"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes within one document. A suffix array of all windows would not fit on one
machine, so they are sharded by a content-defined anchor, which sends identical windows to the same shard.

1. Windows whose anchor occurs only once are unique. Only the *candidate segments* covering the other windows are kept.
2. Segments are split into *chunks* whose windows share an anchor. If an anchor is too frequent for one shard, its chunks
   are deduplicated and repartitioned by a longer anchor, and ultimately by the whole window.
3. Each shard sorts its suffixes by bucket-pointer refinement and emits the first occurrence of each distinct window.
4. All other windows in the candidate segments are duplicates, and the bytes they cover are removed.

Hashes are only used for partitioning. Window equality is checked on the actual bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
)

from logsieve.errors import InvalidOptionError
from logsieve.llm.support.anchors import find_anchor_runs
from logsieve.llm.support.arrays import Ragged, concat_ranges, find_runs
from logsieve.llm.support.documents import map_texts, compute_sum, select_texts
from logsieve.llm.support.singletons import KeyOccurrences, count_singletons
from logsieve.llm.support.suffix_sort import group_equal_windows
from logsieve.scratch import Workspace, workspace
from logsieve.workers import map_groups, map_partitions

SHARD_BYTES = 2**18

# A slice of a document beginning at byte offset ``start``. It represents the windows that it fully contains.
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, content binary"


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` that repeats earlier text, with the duplicate byte ``spans`` as ``[start, end)`` ranges.

    A byte of the UTF-8 text is in a span if it is covered by a window that also occurs in a document with a smaller id,
    or earlier in the same document; the two occurrences may overlap. Spans are maximal and sorted. ``shard_bytes``
    affects only performance.
    """
    if not 32 <= min_bytes <= 2**16:
        raise InvalidOptionError(
            f"Repeats can be sought from 32 to 65,536 bytes on, not from {min_bytes}"
        )
    with workspace(documents.sparkSession) as work:
        segments = work.save(
            _find_candidate_segments(select_texts(documents), min_bytes, work)
        )
        shards = assign_shards(segments, min_bytes, shard_bytes, work)
        process_shard = partial(_find_first_occurrences, width=min_bytes)
        first_occurrences = map_groups(
            shards,
            ["shard"],
            process_shard,
            "doc_id bigint, start bigint, windows bigint",
        )
        candidates = segments.select(
            "doc_id",
            "start",
            (octet_length("content") - min_bytes + 1).alias("windows"),
        )
        signed_runs = candidates.withColumn("sign", lit(1)).union(
            first_occurrences.withColumn("sign", lit(-1))
        )
        doc_runs = signed_runs.groupBy("doc_id").agg(
            collect_list(struct("start", "windows", "sign")).alias("runs")
        )
        schema = "doc_id bigint, spans array<struct<start bigint, end bigint>>"
        return work.result(
            map_partitions(
                doc_runs,
                partial(map, partial(_compute_repeated_spans, width=min_bytes)),
                schema,
            )
        )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_bytes``, ``spans`` and the remaining bytes as ``kept``. A span may end inside a multi-byte
    character, so ``kept`` is binary; use ``decode_kept_bytes`` to convert it to a string.

    Null, empty and short texts have no windows, so nothing is removed. Long texts are not truncated. Rows with a null
    id are dropped, duplicate ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    joined = select_texts(documents).join(
        find_repeated_spans(documents, min_bytes, shard_bytes), "doc_id", "left"
    )
    joined = joined.withColumn("spans", coalesce("spans", array()))
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    return map_texts(joined, _remove_spans, schema)


def decode_kept_bytes(column: Column | str = "kept") -> Column:
    """Decode the kept bytes as UTF-8, replacing partial characters with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def _anchor_lengths(width: int) -> list[int]:
    """Return the anchor lengths to try, shortest first.

    A short anchor is shared by many adjacent windows, which reduces chunk overhead. A long one partitions more finely.
    """
    return sorted({width // 3, width - width // 5, width - width // 25, width})


def _find_candidate_segments(
    texts: DataFrame, width: int, work: Workspace
) -> DataFrame:
    gram = _anchor_lengths(width)[0]

    def extract_anchors(batch: pa.RecordBatch) -> KeyOccurrences:
        runs = find_anchor_runs(Ragged.of_bytes(batch["text"]), width, gram)
        return KeyOccurrences(
            runs.anchors,
            batch["doc_id"].to_numpy()[runs.rows],
            concat_ranges(0, find_runs(runs.rows)[1]),
        )

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = Ragged.of_bytes(batch["text"])
        singleton_runs = Ragged.of_lists(batch["parts"])
        runs = find_anchor_runs(content, width, gram)
        is_candidate = np.ones(len(runs.rows), bool)
        is_candidate[
            np.searchsorted(runs.rows, singleton_runs.row_numbers())
            + singleton_runs.values
        ] = False
        group_starts, _ = find_runs(runs.rows, is_candidate)
        n_windows = np.add.reduceat(runs.windows, group_starts)[
            is_candidate[group_starts]
        ]
        rows, starts = (
            values[group_starts[is_candidate[group_starts]]]
            for values in (runs.rows, runs.starts)
        )
        doc_offsets = starts - content.starts[rows]
        return _build_segment_batch(
            batch["doc_id"].take(rows),
            doc_offsets,
            content,
            starts,
            n_windows + width - 1,
        )

    expected_keys = 2 * compute_sum(texts, octet_length("text")) // (width - gram + 2)
    singletons = work.save(
        count_singletons(texts, extract_anchors, expected_keys).select(
            "doc_id", "parts"
        )
    )
    return map_texts(
        texts.join(singletons, "doc_id", "left"), extract_segments, _SEGMENT_SCHEMA
    )


def _build_segment_batch(
    doc_ids: pa.Array,
    doc_offsets: np.ndarray,
    content: Ragged,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    segments = Ragged.of_spans(content.values, starts, lengths)
    return pa.record_batch(
        {"doc_id": doc_ids, "start": doc_offsets, "content": segments.to_binary()}
    )


def assign_shards(
    segments: DataFrame, width: int, shard_bytes: int, work: Workspace
) -> DataFrame:
    """Split segments into chunks and assign each a ``shard``, preserving the first occurrence of every window."""
    chunk_dfs, total_bytes = [], 0
    for gram in _anchor_lengths(width):
        split_batch = partial(_split_by_anchor, width=width, gram=gram)
        chunks = map_texts(
            segments, split_batch, f"{_SEGMENT_SCHEMA}, anchor bigint", "content"
        )
        anchor_sizes = work.save(
            chunks.groupBy("anchor").agg(F.sum(octet_length("content")).alias("bytes"))
        )
        hot_anchors = work.save(
            anchor_sizes.where(col("bytes") > shard_bytes).select("anchor")
        )
        total_bytes += compute_sum(
            anchor_sizes.where(col("bytes") <= shard_bytes), "bytes"
        )
        chunk_dfs.append(chunks.join(hot_anchors, "anchor", "anti"))
        if hot_anchors.isEmpty():
            break
        earliest = F.min(struct("doc_id", "start")).alias("earliest")
        deduplicated = (
            chunks.join(hot_anchors, "anchor", "semi")
            .groupBy("anchor", "content")
            .agg(earliest)
        )
        segments = work.save(deduplicated.select("anchor", "earliest.*", "content"))
    else:
        # These anchors span whole windows, so deduplication has left roughly one chunk per anchor.
        total_bytes += compute_sum(segments, octet_length("content"))
        chunk_dfs.append(segments)
    shard = pmod("anchor", lit(total_bytes // shard_bytes + 1)).alias("shard")
    return reduce(DataFrame.unionByName, chunk_dfs).select(
        shard, "doc_id", "start", "content"
    )


def _split_by_anchor(batch: pa.RecordBatch, width: int, gram: int) -> pa.RecordBatch:
    content = Ragged.of_bytes(batch["content"])
    runs = find_anchor_runs(content, width, gram)
    # In periodic text, consecutive runs share an anchor. Merge them, then split into chunks of bounded length.
    group_starts, _ = find_runs(runs.rows, runs.anchors)
    group_sizes = np.add.reduceat(runs.windows, group_starts)
    n_chunks = (group_sizes - 1) // (2 * width) + 1
    run_indices = np.repeat(group_starts, n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * 2 * width
    n_windows = np.minimum(np.repeat(group_sizes, n_chunks) - chunk_offsets, 2 * width)
    rows = runs.rows[run_indices]
    starts = runs.starts[run_indices] + chunk_offsets
    doc_offsets = starts - content.starts[rows] + batch["start"].to_numpy()[rows]
    chunks = _build_segment_batch(
        batch["doc_id"].take(rows), doc_offsets, content, starts, n_windows + width - 1
    )
    return chunks.append_column(
        "anchor", pa.array(runs.anchors[run_indices].view(np.int64))
    )


def _find_first_occurrences(shard: pa.Table, width: int) -> pa.Table:
    """Return the first occurrence of each distinct window in the shard, as runs of consecutive windows."""
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    ).combine_chunks()
    _, first_indices = np.unique(
        shard["content"].chunk(0).dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    shard = shard.take(first_indices)
    # Chunks are in corpus order, so among identical windows the smallest position is the first occurrence.
    chunks = Ragged.of_bytes(shard["content"])
    is_start = np.zeros(len(chunks.values), bool)
    is_start[concat_ranges(chunks.starts, chunks.lengths - width + 1)] = True
    positions, is_group_start = group_equal_windows(chunks.values, is_start, width)
    positions = np.sort(np.minimum.reduceat(positions, np.flatnonzero(is_group_start)))
    run_starts, n_windows = find_runs(positions - np.arange(len(positions)))
    rows = chunks.row_at(positions[run_starts])
    doc_offsets = (
        positions[run_starts] - chunks.starts[rows] + shard["start"].to_numpy()[rows]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": doc_offsets,
            "windows": n_windows,
        }
    )


def _compute_repeated_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Subtract first occurrences (sign -1) from candidate runs (sign 1) and merge the remaining windows into byte spans."""
    start, n_windows, sign = (
        values.to_numpy() for values in batch["runs"].flatten().flatten()
    )
    # Pack the row index into the high bits so that a single sweep handles all documents.
    packed_starts = batch["runs"].value_parent_indices().to_numpy() << 32 | start
    boundaries, inverse = np.unique(
        np.concatenate([packed_starts, packed_starts + n_windows]), return_inverse=True
    )
    repeated = np.flatnonzero(
        np.cumsum(np.bincount(inverse, np.concatenate([sign, -sign]))) > 0
    )
    starts = boundaries[repeated]
    ends = boundaries[repeated + 1] + width - 1
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_starts, _ = find_runs(starts >> 32)
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(row_starts, len(starts)).astype(np.int32), spans
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(starts[row_starts] >> 32), "spans": span_lists}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    content = Ragged.of_bytes(batch["text"])
    starts, ends = (values.to_numpy() for values in batch["spans"].flatten().flatten())
    keep = np.ones(len(content.values), bool)
    keep[
        concat_ranges(
            np.repeat(content.starts, batch["spans"].value_lengths().to_numpy())
            + starts,
            ends - starts,
        )
    ] = False
    columns = [
        batch["doc_id"],
        content.lengths,
        batch["spans"],
        content.where(keep).to_binary(),
    ]
    return pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
