"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk gets an id that is verified against its bytes. Two
texts are equal if and only if their chunk id sequences (the ``recipe`` column) are equal. Hash collisions therefore
cannot affect the result, and whole documents are never shuffled: chunk contents are shuffled once, in rows of bounded
size, and later stages handle only a few bytes per chunk.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from logsieve.errors import InvalidOptionError
from logsieve.llm.support.arrays import Ragged, concat_ranges
from logsieve.llm.support.documents import (
    is_ascii_space,
    map_texts,
    select_texts,
    exclude_documents,
)
from logsieve.llm.support.hashing import GOLDEN_RATIO_64, sliding_uint64
from logsieve.operators.skew import with_group_totals
from logsieve.scratch import Workspace, workspace


@dataclass(frozen=True)
class ChunkingOptions:
    """Chunk size and fingerprint settings. These affect performance only, never the result."""

    mean_bytes: int = 2048
    min_bytes: int = 256
    max_bytes: int = 16384
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.min_bytes < self.mean_bytes <= self.max_bytes
            and 0 < self.fingerprint_bits <= 64
        ):
            raise InvalidOptionError(
                f"Chunk sizes must rise, and fingerprints have 1 to 64 bits: {self}"
            )


def find_exact_duplicates(
    documents: DataFrame, chunking: ChunkingOptions = ChunkingOptions()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_digest``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space, without
    trimming. The smallest ``doc_id`` in each group is kept. ``content_digest`` is the SHA-256 of the normalised text.
    It identifies the content across runs and is not used in the comparison.

    Null and empty texts form one group. Long texts simply produce more chunks. Rows with a null id are dropped,
    duplicate ids count once, other columns are ignored, and empty input returns no rows.
    """
    with workspace(documents.sparkSession) as work:
        chunks = chunk_documents(documents, chunking)
        sequences = work.save(
            _build_chunk_sequences(_resolve_hash_collisions(chunks, work))
        )
        grouped = with_group_totals(
            sequences,
            ["recipe"],
            ["doc_id"],
            keep_id=(F.min, "doc_id"),
            group_size=(F.sum, lit(1)),
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        return work.result(
            grouped.select("doc_id", "keep_id", "group_size", is_kept, "content_digest")
        )


def drop_exact_duplicates(
    documents: DataFrame, chunking: ChunkingOptions = ChunkingOptions()
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return exclude_documents(
        documents, find_exact_duplicates(documents, chunking).where("NOT kept")
    )


def chunk_documents(
    documents: DataFrame, chunking: ChunkingOptions = ChunkingOptions()
) -> DataFrame:
    """Split normalised texts into chunks with ``doc_id``, ``start``, ``content`` and ``fingerprint`` columns.

    Fingerprints may collide. An empty text yields one empty chunk. Each document's first chunk also carries the
    ``content_digest`` of the full text.
    """
    schema = "doc_id bigint, start bigint, content binary, content_digest binary"
    chunks = map_texts(
        select_texts(documents), partial(_chunk_batch, chunking=chunking), schema
    )
    return chunks.withColumn(
        "fingerprint",
        shiftrightunsigned(xxhash64("content"), 64 - chunking.fingerprint_bits),
    )


def _resolve_hash_collisions(chunks: DataFrame, work: Workspace) -> DataFrame:
    """Add a ``variant`` number so that (``fingerprint``, ``variant``) uniquely identifies a chunk's content."""
    contents = chunks.select("fingerprint", "content")
    collisions = work.save(
        contents.distinct().groupBy("fingerprint").count().where(col("count") > 1)
    )
    if collisions.isEmpty():
        return chunks.withColumn("variant", lit(0))
    variant_id = row_number().over(Window.partitionBy("fingerprint").orderBy("content"))
    variants = work.save(
        contents.join(collisions, "fingerprint", "semi")
        .distinct()
        .withColumn("variant", variant_id)
    )
    return chunks.join(variants, ["fingerprint", "content"], "left").fillna(
        {"variant": 0}
    )


def _build_chunk_sequences(chunks: DataFrame) -> DataFrame:
    chunk_ref = struct("start", "fingerprint", "variant")
    return chunks.groupBy("doc_id").agg(
        sort_array(collect_list(chunk_ref)).alias("recipe"),
        F.max("content_digest").alias("content_digest"),
    )


def _chunk_batch(batch: pa.RecordBatch, chunking: ChunkingOptions) -> pa.RecordBatch:
    texts = _normalise_whitespace(Ragged.of_bytes(batch["text"]))
    rows, starts = _find_chunk_boundaries(texts, chunking)
    contents = Ragged(texts.values, np.append(starts, len(texts.values)))
    digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
    relative_starts = starts - texts.starts[rows]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": relative_starts,
            "content": contents.to_binary(),
            "content_digest": digests.take(pa.array(rows, mask=relative_starts > 0)),
        }
    )


def _normalise_whitespace(texts: Ragged) -> Ragged:
    is_space = is_ascii_space(texts.values)
    is_repeated_space = np.append(is_space & np.roll(is_space, 1), False)
    is_repeated_space[texts.starts] = False
    drop_indices = np.flatnonzero(is_repeated_space)
    values = np.delete(np.where(is_space, np.uint8(0x20), texts.values), drop_indices)
    return Ragged(values, texts.offsets - np.searchsorted(drop_indices, texts.offsets))


def _find_chunk_boundaries(
    texts: Ragged, chunking: ChunkingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start offset of each chunk, in order.

    An offset is a candidate boundary if the hash of the next eight bytes is below a threshold. A candidate starts a
    chunk if it is at least ``min_bytes`` past both the previous candidate and the start of its text. Chunks that still
    exceed ``max_bytes`` are split at fixed intervals.
    """
    candidates = np.flatnonzero(
        sliding_uint64(texts.values) * GOLDEN_RATIO_64 < 2**64 // chunking.mean_bytes
    )
    candidates = candidates[candidates + 8 <= texts.ends[texts.row_at(candidates)]]
    rows = texts.row_at(candidates)
    is_boundary = (
        candidates - np.maximum(np.append(0, candidates)[:-1], texts.starts[rows])
        >= chunking.min_bytes
    )
    rows = np.sort(np.concatenate([np.arange(len(texts)), rows[is_boundary]]))
    starts = np.sort(np.concatenate([texts.starts, candidates[is_boundary]]))
    counts = (
        np.maximum(np.diff(starts, append=len(texts.values)) - 1, 0)
        // chunking.max_bytes
        + 1
    )
    return (
        np.repeat(rows, counts),
        np.repeat(starts, counts) + concat_ranges(0, counts) * chunking.max_bytes,
    )
