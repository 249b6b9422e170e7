"""Exact edit-distance self-join of lines, using segment partitioning.

Based on Li, Deng, Wang and Feng, "Pass-Join" (2011). Each line is split into ``max_edits + 1`` segments, so at least one
is unchanged by the allowed edits. Segments are indexed by line length and segment number. A line of equal or greater
length probes that index with the few substrings that could match an unchanged segment.

Lines generated from one template all share a segment, which creates a hot key. Removing a shared segment, prefix or
suffix from two similar lines preserves their distance, so a hot key is split by recursively partitioning the remainders.
Keys that do not split well are divided into tiles of bounded size, where a cheap parity filter prunes most pairs.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_union,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from logsieve.errors import InvalidOptionError
from logsieve.llm.support.arrays import Ragged, slice_by_size, concat_ranges, find_runs
from logsieve.llm.support.documents import map_texts, compute_sum
from logsieve.llm.support.edit_distance import MAX_EDITS, banded_distances
from logsieve.llm.support.hashing import (
    RollingHash,
    combine_hashes,
    mix64,
    window_hashes,
)
from logsieve.operators.skew import (
    get_shuffle_partitions,
    salted_lookup_join,
    with_group_totals,
)
from logsieve.scratch import Workspace
from logsieve.workers import map_groups

_MIN_WEIGHT = 256
_SHARD_CHARS = 2**21
_HOT_KEY_BLOCKS = 4
# A hot key is split this many times unconditionally, then only while each split shrinks it by this factor.
_INITIAL_SPLITS = 2
_MIN_SHRINK_FACTOR = 8
_PAIR_BATCH_SIZE = 2**18

_PASSTHROUGH_COLUMNS = ("line_id", "rest_id", "weight", "divided_weight")


@dataclass(frozen=True)
class EditDistanceOptions:
    """Two lines are *similar* if both have at least ``min_chars`` code points and are within ``max_edits`` edits.

    ``block_lines`` is the number of lines per side compared at a time for one key. It only affects performance.
    """

    max_edits: int = 2
    min_chars: int = 32
    block_lines: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= min(MAX_EDITS, self.min_chars - 1):
            raise InvalidOptionError(
                f"There can be 0 to {MAX_EDITS} edits, and fewer than characters: {self}"
            )

    def alignments(self) -> np.ndarray:
        """Return the alignments to probe as rows of (length difference to the indexed line, segment number, shift).

        If any segment is unchanged, some unchanged segment has no more edits than segments on each side of it.
        """
        edits = self.max_edits
        return np.array(
            [
                (shorter_by, segment, shift)
                for shorter_by in range(edits + 1)
                for segment in range(edits + 1)
                for shift in range(-segment, segment + 1)
                if abs(shorter_by - shift) <= edits - segment
            ]
        )


class Probes(NamedTuple):
    """Substrings of lines with their join keys. ``indexed`` marks a line's own segments."""

    lines: np.ndarray
    keys: np.ndarray
    shorter_by: np.ndarray
    indexed: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def generate_probes(
    lines: Ragged, hashes: RollingHash, closeness: EditDistanceOptions, min_chars: int
) -> Probes:
    """Generate probes, in line order, to find similar lines with lengths from ``min_chars`` up to each line's own."""
    alignments = closeness.alignments()
    num_segments = closeness.max_edits + 1
    line, alignment = np.nonzero(lines.lengths[:, None] - alignments[:, 0] >= min_chars)
    shorter_by, segment, shift = alignments[alignment].T
    target_lengths = lines.lengths[line] - shorter_by
    starts = target_lengths * segment // num_segments
    lengths = target_lengths * (segment + 1) // num_segments - starts
    keys = combine_hashes(
        hashes.of(lines.starts[line] + starts + shift, lengths),
        target_lengths * num_segments + segment,
    )
    return Probes(
        line,
        keys,
        shorter_by,
        (shorter_by == 0) & (shift == 0),
        starts + shift,
        lengths,
    )


def find_earliest_similar_lines(
    lines: DataFrame, closeness: EditDistanceOptions, workspace: Workspace
) -> DataFrame:
    """Match each distinct line (``doc_id``, ``line_no``, ``line``) to the earliest similar line before it, if any.

    The result has ``doc_id``, ``line_no``, ``source_doc_id``, ``source_line_no`` and ``edits``.
    """
    lines = workspace.save(lines.withColumn("line_id", monotonically_increasing_id()))
    tiles = workspace.save(
        _assign_tiles(_find_shared_keys(lines, closeness, workspace), closeness)
    )
    num_shards = max(
        get_shuffle_partitions(lines.sparkSession),
        compute_sum(tiles, "weight") // _SHARD_CHARS + 1,
    )
    sharded = (
        tiles.join(lines, "line_id")
        .withColumn("shard", pmod("tile", lit(num_shards)))
        .drop("weight")
    )
    schema = "doc_id bigint, line_no int, source_doc_id bigint, source_line_no int, edits int"
    matches = map_groups(
        sharded,
        ["shard"],
        partial(_verify_candidates, max_edits=closeness.max_edits),
        schema,
    )
    earliest = F.min(struct("source_doc_id", "source_line_no", "edits")).alias(
        "earliest"
    )
    return (
        matches.groupBy("doc_id", "line_no")
        .agg(earliest)
        .select("doc_id", "line_no", "earliest.*")
    )


def _find_shared_keys(
    lines: DataFrame, closeness: EditDistanceOptions, workspace: Workspace
) -> DataFrame:
    """Return the probes whose key joins an indexed segment to another probe, with the total weight of each side."""
    weight = greatest(length("line"), lit(_MIN_WEIGHT)).cast("bigint").alias("weight")
    remainders = lines.select(
        "line_id", col("line_id").alias("rest_id"), weight, col("line").alias("rest")
    )
    remainders = remainders.withColumn("divided_weight", lit(0).cast("bigint"))
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_PASSTHROUGH_COLUMNS, "key", "shorter_by", "start", "length")
    )
    schema += ", indexed boolean, divisible boolean"
    weight_aggs = {
        "indexed_weight": (F.sum, expr("if(indexed, weight, 0)")),
        "all_weight": (F.sum, "weight"),
    }
    hot_key_threshold = _HOT_KEY_BLOCKS * closeness.block_lines * _MIN_WEIGHT
    results = []
    for num_splits in itertools.count():
        probes = workspace.save(
            map_texts(
                remainders,
                partial(_build_probe_batch, closeness=closeness),
                schema,
                "rest",
            )
        )
        with_totals = with_group_totals(probes, ["key"], ["line_id"], **weight_aggs)
        shared = workspace.save(
            with_totals.where("indexed_weight > 0 AND all_weight > weight")
        )
        to_split = col("divisible") & (col("indexed_weight") > hot_key_threshold)
        if num_splits >= _INITIAL_SPLITS:
            to_split &= col("indexed_weight") * _MIN_SHRINK_FACTOR <= col(
                "divided_weight"
            )
        results.append(shared.where(~to_split))
        if shared.where(to_split).isEmpty():
            break
        remainders = _compute_remainders(
            shared.where(to_split).join(
                remainders.select("rest_id", "rest"), "rest_id"
            ),
            closeness,
            workspace,
        )
    return reduce(DataFrame.union, results)


def _compute_remainders(
    hot_probes: DataFrame, closeness: EditDistanceOptions, workspace: Workspace
) -> DataFrame:
    """Remove each probe's substring from its text, then trim the prefix and suffix common to all rows of its key."""
    remainder = overlay(
        "rest", lit(""), (col("start") + 1).cast("int"), col("length").cast("int")
    ).alias("rest")
    parent_weight = col("indexed_weight").alias("divided_weight")
    remainders = workspace.save(
        hot_probes.select(
            "line_id",
            "weight",
            parent_weight,
            "key",
            "shorter_by",
            "indexed",
            remainder,
        )
    )

    def common_prefix_length(text: Column) -> Column:
        matches = zip_with(
            split(F.min(text), ""),
            split(F.max(text), ""),
            lambda left, right: left.eqNullSafe(right),
        )
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    max_trim = F.min(length("rest")) - closeness.max_edits - 1
    prefix_length = least(common_prefix_length(col("rest")), max_trim)
    suffix_length = least(
        common_prefix_length(reverse("rest")), max_trim - prefix_length
    )
    trim_lengths = remainders.groupBy("key").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    trimmed_text = substr(
        "rest", col("head") + 1, length("rest") - col("head") - col("tail")
    )
    trimmed = salted_lookup_join(
        remainders, trim_lengths, ["key"], ["line_id"]
    ).withColumn("rest", trimmed_text)
    return workspace.save(trimmed.withColumn("rest_id", monotonically_increasing_id()))


def _build_probe_batch(
    batch: pa.RecordBatch, closeness: EditDistanceOptions
) -> pa.RecordBatch:
    """Build probes for full lines or remainders. Remainder probes are scoped to their parent key and join side."""
    remainders = Ragged.of_code_points(batch["rest"])
    is_full_line = "key" not in batch.column_names
    min_chars = closeness.min_chars if is_full_line else closeness.max_edits + 1
    probes = generate_probes(
        remainders, RollingHash(remainders.values), closeness, min_chars
    )
    if not is_full_line:
        same_length = probes.shorter_by == batch["shorter_by"].to_numpy()[probes.lines]
        probes = Probes(*(values[same_length] for values in probes))
        probes = probes._replace(
            keys=combine_hashes(probes.keys, batch["key"].to_numpy()[probes.lines]),
            indexed=probes.indexed
            & batch["indexed"].to_numpy(zero_copy_only=False)[probes.lines],
        )
    target_remainder_lengths = (
        remainders.lengths[probes.lines] - probes.shorter_by - probes.lengths
    )
    return pa.record_batch(
        {name: batch[name].take(probes.lines) for name in _PASSTHROUGH_COLUMNS}
        | {
            "key": probes.keys.view(np.int64),
            "shorter_by": probes.shorter_by,
            "start": probes.starts,
            "length": probes.lengths,
            "indexed": probes.indexed,
            "divisible": target_remainder_lengths > closeness.max_edits,
        }
    )


def _assign_tiles(probes: DataFrame, closeness: EditDistanceOptions) -> DataFrame:
    """Hash each key's segments into row blocks and its probes into column blocks. Each block pair is a ``tile``."""
    block_weight = closeness.block_lines * _MIN_WEIGHT
    rows = ceil(col("indexed_weight") / block_weight)
    columns = ceil(col("all_weight") / block_weight)
    row, column = (pmod(xxhash64("line_id"), count) for count in (rows, columns))
    probe_tiles = sequence(column, rows * columns - 1, columns)
    segment_tiles = when(
        col("indexed"), sequence(row * columns, (row + 1) * columns - 1)
    ).otherwise(array())
    tile_no = col("number")
    return probes.withColumn(
        "number", explode(array_union(probe_tiles, segment_tiles))
    ).select(
        "line_id",
        "weight",
        xxhash64("key", tile_no).alias("tile"),
        (col("indexed") & (floor(tile_no / columns) == row)).alias("is_segment"),
        (tile_no % columns == column).alias("is_probe"),
    )


def _verify_candidates(shard: pa.Table, max_edits: int) -> pa.Table:
    """Return each line's earliest match in the shard. Candidates are verified earliest first, until one matches."""
    shard = shard.sort_by([("doc_id", "ascending"), ("line_no", "ascending")])
    run_starts, counts = find_runs(shard["line_id"].to_numpy())
    distinct = shard.take(run_starts)
    lines = Ragged.of_code_points(distinct["line"])
    signatures = {gram: _parity_signatures(lines, gram) for gram in (2, 1)}
    sources = np.arange(len(lines))
    edits = np.zeros(len(lines), np.int32)
    for left, right in _iter_candidate_pairs(
        shard, np.repeat(np.arange(len(lines)), counts)
    ):
        for gram, signature in signatures.items():
            is_candidate = (
                np.bitwise_count(signature[left] ^ signature[right])
                <= 2 * gram * max_edits
            )
            left = left[is_candidate]
            right = right[is_candidate]
        later = np.maximum(left, right)
        earlier = np.minimum(left, right)
        later, earlier = np.divmod(
            np.unique((later * len(lines) + earlier)[earlier < sources[later]]),
            len(lines),
        )
        rounds = np.log2(concat_ranges(1, find_runs(later)[1])).astype(int)
        for round_no in np.unique(rounds):
            pairs = np.flatnonzero((rounds == round_no) & (earlier < sources[later]))
            distances = banded_distances(lines, later[pairs], earlier[pairs], max_edits)
            similar = np.flatnonzero(distances <= max_edits)
            similar = similar[find_runs(later[pairs[similar]])[0]]
            sources[later[pairs[similar]]], edits[later[pairs[similar]]] = (
                earlier[pairs[similar]],
                distances[similar],
            )
    matched = np.flatnonzero(sources != np.arange(len(lines)))
    line_keys = distinct.select(["doc_id", "line_no"])
    columns = [
        *line_keys.take(matched).columns,
        *line_keys.take(sources[matched]).columns,
        edits[matched],
    ]
    return pa.table(
        columns, names=["doc_id", "line_no", "source_doc_id", "source_line_no", "edits"]
    )


def _parity_signatures(lines: Ragged, gram: int) -> np.ndarray:
    """Compute a 64-bit signature per line. Each n-gram flips one bit, so an edit changes at most ``2 * gram`` bits."""
    bits = np.zeros(len(lines.values), np.uint64)
    bits[gram - 1 :] = np.uint64(1) << (
        window_hashes(mix64(lines.values.astype(np.uint64)), gram) >> 58
    )
    bits[concat_ranges(lines.starts, np.minimum(lines.lengths, gram - 1))] = 0
    return np.bitwise_xor.reduceat(bits, lines.starts)


def _iter_candidate_pairs(
    shard: pa.Table, row_to_line: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the line indices of every probe and segment that share a tile, in batches of bounded size."""
    tiles = shard["tile"].to_numpy()
    probes, segments = (
        np.flatnonzero(shard[side].to_numpy()) for side in ("is_probe", "is_segment")
    )
    segments = segments[np.argsort(tiles[segments])]
    starts = np.searchsorted(tiles[segments], tiles[probes])
    counts = np.searchsorted(tiles[segments], tiles[probes], "right") - starts
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        matched_segments = segments[concat_ranges(starts[chunk], counts[chunk])]
        yield np.repeat(row_to_line[probes[chunk]], counts[chunk]), row_to_line[
            matched_segments
        ]
