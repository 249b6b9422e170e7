"""Corpus-wide exact and near-duplicate line removal.

Lines are split on line feeds, numbered from 0, and ordered by ``doc_id`` and then line number. A line is a *duplicate*
if an earlier input line is identical or similar to it (see ``EditDistanceOptions``), whether or not that line is kept.
Blank lines carry a text's structure and are never treated as duplicates.

Lines whose probes are all unique are kept without further comparison. The rest are grouped with their exact duplicates,
so that boilerplate is compared only once, and passed to the segment join in ``support.edit_join``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    sort_array,
    struct,
    unhex,
)

from logsieve.llm.support.arrays import Ragged, concat_ranges, stable_argsort
from logsieve.llm.support.documents import map_texts, compute_sum, select_texts
from logsieve.llm.support.edit_join import (
    EditDistanceOptions,
    find_earliest_similar_lines,
    generate_probes,
)
from logsieve.llm.support.hashing import RollingHash
from logsieve.llm.support.singletons import KeyOccurrences, count_singletons
from logsieve.operators.skew import with_group_totals
from logsieve.scratch import Workspace, workspace


def find_repeated_lines(
    documents: DataFrame, closeness: EditDistanceOptions = EditDistanceOptions()
) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``source_doc_id``, ``source_line_no`` and ``edits`` for each duplicate line.

    The source is the earliest identical line if there is one, and otherwise the earliest similar line.
    """
    with workspace(documents.sparkSession) as work:
        candidates = _find_candidate_lines(select_texts(documents), closeness, work)
        candidates = work.save(
            candidates.withColumn("digest", unhex(sha2("line", 256)))
        )
        position = struct("doc_id", "line_no")
        with_source = with_group_totals(
            candidates.drop("line"),
            ["digest"],
            ["doc_id", "line_no"],
            source=(F.min, position),
        )
        exact_matches = with_source.where(position != col("source")).select(
            "doc_id", "line_no", "source.*", lit(0)
        )
        eligible_lines = candidates.where(length("line") >= closeness.min_chars)
        distinct_lines = (
            eligible_lines.groupBy("line")
            .agg(F.min(position).alias("first"))
            .select("first.*", "line")
        )
        return work.result(
            find_earliest_similar_lines(distinct_lines, closeness, work).union(
                exact_matches
            )
        )


def remove_repeated_lines(
    documents: DataFrame, closeness: EditDistanceOptions = EditDistanceOptions()
) -> DataFrame:
    """Remove exact and near-duplicate lines from each document.

    Returns ``doc_id``, ``n_lines``, ``n_exact``, ``n_close``, ``removed_lines`` and the remaining lines as ``text``.

    A null or empty text counts as one blank line and is returned empty. Long texts and lines are not truncated. Rows with
    a null id are dropped, duplicate ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    removed = (
        find_repeated_lines(documents, closeness)
        .groupBy("doc_id")
        .agg(
            count_if(col("edits") == 0).alias("n_exact"),
            count_if(col("edits") > 0).alias("n_close"),
            sort_array(collect_list("line_no")).alias("removed_lines"),
        )
    )
    joined = (
        select_texts(documents)
        .join(removed, "doc_id", "left")
        .fillna(0, ["n_exact", "n_close"])
    )
    schema = "doc_id bigint, n_lines bigint, n_exact bigint, n_close bigint, removed_lines array<int>, text string"
    return map_texts(
        joined.withColumn("removed_lines", coalesce("removed_lines", array())),
        _remove_lines,
        schema,
    )


class _LineBatch:
    """A batch of texts split into lines. ``numbers`` holds one row of line numbers per text."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = lines.value_lengths().to_numpy()
        self.texts = lines.flatten()
        self.numbers = Ragged.of_lengths(
            concat_ranges(0, line_counts).astype(np.int32), line_counts
        )
        self.doc_ids = np.repeat(batch["doc_id"].to_numpy(), line_counts)

    def are_filled(self) -> np.ndarray:
        return pc.match_substring_regex(self.texts, r"[^ \t-\r]").to_numpy(
            zero_copy_only=False
        )

    def positions(self, line_numbers: pa.Array) -> np.ndarray:
        """Convert per-text line numbers to indices into the flattened batch."""
        selected = Ragged.of_lists(line_numbers)
        return np.repeat(self.numbers.starts, selected.lengths) + selected.values


def _find_candidate_lines(
    texts: DataFrame, closeness: EditDistanceOptions, work: Workspace
) -> DataFrame:
    n_line_feeds = octet_length("text") - octet_length(replace("text", lit("\n")))
    expected_keys = compute_sum(texts, n_line_feeds + 1) * len(closeness.alignments())
    singletons = work.save(
        count_singletons(
            texts, partial(_extract_line_keys, closeness=closeness), expected_keys
        )
    )
    joined = texts.join(singletons, "doc_id", "left")
    return map_texts(
        joined,
        partial(_filter_lines_with_shared_key, closeness=closeness),
        "doc_id bigint, line_no int, line string",
    )


def _extract_line_keys(
    batch: pa.RecordBatch, closeness: EditDistanceOptions
) -> KeyOccurrences:
    """Return each line's probe keys. A line too short for fuzzy matching uses its own hash as its only key."""
    lines = _LineBatch(batch)
    code_points = Ragged.of_code_points(lines.texts)
    hashes = RollingHash(code_points.values)
    probes = generate_probes(code_points, hashes, closeness, closeness.min_chars)
    short_lines = np.flatnonzero(code_points.lengths < closeness.min_chars)
    keys = np.concatenate(
        [
            probes.keys,
            hashes.of(
                code_points.starts[short_lines], code_points.lengths[short_lines]
            ),
        ]
    )
    line_indices = np.concatenate([probes.lines, short_lines])
    order = stable_argsort(line_indices)
    return KeyOccurrences(
        keys[order],
        lines.doc_ids[line_indices[order]],
        lines.numbers.values[line_indices[order]],
    )


def _filter_lines_with_shared_key(
    batch: pa.RecordBatch, closeness: EditDistanceOptions
) -> pa.RecordBatch:
    lines = _LineBatch(batch)
    target_lengths = (
        pc.utf8_length(lines.texts).to_numpy()[:, None] - closeness.alignments()[:, 0]
    )
    n_shared_keys = np.maximum((target_lengths >= closeness.min_chars).sum(axis=1), 1)
    n_shared_keys[lines.positions(batch["parts"])] -= Ragged.of_lists(
        batch["singletons"]
    ).values
    records = pa.record_batch(
        {"doc_id": lines.doc_ids, "line_no": lines.numbers.values, "line": lines.texts}
    )
    return records.filter((n_shared_keys > 0) & lines.are_filled())


def _remove_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = _LineBatch(batch)
    keep = np.ones(len(lines.texts), bool)
    keep[lines.positions(batch["removed_lines"])] = False
    kept_lines = pa.ListArray.from_arrays(
        lines.numbers.where(keep).offsets.astype(np.int32), lines.texts.filter(keep)
    )
    with_counts = batch.drop_columns("text").add_column(
        1, "n_lines", pa.array(lines.numbers.lengths)
    )
    return with_counts.append_column("text", pc.binary_join(kept_lines, "\n"))
