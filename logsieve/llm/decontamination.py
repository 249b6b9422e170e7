"""Detect benchmark contamination in documents, even if an item's numbers, names and units were changed.

Items and documents are normalised to templates with typed slots, split into sliding token windows (n-grams), and joined
on the window hashes. Matching windows that align with one item form an *occurrence*. An occurrence is a leak if it
covers enough of the item and fills the slots consistently: a value repeated in the item must map to a single value in
the document, and distinct names must stay distinct.

The same join runs on the original words to find case-insensitive verbatim copies. A Bloom filter prunes nearly all
corpus windows before the join. Frequent windows that are shared by many items but cannot produce a leak on their own
are joined only for candidate (document, item) pairs that already match on a rarer window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logsieve.errors import InvalidOptionError
from logsieve.llm.support.arrays import Ragged
from logsieve.llm.support.documents import (
    split_batches,
    select_texts,
    sanitise_text,
    exclude_documents,
)
from logsieve.llm.support.hashing import window_hashes
from logsieve.llm.support.templates import (
    NAME,
    WORD,
    TokenRepresentation,
    build_representations,
)
from logsieve.operators.bloom import BloomFilter
from logsieve.operators.skew import salted_join, with_group_totals
from logsieve.scratch import Workspace, workspace
from logsieve.workers import map_partitions

_WINDOW_KEY = ("window", "verbatim", "width")
_ITEM_VARIANT_KEY = ("item", "verbatim")
_WINDOW_SCHEMA = (
    "window bigint, verbatim boolean, width int, place bigint, "
    "values array<bigint>, kinds array<tinyint>, tokens bigint"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Each window has ``window`` tokens; a shorter item forms a single window. A window needs at least ``min_words``
    non-slot tokens, so an item with fewer words, such as "Yes", never matches. An occurrence must either cover
    ``min_share`` of the item or match ``verbatim_words`` tokens verbatim. In both cases, the fraction of its slots that
    are filled consistently must be at least ``min_consistency``.
    """

    window: int = 8
    min_words: int = 4
    min_share: float = 0.5
    verbatim_words: int = 13
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise InvalidOptionError(
                f"A window must have room for its words, and need at least one: {self}"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document contains the benchmark item's ``text``.

    ``verbatim``, ``share`` and ``consistency`` describe the best occurrence. Every distinct benchmark row is searched
    for, even if its id is null or duplicated. Items with null or empty text never match.
    """
    with workspace(documents.sparkSession) as work:
        items = work.save(
            _mark_leading(work.save(_build_item_windows(benchmark, criteria)), criteria)
        )
        widths = [row.width for row in items.select("width").distinct().collect()]
        windows = work.save(
            _build_document_windows(
                select_texts(documents), widths, BloomFilter.of(items, col("window"))
            )
        )
        hits = _hits(windows, items, work)
        is_long_verbatim = col("verbatim") & (col("covered") >= criteria.verbatim_words)
        is_consistent = col("consistency") >= criteria.min_consistency
        is_leak = is_consistent & (
            is_long_verbatim | (col("share") >= criteria.min_share)
        )
        best_match = F.max(struct("share", "verbatim", "consistency")).alias("best")
        leaks = (
            _group_hits_into_occurrences(hits, criteria)
            .where(is_leak)
            .groupBy("doc_id", "item_id")
            .agg(best_match)
        )
        return work.result(leaks.select("doc_id", "item_id", "best.*"))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, sorted matching ``item_ids`` and maximum ``share``.

    ``reparameterised`` is true if any item matched better as a template than verbatim.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated. Rows with
    a null id are dropped, duplicate ids count once, other columns are ignored, and empty input returns no rows.
    """
    leaks = (
        find_leaks(documents, benchmark, criteria)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("share").alias("share"),
            bool_or(~col("verbatim")).alias("reparameterised"),
        )
    )
    return (
        select_texts(documents)
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            col("share").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("share", lit(0.0)).alias("share"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return the documents that contain no benchmark item, with all columns unchanged."""
    return exclude_documents(documents, find_leaks(documents, benchmark, criteria))


def _windows(
    batch: pa.RecordBatch,
    tokens: TokenRepresentation,
    verbatim: bool,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a row for each window at ``starts`` that fits within one text, keeping the source row's other columns."""
    starts = starts[
        starts + width <= tokens.symbols.ends[tokens.symbols.row_at(starts)]
    ]
    rows = tokens.symbols.row_at(starts)
    widths = np.full(len(starts), width, np.int32)
    return pa.record_batch(
        {name: batch[name].take(rows) for name in batch.column_names if name != "text"}
        | {
            "window": hashes[starts].view(np.int64),
            "verbatim": np.full(len(starts), verbatim),
            "width": widths,
            "place": starts - tokens.symbols.starts[rows],
            "values": Ragged.of_spans(
                tokens.values.view(np.int64), starts, widths
            ).to_lists(),
            "kinds": Ragged.of_spans(tokens.kinds, starts, widths).to_lists(),
            "tokens": tokens.symbols.lengths[rows],
        }
    )


def _build_item_windows(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens, verbatim in zip(
                build_representations(batch["text"]), (True, False), strict=True
            ):
                widths = np.repeat(
                    np.minimum(tokens.symbols.lengths, criteria.window),
                    tokens.symbols.lengths,
                )
                for width in np.unique(widths).tolist():
                    hashes = window_hashes(tokens.symbols.values, width)
                    yield _windows(
                        batch,
                        tokens,
                        verbatim,
                        width,
                        hashes,
                        np.flatnonzero(widths == width),
                    )

    items = benchmark.select("item_id", sanitise_text().alias("text")).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    windows = map_partitions(
        items,
        extract_windows,
        f"{items.drop('text').schema.toNullable().toDDL()}, {_WINDOW_SCHEMA}",
    )
    informative = windows.where(
        size(F.filter("kinds", lambda kind: kind == WORD)) >= criteria.min_words
    )
    return informative.withColumnsRenamed(
        {"place": "item_place", "values": "item_values", "tokens": "item_tokens"}
    )


def _mark_leading(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Flag enough of each item's rarest windows as ``leading`` that the rest cover too few tokens to match alone."""
    required = floor(col("item_tokens") * criteria.min_share)
    required = when(
        col("verbatim"), least(required, lit(criteria.verbatim_words))
    ).otherwise(required)
    with_counts = with_group_totals(items, _WINDOW_KEY, ["item"], uses=(F.sum, lit(1)))
    token_position = explode(
        sequence("item_place", col("item_place") + col("width") - 1)
    )
    by_frequency_desc = Window.partitionBy(*_ITEM_VARIANT_KEY).orderBy(desc("uses"))
    cutoffs = (
        with_counts.withColumn("token", token_position)
        .groupBy(*_ITEM_VARIANT_KEY, "item_tokens", "token")
        .agg(F.max("uses").alias("uses"))
        .withColumn("covered", row_number().over(by_frequency_desc))
        .where(col("covered") >= required)
        .groupBy(*_ITEM_VARIANT_KEY)
        .agg(F.max("uses").alias("most_uses"))
    )
    return with_counts.join(cutoffs, list(_ITEM_VARIANT_KEY)).select(
        *items.columns, expr("uses <= most_uses AS leading")
    )


def _hits(windows: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """Return all matching windows for the (document, item) pairs that share a ``leading`` window."""
    leading_hits = work.save(
        salted_join(windows, items.where("leading"), _WINDOW_KEY, ["doc_id"])
    )
    candidate_pairs = leading_hits.select("doc_id", *_ITEM_VARIANT_KEY).distinct()
    remaining_windows = salted_join(
        candidate_pairs, items.where("NOT leading"), _ITEM_VARIANT_KEY, ["doc_id"]
    )
    return leading_hits.unionByName(
        windows.join(remaining_windows, ["doc_id", *_WINDOW_KEY])
    )


def _build_document_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter
) -> DataFrame:
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens, verbatim in zip(
                build_representations(batch["text"]), (True, False), strict=True
            ):
                for width in widths:
                    hashes = window_hashes(tokens.symbols.values, width)
                    yield _windows(
                        batch,
                        tokens,
                        verbatim,
                        width,
                        hashes,
                        bloom_broadcast.value.possible(hashes),
                    )

    return map_partitions(
        texts, extract_windows, f"doc_id bigint, {_WINDOW_SCHEMA}"
    ).drop("kinds", "tokens")


def _group_hits_into_occurrences(hits: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Group hits with similar document-to-item offsets into occurrences, and score coverage and slot consistency."""
    pair_key = ["doc_id", "item", "item_id", "item_tokens", "verbatim"]
    by_offset = Window.partitionBy(*pair_key).orderBy("offset")
    is_new_occurrence = (
        col("offset") - lag("offset").over(by_offset) > criteria.window
    ).cast("int")
    tokens = (
        hits.withColumn("offset", col("place") - col("item_place"))
        .withColumn("jumps", coalesce(is_new_occurrence, lit(0)))
        .withColumn("occurrence", F.sum("jumps").over(by_offset))
        .select("*", posexplode("kinds").alias("step", "kind"))
        .withColumns(
            {"asked": get("item_values", "step"), "given": get("values", "step")}
        )
    )

    def count_distinct_if(condition: Column, *columns: Column | str) -> Column:
        return size(collect_set(when(condition, struct(*columns))))

    position = col("item_place") + col("step")
    is_slot = col("kind") != WORD
    is_name = col("kind") == NAME
    value_conflicts = count_distinct_if(is_slot, "asked", "given") - count_distinct_if(
        is_slot, "asked"
    )
    name_collisions = count_distinct_if(is_name, "asked", "given") - count_distinct_if(
        is_name, "given"
    )
    conflict_rate = (value_conflicts + name_collisions) / greatest(
        count_distinct_if(is_slot, position), lit(1)
    )
    occurrences = tokens.groupBy(*pair_key, "occurrence").agg(
        count_distinct_if(lit(True), position).alias("covered"),
        greatest(1 - conflict_rate, lit(0.0)).alias("consistency"),
    )
    return occurrences.withColumn("share", col("covered") / col("item_tokens"))
