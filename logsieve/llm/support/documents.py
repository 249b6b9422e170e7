"""Helpers to normalise document DataFrames for the operators and batch their texts for NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from logsieve.functions.basics import total
from logsieve.llm.support.arrays import slice_by_size
from logsieve.scratch import materialize
from logsieve.workers import map_partitions

# Small enough for NumPy's temporary arrays to fit in the CPU cache.
_SLICE_BYTES = 2**18


def sanitise_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` value for each id.

    Only the ids are shuffled to detect duplicates, so a table with unique ids is still read as a plain scan.
    """
    df = df.where(col(id_column).isNotNull())
    duplicate_ids = (
        df.groupBy(id_column).count().where(col("count") > 1).select(id_column)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    max_row = max_by(struct("*"), struct(content_column, to_json(struct("*"))))
    deduplicated = (
        df.join(duplicate_ids, id_column, "semi")
        .groupBy(id_column)
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    # The empty DataFrame only restores the original column order.
    return (
        df.limit(0)
        .unionByName(df.join(duplicate_ids, id_column, "anti"))
        .unionByName(deduplicated)
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text``, with one row per document."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` and drop those whose ``doc_id`` is in ``excluded``, leaving all columns unchanged.

    The ids are materialised first, so Spark knows their size and can broadcast a small set to avoid a shuffle.
    """
    df = deduplicate_by_id(documents).alias("rows")
    ids = materialize(excluded.select("doc_id")).alias("unwanted")
    return df.join(ids, col("rows.doc_id") == col("unwanted.doc_id"), "anti")


def compute_sum(df: DataFrame, column: Column | str) -> int:
    return df.agg(total(column)).first()[0]


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or a control character from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into smaller ones with about ``_SLICE_BYTES`` of text each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, _SLICE_BYTES)
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to the batches that ``split_batches`` yields for each partition, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, column)), schema
    )
