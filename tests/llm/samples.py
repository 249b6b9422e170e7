"""Helpers for building small document DataFrames. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with those the operators use internally.
CLASHING_NAMES = "count salt row rows kept start content tokens score line group_id piece level share ids part".split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return make_df(
        spark,
        "doc_id bigint, text string",
        texts.items() if isinstance(texts, Mapping) else texts,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def make_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a DataFrame from ``texts``, adding duplicate rows, duplicate ids, null ids and clashing column names."""
    rows = list(texts.items())
    truncated_rows = [(doc_id, text and text[:-1]) for doc_id, text in rows[::3]]
    null_id_rows = [(None, text) for _, text in rows[:3]]
    return with_clashing_columns(
        make_documents_df(
            spark, [*null_id_rows, *truncated_rows, *reversed(rows), *rows[::2]]
        )
    )


def random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouéñstrnlmkdp", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def mutate_words(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng.randint(0, 1), rng.randrange(50)
        ).split()
    return " ".join(words)


_LONG_TEXT = random_text(60_000, seed=1)

# Covers nulls, blank strings, duplicates, min/max bigint ids, and texts longer than an entire batch slice.
EDGE_CASE_TEXTS = {
    -(2**63): random_text(40, seed=2),
    -5: None,
    0: "",
    1: " \t\n",
    2: None,
    3: "one",
    4: "ONE",
    5: _LONG_TEXT,
    6: _LONG_TEXT,
    7: _LONG_TEXT[:200_000] + "!" + _LONG_TEXT[200_001:],
    8: "😀\x00" * 300,
    9: "a" * 5_000,
    10: random_text(40, seed=2).replace(" ", " \n"),
    2**63 - 1: random_text(40, seed=2),
}
