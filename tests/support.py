"""Helpers for building small test inputs and comparing results regardless of row order and rounding."""

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from logsieve.model import Detector, FeatureScaler
from logsieve.operators.frames import create_summary_df
from logsieve.operators.records import derive_measures
from logsieve.plans import sql
from logsieve.plans.catalogue import Query
from logsieve.sources.topics import RECORD_SCHEMA

Rows = list[dict[str, Any]]

START_TIME = datetime(2024, 1, 1)

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}

# Uses only the message count: a window scores count - 1 and is flagged at three or more messages.
COUNTING_MODEL = Detector(
    "counting",
    FeatureScaler(("INFO", "WARN"), (0.0, 1.0, 0.0, 0.0)),
    ((0.0, 1.0, 0.0, 0.0),),
    1.0,
)


class ArchiveUnderTest:
    """An archive that both Spark and DuckDB can query."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self.path = path
        self._started: dict[Query, Future[Rows]] = {}
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET TimeZone = 'UTC'")
        for table_path in path.glob("*.parquet"):
            self._duckdb.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)

    def start(self, queries: Iterable[Query], pool: Executor) -> None:
        """Submit queries in the background so ``run`` can reuse their results."""
        self._started = {query: pool.submit(self._compute, query) for query in queries}

    def run(self, query: Query) -> Rows:
        return (
            self._started[query].result()
            if query in self._started
            else self._compute(query)
        )

    def _compute(self, query: Query) -> Rows:
        return collect_rows(query(self.spark.newSession(), str(self.path)))

    def expected(self, name: str) -> Rows:
        return self._fetch(sql.load_statement(name))

    def select(self, statement: str, uses: str = "") -> Rows:
        return self._fetch(
            sql.prepend_shared_definitions(f"-- uses: {uses}\n{statement}")
        )

    def _fetch(self, statement: str) -> Rows:
        result = self._duckdb.sql(statement)
        return [
            dict(zip(result.columns, values, strict=True))
            for values in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> Rows:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_order)
    return [values[0] for values in rows] if len(columns) == 1 else rows


def select_columns(rows: Rows, *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows: Rows, *columns: str) -> Rows:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Column order must match."""
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _order(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def assert_quantile(
    value: float, sample: Sequence[float], probability: float, rank_error: float
) -> None:
    assert value in sample
    assert sum(x <= value for x in sample) >= (probability - rank_error) * len(sample)
    assert sum(x < value for x in sample) <= (probability + rank_error) * len(sample)


def _order(values: Iterable[Any]) -> list:
    return [(value is not None, value) for value in values]


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


@contextmanager
def stopping_at_call(
    target_class: type, method_name: str, call_number: int
) -> Iterator[None]:
    """Inject a failure just before the ``call_number``-th call to a method and expect the block to raise it."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call_number:
            raise OSError("power cut")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(target_class, method_name, fail_on_nth_call)
        yield


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def seconds_since_start(timestamp: datetime) -> float:
    return (timestamp - START_TIME).total_seconds()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a DataFrame from tuples inside the JVM, which is faster than starting Python workers."""
    columns = create_summary_df(spark, [], schema).columns
    return create_summary_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def payload(
    seconds: float, client: str | None = "a", size: int | None = 100, **fields: Any
) -> str:
    """Build a JSON log line whose event time is ``seconds`` after ``START_TIME``."""
    line = {
        "@timestamp": at(seconds).isoformat(),
        "level": "INFO",
        "logger": "app.Web",
        "message": "hello",
    }
    return json.dumps(
        line | {"context": {"client_ip": client, "bytes_sent": size}} | fields
    )


def records(
    spark: SparkSession,
    messages: Iterable[tuple[float, str | None]],
    first_offset: int = 0,
) -> DataFrame:
    """Build single-shard topic records from (broker time in seconds after ``START_TIME``, payload) pairs."""
    with_offsets = enumerate(messages, first_offset)
    return table(
        spark,
        RECORD_SCHEMA,
        [
            (0, offset, at(seconds), None, text)
            for offset, (seconds, text) in with_offsets
        ],
    )


def events(spark: SparkSession, *overrides: dict[str, Any]) -> DataFrame:
    """Build one labelled event per dict of field overrides; ``at`` sets its time in seconds after ``START_TIME``."""
    defaults = {
        "level": "INFO",
        "logger": "app.Web",
        "message": "hello",
        "client_ip": "a",
        "bytes_sent": 100,
    }
    rows = [
        defaults
        | {"seq": seq, "ts_text": at(override.get("at", 0)).isoformat()}
        | override
        for seq, override in enumerate(overrides)
    ]
    schema = (
        "seq bigint, ts_text string, level string, thread string, logger string, message string, client_ip string, "
        "bytes_sent bigint, is_anomaly int"
    )
    return derive_measures(create_summary_df(spark, rows, schema))
