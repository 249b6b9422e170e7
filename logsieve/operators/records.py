"""Parse raw log lines into typed events and serialize events back to JSON.

An *event* has the columns ``EVENT_COLUMNS``. Its outcome is ``accepted`` if it has an event time and ``timeless``
otherwise. A line that is not exactly one JSON object is ``malformed``. Parsing never fails a job or drops a line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    length,
    struct,
    to_json,
    when,
)

from logsieve.functions.basics import let
from logsieve.functions.json_objects import (
    SCORE_FIELD,
    json_integer,
    json_number,
    json_type,
    parse_object,
)
from logsieve.functions.times import event_time
from logsieve.operators.frames import with_column_evaluated_once
from logsieve.session import configure

LOG_FIELDS = (
    "ts_text",
    "level",
    "thread",
    "logger",
    "message",
    "client_ip",
    "bytes_sent",
)
EVENT_COLUMNS = ("ts_text", "event_time", *LOG_FIELDS[1:], "message_length")

# JSON keys of a log line: the top-level string fields and the fields of the nested context.
TEXT_KEYS = {
    "ts_text": "@timestamp",
    "level": "level",
    "thread": "thread",
    "logger": "logger",
    "message": "message",
}
CONTEXT_KEYS = ("client_ip", "bytes_sent")

MALFORMED = "malformed"

_TEXT_FIELDS = ", ".join(f"`{key}` string" for key in TEXT_KEYS.values())


def parse_logs(records: DataFrame, column: str = "payload") -> DataFrame:
    """Parse the JSON log line in ``column``, adding the event columns and ``reject_reason``.

    The reason is ``malformed``, ``missing_timestamp``, ``bad_timestamp``, or null for an accepted event. A type
    mismatch in one field does not affect the others. For duplicate keys, the last value is used.
    """
    return _decode(records, column, numbers=[]).drop("_log")


def parse_alerts(records: DataFrame, column: str = "payload") -> DataFrame:
    """Parse like ``parse_logs`` and add the line's ``anomaly_score`` as ``score``, or null if it is not numeric."""
    decoded = _decode(records, column, numbers=[SCORE_FIELD])
    return decoded.withColumn("score", col(f"_log.{SCORE_FIELD}")).drop("_log")


def _decode(records: DataFrame, column: str, numbers: Sequence[str]) -> DataFrame:
    """Add the event columns, ``reject_reason`` and a ``_log`` struct that includes the top-level ``numbers`` fields.

    Only lines that do not match the schema are parsed a second time.
    """
    configure(records.sparkSession)
    line = col(column).cast("string")
    ddl = [
        _TEXT_FIELDS,
        "context struct<client_ip string, bytes_sent bigint>",
        *(f"{key} double" for key in numbers),
    ]
    log = coalesce(
        parse_object(line, ", ".join(ddl)), _parse_with_invalid_as_null(line, numbers)
    )
    fields = {name: expr(f"_log.`{key}`") for name, key in TEXT_KEYS.items()}
    fields |= {key: expr(f"_log.context.{key}") for key in CONTEXT_KEYS}
    reason = (
        when(isnull("_log"), MALFORMED)
        .when(isnull("ts_text"), "missing_timestamp")
        .when(isnull("event_time"), "bad_timestamp")
    )
    decoded = with_column_evaluated_once(records, "_log", log).withColumns(fields)
    return derive_measures(decoded).withColumn("reject_reason", reason)


def _parse_with_invalid_as_null(line: Column, numbers: Sequence[str]) -> Column:
    """Parse a line into a struct, replacing values of the wrong type with null.

    Fields are first read as strings or variants, which accept any value. The context is read as a string, because a
    variant would reformat a ``client_ip`` that is a number or an object.
    """

    def cast_context(context: Column) -> Column:
        return context.withField("bytes_sent", json_integer(context["bytes_sent"]))

    def cast_fields(log: Column) -> Column:
        context = from_json(
            from_json(line, "context string")["context"],
            "client_ip string, bytes_sent variant",
        )
        typed_log = log.withField(
            "context",
            when(json_type(log["context"]) == "object", let(context, cast_context)),
        )
        for key in numbers:
            typed_log = typed_log.withField(key, json_number(log[key]))
        return typed_log

    permissive_ddl = [
        _TEXT_FIELDS,
        *(f"{key} variant" for key in ("context", *numbers)),
    ]
    return let(parse_object(line, ", ".join(permissive_ddl)), cast_fields)


def flatten_logs(logs: DataFrame) -> DataFrame:
    """Convert stored logs that are already decoded into events by flattening their ``context`` struct."""
    return derive_measures(
        logs.withColumns({key: col("context")[key] for key in CONTEXT_KEYS}).drop(
            "context"
        )
    )


def derive_measures(logs: DataFrame) -> DataFrame:
    """Add ``event_time``, null if ``ts_text`` cannot be parsed, and ``message_length`` in code points."""
    configure(logs.sparkSession)
    events = with_column_evaluated_once(logs, "event_time", event_time(col("ts_text")))
    return events.withColumn("message_length", length("message"))


def filter_accepted(events: DataFrame) -> DataFrame:
    """Return the events that have an event time."""
    return events.where(col("event_time").isNotNull())


def is_malformed() -> Column:
    return col("reject_reason").eqNullSafe(MALFORMED)


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that are JSON objects, with or without an event time."""
    return parsed.where(~is_malformed())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the records that have a ``reject_reason``, in their raw form for quarantine."""
    return parsed.where(col("reject_reason").isNotNull()).drop(*EVENT_COLUMNS, "score")


def outcome() -> Column:
    """Classify a parsed record as ``malformed``, ``timeless`` or ``accepted``."""
    return (
        when(is_malformed(), MALFORMED)
        .when(col("event_time").isNull(), "timeless")
        .otherwise("accepted")
    )


def log_line() -> Column:
    """Serialize an event as a JSON log line: ASCII only, timestamp first, explicit nulls and no extra columns."""
    fields = [col(name).alias(key) for name, key in TEXT_KEYS.items()]
    log = struct(*fields, struct(*CONTEXT_KEYS).alias("context"))
    return to_json(
        log, {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    )
