"""Event time parsing and timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    floor,
    lit,
    pmod,
    timestamp_micros,
    to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

NUM_TIME_SLOTS = 2**14

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def event_time(text: Column) -> Column:
    """Parse an ISO-8601 date and time as a timestamp, returning null for any other input.

    A plain cast is too permissive: it would parse ``12:30:00`` as a time today and ``2024`` as January 1.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def epoch_day(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch. Unlike a date, this round-trips through Python even for out-of-range years."""
    return unix_date(to_date(timestamp))


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long interval containing ``timestamp``, modulo ``NUM_TIME_SLOTS``.

    Hourly slots wrap after nearly two years and daily slots after 44 years. Bad timestamps can span any number of
    intervals, so partitioning by slot keeps the partition count bounded.
    """
    return pmod(floor(unix_seconds(timestamp) / seconds), lit(NUM_TIME_SLOTS))


def daily_bucket(day: Column | str, prefix: str = "alerts-") -> Column:
    """The name of a day's bucket in the alert store, such as ``alerts-2024.12.31``."""
    return concat(lit(prefix), date_format(day, "yyyy.MM.dd"))
