"""Spark session settings that the library relies on."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for timestamps without a time zone and for day and hour boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of rejecting the record.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, and must be set when the session is created.
RECOMMENDED_SETTINGS = {
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch or training run generates more classes than the default cache of 100 can hold for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SESSION_OVERRIDES: WeakKeyDictionary = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS``. Sources and parsers call this, so any session can be passed to the library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, then restore the previous values.

    Session settings are shared across threads, so overrides are serialised with a per-session lock.
    """
    with _SESSION_OVERRIDES.setdefault(spark, threading.RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
