"""Model-independent queries on client behaviour: windows, features and client counts."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.times import QUARTER_HOUR, floor_time
from logsieve.jobs.merges import WindowTable
from logsieve.model import NUMERIC_FEATURES
from logsieve.operators.clients import count_distinct_clients, find_heavy_hitters
from logsieve.operators.features import index_levels, standardize
from logsieve.operators.labels import LABEL
from logsieve.operators.monitoring import compute_feature_ranges
from logsieve.operators.records import parse_logs
from logsieve.operators.windows import (
    SLIDING,
    WINDOW_KEY,
    compare_representatives,
    labelled_windows,
    window_features,
    build_multi_length_windows,
)
from logsieve.plans.rehearsal import ReplayHarness
from logsieve.sources.archive import Archive


def tumbling_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled 10-second tumbling windows that a detector trains on.

    Returns one row per window, client and level with its three features. A window is an attack if any of its events is.
    """
    windows = labelled_windows(Archive(spark, data_dir).labelled_events())
    return windows.select(*WINDOW_KEY, "window_end", *NUMERIC_FEATURES, LABEL)


def sliding_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sliding windows that the streaming job would compute, from the stored logs.

    Returns one row per client, level and 10-second window. Windows slide by 5 seconds, so each event falls in two.
    """
    return window_features(Archive(spark, data_dir).events(), SLIDING).select(
        *WINDOW_KEY, "window_end", *NUMERIC_FEATURES
    )


def multi_length_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 10-second, 1-minute, 10-minute and 1-hour windows, since short windows miss low-and-slow attacks.

    Returns one row per ``length_seconds``, window, client and level.
    """
    return build_multi_length_windows(Archive(spark, data_dir).events()).select(
        "length_seconds", *WINDOW_KEY, *NUMERIC_FEATURES
    )


def window_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two rules for selecting the raw log attached to an alert.

    Returns one row per sliding window of the log topic, with the log selected by lexicographic maximum, the log
    selected by latest event time, and whether they match.
    """
    return compare_representatives(
        parse_logs(Archive(spark, data_dir).table("log_topic"))
    )


def merge_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of tumbling windows, without dropping late events.

    The log topic is merged in 15-minute batches. Returns one row per window of the final table, with the first and
    last delivery that contributed to it.
    """
    harness = ReplayHarness(spark, data_dir, "log_topic")
    table = WindowTable(spark, harness.path("windows"))
    for delivery_name, records in harness.deliveries().tables():
        table.add(records, delivery_name)
    return table.read().select(
        *WINDOW_KEY,
        "event_count",
        *NUMERIC_FEATURES,
        floor_time("first_arrival", QUARTER_HOUR).alias("first_delivery"),
        floor_time("last_arrival", QUARTER_HOUR).alias("last_delivery"),
    )


def level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log level encoding that a detector fitted to the stored logs would use.

    Returns one row per level, indexed from 0 in descending order of window count.
    """
    return index_levels(window_features(Archive(spark, data_dir).events()))


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the window features so that byte counts do not dominate the others.

    Returns one row per complete window: its ``raw_vector``, the uncentred ``vector`` that the detector uses, and its
    ``z_scores``.
    """
    windows = window_features(Archive(spark, data_dir).events()).select(
        *WINDOW_KEY, *NUMERIC_FEATURES
    )
    return standardize(windows).select(*WINDOW_KEY, "raw_vector", "vector", "z_scores")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each window feature per day and level.

    Returns one row per day, level and feature, with exact min and max and approximate ``p50``, ``p90`` and ``p99``.
    """
    return compute_feature_ranges(window_features(Archive(spark, data_dir).events()))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active clients, to detect spikes in distinct IPs and size the streaming job's state.

    Returns one row per hour, one per day and a grand total, with exact event counts and approximate ``clients``.
    """
    return count_distinct_clients(Archive(spark, data_dir).events())


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: clients that produce at least 0.5% of the stored logs.

    Returns one row per such client. A sketch finds the candidates and a second scan computes their exact counts.
    """
    return find_heavy_hitters(
        Archive(spark, data_dir).table("app_logs").select("context.client_ip")
    )
