"""Jobs that score stored logs with a saved model and persist the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from logsieve.model import NUMERIC_FEATURES, Detector
from logsieve.operators.alerts import build_historical_alerts
from logsieve.operators.findings import find_anomalous_events
from logsieve.operators.scoring import flag_windows
from logsieve.operators.windows import (
    SLIDING,
    TUMBLING,
    WINDOW_KEY,
    Windowing,
    assign_windows,
    window_features,
)
from logsieve.sources.daily import DailyTable
from logsieve.sources.json_lines import read_logs, write_logs
from logsieve.sources.stores import AlertStore

_EVIDENCE_COLUMNS = {
    "shard_id": "bigint",
    "offset_no": "bigint",
    "event_time": "timestamp",
    "client_ip": "string",
    "level": "string",
    "flagged_windows": "int",
    "score": "double",
}


class ScoreTable(DailyTable):
    """Scored windows partitioned by ``window_date``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, "window_date", order=["client_ip", "window_start"]
        )


def score_history(events: DataFrame, model: Detector, table: ScoreTable) -> None:
    """Score and write tumbling windows for the levels known to the model, replacing their previous scores.

    Windows with a missing feature value are kept with a null score, so that they can still be counted.
    """
    known_level_windows = flag_windows(window_features(events), model).where(
        col("level_idx").isNotNull()
    )
    scores = known_level_windows.select(
        *WINDOW_KEY, *NUMERIC_FEATURES, "cluster", "score", "flagged"
    )
    table.update(
        scores.withColumn("window_date", to_date("window_start")),
        _get_window_keys(events, TUMBLING),
        "history",
    )


def backfill(events: DataFrame, model: Detector, store: AlertStore) -> None:
    """Store the alerts that the live job would have raised, replacing previous backfills of the same windows."""
    store.update(
        build_historical_alerts(events, model),
        _get_window_keys(events, SLIDING),
        "backfill",
    )


def _get_window_keys(events: DataFrame, windowing: Windowing) -> DataFrame:
    return assign_windows(events, windowing).select(*WINDOW_KEY).distinct()


def write_evidence(records: DataFrame, model: Detector, path: str) -> None:
    """Write every raw log in a flagged window, with its score, as JSON lines to ``path/evidence``."""
    evidence = find_anomalous_events(records, model)
    write_logs(
        evidence.select(*_EVIDENCE_COLUMNS, "alert_json"),
        "alert_json",
        f"{path}/evidence",
    )


def read_evidence(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``write_evidence``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _EVIDENCE_COLUMNS.items()
    )
    return read_logs(spark, f"{path}/evidence", schema, "alert_json")
