"""A log archive: a directory of Parquet tables containing logs, labels, topic dumps and saved models."""

from pyspark.sql import DataFrame, SparkSession

from logsieve.model import Detector
from logsieve.operators.labels import attach_labels
from logsieve.operators.records import flatten_logs
from logsieve.session import configure
from logsieve.sources.models import MODEL_SCHEMA, ModelStore
from logsieve.sources.topics import RECORD_SCHEMA

_FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

# Narrower integer types are widened on read, and timestamps stored without a time zone are interpreted as UTC.
TABLE_SCHEMAS = {
    "app_logs": (
        "seq bigint, ts_text string, level string, thread string, logger string, message string, "
        "context struct<client_ip string, bytes_sent bigint>"
    ),
    "app_log_labels": "seq bigint, is_anomaly bigint",
    "log_file_lines": _FILE_LINES_SCHEMA,
    "label_file_lines": _FILE_LINES_SCHEMA,
    "log_topic": "shard_id bigint, offset_no bigint, broker_time timestamp, payload string",
    "alert_topic": RECORD_SCHEMA,
    "detector_models": MODEL_SCHEMA,
}


class Archive:
    """Reader for the tables in ``TABLE_SCHEMAS``, each a file or directory named ``<table>.parquet`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream with all rows immediately available, without copying data."""
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        return self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            self.location("{" + name + "}")
        )

    def events(self) -> DataFrame:
        """Return the stored logs as events, including those without an event time."""
        return flatten_logs(self.table("app_logs"))

    def labelled_events(self, how: str = "left") -> DataFrame:
        """Join ``events`` to their labels. Use ``how="inner"`` to drop unlabelled events."""
        return attach_labels(
            self.events(),
            self.table("app_log_labels"),
            how,
            self.table("app_logs").count(),
        )

    def model(self, name: str = "live") -> Detector:
        """Load an archived model. If its threshold is missing or unparseable, warn and use the fallback."""
        return ModelStore(self.spark, self.location("detector_models")).load(
            name, allow_fallback=True
        )
