"""Searchable log and alert stores, partitioned by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, to_date, when

from logsieve.errors import InvalidOptionError
from logsieve.operators.alerts import summarise_alerts
from logsieve.sources.daily import DailyTable, Part
from logsieve.sources.tables import AppendTable, Batch, empty_table

_SUMMARY_SCHEMA = "alert_date date, client_ip string, alerts bigint, peak_score double, last_published timestamp"


class AlertStore(DailyTable):
    """Alerts partitioned by ``alert_date``, with a summary of expired alerts.

    Compaction sorts each day by client and time, so that a query for one client can skip most of the data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "alert_date", order=["client_ip", "event_time"])
        self._summary_path = f"{self.path}/summary"

    def expire(self, today: date, keep_days: int) -> None:
        """Replace alerts dated ``keep_days`` or more days before ``today`` with aggregated ``summary`` rows.

        Publishing a day's summary rows also supersedes its alerts, so a crash cannot leave the two inconsistent.
        """
        if keep_days < 1:
            raise InvalidOptionError("The store must keep at least the current day")
        cutoff_date = (today - timedelta(keep_days)).isoformat()
        # Years beyond 9999 are written with a plus sign, which sorts before the digits.
        parts = [
            part
            for part in self._live_parts()
            if part.day <= cutoff_date and not part.day.startswith("+")
        ]
        if parts:
            self._supersede(
                parts,
                summarise_alerts(self._read(parts, with_writer=True), "_writer"),
                self._summary_path,
            )

    def summary(self) -> DataFrame:
        """Return the summary of expired alerts, in the output format of ``summarise_alerts``."""
        if not self._files.exists(self._summary_path):
            return empty_table(self.spark, _SUMMARY_SCHEMA)
        partial_summaries = self.spark.read.schema(_SUMMARY_SCHEMA).parquet(
            self._summary_path
        )
        return partial_summaries.groupBy("alert_date", "client_ip").agg(
            F.sum("alerts").alias("alerts"),
            *(F.max(name).alias(name) for name in ("peak_score", "last_published")),
        )

    def _closing_parts(self, day: str = "*") -> list[Part]:
        return self._parts(day, self._summary_path)


class LogStore:
    """Parsed records with their raw text: valid ``events`` partitioned by day, and rejected ones in ``quarantine``.

    Both directories are populated by a single write, so records are parsed once without caching and a crash cannot
    leave the two out of sync.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sections = AppendTable(
            spark, path, partition_by=["section", "event_date"]
        )

    def declare(self, parsed: DataFrame) -> None:
        """Register the schema so that the store is readable before the first record arrives."""
        self._sections.declare(self._routed(parsed).schema)

    def append(self, parsed: DataFrame, batch: Batch) -> None:
        self._sections.append(self._routed(parsed), batch)

    def read(self) -> DataFrame:
        """Read all records, both valid and quarantined."""
        return self._sections.read().drop("section")

    def events(self) -> DataFrame:
        """Read the valid events. Filtering on ``event_date`` enables partition pruning."""
        return (
            self._sections.read()
            .where("section = 'events'")
            .drop("section", "reject_reason")
        )

    def quarantine(self) -> DataFrame:
        """Read the records that are malformed or have no event time, with their ``reject_reason``."""
        return (
            self._sections.read()
            .where("section = 'quarantine'")
            .drop("section", "event_date")
        )

    @staticmethod
    def _routed(parsed: DataFrame) -> DataFrame:
        section = when(isnull("reject_reason"), "events").otherwise("quarantine")
        return parsed.withColumns(
            {"section": section, "event_date": to_date("event_time")}
        )
