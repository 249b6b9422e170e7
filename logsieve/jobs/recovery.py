"""Recover and score events quarantined for invalid timestamps, so that a faulty clock cannot hide an attack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, isnull, lit, when

from logsieve.functions.times import HOUR, time_slot
from logsieve.model import Detector
from logsieve.operators.frames import null_safe_join
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.records import (
    MALFORMED,
    is_malformed,
    parse_logs,
    filter_rejected,
)
from logsieve.operators.scoring import flag_windows
from logsieve.operators.windows import (
    SLIDING,
    WINDOW_KEY,
    merge_windows,
    window_features,
)
from logsieve.scratch import cached
from logsieve.sources.tables import MergeTable


class RecoverableWindows:
    """Scored sliding ``windows`` partitioned by hour, and a ``quarantine`` of records not yet aggregated into them.

    The quarantine is partitioned by load, and the windows table tracks which of those partitions it has merged.
    Retrying an interrupted load or recovery therefore never double-counts an event.
    """

    def __init__(self, spark: SparkSession, path: str, model: Detector) -> None:
        self._model = model
        self.windows = MergeTable(
            spark, f"{path}/windows", time_slot("window_start", HOUR)
        )
        category = when(is_malformed(), MALFORMED).otherwise("recoverable")
        self.quarantine = MergeTable(
            spark, f"{path}/quarantine", concat_ws("_", category, "load")
        )

    def add(self, records: DataFrame, load_id: str) -> None:
        """Merge log topic records into the windows. Quarantine malformed records and missing or far-future times."""
        with cached(WatermarkPolicy().reject_ahead(parse_logs(records))) as parsed:
            self.quarantine.merge(
                filter_rejected(parsed).withColumn("load", lit(load_id)),
                load_id,
                lambda df: df,
            )
            self._merge(parsed.where(isnull("reject_reason")), load_id, recovered=False)

    def recover(self) -> None:
        """Move each quarantined event into its two windows by broker time. Malformed records remain quarantined."""
        for partition in self.quarantine.partitions():
            if not partition.startswith(MALFORMED):
                records = self.quarantine.read_partitions(
                    [partition], self.quarantine.read().schema
                )
                self._merge(
                    parse_logs(records).withColumn("event_time", col("broker_time")),
                    partition,
                    recovered=True,
                )
                self.quarantine.commit(
                    records.limit(0), partition, replacing=[partition]
                )

    def recovered_since(self, version: int) -> DataFrame:
        """Return windows that gained recovered events since ``version``, with both scores and the flag ``change``."""
        renames = {
            "score": "old_score",
            "flagged": "was_flagged",
            "recovered_events": "recovered_before",
        }
        before = (
            self.windows.read(version)
            .select(*WINDOW_KEY, *renames)
            .withColumnsRenamed(renames)
        )
        after = (
            self.windows.read()
            .where("recovered_events > 0")
            .withColumnRenamed("score", "new_score")
        )
        joined = null_safe_join(after, before, WINDOW_KEY, "left").fillna(
            False, ["flagged", "was_flagged"]
        )
        change = (
            when(expr("flagged = was_flagged"), "none")
            .when(col("flagged"), "raised")
            .otherwise("cleared")
        )
        return joined.where(
            "recovered_events IS DISTINCT FROM recovered_before"
        ).select(
            *WINDOW_KEY,
            "recovered_events",
            "event_count",
            "old_score",
            "new_score",
            change.alias("change"),
        )

    def _merge(self, events: DataFrame, load_id: str, recovered: bool) -> None:
        updates = window_features(
            events, SLIDING, recovered_events=count_if(lit(recovered))
        ).drop("window_end")
        unscored = updates.withColumns(
            {"score": lit(None).cast("double"), "flagged": lit(None).cast("boolean")}
        )

        def merge_and_rescore(windows: DataFrame) -> DataFrame:
            merged = merge_windows(windows, recovered_events=F.sum("recovered_events"))
            return flag_windows(merged, self._model).select(unscored.columns)

        self.windows.merge(unscored, load_id, merge_and_rescore)
