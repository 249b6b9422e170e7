"""Incrementally updated tables. Loads are idempotent, so they are safe to retry after an interruption."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from logsieve.functions.times import DAY, HOUR, time_slot
from logsieve.model import Detector
from logsieve.operators.frames import null_safe_join, select_unique_columns
from logsieve.operators.records import (
    filter_accepted,
    parse_alerts,
    parse_logs,
    filter_rejected,
)
from logsieve.operators.scoring import ForwardMode, score_windows
from logsieve.operators.triage import PUBLICATION_ORDER
from logsieve.operators.windows import (
    ACTOR_KEY,
    WINDOW_KEY,
    merge_windows,
    window_features,
)
from logsieve.scratch import cached
from logsieve.sources.tables import AppendTable, Batch, MergeTable


class WindowTable(MergeTable):
    """Tumbling behaviour windows partitioned by hour, with ``first_arrival`` and ``last_arrival`` broker times."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, time_slot("window_start", HOUR))

    def add(self, records: DataFrame, load_id: str) -> None:
        """Merge log topic records into their windows, however late they arrive, without rereading earlier records."""
        updates = window_features(
            parse_logs(records),
            first_arrival=F.min("broker_time"),
            last_arrival=F.max("broker_time"),
        )
        arrival_aggs = {
            "first_arrival": F.min("first_arrival"),
            "last_arrival": F.max("last_arrival"),
        }
        self.merge(
            updates.drop("window_end"),
            load_id,
            lambda windows: merge_windows(windows, **arrival_aggs),
        )


class LatestAlertTable(MergeTable):
    """The latest version of each alert, keyed by event time, client and level, and partitioned by event day."""

    _KEY = ("event_time", *ACTOR_KEY)
    _VERSION = (*PUBLICATION_ORDER, "message", "score")

    def __init__(self, spark: SparkSession, path: str, quarantine: AppendTable) -> None:
        super().__init__(spark, path, time_slot("event_time", DAY))
        self._quarantine = quarantine

    def add(self, records: DataFrame, load_id: str) -> None:
        """Upsert alert topic records, quarantining those that are malformed or have no event time."""
        if self.has_loaded(load_id):
            return
        columns = (*records.columns, *self._KEY, *self._VERSION, "reject_reason")
        with cached(select_unique_columns(parse_alerts(records), *columns)) as parsed:
            self._quarantine.append(filter_rejected(parsed), Batch(load_id))
            versions = filter_accepted(parsed).select(
                *self._KEY,
                *self._VERSION,
                col("score").alias("peak_score"),
                lit(1).cast("bigint").alias("versions"),
                col("broker_time").alias("first_published"),
            )
            self.merge(versions, load_id, self._collapse)

    def _collapse(self, versions: DataFrame) -> DataFrame:
        alerts = versions.groupBy(*self._KEY).agg(
            F.max(struct(*self._VERSION)).alias("latest"),
            F.max("peak_score").alias("peak_score"),
            F.sum("versions").alias("versions"),
            F.min("first_published").alias("first_published"),
        )
        return alerts.select(
            *self._KEY, "latest.*", "peak_score", "versions", "first_published"
        )


class FlaggedWindowTable(MergeTable):
    """The windows flagged by the current model, with their scores, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, time_slot("window_start", DAY))

    def rescore(self, windows: DataFrame, model: Detector) -> None:
        """Score ``windows`` with ``model``, upserting the flagged ones and deleting the rest.

        Stored windows that are not in ``windows`` are left unchanged. ``windows`` is read three times.
        """
        flagged = score_windows(windows, model, ForwardMode.ANOMALIES).select(
            *WINDOW_KEY, "score"
        )
        partitions = self.partitions_of(windows)
        existing = self.read_partitions(partitions, flagged.schema)
        unchanged = null_safe_join(
            existing, windows.select(*WINDOW_KEY), WINDOW_KEY, "left_anti"
        )
        self.commit(
            unchanged.unionByName(flagged), f"rescore-{uuid.uuid4().hex}", partitions
        )

    def changes_since(self, version: int) -> DataFrame:
        """Label each window at ``version`` or now as ``inserted``, ``deleted`` or ``updated``, with both scores."""
        before = self.read(version).withColumnRenamed("score", "old_score")
        after = self.read().withColumnRenamed("score", "new_score")
        old_score = F.max("old_score")
        new_score = F.max("new_score")
        change = (
            when(old_score.isNull(), "inserted")
            .when(new_score.isNull(), "deleted")
            .otherwise("updated")
        )
        return (
            before.unionByName(after, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(
                change.alias("change"),
                old_score.alias("old_score"),
                new_score.alias("new_score"),
            )
        )
