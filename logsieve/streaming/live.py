"""Streaming jobs that aggregate the log topic into behaviour windows and score them as they update.

All jobs use the same single stateful operator, a watermarked aggregation. The model is applied downstream and is not
part of the state, so a job can restart with a retrained model and keep its open windows.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from logsieve.errors import InvalidOptionError
from logsieve.functions.times import QUARTER_HOUR, add_seconds, floor_time
from logsieve.model import NUMERIC_FEATURES, Detector
from logsieve.operators.alerts import to_alerts
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.records import parse_logs, filter_rejected
from logsieve.operators.scoring import ForwardMode, flag_windows, score_windows
from logsieve.operators.triage import RECORD_KEY
from logsieve.operators.windows import (
    ACTOR_KEY,
    SLIDING,
    WINDOW_KEY,
    Windowing,
    assign_windows,
    latest_representative,
    lexical_representative,
    aggregate_windows,
)
from logsieve.scratch import cached
from logsieve.sources.tables import AppendTable, Batch
from logsieve.sources.topics import Topic
from logsieve.streaming.runtime import (
    BatchHandler,
    SnapshotStateTable,
    RunningJob,
    StreamOptions,
    has_new_records,
    start_query,
)

_FLAG_SCHEMA = (
    "window_start timestamp, client_ip string, level string, delivery_start timestamp, score double, "
    "flagged boolean, was_flagged boolean"
)


@dataclass(frozen=True)
class LiveWindows:
    """Aggregates a stream of topic ``records`` into behaviour windows and starts jobs that consume them.

    Records that are malformed, lack an event time or are too far in the future go to ``quarantine`` with a
    ``reject_reason``. If several jobs consume the same topic, set ``quarantine`` to None for all but one.
    """

    records: DataFrame
    quarantine: AppendTable | None
    options: StreamOptions
    lateness: WatermarkPolicy = WatermarkPolicy()
    windowing: Windowing = SLIDING

    def __post_init__(self) -> None:
        if self.lateness.allowance % self.windowing.slide:
            raise InvalidOptionError(
                "The lateness allowance must be a whole number of slides"
            )

    def publish_alerts(
        self,
        model: Detector,
        alert_topic: Topic,
        forward_mode: ForwardMode = ForwardMode.ANOMALIES,
        latest_event: bool = False,
        closed_only: bool = False,
    ) -> RunningJob:
        """Publish one raw log with its window's score whenever a window selected by ``forward_mode`` is updated.

        The log is the window's lexicographic maximum, or its most recent if ``latest_event`` is set. With
        ``closed_only``, each window is scored once, when it is final, at the cost of waiting for the watermark.
        """
        representative = (
            latest_representative() if latest_event else lexical_representative()
        )
        messages = to_alerts(self._windows(**representative), model, forward_mode)
        return self._start(
            messages,
            alert_topic.publish,
            closed_only,
            gated=forward_mode != ForwardMode.ALL,
        )

    def append_closed(self, model: Detector, table: AppendTable) -> RunningJob:
        """Append each scorable window with its score, exactly once, after the watermark passes its end."""
        scored = score_windows(self._windows(), model).select(
            *WINDOW_KEY, *NUMERIC_FEATURES, "score", "flagged"
        )
        return self._start(scored, table.append, closed_only=True)

    def log_updates(self, table: AppendTable) -> RunningJob:
        """Append a new version of a window whenever it receives an event."""
        versions = self._windows(delivery_start=_latest_delivery())
        return self._start(
            versions.select(
                *WINDOW_KEY, "delivery_start", "event_count", *NUMERIC_FEATURES
            ),
            table.append,
        )

    def log_flag_changes(self, model: Detector, table: AppendTable) -> RunningJob:
        """Append a ``raised`` row when a window crosses the threshold, and a ``cleared`` row if it drops back below."""
        state = SnapshotStateTable(
            self.records.sparkSession, self.options, "flags", _FLAG_SCHEMA
        )
        change_type = (
            when(col("flagged"), "raised").otherwise("cleared").alias("change")
        )
        has_changed = col("flagged") != col("was_flagged")

        def append_flag_changes(updated_windows: DataFrame, batch: Batch) -> None:
            previous = (
                state.before(batch)
                .where("flagged")
                .selectExpr(*WINDOW_KEY, "flagged AS was_flagged")
            )
            flags = (
                updated_windows.unionByName(previous, allowMissingColumns=True)
                .groupBy(*WINDOW_KEY)
                .agg(
                    *(
                        F.max(name).alias(name)
                        for name in (
                            "delivery_start",
                            "score",
                            "flagged",
                            "was_flagged",
                        )
                    )
                )
                .withColumn("flagged", coalesce("flagged", "was_flagged"))
                .fillna({"was_flagged": False})
            )
            saved = state.save(
                flags.where(
                    has_changed | (col("flagged") & ~self._is_closed_before(previous))
                ),
                batch,
            )
            table.append(
                saved.where(has_changed).select(
                    *WINDOW_KEY, "delivery_start", change_type, "score"
                ),
                batch,
            )

        scored = flag_windows(
            self._windows(delivery_start=_latest_delivery()), model
        ).fillna({"flagged": False})
        return self._start(
            scored.select(*WINDOW_KEY, "delivery_start", "score", "flagged"),
            append_flag_changes,
        )

    def _is_closed_before(self, previous_windows: DataFrame) -> Column:
        """Return whether a window is guaranteed to be closed, given ``previous_windows`` from earlier batches."""
        latest_start = previous_windows.agg(F.max("window_start")).scalar()
        closes_at = add_seconds(
            "window_start", self.windowing.length + self.lateness.allowance
        )
        return coalesce(closes_at <= latest_start, lit(False))

    def _start(
        self,
        df: DataFrame,
        handler: BatchHandler,
        closed_only: bool = False,
        gated: bool = False,
    ) -> RunningJob:
        """Start a single query that writes both ``df``, which is derived from ``_windows``, and the quarantine.

        When the output is filtered (``gated``) or ``closed_only``, new records often produce no rows. Only then is it
        worth counting a batch before writing it.
        """
        output_mode = "append" if closed_only else "update"
        if self.quarantine is None:
            return RunningJob(
                start_query(df, "windows", handler, self.options, output_mode)
            )

        def route_batch(batch_df: DataFrame, batch: Batch) -> None:
            if (
                batch.number > 0
                and not closed_only
                and not has_new_records(self.records.sparkSession)
            ):
                # No window has changed, but the batch must still be evaluated to evict closed windows from state.
                batch_df.write.format("noop").mode("overwrite").save()
                return
            with cached(batch_df):
                # The first batch declares the output schemas, so it is written even if it is empty.
                if batch.number == 0 or not (gated or closed_only) or batch_df.count():
                    handler(
                        batch_df.where(isnull("set_aside")).drop("set_aside"), batch
                    )
                    self.quarantine.append(
                        batch_df.where(isnotnull("set_aside")).select("set_aside.*"),
                        batch,
                    )

        combined = df.unionByName(
            filter_rejected(self._parsed).select(struct("*").alias("set_aside")), True
        )
        return RunningJob(
            start_query(combined, "windows", route_batch, self.options, output_mode)
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        """The records, parsed only once even if both the windows and the quarantine read them.

        A streaming aggregation has no side output, but two branches of a query can reuse an identical shuffle exchange.
        The generator after it blocks predicate and projection pushdown, which keeps the exchanges identical.
        """
        parsed = self.lateness.reject_ahead(parse_logs(self.records))
        if self.quarantine is None:
            return parsed
        record_struct = struct(
            *parsed.drop("thread", "logger", "message").columns
        ).alias("record")
        shuffled = parsed.select(record_struct).repartition(
            *(f"record.{name}" for name in RECORD_KEY)
        )
        return shuffled.select(inline(array("record")))

    def _windows(self, **extra_aggs: Column) -> DataFrame:
        """Return the watermarked window aggregates, including ``extra_aggs``.

        The watermark is defined on window end rather than event time, which closes the same windows. It starts at the
        Unix epoch, so clamping the end keeps pre-1970 windows (from bad clocks) from being late in the first batch.
        """
        length = self.windowing.length
        events = self._parsed.where(isnull("reject_reason"))
        closes_at = greatest(
            add_seconds("window_start", length), timestamp_seconds(lit(1))
        )
        windowed_events = assign_windows(events, self.windowing).withColumn(
            "closes_at", closes_at
        )
        watermarked = windowed_events.withWatermark(
            "closes_at", f"{self.lateness.allowance + length} seconds"
        )
        return aggregate_windows(
            watermarked, (*ACTOR_KEY, "closes_at"), **extra_aggs
        ).drop("closes_at")


def _latest_delivery() -> Column:
    """Return an aggregate expression for a window's latest broker time, rounded down to the quarter hour."""
    return floor_time(F.max("broker_time"), QUARTER_HOUR)
