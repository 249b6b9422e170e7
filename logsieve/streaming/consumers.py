"""Streaming consumers of the alert topic. Malformed records are quarantined instead of failing the job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from logsieve.functions.times import (
    DAY,
    NUM_TIME_SLOTS,
    add_seconds,
    epoch_day,
    floor_time,
    time_slot,
)
from logsieve.operators.alerts import (
    THREAT_RULES,
    UNKNOWN,
    ThreatRule,
    explain_alerts,
    prepare_for_storage,
    format_notices,
)
from logsieve.operators.frames import select_unique_columns
from logsieve.operators.paging import DECISION_SCHEMA, decide_pages, get_new_pages
from logsieve.operators.records import (
    filter_accepted,
    is_malformed,
    parse_alerts,
    filter_well_formed,
)
from logsieve.operators.spans import merge_spans
from logsieve.operators.triage import RECORD_KEY
from logsieve.scratch import cached
from logsieve.sources.stores import AlertStore
from logsieve.sources.tables import AppendTable, Batch, MergeTable
from logsieve.streaming.runtime import (
    BatchHandler,
    KeyedStateTable,
    RunningJob,
    StreamOptions,
    start_query,
)

INCIDENT_GAP_SECONDS = 300


class IncidentTable(MergeTable):
    """Incidents built by sessionizing each client's alerts, with a maximum event-time gap of ``gap_seconds``.

    Incidents are partitioned by their first and last day. New alerts can only extend or merge incidents within the
    gap of their own days, so all other partitions are pruned, no matter how late the alerts arrive.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = INCIDENT_GAP_SECONDS
    ) -> None:
        super().__init__(
            spark,
            path,
            concat_ws("_", time_slot("first_time", DAY), time_slot("last_time", DAY)),
        )
        self._gap = gap_seconds

    def add(self, alerts: DataFrame, load_id: str) -> None:
        """Merge alerts with an event time into the table. Do nothing if ``load_id`` was already merged."""
        if self.has_loaded(load_id):
            return
        # Alerts in the same gap-sized time slot always belong to one incident, so they can be pre-aggregated.
        slots = alerts.groupBy(
            "client_ip", floor_time("event_time", self._gap).alias("slot")
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("alerts"),
            F.max("score").alias("peak_score"),
        )
        with cached(slots.drop("slot")) as spans:
            partitions = self._within_reach(spans)
            combined = self.read_partitions(partitions, spans.schema).unionByName(spans)
            self.commit(
                merge_spans(
                    combined, self._gap, {"alerts": F.sum, "peak_score": F.max}
                ),
                load_id,
                partitions,
            )

    def _within_reach(self, spans: DataFrame) -> list[str]:
        day_range = epoch_day(add_seconds("first_time", -self._gap)), epoch_day(
            add_seconds("last_time", self._gap)
        )
        days = spans.select(explode(sequence(*day_range)).alias("day"))
        (slots,) = days.agg(collect_set(pmod("day", lit(NUM_TIME_SLOTS)))).first()

        def contains_any_slot(first: int, last: int) -> bool:
            return any(
                (slot - first) % NUM_TIME_SLOTS <= (last - first) % NUM_TIME_SLOTS
                for slot in slots
            )

        return [
            name
            for name in self.partitions()
            if contains_any_slot(*map(int, name.split("_")))
        ]


@dataclass(frozen=True)
class AlertConsumer:
    """Starts streaming jobs that consume ``records`` from the alert topic."""

    records: DataFrame
    quarantine: AppendTable
    options: StreamOptions

    def explain(
        self, table: AppendTable, rules: Sequence[ThreatRule] = THREAT_RULES
    ) -> RunningJob:
        """Append each alert with a threat category and a summary line."""
        columns = (
            "level",
            "short_logger",
            "message",
            "client_ip",
            "bytes_sent",
            "score",
            "threat",
            "summary",
        )

        def append_batch(alerts: DataFrame, batch: Batch) -> None:
            table.append(
                explain_alerts(alerts, rules).select(*RECORD_KEY, *columns), batch
            )

        return self._start(
            "explain",
            append_batch,
            ["level", "logger", "message", "client_ip", "bytes_sent", "score"],
        )

    def notify(self, table: AppendTable) -> RunningJob:
        """Append a severity notice for each alert."""
        columns = ("ts_text", "level", "client_ip", "logger", "message")

        def append_batch(alerts: DataFrame, batch: Batch) -> None:
            table.append(
                format_notices(alerts).select(*RECORD_KEY, *columns, "notice"), batch
            )

        return self._start("notify", append_batch, columns)

    def index(self, store: AlertStore) -> RunningJob:
        """Append each alert to its daily bucket, dropping leftover model fields."""

        def append_batch(alerts: DataFrame, batch: Batch) -> None:
            store.append(prepare_for_storage(alerts).drop("payload"), batch)

        return self._start(
            "index", append_batch, ["event_time", "client_ip", "level", "score"]
        )

    def page(
        self, table: AppendTable, cooldown_seconds: int = INCIDENT_GAP_SECONDS
    ) -> RunningJob:
        """Append alerts that trigger a page, throttled to one per client per ``cooldown_seconds`` of broker time."""
        state = KeyedStateTable(
            self.records.sparkSession,
            self.options,
            "pagers",
            DECISION_SCHEMA,
            key="client_ip",
        )

        def append_batch(alerts: DataFrame, batch: Batch) -> None:
            keyed_alerts = alerts.fillna({"client_ip": UNKNOWN})
            with cached(
                decide_pages(
                    keyed_alerts, state.before(batch, keyed_alerts), cooldown_seconds
                )
            ) as decisions:
                table.append(get_new_pages(decisions), batch)
                state.save(decisions.where("is_latest"), batch)

        return self._start("page", append_batch, ["client_ip"])

    def group_incidents(self, incidents: IncidentTable) -> RunningJob:
        """Merge alerts into the incident table, skipping those without an event time."""

        def merge_batch(alerts: DataFrame, batch: Batch) -> None:
            incidents.add(
                filter_accepted(alerts).fillna({"client_ip": UNKNOWN}), str(batch)
            )

        return self._start(
            "incidents", merge_batch, ["event_time", "client_ip", "score"]
        )

    def _start(
        self, name: str, handler: BatchHandler, fields: Sequence[str]
    ) -> RunningJob:
        """Parse each batch once, keeping ``fields``, and pass its well-formed alerts to ``handler``."""
        input_columns = self.records.columns

        def route_batch(parsed: DataFrame, batch: Batch) -> None:
            with cached(parsed):
                self.quarantine.append(
                    parsed.where(is_malformed()).select(
                        *input_columns, "reject_reason"
                    ),
                    batch,
                )
                handler(filter_well_formed(parsed).drop("reject_reason"), batch)

        parsed_records = select_unique_columns(
            parse_alerts(self.records), *input_columns, *fields, "reject_reason"
        )
        return RunningJob(start_query(parsed_records, name, route_batch, self.options))
