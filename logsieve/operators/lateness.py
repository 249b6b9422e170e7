"""Handling of late and future-dated events in the streaming job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from logsieve.functions.times import MINUTE, add_seconds, floor_time
from logsieve.operators.windows import Windowing

AHEAD = "ahead"


@dataclass(frozen=True)
class WatermarkPolicy:
    """Limits on event lateness and clock skew, in seconds.

    The watermark trails the maximum event time by ``allowance``; windows that end at or before it are closed. A single
    event dated years in the future would therefore close every real window, so events more than ``max_lead`` ahead of
    their broker time are rejected. Set ``max_lead`` to None to keep them, for example when replaying old files in bulk.
    """

    allowance: int = MINUTE
    max_lead: int | None = MINUTE

    def is_ahead(self) -> Column:
        """Return whether a parsed record's event time is more than ``max_lead`` ahead of its broker time."""
        if self.max_lead is None:
            return lit(False)
        return coalesce(
            col("event_time") > add_seconds("broker_time", self.max_lead), lit(False)
        )

    def reject_ahead(self, parsed: DataFrame) -> DataFrame:
        """Set ``reject_reason`` to ``ahead`` for records that exceed ``max_lead``, keeping any existing reason."""
        return parsed.withColumn(
            "reject_reason", coalesce("reject_reason", when(self.is_ahead(), AHEAD))
        )

    def loss(self, watermark: Column, windowing: Windowing) -> Column:
        """Return an event's drop reason: ``ahead``, ``late`` (all its windows closed), ``half_late`` (some) or null."""
        pane_start = floor_time("event_time", windowing.slide)
        return (
            when(self.is_ahead(), AHEAD)
            .when(add_seconds(pane_start, windowing.length) <= watermark, "late")
            .when(add_seconds(pane_start, windowing.slide) <= watermark, "half_late")
        )
