"""Find a quantile of a large set of non-negative values without sorting them.

Each pass builds a fixed-resolution histogram and narrows the search to the bin containing the target rank. Only
histograms are shuffled. The result is always one of the input values and, unlike a sketch estimate, does not depend on
how the rows are partitioned. The input is scanned several times, so it should be cached or materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from logsieve.errors import MissingInputError
from logsieve.functions.basics import constant

# Number of bins per unit of log(1 + value) while the bounds are unknown, and between the bounds once they are known.
_LOG_BINS = 64
_LINEAR_BINS = 4096

_BIN = f"""
    CASE
        WHEN _bounds IS NULL THEN floor(log1p(_value) * {_LOG_BINS})
        WHEN _value < _bounds[0] THEN -1
        WHEN _value > _bounds[1] THEN {_LINEAR_BINS + 1}
        WHEN _value = _bounds[1] THEN {_LINEAR_BINS}
        ELSE floor((_value - _bounds[0]) / (_bounds[1] - _bounds[0]) * {_LINEAR_BINS})
    END
"""


@dataclass
class QuantileSearch:
    """Search state for the smallest value with at least ``percent`` of values at or below it, within ``rank_error``.

    ``bounds`` is an optional initial estimate. A wrong estimate costs an extra pass but does not change the result.
    """

    percent: float
    rank_error: float = 0.0
    bounds: tuple[float, float] | None = None
    found: float | None = None

    def narrow(self, bins: Sequence[Row]) -> None:
        """Narrow ``bounds`` using this search's ``histogram`` rows, and set ``found`` once the search converges."""
        total_weight = sum(row.weight for row in bins)
        cumulative_weight = 0
        for _, bin_rows in groupby(bins, key=lambda row: row.bin):
            lows, highs, weights = zip(
                *((row.low, row.high, row.weight) for row in bin_rows), strict=True
            )
            cumulative_weight += sum(weights)
            if cumulative_weight * 100 >= total_weight * self.percent:
                self.bounds = min(lows), max(highs)
                if (
                    min(lows) == max(highs)
                    or sum(weights) <= self.rank_error * total_weight
                ):
                    self.found = max(highs)
                return
        raise MissingInputError("There are no scored windows to take a quantile of")


@dataclass(frozen=True)
class WeightedValues:
    """Weighted input for one or more quantile searches.

    ``value``, ``weight`` and ``series`` are SQL expressions over ``rows``. Each row counts ``weight`` times in the
    search at index ``series``. Null values are ignored.
    """

    rows: DataFrame
    value: str
    weight: str = "1"
    series: str = "0"

    def histogram(
        self,
        searches: Sequence[QuantileSearch],
        keys: Sequence[str] = (),
        aggs: Sequence[Column] = (),
    ) -> list[Row]:
        """Collect a histogram in one pass, grouped and sorted by ``series``, ``bin`` and ``keys``, adding ``aggs``."""
        columns = {
            "_value": expr(self.value),
            "_weight": expr(self.weight),
            "series": expr(self.series),
        }
        bounds = constant(
            [search.bounds for search in searches], "array<array<double>>"
        )
        bins = (
            self.rows.withColumns(columns)
            .where("_value IS NOT NULL")
            .withColumn("_bounds", get(bounds, "series"))
            .groupBy("series", expr(f"{_BIN} AS bin"), *keys)
            .agg(
                F.min("_value").alias("low"),
                F.max("_value").alias("high"),
                F.sum("_weight").alias("weight"),
                *aggs,
            )
        )
        return sorted(bins.collect())

    def quantiles(
        self, percent: float, rank_error: float = 0.0, count: int = 1
    ) -> list[float]:
        """Return the quantile of each of the first ``count`` series. Raise ``MissingInputError`` if one is empty."""
        searches = [QuantileSearch(percent, rank_error) for _ in range(count)]
        while any(search.found is None for search in searches):
            bins = self.histogram(searches)
            for index, search in enumerate(searches):
                if search.found is None:
                    search.narrow([row for row in bins if row.series == index])
        return [search.found for search in searches]
