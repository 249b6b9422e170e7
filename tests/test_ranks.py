"""Test distributed ranks and quantiles against an in-memory sort."""

import math
import random

import pytest
from pyspark.sql.functions import array, col

from logsieve.errors import MissingInputError
from logsieve.operators.ranks import quantile, with_running_totals
from logsieve.operators.selection import QuantileSearch, WeightedValues
from logsieve.operators.thresholds import calibrate_threshold
from logsieve.session import overridden
from tests.support import assert_quantile, table


def exact_percentile(values, percent):
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


def test_group_quantiles_are_exact_when_groups_span_partitions(spark):
    rng = random.Random(0)
    keys = (
        ["hot"] * 600
        + [None] * 200
        + ["single"]
        + [f"key {rng.randrange(20)}" for _ in range(200)]
    )
    rows = [(key, rng.randrange(-150, 150)) for key in keys]
    counts_df = (
        table(spark, "key string, value int", rows).groupBy("key", "value").count()
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        ranked_df = with_running_totals(counts_df, ["key"], ["value"], ["count"])
    percents = [1, 50, 90, 100]
    result_df = ranked_df.groupBy("key").agg(
        array(*(quantile("value", "count", percent) for percent in percents))
    )
    samples = {
        key: [value for row_key, value in rows if row_key == key] for key in set(keys)
    }
    assert dict(result_df.collect()) == {
        key: [exact_percentile(samples[key], p) for p in percents] for key in samples
    }


def test_quantile_selection_is_exact_for_near_equal_duplicate_and_extreme_values(spark):
    rng = random.Random(1)
    rows = [
        (
            1 + rng.randrange(500) * 2**-52,
            rng.choice([0.0, 1e-300, 1.0, 1e300]),
            rng.random(),
            rng.randint(1, 5),
        )
        for _ in range(500)
    ]
    entries = [(index, row[index], row[3]) for row in rows for index in range(3)]
    values = WeightedValues(
        table(spark, "kind int, size double, copies int", entries),
        "size",
        "copies",
        "kind",
    )
    samples = [
        [row[index] for row in rows for _ in range(row[3])] for index in range(3)
    ]
    assert values.quantiles(40, count=3) == [
        exact_percentile(sample, 40) for sample in samples
    ]
    for value, sample in zip(
        values.quantiles(90, rank_error=0.02, count=3), samples, strict=True
    ):
        assert_quantile(value, sample, 0.9, rank_error=0.02)


@pytest.mark.parametrize(
    "guess", [(0.0, 1.0), (89.5, 90.0), (90.0, 90.0), (95.0, 1e9), (-3.0, -3.0)]
)
def test_quantile_is_independent_of_initial_bounds(spark, guess):
    values = WeightedValues(
        table(spark, "score double", [(None,), *((score,) for score in range(1, 101))]),
        "score",
    )
    search = QuantileSearch(90, bounds=guess)
    while search.found is None:
        search.narrow(values.histogram([search]))
    assert search.found == 90.0


@pytest.mark.parametrize(("count", "threshold"), [(1, 1.0), (10, 9.0), (11, 10.0)])
def test_exact_threshold_is_not_interpolated(spark, count, threshold):
    scores_df = spark.range(1, count + 1).select(
        col("id").cast("double").alias("score")
    )
    assert tuple(calibrate_threshold(scores_df, rank_error=0).first()) == (
        count,
        threshold,
        count - threshold,
    )


def test_calibration_without_scores_raises_missing_input_error(spark):
    with pytest.raises(MissingInputError, match="no scored windows"):
        calibrate_threshold(table(spark, "score double", []))
