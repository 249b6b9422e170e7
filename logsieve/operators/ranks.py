"""Exact per-group ranks and quantiles, computed without sorting a whole group in one task.

Spark's exact percentiles collect a group's values in memory, and a plain running sum sends the group to one task.
Neither handles skewed data in which one day, cluster or client holds a third of all rows.

Throughout, the quantile at a percentage is the smallest value with at least that share of the values at or below it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    lit,
    spark_partition_id,
    when,
)

from logsieve.functions.basics import total
from logsieve.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<count>_so_far`` and the total ``<count>_total`` within each group of ``keys``.

    Rows must be unique on ``keys`` and ``order_by``, which callers ensure by pre-aggregating equal values. The rows
    are split into range partitions of roughly equal size. Each partition is summed in its own task, starting from a
    carry row that holds the total of the group's preceding partitions.
    """
    # Range bounds are sampled, so materialize the result to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *(total(name).alias(name) for name in count_cols)
    )
    carry_rows = subtotals.select(
        *keys,
        "_range",
        lit(True).alias("_carry"),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols),
        *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(desc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in count_cols
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in count_cols
    }
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .where(col("_carry").isNull())
        .drop("_range", "_carry")
    )


def is_quantile_row(count_col: str, percent: int | Column) -> Column:
    """Return true for the one row per group where the running sum of ``count_col`` reaches ``percent`` of its total.

    Requires the columns added by ``with_running_totals``.
    """
    running_sum = col(f"{count_col}_so_far")
    target = col(f"{count_col}_total") * percent
    return ((running_sum - col(count_col)) * 100 < target) & (
        target <= running_sum * 100
    )


def quantile(value_col: str, count_col: str, percent: int) -> Column:
    """Return an aggregate expression for a group's quantile of ``value_col``, null if the total count is zero.

    Requires the columns added by ``with_running_totals``.
    """
    return F.min(when(is_quantile_row(count_col, percent), col(value_col)))
