"""Small DataFrame helpers shared by several operators."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline

from logsieve.functions.basics import all_of, constant


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_unique_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the given columns, ignoring duplicate names."""
    return df.select(*dict.fromkeys(names))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into each filter pushed below the projection, which would parse a
    payload several times. Spark does not push down filters on a generator's output, so a one-row explode prevents that.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The key columns are kept from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their one-based row number as ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never sorted in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= top_n)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side results, such as fitted centroids."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(rows, f"array<struct<{schema}>>"))
    )
