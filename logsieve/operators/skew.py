"""Skew-resistant aggregations and joins for tables in which one key may hold a large share of the rows.

Each group is salted into as many buckets as there are shuffle partitions. The buckets are aggregated separately, only
the partial aggregates are merged in one task, and the result is joined back on key and salt. Keys must not be null.
The input is scanned twice, so it should be a materialized table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, pmod, xxhash64

# An aggregate function that can merge its own partial results, such as ``F.min`` or ``F.sum``, and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Add a deterministic ``salt`` hashed from ``id_cols``, so that a retried task partitions its rows the same way."""
    return df.withColumn(
        "salt", pmod(xxhash64(*id_cols), lit(get_shuffle_partitions(df.sparkSession)))
    )


def totals_per_salt(
    df: DataFrame, keys: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Return one row per group and ``salt`` in the output of ``add_salt``, with the aggregates of the whole group."""
    partial_df = df.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    return partial_df.select(
        *keys,
        "salt",
        *(
            agg_fn(name).over(group_window).alias(name)
            for name, (agg_fn, _) in aggs.items()
        )
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row. ``id_cols`` are the columns that distinguish rows within a group."""
    df = add_salt(df, id_cols)
    return df.join(totals_per_salt(df, keys, **aggs), [*keys, "salt"]).drop("salt")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``left_df`` to ``right_df``. Each right row is replicated once per salt that occurs for its key."""
    left_df = add_salt(left_df, id_cols)
    replicated_df = left_df.select(*keys, "salt").distinct().join(right_df, list(keys))
    return left_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table with one row per key, using ``salted_join``."""
    return salted_join(df, lookup_df, keys, id_cols, "left")


def split_groups_by_weight(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    weight: Column,
    limit: int,
) -> DataFrame:
    """Add a ``piece`` number that hashes each group into buckets with an expected weight of at most ``limit``."""
    weighted_df = with_group_totals(df, keys, id_cols, group_weight=(F.sum, weight))
    num_buckets = greatest(ceil(col("group_weight") / limit), lit(1))
    return weighted_df.withColumn(
        "piece", pmod(xxhash64(*id_cols, *keys), num_buckets)
    ).drop("group_weight")
