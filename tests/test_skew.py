"""Test skew join handling and Bloom filters used to prefilter join inputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from logsieve.operators import bloom
from logsieve.operators.bloom import BloomFilter, bloom_prefilter
from logsieve.operators.skew import salted_join
from logsieve.scratch import workspace
from logsieve.session import overridden
from tests.support import LARGE_INPUT_CONF, table, collect_sorted_values


def test_salted_join_returns_all_matches_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6_000).selectExpr("id", "if(id < 4000, -1, id) AS key")
    lookup_df = table(
        spark, "key bigint, name string", [(-1, "a"), (-1, "b"), (5_000, "c"), (7, "d")]
    )
    with overridden(spark, LARGE_INPUT_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"]).withColumn(
            "task", spark_partition_id()
        )
        actual = collect_sorted_values(joined_df, "id", "name", "task")
    assert [row[:2] for row in actual] == collect_sorted_values(
        skewed_df.join(lookup_df, "key"), "id", "name"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 2
    )


def test_workspace_save_splits_skewed_join_before_aggregation_on_join_key(spark):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    keys_df = spark.range(5)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    joined_df = skewed_df.join(keys_df.toDF("key"), "key", "semi").withColumn(
        "task", spark_partition_id()
    )
    with overridden(spark, skew_join_conf), workspace(spark) as scratch:
        partitions_df = scratch.save(
            joined_df.groupBy("key", "task").agg(F.max("id").alias("id"))
        )
        assert partitions_df.where("key = 0").count() > 1


@pytest.mark.parametrize("count", [0, 100, 2_000_000])
def test_bloom_filter_scales_with_no_false_negatives_and_few_false_positives(
    spark, count
):
    hashes_df = spark.range(count + 100_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(hashes_df.where(col("id") < count), col("hash"))
    candidate_indices = bloom_filter.possible(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert np.array_equal(candidate_indices[:count], np.arange(count))
    assert len(candidate_indices) - count < 200


@pytest.mark.parametrize(
    ("largest", "most"), [(22, 1_050), (1, 20_000)], ids=["roomy", "overfull"]
)
def test_bloom_prefilter_retains_all_matching_rows(spark, monkeypatch, largest, most):
    monkeypatch.setattr(bloom, "_LARGEST_TABLE", largest)
    df = spark.range(20_000).selectExpr("id", "id % 3 AS address", "'mine' AS bits")
    candidate_ids = collect_sorted_values(
        bloom_prefilter(df, df.where("id % 20 = 0"), "id", "address"), "id"
    )
    assert set(candidate_ids) >= set(range(0, 20_000, 20))
    assert len(set(candidate_ids)) == len(candidate_ids) <= most
    assert bloom_prefilter(df, df.limit(0), "id").isEmpty()
