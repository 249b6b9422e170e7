"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, size, spark_partition_id

from logsieve.operators.alerts import build_historical_alerts
from logsieve.operators.features import standardize
from logsieve.operators.findings import find_anomalous_events
from logsieve.operators.hot_keys import collect_offsets, explode_offsets
from logsieve.operators.labels import attach_labels
from logsieve.operators.records import filter_accepted, parse_logs
from logsieve.plans import alerting, behaviour, detection, intake, quality
from logsieve.session import overridden
from logsieve.sources.archive import Archive
from tests.support import (
    COUNTING_MODEL,
    LARGE_INPUT_CONF,
    payload,
    records,
    table,
    collect_sorted_values,
)


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query, mode="simple"):
        with overridden(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            query(spark, str(data_root / "sf0.001")).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        alerting.alert_context_logs,
        alerting.find_unbacked_alerts,
        detection.anomaly_episodes,
        detection.score_contributions,
        intake.census_json_fields,
        intake.find_offset_gaps,
        quality.attack_detection_delay,
        quality.compare_models,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    plan_of, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan_of(query)
    )


def test_scoring_shuffles_once_and_prunes_columns(plan_of):
    plan = plan_of(detection.score_unseen_levels)
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert (
        "ReadSchema: struct<ts_text:string,level:string,message:string,context:" in plan
    )


def test_nested_columns_are_pruned(plan_of):
    plan = plan_of(behaviour.approx_distinct_clients)
    assert "ReadSchema: struct<ts_text:string,context:struct<client_ip:string>>" in plan


@pytest.mark.parametrize(
    "query", [detection.score_contributions, quality.compare_models]
)
def test_generated_methods_stay_below_jit_size_limit(plan_of, query):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))))
        < 8_000
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(detection.near_miss_windows))


def test_filters_do_not_reparse_payloads(spark, capsys):
    parsed = parse_logs(records(spark, [(0, payload(0))]))
    parse_counts = []
    for df in (
        parsed,
        filter_accepted(parsed).where("level = 'INFO' AND bytes_sent > 5"),
    ):
        df.explain()
        parse_counts.append(capsys.readouterr().out.count("from_json"))
    assert parse_counts[0] == parse_counts[1] > 0


def test_window_join_spreads_hot_key_across_partitions(spark):
    duplicates = records(spark, [(0, payload(1))] * 2_000).repartition(2)
    with overridden(spark, LARGE_INPUT_CONF):
        anomalies = find_anomalous_events(duplicates, COUNTING_MODEL).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = Counter(collect_sorted_values(anomalies, "task"))
    assert partition_counts.total() == 2_000
    assert max(partition_counts.values()) < 2_000 / 3


def test_label_join_spreads_events_across_partitions_with_sparse_labels(spark):
    logs = spark.range(3_000_000).toDF("seq")
    labels = spark.range(0, 3_000_000, 1_000).selectExpr("id AS seq", "1 AS is_anomaly")
    by_partition = attach_labels(logs, labels).groupBy(spark_partition_id())
    counts = by_partition.agg(
        count("*").alias("events"), count("is_anomaly").alias("labelled")
    ).collect()
    assert (sum(row.events for row in counts), sum(row.labelled for row in counts)) == (
        3_000_000,
        3_000,
    )
    assert max(row.events for row in counts) < 600_000


def test_labels_are_shuffled_once_without_map_side_aggregation(plan_of):
    plan = plan_of(lambda spark, path: Archive(spark, path).labelled_events())
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_backfill_does_not_sort_or_aggregate_logs_in_scan_stage(plan_of):
    plan = plan_of(
        lambda spark, path: build_historical_alerts(
            Archive(spark, path).events(), COUNTING_MODEL
        )
    )
    scan_stage = plan[: plan.index("app_logs.parquet")].rpartition("Exchange")[2]
    assert not re.search("Sort|Aggregate", scan_stage)


@pytest.mark.parametrize(
    "query", [behaviour.window_representatives, quality.volume_reduction_report]
)
def test_payloads_are_aggregated_before_exploding_into_sliding_windows(plan_of, query):
    downstream, _, scan_stage = plan_of(query).rpartition("Exchange")
    assert [
        len(re.findall(r"Generate.*\[window_start#\d+\]", part))
        for part in (scan_stage, downstream)
    ] == [0, 1]


def test_offset_arrays_are_bounded_and_preserve_records(spark):
    duplicates = spark.range(-5, 100_000).selectExpr(
        "0L AS shard_id", "id AS offset_no", "string(NULL) AS text"
    )
    grouped = collect_offsets(duplicates, ["text"])
    assert collect_sorted_values(
        grouped.select(size("offsets").alias("size")), "size"
    ) == [5, 1_696, *[2**15] * 3]
    assert explode_offsets(grouped).exceptAll(duplicates).isEmpty()


def test_standardize_indexes_high_cardinality_levels(spark):
    levels = ["common"] * 3 + [f"{i:04d}" for i in range(1_100)]
    schema = "level string, log_count bigint, avg_bytes double, max_length int"
    scaled = standardize(
        table(spark, schema, [(level, 1, 1.0, 1) for level in [*levels, None]])
    )
    indexed_levels = collect_sorted_values(
        scaled.selectExpr("level", "raw_vector[0] AS number"), "number", "level"
    )
    assert indexed_levels == [(0, "common"), (0, "common"), *enumerate(levels[2:])]
