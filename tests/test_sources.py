"""Test log files, topics and fault-tolerant tables.

The corrupt files and invalid byte sequences are synthetic.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from logsieve.errors import LogSieveError, MissingInputError
from logsieve.filesystem import FileSystem, Journal
from logsieve.operators.labels import join_labels_by_position
from logsieve.scratch import materialize, workspace
from logsieve.session import overridden
from logsieve.sources.line_files import LINE_SCHEMA, LogFiles
from logsieve.sources.tables import AppendTable, Batch, MergeTable
from logsieve.sources.topics import RECORD_SCHEMA, FolderTopic, KafkaTopic, open_topic
from logsieve.streaming.runtime import (
    SnapshotStateTable,
    KeyedStateTable,
    StreamOptions,
    start_query,
)
from tests.support import at, stopping_at_call, table, collect_sorted_values


def test_labels_stay_aligned_when_logs_and_sidecars_are_partitioned_differently(
    spark, tmp_path
):
    input_dir = tmp_path / "in.json" / "day 1"
    input_dir.mkdir(parents=True)
    line_counts = {"big": 5_000, "a+b c%": 7, "short": 20}
    for name, count in line_counts.items():
        line_numbers = range(1, count + 1)
        lines = [
            "" if line_no % 9 == 0 else json.dumps({"n": line_no, "pad": "x" * 90})
            for line_no in line_numbers
        ]
        (input_dir / f"{name}.json").write_text("\n".join(lines) + "\n")
        (input_dir / f"{name}_labels.txt").write_text(
            "\n".join(f"{line_no % 2}" for line_no in line_numbers[:4_990])
        )
    (input_dir / "unlabelled.json").write_text("{}\n")
    files = LogFiles(spark, str(input_dir))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "30000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        labelled_rows = join_labels_by_position(
            files.numbered_logs(), files.numbered_labels()
        ).collect()
    expected = {
        (name, line_no)
        for name, count in line_counts.items()
        for line_no in range(1, min(count, 4_990) + 1)
    }
    assert sorted((row.file_id, row.line_no) for row in labelled_rows) == sorted(
        expected
    )
    for row in labelled_rows:
        assert row.is_anomaly == row.line_no % 2
        assert (
            json.loads(row.line_text)["n"] == row.line_no
            if row.line_no % 9
            else row.line_text == ""
        )


def test_single_log_file_path_resolves_its_sidecar(spark, tmp_path):
    file_contents = {
        "x.json": "one\ntwo\n",
        "x_labels.txt": "1\n0\n",
        "y.json": "other\n",
        "y_labels.txt": "0",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    files = LogFiles(spark, (tmp_path / "x.json").as_uri())
    labelled_df = join_labels_by_position(
        files.numbered_logs(), files.numbered_labels()
    )
    assert collect_sorted_values(labelled_df, "file_id", "line_text", "is_anomaly") == [
        ("x", "one", 1),
        ("x", "two", 0),
    ]


def test_multipart_write_round_trips_text_exactly(spark, tmp_path):
    texts = ["﻿marked", "", " padded \t", "carriage\rreturn\r", "﻿", "😀 ", ""] * 5
    lines = [
        (name, line_no, text)
        for name in ("1", "2")
        for line_no, text in enumerate(texts, 1)
    ]
    files = LogFiles(spark, str(tmp_path))
    files.write(table(spark, LINE_SCHEMA, lines[::-1]), lines_per_part=3)
    assert (
        collect_sorted_values(files.numbered_logs(), "file_id", "line_no", "line_text")
        == lines
    )


def test_write_rejects_gaps_in_line_numbers(spark, tmp_path):
    logs_df, labels_df = (
        table(spark, LINE_SCHEMA, [("x", n, "0") for n in line_numbers])
        for line_numbers in ([1, 2, 3], [1, 3])
    )
    with pytest.raises(LogSieveError, match="x_labels.txt have gaps"):
        LogFiles(spark, str(tmp_path)).write(logs_df, labels_df)
    assert not list(tmp_path.iterdir())


def test_missing_logs_or_sidecars_raise_descriptive_errors(spark, tmp_path):
    files = LogFiles(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no log files"):
        files.require_labelled()
    (tmp_path / "x.json").write_text("{}\n")
    with pytest.raises(MissingInputError, match="no label sidecars"):
        files.require_labelled()


def test_append_is_idempotent_and_retry_replaces_uncommitted_batch(spark, tmp_path):
    sink = AppendTable(spark, str(tmp_path))
    sink.append(spark.range(2), Batch("job", 0))
    sink.append(spark.range(50), Batch("job", 0))
    sink.append(spark.range(5, 6), Batch("other job", 0))
    assert collect_sorted_values(sink.read(), "id") == [0, 1, 5]
    with stopping_at_call(FileSystem, "create_text", 1):
        sink.append(spark.range(10, 20), Batch("job", 1))
    assert collect_sorted_values(sink.read(), "id") == [0, 1, 5]
    sink.append(spark.range(2, 3), Batch("job", 1))
    assert collect_sorted_values(sink.read(), "id") == [0, 1, 2, 5]


@pytest.mark.parametrize(
    "step", ["create_text", "publish"], ids=["before the marker", "after the marker"]
)
def test_delivery_is_exactly_once_after_producer_crash(spark, tmp_path, step):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    sink = AppendTable(spark, str(tmp_path / "received"))
    messages_df = spark.range(10).selectExpr(
        "string(NULL) AS record_key", "string(id) AS payload"
    )

    def consume():
        options = StreamOptions(str(tmp_path / "checkpoint"), once=True)
        start_query(topic.stream(), "copy", sink.append, options).awaitTermination()

    with stopping_at_call(FileSystem, step, 1):
        topic.publish(messages_df, Batch("job"))
    assert list((tmp_path / "topic").rglob("*.parquet"))
    consume()
    for _ in range(2):
        topic.publish(messages_df, Batch("job"))
        consume()
    assert collect_sorted_values(sink.read(), "payload") == list("0123456789")


def test_publish_completes_partial_object_store_rename(spark, tmp_path):
    for name in ("draft/a", "draft/b", "target/a"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    FileSystem(spark, str(tmp_path)).publish(
        str(tmp_path / "draft"), str(tmp_path / "target")
    )
    assert sorted(path.name for path in (tmp_path / "target").iterdir()) == ["a", "b"]


def test_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    def create_updates(*rows):
        return table(spark, "day string, total bigint", rows)

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("total").alias("total"))

    totals = MergeTable(spark, str(tmp_path), col("day"))
    totals.merge(create_updates(("mon", 1), ("tue", 2)), "first", sum_by_day)
    initial_paths = set(totals.current_folders())
    with pytest.raises(Exception, match="power cut"):
        totals.merge(
            create_updates(("tue", 10)),
            "second",
            lambda df: df.where(raise_error("power cut").isNull()),
        )
    assert set(totals.current_folders()) == initial_paths
    for _ in range(2):
        totals.merge(create_updates(("tue", 10)), "second", sum_by_day)
    assert collect_sorted_values(totals.read(), "day", "total") == [
        ("mon", 1),
        ("tue", 12),
    ]
    assert collect_sorted_values(totals.read(version=1), "day", "total") == [
        ("mon", 1),
        ("tue", 2),
    ]
    assert [
        path.rpartition("=")[2]
        for path in initial_paths & set(totals.current_folders())
    ] == ["mon"]


def test_journal_rejects_conflicting_append(spark, tmp_path):
    first_writer, second_writer = (
        Journal(FileSystem(spark, str(tmp_path)), str(tmp_path)) for _ in range(2)
    )
    first_writer.append({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second_writer.append({"by": "second"}, after=0)
    assert (len(second_writer), second_writer.entry()) == (1, {"by": "first"})


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_values(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_workspace_deletes_intermediate_files_and_retains_result(spark):
    with workspace(spark) as scratch:
        intermediate_df = scratch.save(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = scratch.result(intermediate_df.selectExpr("id * 2 AS id"))
    assert collect_sorted_values(result_df, "id") == [0, 2, 4]
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )


def test_keyed_state_compaction_preserves_values_and_prunes_old_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedStateTable, "_BATCHES_PER_SNAPSHOT", 3)
    state = KeyedStateTable(
        spark, StreamOptions(str(tmp_path)), "last", "key string, n int", "key"
    )
    keys = "abaaacaaaa"
    for batch_id, key in enumerate(keys):
        state.save(
            table(spark, "key string, n int", [(key, batch_id)]), Batch("job", batch_id)
        )
    lookup_keys_df = table(spark, "key string", [("a",), ("b",), ("z",)])
    assert collect_sorted_values(
        state.before(Batch("job", 10), lookup_keys_df), "key", "n"
    ) == [("a", 9), ("b", 1)]
    assert collect_sorted_values(
        state.before(Batch("job", 9), lookup_keys_df), "key", "n"
    ) == [("a", 8), ("b", 1)]
    assert len(list((tmp_path / "last").iterdir())) == 4


def test_snapshot_pruning_retains_state_from_previous_runs(spark, tmp_path):
    for batch_ids in ([0], [1, 2, 3, 4]):
        state = SnapshotStateTable(
            spark, StreamOptions(str(tmp_path)), "total", "id bigint"
        )
        for batch in (Batch("job", batch_id) for batch_id in batch_ids):
            snapshot_df = state.save(state.before(batch).union(spark.range(1)), batch)
    assert snapshot_df.count() == 5
    assert sorted(path.name for path in (tmp_path / "total").iterdir()) == [
        str(Batch("job", n)) for n in (0, 3, 4)
    ]


def test_folder_topic_assigns_unique_shard_offset_pairs(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}?maxFilesPerTrigger=5")
    assert isinstance(topic, FolderTopic)
    assert topic.read().dtypes == table(spark, RECORD_SCHEMA, []).dtypes
    messages_df = table(
        spark, "record_key string, payload string", [(None, "same")] * 4
    ).repartition(2)
    for batch in (Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("b", 0)):
        topic.publish(messages_df, batch)
    positions = collect_sorted_values(topic.read(), "shard_id", "offset_no")
    assert len(positions) == len(set(positions)) == 12


def test_kafka_options_default_to_earliest_offsets_and_tolerate_data_loss(spark):
    topic = open_topic(
        spark,
        "kafka://one:9092,two:9092/logs?minPartitions=64&kafka.security.protocol=SSL",
    )
    connection_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.read_options == connection_options | read_options
    assert topic.write_options == connection_options | {"topic": "logs"}


def test_kafka_rows_map_to_records_and_back(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    decoded_df = KafkaTopic.decode(
        spark.createDataFrame([(None, b"caf\xc3\xa9 \xff", 3, 9, at(0))], schema)
    )
    assert decoded_df.dtypes == table(spark, RECORD_SCHEMA, []).dtypes
    assert tuple(decoded_df.first()) == (3, 9, at(0), None, "café �")
    assert tuple(KafkaTopic.encode(decoded_df).first()) == (None, "café �", [])
    with_headers_df = KafkaTopic.encode(decoded_df.withColumn("client_ip", lit("a")))
    assert [tuple(header) for header in with_headers_df.first().headers] == [
        ("client_ip", b"a")
    ]
