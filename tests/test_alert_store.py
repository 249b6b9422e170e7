"""Test the alert store's daily partitioning, compaction and expiry, including crash recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from logsieve.filesystem import FileSystem
from logsieve.sources.stores import AlertStore
from logsieve.sources.tables import Batch
from tests.support import at, stopping_at_call, table, collect_sorted_values

ALERT_SCHEMA = "alert_date date, client_ip string, event_time timestamp, score double, broker_time timestamp"


def alerts(spark, *days_and_clients):
    rows = [
        (f"2024-01-0{day}", client, at(-n), float(n), at(n))
        for n, (day, client) in enumerate(days_and_clients)
    ]
    return table(spark, ALERT_SCHEMA, rows).repartition(3)


def list_partition_files(folder, day):
    return sorted(folder.glob(f"alert_date=2024-01-0{day}/*/*.parquet"))


def collect_summary(store):
    return [
        (alert_date.day, *rest)
        for alert_date, *rest in collect_sorted_values(
            store.summary(), "alert_date", "client_ip", "alerts"
        )
    ]


def test_read_day_does_not_list_or_open_other_partitions(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    store.append(
        table(
            spark,
            "alert_date date, score double",
            [("2024-12-31", 1.0), ("2025-01-01", 2.0)],
        ),
        Batch("a"),
    )
    store.append(
        table(spark, "alert_date date, seq bigint", [("2024-12-31", 7)]), Batch("b")
    )
    (file,) = tmp_path.glob("alert_date=2025-01-01/*/*.parquet")
    file.write_text("made-up damage that would fail any reader")
    (
        tmp_path
        / "alert_date=2025-01-01"
        / "batch=a made-up name that would fail any listing"
    ).mkdir()
    assert collect_sorted_values(store.read_day("2024-12-31"), "score", "seq") == [
        (None, 7),
        (1.0, None),
    ]
    assert store.read_day("2000-01-01").isEmpty()


def test_retry_completes_partially_written_batch_without_duplicates(spark, tmp_path):
    alerts_df = alerts(spark, (1, "a"), (2, "a"), (3, "a"))
    with stopping_at_call(FileSystem, "publish", 2):
        AlertStore(spark, str(tmp_path)).append(alerts_df, Batch("live"))
    store = AlertStore(spark, str(tmp_path))
    store.compact()
    store.append(alerts_df, Batch("live"))
    assert collect_sorted_values(store.read(), "score") == [0.0, 1.0, 2.0]


def test_compaction_merges_and_sorts_only_changed_partitions(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    for batch_id in range(3):
        store.append(
            alerts(spark, *[(1, "b"), (1, "a"), (2, "c")] * 4),
            Batch("live #1", batch_id),
        )
    original_rows = collect_sorted_values(store.read(), *store.read().columns)
    assert len(list_partition_files(tmp_path, 1)) == 3
    assert store.compact() == ["2024-01-01", "2024-01-02"]
    assert collect_sorted_values(store.read(), *store.read().columns) == original_rows
    (file,) = list_partition_files(tmp_path, 1)
    sort_keys = [
        tuple(row.values())
        for row in pq.read_table(file, columns=["client_ip", "event_time"]).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)

    store.append(alerts(spark, (2, "d")), Batch("live #1", 3))
    assert (store.compact(), store.compact()) == (["2024-01-02"], [])
    assert (list_partition_files(tmp_path, 1), store.read().count()) == (
        [file],
        len(original_rows) + 1,
    )


def test_folders_from_previous_run_are_superseded_but_not_deleted(spark, tmp_path):
    AlertStore(spark, str(tmp_path)).append(
        alerts(spark, (1, "a"), (5, "a")), Batch("live")
    )
    store = AlertStore(spark, str(tmp_path))
    store.expire(date(2024, 1, 5), keep_days=3)
    store.compact()
    assert collect_sorted_values(store.read(), "score") == [1.0]
    assert store.superseded_folders() == [
        str(list_partition_files(tmp_path, day)[0].parent) for day in (1, 5)
    ]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_expiry_retry_after_crash_does_not_lose_or_double_count_alerts(
    spark, tmp_path, stop_at
):
    store = AlertStore(spark, str(tmp_path))
    first_batch_df = alerts(spark, (1, "a"), (1, "a"), (2, None), (3, "a"), (9, "a"))
    store.append(first_batch_df, Batch("load", 0))
    retained_files = list_partition_files(tmp_path, 3)
    with stopping_at_call(FileSystem, "publish", stop_at):
        store.expire(date(2024, 1, 5), keep_days=3)
    store.append(alerts(spark, (1, "a"), (2, None)), Batch("load", 1))
    for _ in range(2):
        store.expire(date(2024, 1, 5), keep_days=3)
        store.append(first_batch_df, Batch("load", 0))
    assert collect_summary(store) == [(1, "a", 3), (2, None, 2)]
    assert [
        alert_date.day
        for alert_date in collect_sorted_values(store.read(), "alert_date")
    ] == [3, 9]
    assert (
        list_partition_files(tmp_path, 1),
        list_partition_files(tmp_path, 2),
        list_partition_files(tmp_path, 3),
    ) == ([], [], retained_files)
