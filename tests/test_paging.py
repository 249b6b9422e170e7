"""Tests that compare partitioned alert paging with a sequential reference implementation."""

import random

import pytest

from logsieve.operators.paging import DECISION_SCHEMA, decide_pages, get_new_pages
from logsieve.scratch import materialize
from logsieve.session import overridden
from tests.support import at, table, collect_sorted_values

ALERT_SCHEMA = (
    "broker_time timestamp, shard_id bigint, offset_no bigint, client_ip string"
)


def compute_expected_pages(alerts, cooldown_seconds):
    pages, state_by_client = [], {}
    for broker_time, _, offset, client in alerts:
        last_paged_at, page_no, muted_count = state_by_client.get(client, (None, 0, 0))
        if (
            last_paged_at is None
            or (broker_time - last_paged_at).total_seconds() >= cooldown_seconds
        ):
            pages.append((offset, client, page_no + 1, muted_count))
            state_by_client[client] = (broker_time, page_no + 1, 0)
        else:
            state_by_client[client] = (last_paged_at, page_no, muted_count + 1)
    return sorted(pages)


def page(spark, batches, cooldown_seconds):
    decisions = table(spark, DECISION_SCHEMA, [])
    pages = []
    for batch in batches:
        decisions = materialize(
            decide_pages(table(spark, ALERT_SCHEMA, batch), decisions, cooldown_seconds)
        )
        pages += collect_sorted_values(
            get_new_pages(decisions),
            "offset_no",
            "client_ip",
            "page_no",
            "muted_before",
        )
    return sorted(pages)


@pytest.mark.parametrize("wait", [1, 3])
def test_paging_matches_sequential_reference_at_high_alert_rates(spark, wait):
    rng = random.Random(wait)
    times = [
        at(rng.choice([0, 0, 0, 100]) + rng.randrange(6_000) / 100)
        for _ in range(4_000)
    ]
    clients = ["hot"] * 40 + ["warm"] * 4 + ["", None]
    alerts = sorted(
        (time, rng.randrange(3), offset, rng.choice(clients))
        for offset, time in enumerate(times)
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert page(
            spark, [alerts[:2_000], alerts[2_000:]], wait
        ) == compute_expected_pages(alerts, wait)


def test_late_alert_older_than_last_page_is_muted(spark):
    batches = [
        [(at(1_000), 0, 0, "a")],
        [],
        [(at(0), 1, 1, "a"), (at(1_300), 0, 2, "a")],
    ]
    assert page(spark, batches, 300) == [(0, "a", 1, 0), (2, "a", 2, 1)]
