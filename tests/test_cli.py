"""End-to-end tests for every CLI command, from synthetic log files to analyst-facing tables."""

from pathlib import Path

import pytest

from logsieve.cli import main
from logsieve.cli.commands import COMMANDS
from logsieve.jobs.exports import read_export
from logsieve.jobs.merges import FlaggedWindowTable, LatestAlertTable, WindowTable
from logsieve.jobs.scoring import ScoreTable, read_evidence
from logsieve.plans.catalogue import QUERIES
from logsieve.sources.registry import ModelRegistry
from logsieve.sources.stores import AlertStore, LogStore
from logsieve.sources.tables import AppendTable
from logsieve.streaming.consumers import IncidentTable
from tests.awkward_archive import write_edge_case_archive
from tests.sample_logs import write_sample_logs
from tests.support import collect_sorted_values

SAMPLE_LINE_COUNT = 2_000
REPO_ROOT = Path(__file__).parent.parent


class Site:
    """A workspace directory for CLI commands; ``~`` in a command expands to its path."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder

    def status(self, command: str) -> int:
        return main([arg.replace("~", str(self.folder)) for arg in command.split()])

    def run(self, *commands: str) -> None:
        for command in commands:
            assert self.status(command) == 0, command

    def drain(self, command: str, output: str, table_factory=AppendTable):
        self.run(
            f"{command} --output ~/{output} --checkpoint ~/checkpoints/{output} --once"
        )
        return self.read(output, table_factory)

    def read(self, name: str, table_factory=AppendTable):
        return table_factory(self.spark, str(self.folder / name)).read()


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Site:
    """Create a workspace with log files, a promoted model, a log topic, its alerts and an archive."""
    workspace = Site(spark, tmp_path_factory.mktemp("site"))
    (workspace.folder / "archive").mkdir()
    write_edge_case_archive(workspace.folder / "archive")
    write_sample_logs(workspace.folder / "files", SAMPLE_LINE_COUNT)
    workspace.run(
        "train --files ~/files --models ~/models --quarantine ~/bad --benign-only",
        "promote --models ~/models --registry ~/registry",
        "replay --files ~/files --logs ~/logs",
        "score --logs ~/logs --alerts ~/alerts --registry ~/registry --keep-unseen "
        "--quarantine ~/bad --checkpoint ~/checkpoints/score --once",
    )
    return workspace


def test_missing_model_missing_logs_or_invalid_option_exits_with_error(site, caplog):
    score_command = "score --logs ~/logs --alerts ~/alerts --registry ~/none --quarantine ~/bad --checkpoint ~/unused --once"
    assert site.status(score_command) == 1
    assert site.status("train --files ~/none --models ~/models --quarantine ~/bad") == 1
    assert (
        site.status(
            "train --files ~/files --models ~/models --quarantine ~/bad --percentile 101"
        )
        == 1
    )
    for message in ("No model has been promoted", "no log files", "at most 100"):
        assert message in caplog.text


def test_synthetic_attacks_produce_explained_alerts(site, capsys):
    site.run("first --alerts ~/alerts --count 3")
    assert capsys.readouterr().out.count("anomaly_score") == 3
    explained_df = site.drain(
        "consume explain --alerts ~/alerts --quarantine ~/bad", "explained"
    )
    assert {"sql_injection", "data_exfiltration"} <= set(
        collect_sorted_values(explained_df, "threat")
    )


def test_each_consumer_accounts_for_every_alert(site):
    alerts_df = site.read("alerts")
    source_args = "--alerts ~/alerts --quarantine ~/bad"
    counts = {
        site.drain(f"consume notify {source_args}", "notices").count(),
        site.drain(f"consume index {source_args}", "store", AlertStore).count(),
        sum(
            collect_sorted_values(
                site.drain(
                    f"consume incidents {source_args}", "incidents", IncidentTable
                ),
                "alerts",
            )
        ),
        sum(
            collect_sorted_values(
                site.drain(f"merge-alerts {source_args}", "latest", _latest_alerts),
                "versions",
            )
        ),
    }
    site.run(*["compact --store ~/store"] * 2)
    assert counts == {alerts_df.count()} == {site.read("store", AlertStore).count()}
    site.run("expire 2024-02-01 --store ~/store --keep-days 7")
    assert counts == {
        sum(
            collect_sorted_values(
                AlertStore(site.spark, str(site.folder / "store")).summary(), "alerts"
            )
        )
    }
    assert site.drain(f"consume notify {source_args} --only-new", "news").isEmpty()
    paged_ips = collect_sorted_values(
        site.drain(f"consume page {source_args}", "pages"), "client_ip"
    )
    assert paged_ips == sorted(set(collect_sorted_values(alerts_df, "client_ip")))


def _latest_alerts(spark, path):
    return LatestAlertTable(spark, path, AppendTable(spark, f"{path}-quarantine"))


def test_topic_replayed_twice_can_be_deduplicated_and_consumed(site):
    site.run(*["replay --files ~/files --logs ~/twice"] * 2)
    assert (
        site.drain("ingest --files ~/files", "from-files", LogStore).count()
        == SAMPLE_LINE_COUNT
    )
    assert (
        site.drain("ingest-topic --logs ~/twice", "from-topic", LogStore).count()
        == 2 * SAMPLE_LINE_COUNT
    )
    assert (
        site.drain("deduplicate --logs ~/twice --quarantine ~/bad", "clean").count()
        == SAMPLE_LINE_COUNT
    )
    assert site.drain("lost-events --logs ~/clean", "lost").count() == 0
    assert (
        sum(
            collect_sorted_values(
                site.drain("merge-windows --logs ~/clean", "windows", WindowTable),
                "event_count",
            )
        )
        == SAMPLE_LINE_COUNT
    )


def test_streaming_jobs_produce_consistent_results(site):
    source_args = "--logs ~/logs"
    model_args = "--models ~/models --keep-unseen"
    assert (
        sum(
            collect_sorted_values(
                site.drain(f"window-updates {source_args}", "updates"), "event_count"
            )
        )
        == 2 * SAMPLE_LINE_COUNT
    )
    scores = collect_sorted_values(site.read("alerts"), "score")
    assert (
        collect_sorted_values(
            site.drain(f"flag-changes {source_args} {model_args}", "flags"), "score"
        )
        == scores
    )
    closed_windows_df = site.drain(
        f"closed-windows {source_args} {model_args} --allowance 5", "closed"
    )
    assert (
        set()
        < set(collect_sorted_values(closed_windows_df.where("flagged"), "score"))
        < set(scores)
    )
    site.run(
        f"store-scores {source_args} {model_args} --output ~/kept --checkpoint ~/checkpoints/kept --once"
    )
    site.run(f"recover {model_args} --output ~/kept")
    assert (
        collect_sorted_values(
            site.read("kept/windows", WindowTable).where("flagged"), "score"
        )
        == scores
    )
    site.run(f"evidence --logs ~/logs --output ~/case {model_args}")
    assert max(
        collect_sorted_values(
            read_evidence(site.spark, str(site.folder / "case")), "score"
        )
    ) == max(scores)


def test_history_command_outputs_match_named_queries(site):
    archive_args = "--archive ~/archive"
    model_args = "--models ~/archive/detector_models.parquet"
    site.run(
        *(
            f"{command} {archive_args} {model_args} --output ~/{command}"
            for command in ("score-history", "rescore", "backfill")
        ),
        f"export {archive_args} --output ~/export",
        f"query backfill_alerts {archive_args} --output ~/answer",
    )
    flagged_scores = collect_sorted_values(
        site.read("score-history", ScoreTable).where("flagged"), "score"
    )
    assert (
        collect_sorted_values(site.read("rescore", FlaggedWindowTable), "score")
        == flagged_scores
    )
    assert (
        site.read("backfill", AlertStore).count()
        == site.spark.read.parquet(str(site.folder / "answer")).count()
    )
    assert set(
        collect_sorted_values(
            read_export(site.spark, str(site.folder / "export")), "is_anomaly"
        )
    ) == {0, 1}


def test_models_can_be_trained_on_archive_and_deployed(site):
    site.run(
        "train-archive --archive ~/archive --models ~/models --model archived --clusters 2",
        "promote --models ~/models --registry ~/trial",
        "promote --models ~/models --registry ~/trial --model archived",
        "rollback --registry ~/trial",
        "retrain 2025-01-01 --archive ~/archive --registry ~/trial",
        "train-forest events --archive ~/archive --forest ~/classifier",
    )
    history = ModelRegistry(site.spark, str(site.folder / "trial")).history()
    assert history[4:6] == ["rolled back v2", "registered trained for 2025-01-01 as v3"]
    for source in ("files", "logs"):
        classify_command = f"classify --{source} ~/{source} --forest ~/classifier --alerts ~/{source}-out --quarantine ~/bad"
        predictions_df = site.drain(classify_command, f"{source}-verdicts")
        critical_df = site.read(f"{source}-out")
        assert (predictions_df.count(), predictions_df.where("critical").count()) == (
            SAMPLE_LINE_COUNT,
            critical_df.count(),
        )


def test_every_command_and_query_is_documented():
    readme = (REPO_ROOT / "README.md").read_text()
    query_docs = (REPO_ROOT / "docs" / "queries.md").read_text()
    assert [
        command
        for command in COMMANDS
        if f"`{command.__name__.replace('_', '-')}" not in readme
    ] == []
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
