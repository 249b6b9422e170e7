"""CLI command handlers. Each one only opens its sources and sinks and passes them to a job."""

import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from logsieve.cli import options
from logsieve.cli.options import (
    Option,
    argument,
    location_options,
    get_lateness_options,
    load_detector,
    get_stream_options,
    get_training_options,
)
from logsieve.jobs import exports, retraining, scoring, training
from logsieve.jobs.chain import run_pipeline
from logsieve.jobs.merges import FlaggedWindowTable, LatestAlertTable, WindowTable
from logsieve.jobs.recovery import RecoverableWindows
from logsieve.operators.triage import first_records
from logsieve.operators.windows import window_features
from logsieve.plans.catalogue import QUERIES
from logsieve.scratch import materialize
from logsieve.sources.archive import Archive
from logsieve.sources.line_files import LogFiles
from logsieve.sources.models import ForestStore, ModelStore
from logsieve.sources.registry import ModelRegistry
from logsieve.sources.stores import AlertStore, LogStore
from logsieve.sources.tables import AppendTable
from logsieve.sources.topics import open_topic
from logsieve.streaming.classification import route_critical_lines
from logsieve.streaming.consumers import AlertConsumer, IncidentTable
from logsieve.streaming.ingest import (
    deduplicate_payloads,
    ingest_lines,
    write_dropped_events,
    merge_loads,
)
from logsieve.streaming.live import LiveWindows
from logsieve.streaming.runtime import StreamOptions

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[Command, Sequence[Option]] = {}

# Maps each alert consumer job to its start method and sink table class.
_ALERT_CONSUMERS = {
    "explain": (AlertConsumer.explain, AppendTable),
    "notify": (AlertConsumer.notify, AppendTable),
    "index": (AlertConsumer.index, AlertStore),
    "page": (AlertConsumer.page, AppendTable),
    "incidents": (AlertConsumer.group_incidents, IncidentTable),
}

_STREAMING_OPTIONS = (location_options("logs"), options.stream, options.lateness)
_STREAMING_SINK_OPTIONS = (
    *_STREAMING_OPTIONS,
    location_options("output"),
    location_options("quarantine", required=False),
)


def _register_command(*command_options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = command_options
        return handler

    return register


def _build_live_windows(spark: SparkSession, args: Namespace) -> LiveWindows:
    quarantine = AppendTable(spark, args.quarantine) if args.quarantine else None
    return LiveWindows(
        open_topic(spark, args.logs).stream(),
        quarantine,
        get_stream_options(args),
        get_lateness_options(args),
    )


@_register_command(location_options("files", "logs"))
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay log files into the log topic."""
    exports.replay_files(LogFiles(spark, args.files), open_topic(spark, args.logs))


@_register_command(location_options("files", "output"), options.stream)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Watch a log directory and ingest each line exactly once into a date-partitioned table or its quarantine."""
    ingest_lines(
        LogFiles(spark, args.files).stream(),
        LogStore(spark, args.output),
        get_stream_options(args),
    ).wait()


@_register_command(location_options("logs", "output"), options.stream)
def ingest_topic(spark: SparkSession, args: Namespace) -> None:
    """Ingest each log topic record exactly once into a date-partitioned table or its quarantine."""
    records_df = open_topic(spark, args.logs).stream()
    ingest_lines(
        records_df, LogStore(spark, args.output), get_stream_options(args), "payload"
    ).wait()


@_register_command(location_options("logs", "output", "quarantine"), options.stream)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the log topic. The output can be read as a topic."""
    sink = AppendTable(spark, args.output)
    quarantine = AppendTable(spark, args.quarantine)
    deduplicate_payloads(
        open_topic(spark, args.logs).stream(),
        sink,
        quarantine,
        get_stream_options(args),
    ).wait()


@_register_command(location_options("archive", "output"))
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the archive's labelled logs as JSON lines, writing the labels separately."""
    exports.export_labelled(
        Archive(spark, args.archive).labelled_events("inner"), args.output
    )


@_register_command(location_options("files", "models", "quarantine"), options.training)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a detector using log files."""
    files = LogFiles(spark, args.files)
    quarantine = AppendTable(spark, args.quarantine)
    training.train_from_files(
        files,
        ModelStore(spark, args.models),
        quarantine,
        args.model,
        get_training_options(args),
    )


@_register_command(location_options("archive", "models"), options.training)
def train_archive(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a detector using archived logs."""
    events_df = Archive(spark, args.archive).labelled_events()
    training.train_from_events(
        events_df,
        ModelStore(spark, args.models),
        args.model,
        get_training_options(args),
    )


@_register_command(
    argument("unit", choices=["events", "windows"]),
    location_options("archive", "forest"),
)
def train_forest(spark: SparkSession, args: Namespace) -> None:
    """Train and save a random forest on the archive's labelled events, or on their windows."""
    train_fn = (
        training.train_event_forest
        if args.unit == "events"
        else training.train_window_forest
    )
    train_fn(
        Archive(spark, args.archive).labelled_events(), ForestStore(spark, args.forest)
    )


@_register_command(
    argument("day", type=date.fromisoformat, metavar="DAY"),
    location_options("archive", "registry"),
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger on the days before DAY, then select the serving model by evaluating on DAY's traffic."""
    events_df = Archive(spark, args.archive).labelled_events()
    retraining.retrain_on_events(
        events_df, ModelRegistry(spark, args.registry), args.day
    )


@_register_command(location_options("models", "registry"), options.model_name)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Register a saved model and promote it to serving."""
    registry = ModelRegistry(spark, args.registry)
    registry.promote(
        registry.register(ModelStore(spark, args.models).load(args.model)).name
    )


@_register_command(location_options("registry"))
def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the previous serving model."""
    ModelRegistry(spark, args.registry).roll_back()


@_register_command(
    *_STREAMING_OPTIONS,
    location_options("alerts", "quarantine"),
    options.model,
    options.forward_option,
    argument(
        "--latest-event",
        action="store_true",
        help="represent a window by its latest event",
    ),
    argument(
        "--closed-only",
        action="store_true",
        help="publish each window once, when it is final",
    ),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the log topic's windows and publish alerts."""
    model = load_detector(spark, args)
    alert_topic = open_topic(spark, args.alerts)
    job = _build_live_windows(spark, args).publish_alerts(
        model, alert_topic, args.forward, args.latest_event, args.closed_only
    )
    log.info("%s", job.wait())


@_register_command(*_STREAMING_SINK_OPTIONS)
def window_updates(spark: SparkSession, args: Namespace) -> None:
    """Append every update to the log topic's windows to a changelog table."""
    _build_live_windows(spark, args).log_updates(AppendTable(spark, args.output)).wait()


@_register_command(*_STREAMING_SINK_OPTIONS, options.model)
def closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Score the log topic's finalized windows and append them to a table."""
    _build_live_windows(spark, args).append_closed(
        load_detector(spark, args), AppendTable(spark, args.output)
    ).wait()


@_register_command(*_STREAMING_SINK_OPTIONS, options.model)
def flag_changes(spark: SparkSession, args: Namespace) -> None:
    """Record each time a log topic window's score crosses the threshold in either direction."""
    _build_live_windows(spark, args).log_flag_changes(
        load_detector(spark, args), AppendTable(spark, args.output)
    ).wait()


@_register_command(location_options("logs", "output"), options.stream, options.lateness)
def lost_events(spark: SparkSession, args: Namespace) -> None:
    """Save the late or future-dated records that the streaming window aggregation drops."""
    records_df = open_topic(spark, args.logs).stream()
    sink = AppendTable(spark, args.output)
    write_dropped_events(
        records_df, sink, get_stream_options(args), get_lateness_options(args)
    ).wait()


@_register_command(location_options("logs", "output"), options.stream)
def merge_windows(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge log topic events into a tumbling window table, with no lateness limit."""
    merge_loads(
        open_topic(spark, args.logs).stream(),
        WindowTable(spark, args.output).add,
        get_stream_options(args),
    ).wait()


@_register_command(location_options("logs", "output"), options.stream, options.model)
def store_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the log topic's scored sliding windows, with a quarantine that can be reprocessed later."""
    window_store = RecoverableWindows(spark, args.output, load_detector(spark, args))
    merge_loads(
        open_topic(spark, args.logs).stream(),
        window_store.add,
        get_stream_options(args),
    ).wait()


@_register_command(location_options("output"), options.model)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Add the events that store-scores quarantined for their timestamp to its windows, at their arrival time."""
    RecoverableWindows(spark, args.output, load_detector(spark, args)).recover()


@_register_command(
    options.files_or_topic,
    location_options("forest", "alerts", "output", "quarantine"),
    options.stream,
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Stream log files or the log topic and publish lines that an event-level random forest classifies as attacks."""
    forest = ForestStore(spark, args.forest).load()
    alert_topic = open_topic(spark, args.alerts)
    source = open_topic(spark, args.logs) if args.logs else LogFiles(spark, args.files)
    text_col = "payload" if args.logs else "line_text"
    prediction_table = AppendTable(spark, args.output)
    quarantine = AppendTable(spark, args.quarantine)
    route_critical_lines(
        source.stream(),
        forest,
        alert_topic,
        prediction_table,
        quarantine,
        get_stream_options(args),
        text_col,
    ).wait()


@_register_command(location_options("archive", "output"), options.model)
def score_history(spark: SparkSession, args: Namespace) -> None:
    """Score the tumbling windows of archived logs and write them to a table."""
    events_df = Archive(spark, args.archive).events()
    scoring.score_history(
        events_df, load_detector(spark, args), scoring.ScoreTable(spark, args.output)
    )


@_register_command(location_options("archive", "output"), options.model)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an alert store with the alerts that the streaming job would have raised for archived logs."""
    scoring.backfill(
        Archive(spark, args.archive).events(),
        load_detector(spark, args),
        AlertStore(spark, args.output),
    )


@_register_command(location_options("archive", "output"), options.model)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore archived logs with a model and update the flagged window table to match."""
    model = load_detector(spark, args)
    windows_df = materialize(window_features(Archive(spark, args.archive).events()))
    FlaggedWindowTable(spark, args.output).rescore(windows_df, model)


@_register_command(location_options("logs", "output"), options.model)
def evidence(spark: SparkSession, args: Namespace) -> None:
    """Export all log topic records that fall within a flagged window as JSON lines."""
    scoring.write_evidence(
        open_topic(spark, args.logs).read(), load_detector(spark, args), args.output
    )


@_register_command(
    argument("job", choices=_ALERT_CONSUMERS),
    location_options("alerts", "output", "quarantine"),
    options.stream,
    argument(
        "--only-new",
        action="store_true",
        help="skip what the topic held at this job's first start",
    ),
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the alert topic: explain alerts, issue notifications, index alerts by day, page, or group incidents."""
    start_job, sink_cls = _ALERT_CONSUMERS[args.job]
    topic = open_topic(spark, args.alerts)
    quarantine = AppendTable(spark, args.quarantine)
    records_df = topic.stream_new(args.checkpoint) if args.only_new else topic.stream()
    start_job(
        AlertConsumer(records_df, quarantine, get_stream_options(args)),
        sink_cls(spark, args.output),
    ).wait()


@_register_command(location_options("alerts", "output", "quarantine"), options.stream)
def merge_alerts(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each alert into a table."""
    alert_table = LatestAlertTable(
        spark, args.output, AppendTable(spark, args.quarantine)
    )
    merge_loads(
        open_topic(spark, args.alerts).stream(),
        alert_table.add,
        get_stream_options(args),
    ).wait()


@_register_command(location_options("store"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an alert store's changed daily partitions into a few sorted files and print superseded directories."""
    store = AlertStore(spark, args.store)
    log.info("Compacted %d days", len(store.compact()))
    _print_superseded(store)


@_register_command(
    argument("day", type=date.fromisoformat, metavar="DAY"),
    location_options("store"),
    argument(
        "--keep-days",
        type=int,
        required=True,
        help="how many days to keep, counting DAY",
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up an alert store's expired daily partitions into its summary and print superseded directories."""
    store = AlertStore(spark, args.store)
    store.expire(args.day, args.keep_days)
    _print_superseded(store)


def _print_superseded(store: AlertStore) -> None:
    for folder in store.superseded_folders():
        print(folder)


@_register_command(
    location_options("alerts"), argument("--count", type=int, default=10)
)
def first(spark: SparkSession, args: Namespace) -> None:
    """Show the first messages of the alert topic."""
    earliest_df = first_records(open_topic(spark, args.alerts).read(), args.count)
    earliest_df.select("place", "record_key", "payload").show(
        args.count, truncate=False
    )


@_register_command(location_options("files", "output"), options.forward_option)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Train on log files, replay and score them, and store the alerts partitioned by day."""
    run_pipeline(
        LogFiles(spark, args.files),
        args.output,
        StreamOptions(f"{args.output}/checkpoint"),
        args.forward,
    )


@_register_command(
    argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    ),
    location_options("archive"),
    argument("--output", help="a new folder for the result"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an archive, and show the first rows or save the full result as Parquet."""
    result_df = QUERIES[args.name](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
