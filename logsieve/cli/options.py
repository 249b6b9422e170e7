"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from logsieve.model import Detector
from logsieve.operators.lateness import WatermarkPolicy
from logsieve.operators.scoring import ForwardMode
from logsieve.operators.training import TrainingOptions
from logsieve.sources.models import ModelStore
from logsieve.sources.registry import ModelRegistry
from logsieve.streaming.runtime import StreamOptions

Option = Callable[[ArgumentParser], object]

_LOCATION_HELP = {
    "files": "a NAME.json log file or a folder of them, with NAME_labels.txt sidecars for training",
    "models": "the folder of saved detectors",
    "forest": "the folder of a saved random forest",
    "registry": "the folder of the model registry",
    "archive": "the folder of archived tables",
    "logs": "the log TOPIC",
    "alerts": "the alert TOPIC",
    "store": "the folder of a daily alert store",
    "output": "the folder to write to",
    "quarantine": "the folder for records that are set aside",
}


def argument(name: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, **kwargs)


def location_options(*names: str, required: bool = True) -> Option:
    """Return a callback that adds the named path or topic options to a parser."""

    def add_arguments(parser: ArgumentParser) -> None:
        for name in names:
            parser.add_argument(
                f"--{name}", required=required, help=_LOCATION_HELP[name]
            )

    return add_arguments


model_name = argument("--model", default="live", help="the model's name in its folder")
forward_option = argument(
    "--forward",
    type=ForwardMode,
    choices=list(ForwardMode),
    default=ForwardMode.ANOMALIES,
    help="which windows pass",
)


def files_or_topic(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    for name in ("files", "logs"):
        source_group.add_argument(f"--{name}", help=_LOCATION_HELP[name])


def training(parser: ArgumentParser) -> None:
    model_name(parser)
    parser.add_argument("--clusters", type=int, default=TrainingOptions.clusters)
    parser.add_argument("--seed", type=int, default=TrainingOptions.seed)
    parser.add_argument("--percentile", type=float, default=TrainingOptions.percentile)
    parser.add_argument(
        "--benign-only", action="store_true", help="learn from windows labelled 0 alone"
    )


def get_training_options(args: Namespace) -> TrainingOptions:
    return TrainingOptions(
        args.clusters,
        args.seed,
        percentile=args.percentile,
        benign_only=args.benign_only,
    )


def model(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--models", help=_LOCATION_HELP["models"])
    source_group.add_argument(
        "--registry", help="use the serving model of this registry"
    )
    model_name(parser)
    parser.add_argument(
        "--allow-fallback",
        action="store_true",
        help="go on if the threshold is unreadable",
    )
    parser.add_argument(
        "--keep-unseen",
        action="store_true",
        help="score levels that the model never saw",
    )


def load_detector(spark: SparkSession, args: Namespace) -> Detector:
    if args.registry:
        detector = ModelRegistry(spark, args.registry).serving()
    else:
        detector = ModelStore(spark, args.models).load(args.model, args.allow_fallback)
    return detector.keeping_unseen_levels() if args.keep_unseen else detector


def stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder for this job's progress and state",
    )
    parser.add_argument(
        "--once", action="store_true", help="drain what is available, then exit"
    )
    parser.add_argument(
        "--interval", help="the time between batches, such as '10 seconds'"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed by the first start")
    parser.add_argument(
        "--rocksdb", action="store_true", help="keep state off the heap"
    )


def get_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        args.checkpoint, args.once, args.interval, args.state_partitions, args.rocksdb
    )


def lateness(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--allowance",
        type=int,
        default=WatermarkPolicy.allowance,
        help="seconds to wait for late events",
    )
    parser.add_argument(
        "--keep-ahead",
        action="store_true",
        help="keep events from clocks that run far ahead",
    )


def get_lateness_options(args: Namespace) -> WatermarkPolicy:
    return WatermarkPolicy(
        args.allowance, None if args.keep_ahead else WatermarkPolicy.max_lead
    )
