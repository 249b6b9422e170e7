"""The logsieve CLI. A TOPIC is kafka://host:port/name or a directory; append source options as ?option=value."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logsieve.cli.commands import COMMANDS
from logsieve.errors import LogSieveError
from logsieve.session import RECOMMENDED_SETTINGS

log = logging.getLogger("logsieve")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"logsieve {args.command}").config(
        map=RECOMMENDED_SETTINGS
    )
    try:
        args.run(builder.getOrCreate(), args)
    except LogSieveError as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser
