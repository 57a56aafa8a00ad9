"""Command-line interface: ``python -m tillway COMMAND [OPTIONS]``."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import tillway
from tillway.commands import COMMANDS, QUERIES, VIEWS
from tillway.session import build_session
from tillway.sources.upsert import UnfinishedLoad
from tillway.streaming.sinks import Pace


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "source": {"help": "file or folder to read"},
    "landing": {"help": "folder in which JSON-lines files land"},
    "lake": {"help": "root folder of the lake"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "quarantine": {"help": "folder for refused messages"},
    "output": {"help": "folder for the result"},
    "models": {"help": "folder of the fare models"},
    "folder": {"help": "folder in which each view keeps its table and checkpoint"},
    "data": {"help": "folder of <table>.parquet files"},
    "city": {"help": "report on this city alone"},
    "span": {
        "help": "the first and last time of the series, as ISO times; UTC without an offset",
        "nargs": 2,
        "type": _instant,
        "metavar": ("FIRST", "LAST"),
    },
    "export_id": {"help": "a name that no other export has, such as export-2026-01"},
    "load_id": {"help": "a name that no other load has"},
    "since": {
        "help": "leave dates before this yyyy-MM-dd as they are",
        "type": date.fromisoformat,
    },
    "strict": {
        "help": "refuse the load if a time is unreadable",
        "action": "store_true",
    },
    "view": {"help": "one of: %(choices)s", "choices": VIEWS, "metavar": "VIEW"},
    "name": {"help": "one of: %(choices)s", "choices": QUERIES, "metavar": "NAME"},
}


def _add_trigger_options(parser: ArgumentParser, default: Pace) -> None:
    parser.add_argument(
        "--interval",
        default=default.interval,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=default.files_per_batch or 0,
        help="most files in a batch, or 0 for all new ones (default: %(default)s)",
    )
    parser.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        const=None,
        help="work off what has landed and stop",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(prog="tillway", description=tillway.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.name == "pace":
                _add_trigger_options(subparser, parameter.default)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    **_OPTIONS[parameter.name],
                )
    return parser


def _handle_result(result: DataFrame | StreamingQuery | None) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the DataFrame or await the streaming query it returns, if any."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "interval" in options:
        options["pace"] = Pace(
            options.pop("interval"), options.pop("files_per_batch") or None
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tillway.__name__).setLevel(logging.INFO)
    try:
        _handle_result(
            command(spark or build_session(f"tillway {command.__name__}"), **options)
        )
    except (AnalysisException, FileNotFoundError, UnfinishedLoad, ValueError) as error:
        raise SystemExit(f"tillway: {error}") from error
