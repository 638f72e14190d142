"""Command-line interface. Each function in ``commands`` is a subcommand; parameters are options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from jobtally.catalog import all_queries
from jobtally.commands import COMMANDS, LIVE_TABLES
from jobtally.errors import JobError
from jobtally.session import build_session
from jobtally.sources.locations import Locations
from jobtally.sources.schemas import TABLE_SCHEMAS


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return timedelta(hours=float(text))


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, value = text.split("=", 1)
    return name, value


def connections_file(path: str) -> dict[str, dict[str, str]]:
    """Load options from the ``[jdbc]``, ``[kafka]`` and ``[cassandra]`` sections of a TOML file."""
    try:
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return {system: _flatten_options(options) for system, options in sections.items()}


def _flatten_options(options: dict, prefix: str = "") -> dict[str, str]:
    """Restore the dotted option names that Spark expects, which TOML parses as nested tables."""
    flattened = {}
    for name, value in options.items():
        if isinstance(value, dict):
            flattened |= _flatten_options(value, f"{prefix}{name}.")
        else:
            flattened[prefix + name] = str(value)
    return flattened


_OPTIONS = {
    "tracking": {"help": "location of the raw tracking table"},
    "topic": {"help": "location of the topic"},
    "facts": {"help": "location of the hourly fact table"},
    "jobs": {"help": "location of the job table"},
    "campaigns": {"help": "location of the campaign table"},
    "source": {"help": "location of the table"},
    "layout": {
        "choices": list(TABLE_SCHEMAS),
        "metavar": "TABLE",
        "help": "which declared table it is",
    },
    "data_dir": {"help": "folder of tables, each in NAME.parquet or NAME"},
    "extracts": {"help": "folder of CSV files"},
    "folder": {"help": "folder of a table that these jobs keep"},
    "into": {"help": "where to write"},
    "set_aside": {"help": "folder for the rows that cannot be used"},
    "state": {
        "help": "folder of the publisher's saved mark; without it, all history is sent"
    },
    "after": {
        "type": utc_time,
        "help": "send only events after this time, if no mark is saved",
    },
    "normalize_times": {
        "help": "rewrite ISO times into the form that the loader reads"
    },
    "event_keys": {
        "help": "messages carry each event's key, and equal keys count once"
    },
    "jobs_optional": {
        "help": "load with unknown companies if the job table does not exist"
    },
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "every": {
        "type": float,
        "help": "seconds between batches; without it, drain and stop",
    },
    "lateness": {
        "type": hours,
        "help": "hours to wait for late events; this bounds the state",
    },
    "partitions": {
        "type": int,
        "help": "how many partitions the topic has; all are waited for",
    },
    "cutoff": {
        "type": utc_time,
        "help": "people without any activity from this time on expire",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day, as yyyy-mm-dd"},
    "last_day": {"type": date.fromisoformat, "help": "last day, included"},
    "tables": {
        "nargs": "+",
        "choices": list(TABLE_SCHEMAS),
        "metavar": "TABLE",
        "help": "table names",
    },
    "table": {"choices": LIVE_TABLES, "help": "which live table to keep"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the command queries",
    },
    "output_format": {
        "choices": ["parquet", "csv", "json"],
        "help": "format of the output",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "jobtally", description="Job-advertising events on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], help="Spark setting"
    )
    parser.add_argument(
        "--connections", type=connections_file, help="TOML file of credentials"
    )
    parser.add_argument("--jdbc-driver", help="class that connects to the database")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = {
                "required": parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            }
            if parameter.default is False:
                kwargs["action"] = "store_true"
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, default=argparse.SUPPRESS, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in all_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobtally").setLevel(logging.INFO)
    app_name = f"jobtally {command.__name__}"
    spark = build_session(app_name, options.pop("master"), dict(options.pop("conf")))
    connections = options.pop("connections") or {}
    if jdbc_driver := options.pop("jdbc_driver"):
        connections.setdefault("jdbc", {})["driver"] = jdbc_driver
    try:
        command(Locations(spark, connections), **options)
    except JobError as error:
        print(f"jobtally: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
