"""Command-line interface: ``python -m opslake <entry point> <source> [options]``.

Each report, job and stream is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake import jobs, reports, streaming
from opslake.functions.times import to_naive_utc
from opslake.runtime.session import build_session
from opslake.sources.store import JdbcStore
from opslake.streaming.runner import AVAILABLE_NOW, Pace

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (reports, jobs, streaming)
    for name in package.__all__
}

# Read credentials from the environment to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "OPSLAKE_STORE_USER",
    "password": "OPSLAKE_STORE_PASSWORD",
}


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to naive UTC, assuming UTC if it has no offset."""
    return to_naive_utc(datetime.fromisoformat(text))


# Maps a parameter's type annotation to the argparse settings for its option.
_OPTION_TYPES: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "datetime": {"type": utc_time, "metavar": "TIME"},
    "timedelta": {"type": minutes, "metavar": "MINUTES"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, Any]": {"type": json.loads, "metavar": "JSON"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point."""
    parser = argparse.ArgumentParser(
        prog="opslake", description="Service-operations analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, entry_point in COMMANDS.items():
        doc = inspect.getdoc(entry_point)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source", help="folder of input tables")
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in list(inspect.signature(entry_point).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print or write its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("opslake").setLevel(logging.INFO)
    spark = spark or build_session()

    entry_point = COMMANDS[options.pop("command")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    if options.get("store"):
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        options["store"] = JdbcStore(spark, options["store"], credentials)
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    result = entry_point(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "as_of":
        now = to_naive_utc(datetime.now(timezone.utc))
        parser.add_argument(
            flag, default=now, help="default: now", **_OPTION_TYPES["datetime"]
        )
    elif parameter.name == "since":
        parser.add_argument(
            flag, required=True, help="last refresh", **_OPTION_TYPES["datetime"]
        )
    elif parameter.name == "target":
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, required=required, help="lake to write to; without it, a trial"
        )
    elif parameter.name == "store":
        parser.add_argument(
            flag, metavar="JDBC_URL", help="default: tables in the lake"
        )
    elif parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        parser.add_argument(
            "--every", help="keep running", **_OPTION_TYPES["timedelta"]
        )
    else:
        type_kwargs = _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(flag, required=True, **type_kwargs)
        else:
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )
