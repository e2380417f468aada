"""Command-line interface: ``python -m opslake.llm <query> <corpus folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from opslake.llm import queries
from opslake.runtime.session import build_session

Command = Callable[[SparkSession, str], DataFrame]

COMMANDS: dict[str, Command] = {
    query.__name__: query
    for query in (
        queries.secret_spans,
        queries.token_counts,
        queries.deduplicated_lines,
        queries.token_files,
        queries.near_duplicates,
        queries.similar_embeddings,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.sentence_pieces,
        queries.contamination,
    )
}


def run_command(
    commands: Mapping[str, Command],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Parse ``argv``, run the selected command, and print its result or write it as Parquet."""
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
        subparser.add_argument("source", help="folder of input tables")
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        if "target" in inspect.signature(function).parameters:
            subparser.add_argument(
                "--target", help="folder for the files that outlast the run"
            )
    options = vars(parser.parse_args(argv))

    name, source, output = map(options.pop, ("command", "source", "output"))
    result = commands[name](spark or build_session(), source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
