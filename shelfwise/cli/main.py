"""CLI entry point: parse arguments, run the job and report its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.cli import batch, streams
from shelfwise.cli.options import OUTPUT, SPARK, Command, command, value
from shelfwise.queries import lists, loading, model, realtime, similarity, statistics
from shelfwise.queries import streams as stream_queries
from shelfwise.session import build_session
from shelfwise.sources.versions import Version
from shelfwise.streaming.job import await_streams

QUERIES = {
    name: function
    for module in (
        loading,
        statistics,
        model,
        lists,
        similarity,
        realtime,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


@command(
    SPARK,
    value("--name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    value("--data-dir", "the folder that holds each input table as <name>.parquet"),
    OUTPUT,
)
def query(spark, name, data_dir, output):
    """Run a named query on a directory of input tables and write the result to a new Parquet directory."""
    QUERIES[name](spark, data_dir).write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfwise", description="Product recommendations on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for member in (*vars(batch).values(), *vars(streams).values(), query):
        if isinstance(member, Command):
            subparser = subparsers.add_parser(
                member.name,
                help=member.job.__doc__,
                description=member.job.__doc__,
                formatter_class=argparse.ArgumentDefaultsHelpFormatter,
            )
            member.declare(subparser)
            subparser.set_defaults(command=member)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit status. Print the published version, if any, as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        result: Version | list[StreamingQuery] | None = args.command.run(
            spark or build_session(f"shelfwise {args.command.name}"), args
        )
    except batch.InputRejectedError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Version):
        print(json.dumps({"published": result.folder.path, **result.note}))
    elif result:
        await_streams(*result)
    return 0
