"""Command-line options, each of which turns its flags into one argument of a job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from shelfwise import schemas
from shelfwise.operators.model import FactorModel
from shelfwise.plans.serving import live_lists
from shelfwise.sources.lines import read_lines
from shelfwise.sources.published import follow_table, open_table
from shelfwise.sources.tables import ExternalTable
from shelfwise.sources.topics import open_topic
from shelfwise.streaming.job import Pace


@dataclass(frozen=True)
class Option:
    """``flags`` maps each flag to its ``argparse`` settings, and ``resolve`` reads their values."""

    flags: dict[str, dict[str, Any]]
    resolve: Callable[[SparkSession, Namespace], Any]


@dataclass(frozen=True)
class Command:
    """A job whose positional arguments come from ``options``. Its docstring is its help."""

    job: Callable[..., Any]
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.job.__name__.replace("_", "-")

    def declare(self, parser: ArgumentParser) -> None:
        for option in self.options:
            for flag, settings in option.flags.items():
                parser.add_argument(flag, **settings)

    def run(self, spark: SparkSession, args: Namespace) -> Any:
        return self.job(*(option.resolve(spark, args) for option in self.options))


def command(*options: Option) -> Callable[[Callable[..., Any]], Command]:
    return lambda job: Command(job, options)


def value(flag: str, help: str, **settings: Any) -> Option:
    """A plain value, which is required unless it has a default or is a switch."""
    return _resource_option(flag, help, lambda spark, given: given, **settings)


def _resource_option(
    flag: str, help: str, open_it: Callable[[SparkSession, Any], Any], **settings: Any
) -> Option:
    def resolve(spark: SparkSession, args: Namespace) -> Any:
        given = getattr(args, flag.removeprefix("--").replace("-", "_"))
        return None if given is None else open_it(spark, given)

    required = "default" not in settings and "action" not in settings
    return Option({flag: {"help": help, "required": required, **settings}}, resolve)


def table(flag: str, schema: schemas.Table, **settings: Any) -> Option:
    """A stored table as a DataFrame."""
    return _resource_option(
        flag, _table_help(schema), partial(open_table, table=schema), **settings
    )


def reloadable_table(flag: str, schema: schemas.Table) -> Option:
    """A stored table that a stream reads anew for each batch."""
    return _resource_option(
        flag, _table_help(schema), partial(follow_table, table=schema)
    )


def external_table(schema: Option, **format_settings: Any) -> Option:
    """A table of another system, or None if its format is optional and not given."""

    def build(table, data_source, path, *assignments):
        options, fields = (
            dict(item.split("=", 1) for item in items) for items in assignments
        )
        return data_source and ExternalTable(table, data_source, path, options, fields)

    return combine_options(
        build,
        schema,
        value(
            "--format",
            "a Spark data source, such as json, jdbc or mongodb",
            **format_settings,
        ),
        value("--path", "the folder, if the format is one of files", default=None),
        value("--option", "KEY=VALUE for the data source", action="append", default=[]),
        value(
            "--field",
            "OURS=THEIRS for a field with another name",
            action="append",
            default=[],
        ),
    )


def _table_help(schema: schemas.Table) -> str:
    return f"the {schema.name} table: Parquet files, or where a job published it"


def lines(flag: str, schema: schemas.Table) -> Option:
    """Text files, or a Parquet table of their lines, as a DataFrame of numbered lines."""

    def read(spark: SparkSession, path: str) -> Any:
        is_table = path.endswith(".parquet")
        return open_table(spark, path, schema) if is_table else read_lines(spark, path)

    return _resource_option(
        flag, "UTF-8 text files, or a table of lines whose name ends in .parquet", read
    )


def topic(flag: str, schema: schemas.Table, **settings: Any) -> Option:
    """A topic to publish to."""
    return _resource_option(
        flag, _topic_help(schema), lambda spark, at: open_topic(at, schema), **settings
    )


def source_topic(schema: schemas.Table, start: str = "earliest") -> Option:
    """A topic to subscribe to."""
    return combine_options(
        lambda address, start: open_topic(
            address, schema, from_latest=start == "latest"
        ),
        value("--source", _topic_help(schema)),
        value(
            "--start",
            "where to begin without a stored position",
            choices=("earliest", "latest"),
            default=start,
        ),
    )


def _topic_help(schema: schemas.Table) -> str:
    return f"the {schema.name} topic: a Parquet folder, text:<folder> or kafka://<brokers>/<name>"


def settings_option(kind: type) -> Option:
    """One flag per field of a settings class."""

    def of_field(name: str, default: Any) -> Option:
        if isinstance(default, bool):
            parsing = {"action": "store_true"}
        elif isinstance(default, tuple):
            parsing = {"type": type(default[0]), "nargs": "+", "default": default}
        else:
            parsing = {"type": type(default), "default": default}
        return value(f"--{name.replace('_', '-')}", f"see {kind.__name__}", **parsing)

    return combine_options(
        kind, *(of_field(field.name, field.default) for field in fields(kind))
    )


def combine_options(build: Callable[..., Any], *parts: Option) -> Option:
    """One argument that ``build`` makes from those of several options."""
    flags = {flag: settings for part in parts for flag, settings in part.flags.items()}
    return Option(
        flags, lambda spark, args: build(*(part.resolve(spark, args) for part in parts))
    )


SPARK = Option({}, lambda spark, args: spark)
OUTPUT = value("--output", "the folder in which the job keeps what it writes")
RUN_ID = value(
    "--run-id", "a restart with the same id skips finished stages", default=None
)
TIME_ZONE = value("--zone", "the time zone of calendar months", default="UTC")

PRODUCT_FILE = lines("--product-file", schemas.PRODUCT_LINES)
RATING_FILE = lines("--rating-file", schemas.RATING_LINES)
PRODUCTS = table("--products", schemas.PRODUCTS)
RATINGS = table("--ratings", schemas.RATINGS)
MESSAGES = table("--messages", schemas.RATING_MESSAGES)
SIMILARITY_LISTS = table("--similarity-lists", schemas.SIMILARITY_LISTS)
PRODUCT_FACTORS = table("--product-factors", schemas.PRODUCT_FACTORS)
MODEL = combine_options(
    FactorModel, table("--user-factors", schemas.USER_FACTORS), PRODUCT_FACTORS
)
LIVE_LISTS = combine_options(
    live_lists,
    SPARK,
    value("--live-recs", "the folder of the real-time lists table"),
    table("--initial-recs", schemas.LIVE_RECS, default=None),
)
TRIGGER_SETTINGS = combine_options(
    Pace,
    value("--interval", "the time between batches", default=Pace.interval),
    value("--until-caught-up", "stop after the present backlog", action="store_true"),
)
