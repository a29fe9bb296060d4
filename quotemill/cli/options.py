"""Shared CLI option groups and the factory functions that build objects from their values."""

import json
import os
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta
from inspect import signature
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.sources.database import DatabaseTable
from quotemill.sources.quote_service import QuoteService, http_transport
from quotemill.sources.tables import Table
from quotemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Offsets,
    ReadOptions,
    Topic,
)
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.landing import (
    DEFAULT_TIME_LIMIT,
    LandedTable,
    open_versioned_landed_table,
)
from quotemill.streaming.polling import DEFAULT_PAUSE, DEFAULT_ROUNDS
from quotemill.streaming.run import StreamRun

OptionGroup = Callable[[ArgumentParser], object]

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days", "w": "weeks"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 15s, 5m, 1h, 1d or 1w."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhdw])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 15s, 5m, 1h or 1d")
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) pair."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def option(*names: str, **kwargs: Any) -> OptionGroup:
    """Return an option group that adds a single argument."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def key_value_option(name: str, description: str) -> OptionGroup:
    """Return a repeatable option that takes NAME=VALUE."""
    kwargs = {
        "type": assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    return option(name, help=description, **kwargs)


def parse_job_parameters(
    job: Callable, raw_params: list[tuple[str, str]]
) -> dict[str, Any]:
    """Convert NAME=VALUE pairs to the types that `job` declares for its optional parameters."""
    parsers = {
        timedelta: duration,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        bool: json.loads,
    }
    types = get_type_hints(job)
    optional_params = {
        name
        for name, p in signature(job).parameters.items()
        if p.default is not p.empty
    }
    unknown_params = dict(raw_params).keys() - optional_params
    if unknown_params:
        raise SystemExit(
            f"{job.__name__} has no parameter {', '.join(sorted(unknown_params))}"
        )
    return {
        name: parsers.get(types[name], types[name])(value) for name, value in raw_params
    }


def _read_env_secret(env_var: str | None) -> str:
    if env_var and env_var not in os.environ:
        raise SystemExit(f"The environment variable {env_var} is not set")
    return os.environ[env_var] if env_var else ""


def add_service(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("quote service")
    group.add_argument("--watchlist", help="Parquet table with a symbol column")
    group.add_argument(
        "--symbols", nargs="+", help="symbols to poll, instead of a watchlist"
    )
    group.add_argument(
        "--service-url", help="endpoint that takes symbol and token parameters"
    )
    group.add_argument(
        "--token-env", help="environment variable that holds the access token"
    )
    group.add_argument("--timeout", type=duration, default=QuoteService.timeout)
    group.add_argument("--parallelism", type=int, default=QuoteService.parallelism)


def add_polling(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rounds", type=int, default=DEFAULT_ROUNDS, help="0 polls until stopped"
    )
    parser.add_argument("--pause", type=duration, default=DEFAULT_PAUSE)


def watchlist(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.symbols:
        return spark.createDataFrame(
            [(symbol,) for symbol in args.symbols], schemas.WATCHLIST_SCHEMA
        )
    if not args.watchlist:
        raise SystemExit("Give --watchlist or --symbols")
    return spark.read.schema(schemas.WATCHLIST_SCHEMA).parquet(args.watchlist)


def build_quote_service(args: Namespace) -> QuoteService:
    if not args.service_url:
        raise SystemExit("Give --service-url")
    transport = http_transport(args.service_url)
    return QuoteService(
        transport, _read_env_secret(args.token_env), args.timeout, args.parallelism
    )


def add_topic(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-dir", help="folder of Parquet messages, instead of a broker"
    )
    group.add_argument("--topic", default=FolderTopic.name, help="name of the topic")
    key_value_option("--kafka-option", "further option of Spark's Kafka connector")(
        group
    )


def topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic, dict(args.kafka_option))
    return FolderTopic(spark, args.topic_dir, args.topic)


def _start_position(text: str) -> str | Offsets:
    return text if text in ("earliest", "latest") else json.loads(text)


def add_reading(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("reading the topic")
    group.add_argument(
        "--progress", required=True, help="folder in which progress is saved"
    )
    group.add_argument(
        "--start",
        type=_start_position,
        default="earliest",
        help='earliest, latest or {"topic": {"partition": offset}}; ignored on a restart',
    )
    group.add_argument("--fail-on-data-loss", action="store_true")
    group.add_argument("--batch-limit", type=int, help="most messages in one batch")
    group.add_argument(
        "--retry-horizon",
        type=duration,
        help="read once what is resent to Kafka within this time",
    )


def reading(args: Namespace) -> ReadOptions:
    return ReadOptions(
        args.start, args.fail_on_data_loss, args.batch_limit, args.retry_horizon
    )


def add_run(parser: ArgumentParser) -> None:
    add_reading(parser)
    group = parser.add_argument_group(
        "when to stop (by default, once the backlog is drained)"
    )
    group.add_argument(
        "--time-limit",
        type=duration,
        nargs="?",
        const=DEFAULT_TIME_LIMIT,
        help="alone, 15s",
    )
    group.add_argument(
        "--follow-every", type=duration, help="keep looking for new messages"
    )


def run(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, reading(args), args.time_limit, args.follow_every)


def landed_table_options(*formats: str) -> OptionGroup:
    """Return the option group for a landed table in one of `formats`, defaulting to the first."""

    def add_options(parser: ArgumentParser) -> None:
        group = parser.add_argument_group("landed table")
        group.add_argument("--landed", required=True, help="folder of the table")
        group.add_argument("--landed-format", choices=formats, default=formats[0])
        group.add_argument(
            "--by-day", action="store_true", help="files are laid out by day"
        )

    return add_options


def landed(spark: SparkSession, args: Namespace) -> LandedTable | VersionedTable:
    if args.landed_format != "versioned":
        return LandedTable(spark, args.landed, args.landed_format, args.by_day)
    return open_versioned_landed_table(spark, args.landed, args.by_day)


def add_serving(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("serving store")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--jdbc-url")
    backend_group.add_argument(
        "--serving-dir", help="folder of Parquet tables, instead of a database"
    )
    group.add_argument("--table", required=True, help="created if it does not exist")
    group.add_argument("--user")
    group.add_argument(
        "--password-env", help="environment variable that holds the password"
    )
    group.add_argument("--connections", type=int, default=DatabaseTable.connections)
    group.add_argument(
        "--finite-only", action="store_true", help="store NaN and infinity as null"
    )
    key_value_option("--jdbc-option", "further JDBC property")(group)


def serving(
    spark: SparkSession, args: Namespace, schema: str = schemas.SERVING_SCHEMA
) -> Table:
    if args.serving_dir:
        return VersionedTable(spark, f"{args.serving_dir}/{args.table}", schema)
    credentials = {"user": args.user, "password": _read_env_secret(args.password_env)}
    properties = {key: value for key, value in credentials.items() if value} | dict(
        args.jdbc_option
    )
    kwargs = {"connections": args.connections, "finite_only": args.finite_only}
    return DatabaseTable(
        spark, args.jdbc_url, args.table, schema, properties, **kwargs
    ).create()
