"""CLI command handlers. Each runs a job against the services and tables given in its options."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemill import catalog
from quotemill.cli import options
from quotemill.cli.options import (
    OptionGroup,
    landed_table_options,
    add_polling,
    add_reading,
    add_run,
    add_service,
    add_serving,
    add_topic,
    option,
)
from quotemill.functions.clock import DAY
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.operators.quotes import valid_quotes
from quotemill.plans.curation.history import DailyHistory, overwrite_history
from quotemill.plans.curation.views import register_views
from quotemill.plans.ingest.cycle import IngestionPipeline
from quotemill.plans.ingest.export import export_all
from quotemill.plans.ingest.producer import fetch, publish
from quotemill.plans.maintenance.dead_letters import repair
from quotemill.plans.maintenance.landed import apply_retention, backfill, compact
from quotemill.plans.maintenance.serving import deduplicate_table, export_missing
from quotemill.plans.maintenance.topic import rekey, scrub_tokens
from quotemill.schemas import BAR_SCHEMA, RESPONSE_SCHEMA
from quotemill.sources.topics import DEFAULT_PARTITIONS
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming import (
    alerts,
    curation,
    data_loss,
    errors,
    live_bars,
    preview,
    sessions,
)
from quotemill.streaming.landing import archive, land, land_versions
from quotemill.streaming.polling import Poller
from quotemill.streaming.routing import route
from quotemill.streaming.upgrade import land_in_version

Handler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Handler, tuple[OptionGroup, ...]]] = {}

# Streaming consumers with the signature (topic, output directory, run configuration).
CONSUMERS = {
    "archive": archive,
    "upgrade": land_in_version,
    "route": route,
    "refine": curation.refine,
    "current": curation.track_current,
    "watch": preview.watch,
    "loss": data_loss.land_and_report_loss,
    "bars": live_bars.stream_bars,
    "alerts": alerts.raise_alerts,
    "sessions": sessions.track_sessions,
    "bursts": errors.watch_error_bursts,
    "recovery": errors.track_recoveries,
}

_LANDED_TABLE_OPTIONS = landed_table_options("parquet", "delta", "versioned")
_JOB_PARAMS_OPTION = options.key_value_option("--set", "parameter of the job")
_OUTPUT_DIR_OPTION = option(
    "--output", required=True, help="folder for the tables that are written"
)
_OUTPUT_OPTION = option(
    "--output", help="new Parquet folder for the result; else its start is printed"
)


def command(name: str, *option_groups: OptionGroup) -> Callable[[Handler], Handler]:
    """Register a handler under `name`, using its docstring as the command's help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, option_groups
        return handler

    return register


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


@command(
    "fetch", add_service, option("--answers", required=True, help="new Parquet folder")
)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Request one quote for each ticker in the watchlist and store the responses."""
    fetch(
        options.watchlist(spark, args), options.build_quote_service(args), args.answers
    )


@command(
    "publish", option("--responses", required=True), add_topic, option("--delivery")
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored responses as messages. Folder topics skip duplicate --delivery ids."""
    delivery_id = args.delivery or uuid4().hex
    publish(
        _read_responses(spark, args.responses), options.topic(spark, args), delivery_id
    )


@command(
    "poll", add_service, add_polling, add_topic, option("--progress", required=True)
)
def _poll(spark: SparkSession, args: Namespace) -> None:
    """Fetch and publish quotes periodically, resuming the round count saved in --progress."""
    watchlist = options.watchlist(spark, args)
    topic = options.topic(spark, args)
    poller = Poller(watchlist, options.build_quote_service(args), topic, args.progress)
    poller.run(args.rounds or None, args.pause)


@command("land", add_topic, _LANDED_TABLE_OPTIONS, add_run)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's new messages to the landed table."""
    job = land_versions if args.landed_format == "versioned" else land
    job(options.topic(spark, args), options.landed(spark, args), options.run(args))


@command(
    "export",
    _LANDED_TABLE_OPTIONS,
    add_serving,
    option("--missing-only", action="store_true"),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Append all landed rows, or only the missing ones, to the serving table."""
    job = export_missing if args.missing_only else export_all
    job(options.landed(spark, args).read(), options.serving(spark, args))


@command(
    "cycle",
    option("number", type=int, help="names the cycle; use the same number to retry it"),
    option("--responses", help="stored answers to publish, instead of polling"),
    add_service,
    add_polling,
    add_topic,
    add_reading,
    landed_table_options("parquet", "delta"),
    add_serving,
)
def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Run one ingestion cycle: poll, publish, land and export new rows."""
    stores = (
        options.topic(spark, args),
        options.landed(spark, args),
        options.serving(spark, args),
    )
    pipeline = IngestionPipeline(*stores, args.progress, options.reading(args))
    if args.responses:
        pipeline.run_cycle(args.number, _read_responses(spark, args.responses))
    else:
        watchlist = options.watchlist(spark, args)
        service = options.build_quote_service(args)
        pipeline.poll_cycle(args.number, watchlist, service, args.rounds, args.pause)


@command(
    "stream",
    option("consumer", choices=CONSUMERS),
    add_topic,
    _OUTPUT_DIR_OPTION,
    add_run,
    _JOB_PARAMS_OPTION,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming consumer on the topic."""
    consumer = CONSUMERS[args.consumer]
    parameters = options.parse_job_parameters(consumer, args.set)
    consumer(options.topic(spark, args), args.output, options.run(args), **parameters)


@command(
    "history",
    _LANDED_TABLE_OPTIONS,
    add_serving,
    option("--period", type=options.duration, default=DAY),
)
def _history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the serving history table with price bars aggregated from the landed table."""
    landed_df = options.landed(spark, args).read()
    overwrite_history(landed_df, options.serving(spark, args, BAR_SCHEMA), args.period)


@command("merge-history", _LANDED_TABLE_OPTIONS, add_topic, _OUTPUT_DIR_OPTION)
def _merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's quotes into daily bars, bootstrapping from the landed table if needed."""
    history = DailyHistory(
        valid_quotes(options.landed(spark, args).read()), args.output
    )
    if not history.bars.versions():
        history.build()
    history.merge(parse_valid_quote_messages(options.topic(spark, args).read()))


@command("scrub", add_topic, _OUTPUT_DIR_OPTION)
def _scrub(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic to a new folder topic with leaked access tokens masked."""
    scrub_tokens(options.topic(spark, args).read()).write.parquet(args.output)


@command(
    "rekey",
    add_topic,
    _OUTPUT_DIR_OPTION,
    option("--partitions", type=int, default=DEFAULT_PARTITIONS),
)
def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic's valid quotes to a new folder topic, keyed by ticker and ordered by time."""
    rekeyed_df = rekey(
        options.topic(spark, args).read(), f"{args.topic}-by-symbol", args.partitions
    )
    rekeyed_df.write.parquet(args.output)


@command("repair", add_topic, _OUTPUT_DIR_OPTION)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Recover quotes from rejected messages and quarantine the rest."""
    repair(options.topic(spark, args).read(), args.output)


@command("dedupe", add_serving)
def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate rows from the serving table."""
    deduplicate_table(options.serving(spark, args))


@command("backfill", add_topic, landed_table_options("versioned"))
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the landed table with missing quotes from the topic."""
    backfill(options.topic(spark, args).read(), options.landed(spark, args))


@command(
    "compact",
    _LANDED_TABLE_OPTIONS,
    _OUTPUT_DIR_OPTION,
    option("--file-mb", type=int, default=256),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the landed table into fewer, larger files partitioned by day."""
    compact(options.landed(spark, args).read(), args.output, args.file_mb * 2**20)


@command(
    "retain",
    landed_table_options("versioned"),
    option("cutoff", type=datetime.fromisoformat),
)
def _retain(spark: SparkSession, args: Namespace) -> None:
    """Downsample landed quotes older than a UTC cutoff to one per ticker and cycle."""
    apply_retention(options.landed(spark, args), args.cutoff)


@command(
    "sql",
    option("statement"),
    _LANDED_TABLE_OPTIONS,
    options.key_value_option("--table", "name and folder of a further versioned table"),
    _OUTPUT_OPTION,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the landed_quotes, clean_quotes and quote_history views."""
    register_views(options.landed(spark, args).read())
    for view_name, path in args.table:
        VersionedTable.open(spark, path).read().createOrReplaceTempView(view_name)
    _write_or_show(spark.sql(args.statement), args.output)


def _add_job_arguments(parser: ArgumentParser) -> None:
    jobs = catalog.jobs()
    parser.add_argument("job", choices=jobs, metavar="JOB", help="one of those below")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:26}{catalog.get_job_description(job)}" for name, job in jobs.items()
    )


@command(
    "run",
    _add_job_arguments,
    option("data_dir", help="snapshot folder"),
    _JOB_PARAMS_OPTION,
    _OUTPUT_OPTION,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a named job on a snapshot directory without modifying the snapshot."""
    job = catalog.jobs()[args.job]
    _write_or_show(
        job(spark, args.data_dir, **options.parse_job_parameters(job, args.set)),
        args.output,
    )
