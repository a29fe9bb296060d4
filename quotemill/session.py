"""Spark session configuration. The library works with any session; the CLI builds its own."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording call sites costs several calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quotemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL `settings`. This affects all threads that share the session."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stateful_stream_settings(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Return a `settings_applied` context manager for starting a stateful streaming query.

    Stateful queries keep one state store per shuffle partition and cannot coalesce them later.
    Local sessions with no explicit partition count therefore use one partition per core instead
    of Spark's default of 200.
    """
    context = spark.sparkContext
    settings = dict(settings or {})
    if (
        context.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        settings[SHUFFLE_PARTITIONS_KEY] = str(context.defaultParallelism)
    return settings_applied(spark, settings)
