"""Temporary folders and intermediate tables on shared cluster storage."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quotemill.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is removed when the application or `short_lived` block ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def short_lived() -> Iterator[None]:
    """Remove the block's temporary folders on exit, so long-running streams do not leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back.

    Downstream steps can then scan them repeatedly without recomputation, Spark plans joins from
    their actual size, and the data survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with the aggregate `measure` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
