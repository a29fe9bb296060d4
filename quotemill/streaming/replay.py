"""Replay a snapshot's message log through a consumer."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import ReadOptions
from quotemill.streaming.run import StreamRun
from quotemill.workspace import create_temp_folder

# (topic, output folder, run, **kwargs) -> the contents of the output after the run.
Consumer = Callable[..., DataFrame]


def replay(
    snapshot: Snapshot,
    consumer: Consumer,
    read_options: ReadOptions = ReadOptions(),
    **kwargs,
) -> DataFrame:
    """Stream the whole log through `consumer`, writing to a new temporary folder."""
    folder = create_temp_folder(snapshot.spark, consumer.__name__)
    run = StreamRun(f"{folder}/progress", read_options)
    return consumer(snapshot.topic(), f"{folder}/output", run, **kwargs)
