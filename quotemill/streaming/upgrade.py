"""Schema evolution for a live landed table, without rewriting existing data.

Version 1 has 32-bit numbers. Version 2 has 64-bit numbers and the traded `volume`. To upgrade, stop
the stream and restart it with the new version and the same checkpoint. Existing files are left
unchanged: the Parquet reader widens their types losslessly and returns null for the missing column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.functions.json_text import get_integer_field
from quotemill.operators.messages import MESSAGE_TEXT_EXPR
from quotemill.schemas import POSITION_FIELDS, POSITION_SCHEMA, QUOTE_FIELDS
from quotemill.sources.topics import Topic
from quotemill.streaming.landing import LandedTable, land
from quotemill.streaming.run import StreamRun

_LINEAGE_SCHEMA = f"{POSITION_SCHEMA}, schema_version INT"
_SCHEMA_VERSIONS = {
    1: {"number_type": "FLOAT", "extra_schema": _LINEAGE_SCHEMA},
    2: {"number_type": "DOUBLE", "extra_schema": f"{_LINEAGE_SCHEMA}, volume BIGINT"},
}
LATEST_VERSION = max(_SCHEMA_VERSIONS)


def land_in_version(
    topic: Topic, folder: str, run: StreamRun, schema_version: int = LATEST_VERSION
) -> DataFrame:
    """Append new messages to `folder` using `schema_version` and return the whole table."""
    extra_columns = [*POSITION_FIELDS, lit(schema_version).alias("schema_version")]
    if schema_version >= 2:
        extra_columns.append(
            get_integer_field(MESSAGE_TEXT_EXPR, "volume").alias("volume")
        )
    land(
        topic,
        LandedTable(topic.spark, folder, **_SCHEMA_VERSIONS[schema_version]),
        run,
        extra_columns,
    )
    return read_all_versions(topic.spark, folder)


def read_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all schema versions using the latest schema."""
    df = LandedTable(spark, folder, **_SCHEMA_VERSIONS[LATEST_VERSION]).read()
    return df.select(*POSITION_FIELDS, "schema_version", *QUOTE_FIELDS, "volume")
