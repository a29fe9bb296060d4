"""Corpus table schemas and readers, and DataFrame helpers shared by several operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus directory that stores each table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table (see `DOCUMENTS_SCHEMA`)."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the annotator labels, which cover a subset of documents (see `LABELS_SCHEMA`)."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table (see `EMBEDDINGS_SCHEMA`)."""
        return self._read("embeddings")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with replacement characters for invalid UTF-8, which Python cannot decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def content_digest() -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty())


def explode_groups(groups: DataFrame, lot_rows: int = 2**16) -> DataFrame:
    """Repeat each row of the materialized `groups` `n_rows` times, with a 0-based `repeat` index.

    Large groups are split into chunks of `lot_rows` and repartitioned to avoid task skew.
    """
    is_large = col("n_rows") > lot_rows
    chunk_starts = expr(f"explode(sequence(0, n_rows - 1, {lot_rows}))")
    chunks = spread(
        groups.filter(is_large).withColumn("first", chunk_starts), "doc_id", "first"
    )
    repeat_index = expr(
        f"explode(sequence(first, least(first + {lot_rows}, n_rows) - 1))"
    )
    small_groups = groups.filter(~is_large).withColumn("first", lit(0))
    return (
        small_groups.unionByName(chunks)
        .withColumn("repeat", repeat_index)
        .drop("first")
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to all cores before a fan-out; Spark would coalesce so few rows into one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`, keeping or dropping near ties together.

    The cutoff comes from a histogram of fewer than 700 log-scale buckets, avoiding a global sort.
    """
    bucket_col = floor(log("count") * 16)
    histogram = counts.groupBy(bucket_col.alias("level")).agg(count("*")).collect()
    for bucket, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return counts.filter(bucket_col > bucket)
    return counts
