"""Reconcile the serving table with the landed table, backfill missing rows and deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotemill.functions.clock import utc_day
from quotemill.operators.quotes import to_serving_schema
from quotemill.schemas import QUOTE_FIELDS, SERVING_SCHEMA
from quotemill.session import SHUFFLE_PARTITIONS_KEY
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import Table


def count_row_occurrences(landed: DataFrame, served: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both tables, which must use the serving schema."""
    return (
        landed.selectExpr(*QUOTE_FIELDS, "true AS is_landed")
        .unionByName(served.selectExpr(*QUOTE_FIELDS, "false AS is_landed"))
        .groupBy(*QUOTE_FIELDS)
        .agg(
            expr("count_if(is_landed) AS n_landed"),
            expr("count_if(NOT is_landed) AS n_served"),
        )
    )


def replicate_rows(
    df: DataFrame, count_col: str, per_task: int = 1_000_000
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be positive.

    Error rows are identical, so a single row may need billions of copies. To avoid skew, counts
    above `per_task` are split into chunks and repartitioned first.
    """
    regular_df = df.filter(f"{count_col} <= {per_task}")
    skewed_df = (
        df.filter(f"{count_col} > {per_task}")
        .withColumn("dealt", expr(f"explode(sequence(0, {count_col} - 1, {per_task}))"))
        .repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)))
        .withColumn(count_col, expr(f"least({count_col} - dealt, {per_task})"))
        .drop("dealt")
    )
    copies = expr(f"explode(sequence(1, {count_col}))")
    return (
        regular_df.unionByName(skewed_df).withColumn(count_col, copies).drop(count_col)
    )


def export_missing(landed: DataFrame, serving: Table) -> None:
    """Append landed rows missing from `serving`, including duplicates; safe to retry on failure."""
    counts_df = count_row_occurrences(
        serving.as_stored(to_serving_schema(landed)), serving.read()
    )
    missing_df = counts_df.selectExpr(*QUOTE_FIELDS, "n_landed - n_served AS n_missing")
    serving.append(replicate_rows(missing_df.filter("n_missing > 0"), "n_missing"))


def deduplicate_table(serving: Table) -> None:
    """Remove duplicate rows in a single atomic rewrite.

    If the table has an `n_copies` column, it stores each row's original occurrence count.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        weight = "coalesce(n_copies, 1)" if "n_copies" in df.columns else "1"
        return df.groupBy(*QUOTE_FIELDS).agg(expr(f"sum({weight}) AS n_copies"))

    serving.rewrite(deduplicate)


def reconcile(landed: DataFrame, served: DataFrame) -> DataFrame:
    """Count missing, surplus and orphan rows in the serving table per symbol and day."""
    counts_df = count_row_occurrences(to_serving_schema(landed), served)
    return counts_df.groupBy("symbol", utc_day("timestamp").alias("day")).agg(
        expr("sum(n_landed) AS n_landed"),
        expr("sum(n_served) AS n_served"),
        expr("sum(greatest(n_landed - n_served, 0)) AS n_missing"),
        expr("sum(IF(n_landed > 0, greatest(n_served - n_landed, 0), 0)) AS n_surplus"),
        expr("sum(IF(n_landed = 0, n_served, 0)) AS n_orphan"),
    )


def export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the serving table, backfilled with missing landed rows."""
    snapshot = Snapshot(spark, data_dir)
    serving = snapshot.working_copy("served_quotes", SERVING_SCHEMA)
    export_missing(snapshot.landed(), serving)
    return serving.read()


def serving_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated working copy of the serving table with occurrence counts."""
    serving = Snapshot(spark, data_dir).working_copy(
        "served_quotes", f"{SERVING_SCHEMA}, n_copies BIGINT"
    )
    deduplicate_table(serving)
    return serving.read()


def serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the serving and landed tables per ticker and day.

    Rows are missing (landed more often), surplus (served more often) or orphans (never landed).
    """
    snapshot = Snapshot(spark, data_dir)
    return reconcile(snapshot.landed(), snapshot.served())
