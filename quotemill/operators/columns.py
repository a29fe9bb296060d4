"""Helpers that add or change columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, when

from quotemill.functions.numbers import all_finite


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row, regardless of downstream use.

    Predicate pushdown inlines projected expressions into the filter, so filtering on a parsed
    column parses it at least twice. Spark does not push such filters below a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    exploded = df.withColumn("computed", explode(array(values)))
    unpacked = {name: expr(f"computed.{name}") for name in columns}
    return exploded.withColumns(unpacked).drop("computed")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: when(all_finite(name), col(name)) for name in float_columns}
    )
