"""Floating-point validation. Spark orders NaN above infinity, so one upper bound excludes both."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_finite(*columns: str) -> Column:
    """Return true if none of `columns` is null, NaN or infinite."""
    return expr(
        " AND ".join(f"abs({column}) < float('Infinity')" for column in columns)
    )


def is_valid_price(price: str) -> Column:
    """Return true for a finite, positive price and false for anything else, including null."""
    return expr(f"{price} IS NOT NULL AND {price} > 0 AND {price} < float('Infinity')")
