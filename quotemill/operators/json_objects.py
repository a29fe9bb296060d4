"""Parse a JSON string column into typed columns, or explode it into one row per key."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, when

from quotemill.functions import json_text
from quotemill.operators.columns import with_columns_evaluated_once


def with_json_fields(
    df: DataFrame, json_expr: str, fields: Mapping[str, str]
) -> DataFrame:
    """Extract top-level `fields` (name to STRING, FLOAT or DOUBLE) from `json_expr` as columns.

    A missing, null or mistyped value yields null for that field only. Input that is not a JSON
    object yields null for all fields. `well_formed` is true for objects with no type mismatches.

    Valid rows are parsed once. Rows that Spark rejects are reparsed, because Spark returns partial
    results for some malformed input and keeps the earlier value of a duplicate key if the last is
    mistyped. Rows with a number in a string field are also reparsed to preserve its formatting.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    numeric_fields = [name for name, dtype in fields.items() if dtype != "STRING"]
    is_parsed = expr("parsed IS NOT NULL AND parsed.rejected IS NULL")
    # Names of the mistyped fields, or null if the input is not a JSON object.
    mistyped = when(is_parsed, array()).otherwise(
        json_text.find_non_numeric_keys(json_expr, *numeric_fields)
    )
    parsed_df = df.withColumn("parsed", json_text.parse_typed_object(json_expr, schema))
    validated_df = parsed_df.withColumn("mistyped", mistyped)
    values = {name: col(f"parsed.{name}") for name in fields}
    if string_fields := [name for name in fields if name not in numeric_fields]:
        needs_reparse = reduce(
            or_,
            (
                json_text.may_have_reformatted_numbers(f"parsed.{name}")
                for name in string_fields
            ),
        )
        validated_df = validated_df.withColumn(
            "as_sent", when(needs_reparse, json_text.parse_raw_members(json_expr))
        )
        for name in string_fields:
            values[name] = coalesce(
                json_text.get_raw_member_text("as_sent", name), values[name]
            )
    columns = {
        name: when(expr(f"NOT array_contains(mistyped, '{name}')"), value)
        for name, value in values.items()
    }
    columns["well_formed"] = expr("array_size(mistyped) <=> 0")
    return with_columns_evaluated_once(validated_df, columns).drop(
        "parsed", "mistyped", "as_sent"
    )


def explode_members(df: DataFrame, json_expr: str) -> DataFrame:
    """Return one row per top-level key of `json_expr`, or a single row if the value has no keys.

    Adds `field` (null if there are no keys), `field_no` (zero-based) and `kind` ('invalid' for
    malformed JSON). Depending on the kind, populates `text_value`, `number_value` or `n_children`.
    """
    has_no_keys = expr("coalesce(array_size(members), 0) = 0")
    root_member = "named_struct('key', NULL, 'value', IF(is_json, get(whole, 0), NULL))"
    exploded_df = (
        df.withColumn("members", json_text.members(json_expr))
        .withColumn("whole", when(has_no_keys, json_text.parse_json_value(json_expr)))
        .withColumn("is_json", expr("members IS NOT NULL OR array_size(whole) <=> 1"))
        .withColumn(
            "members", expr(f"IF(size(members) > 0, members, array({root_member}))")
        )
        .selectExpr("*", "posexplode_outer(members) AS (field_no, member)")
        .withColumn("token", col("member.value"))
    )
    kind = json_text.token_json_type("token")
    n_children = when(kind == "array", json_text.count_elements("token"))
    return exploded_df.select(
        *df.columns,
        "field_no",
        json_text.token_text("member.key").alias("field"),
        when(col("is_json"), kind).otherwise("invalid").alias("kind"),
        when(kind.isin("string", "boolean"), json_text.token_text("token")).alias(
            "text_value"
        ),
        json_text.token_number("token").alias("number_value"),
        n_children.when(kind == "object", json_text.count_keys("token")).alias(
            "n_children"
        ),
    )
