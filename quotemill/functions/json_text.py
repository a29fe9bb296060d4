"""Schemaless JSON parsing, and JSON serialization with unquoted NaN and Infinity.

Producers send NaN, Infinity and duplicate keys, all of which Spark's VARIANT type rejects.
`from_json` into a map of strings accepts them but cannot distinguish "1" from 1. Every JSON
string is therefore tagged with an `s` prefix before parsing, so the first character of a parsed
value (called a token here) identifies its JSON type.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

from quotemill.functions.numbers import all_finite

_STRING_BODY_PATTERN = r'((?s:[^"\\]++|\\.)*+)'


def _from_json_sql(text: str, schema: str) -> str:
    options = (
        "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'rejected')"
    )
    return f"from_json({text}, '{schema}', {options})"


def _object_keys_sql(text: str) -> str:
    return f"map_keys({_from_json_sql(text, 'MAP<STRING, STRING>')})"


def _tag_strings_sql(text: str) -> str:
    return f"""regexp_replace({text}, r'"{_STRING_BODY_PATTERN}"', '"s$1"')"""


def _tag_strings_and_numbers_sql(text: str) -> str:
    """Like `_tag_strings_sql`, but also convert numbers to strings with an `s` suffix."""
    return rf"""regexp_replace({text}, r'"{_STRING_BODY_PATTERN}"|([-+0-9NI][^\s,\]}}]*)', '"$2s$1"')"""


def _object_members_sql(
    text: str, tag_fn: Callable[[str], str] = _tag_strings_sql
) -> str:
    deduplicate_keys = """pairs -> IF(
        array_size(array_distinct(map_keys(pairs))) < array_size(map_keys(pairs)),
        filter(map_entries(pairs), (pair, i) ->
            array_position(reverse(map_keys(pairs)), pair.key) = size(pairs) - i),
        map_entries(pairs))"""
    parsed_map = _from_json_sql(tag_fn(text), "MAP<STRING, STRING>")
    return f"transform(array({parsed_map}), {deduplicate_keys})[0]"


def _token_type_sql(token: str) -> str:
    return f"""CASE WHEN {token} IS NULL THEN 'null'
        WHEN startswith({token}, 's') THEN 'string'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN startswith({token}, '{{') THEN 'object'
        WHEN {token} IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END"""


def parse_typed_object(text: str, schema: str) -> Column:
    """Parse `text` into a `schema` struct plus a `rejected` field set for corrupt records."""
    return expr(_from_json_sql(text, f"{schema}, rejected STRING"))


def has_keys(text: str, *keys: str) -> Column:
    """Check whether `text` is an object with all `keys` at the top level, regardless of value.

    The JSON is parsed only if it could contain the keys, literally or as Unicode escapes.
    """
    has_literal_keys = " AND ".join(f"""contains({text}, '"{key}"')""" for key in keys)
    required_keys = ", ".join(f"'{key}'" for key in keys)
    has_all_keys = f"array_size(array_except(array({required_keys}), {_object_keys_sql(text)})) <=> 0"
    return expr(
        rf"IF({has_literal_keys} OR contains({text}, r'\u'), {has_all_keys}, false)"
    )


def count_keys(text: str) -> Column:
    """Count distinct top-level keys, or return null if `text` is not an object."""
    return expr(f"array_size(array_distinct({_object_keys_sql(text)}))")


def count_elements(text: str) -> Column:
    """Count array elements, or return null if `text` is not an array."""
    return expr(f"array_size({_from_json_sql(text, 'ARRAY<STRING>')})")


def unwrap_singleton_array(text: str) -> Column:
    """Unwrap a single-element JSON array, leaving any other input unchanged."""
    element = expr(rf"regexp_replace({text}, r'\A\s*\[|\]\s*\z', '')")
    return when(count_elements(text) == 1, element).otherwise(expr(text))


def members(text: str) -> Column:
    """Return top-level (key, value) tokens, keeping the last per key, or null for non-objects."""
    return expr(_object_members_sql(text))


def may_have_reformatted_numbers(value: str) -> Column:
    """Check whether a value parsed as a string may be, or contain, a reformatted number.

    Spark re-serializes numbers, so 1e3 becomes 1000.0 and NaN is quoted.
    """
    return expr(rf"""{value} RLIKE r'^([\[{{"]|-?[0-9]+[.E]|0$)'""")


def parse_raw_members(text: str) -> Column:
    """Parse an object into a map for `get_raw_member_text`, preserving number formatting."""
    return map_from_entries(
        expr(_object_members_sql(text, _tag_strings_and_numbers_sql))
    )


def get_raw_member_text(entries: str, key: str) -> Column:
    """Return the value for `key`: unquoted if it is a string, otherwise as JSON text."""
    token = f"try_element_at({entries}, 's{key}')"
    return expr(
        f"""CASE WHEN startswith({token}, 's') THEN substr({token}, 2)
            WHEN endswith({token}, 's') THEN left({token}, length({token}) - 1)
            ELSE regexp_replace({token}, r'(")s{_STRING_BODY_PATTERN}"|"([^"]*)s"', '$1$2$1$3') END"""
    )


def get_integer_field(text: str, key: str) -> Column:
    """Return top-level `key` as BIGINT if it is a number with no fraction or exponent, else null."""
    token = member(_object_members_sql(text), key)
    number = regexp_extract(token, r"\A-?[0-9]+\z", 0).try_cast("bigint")
    return when(has_keys(text, key), number)


def find_non_numeric_keys(text: str, *keys: str) -> Column:
    """Return the `keys` with non-null, non-numeric values, or null if `text` is not an object."""
    tagged_keys = ", ".join(f"'s{key}'" for key in keys)
    is_non_numeric = f"member.key IN ({tagged_keys}) AND {_token_type_sql('member.value')} NOT IN ('number', 'null')"
    non_numeric_members = (
        f"filter({_object_members_sql(text)}, member -> {is_non_numeric})"
    )
    return expr(f"transform({non_numeric_members}, member -> substr(member.key, 2))")


def member(entries: str, key: str, ignore_case: bool = False) -> Column:
    """Look up the lowercase `key` in the output of `members` and return the last matching token."""
    key_expr = "member.key"
    if ignore_case:
        key_expr = f"translate({key_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(
        f"try_element_at(filter({entries}, member -> {key_expr} = 's{key}'), -1).value"
    )


def parse_json_value(text: str) -> Column:
    """Return an array with exactly one token if `text` is a single JSON value of any type."""
    return expr(
        _from_json_sql(f"concat('[', {_tag_strings_sql(text)}, ']')", "ARRAY<STRING>")
    )


def token_json_type(token: str) -> Column:
    """Return the token's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return expr(_token_type_sql(token))


def token_text(token: str) -> Column:
    """Return the token's value: unquoted if it is a string, otherwise as JSON text."""
    return expr(f"""IF(startswith({token}, 's'), substr({token}, 2),
            regexp_replace({token}, r'"s?{_STRING_BODY_PATTERN}"', '"$1"'))""")


def token_number(token: str) -> Column:
    """Cast a numeric token to DOUBLE (null for other types). Spark quotes non-finite tokens."""
    number = f"""try_cast(replace({token}, '"', '') AS DOUBLE)"""
    return expr(f"IF({_token_type_sql(token)} = 'number', {number}, NULL)")


def to_json_object(*fields: str, numbers: tuple[str, ...] = ()) -> Column:
    """Serialize `fields` as a JSON object with explicit nulls and unquoted non-finite `numbers`."""
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    if not numbers:
        return text
    field_pattern = "|".join(numbers)
    unquoted = regexp_replace(
        text, f'"({field_pattern})":"(NaN|-?Infinity)"', '"$1":$2'
    )
    return when(all_finite(*numbers), text).otherwise(unquoted)
