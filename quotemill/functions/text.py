"""Access token masking and text normalization."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    expr,
    regexp_replace,
    substring_index,
    translate,
)

# Pattern for an access token in a request URL, and its masked replacement.
_TOKEN_PREFIX = "token="
_TOKEN_PATTERN = f"{_TOKEN_PREFIX}[A-Za-z0-9_-]+"
_MASKED_TOKEN = f"{_TOKEN_PREFIX}***"

# Maps bytes to characters one-to-one, so regexes can be applied to arbitrary binary data.
_BYTE_CHARSET = "ISO-8859-1"

# Code point offset from printable ASCII characters to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0


def mask_tokens(text: str) -> Column:
    """Replace every access token in `text` with asterisks."""
    return expr(f"regexp_replace({text}, '{_TOKEN_PATTERN}', '{_MASKED_TOKEN}')")


def mask_tokens_in_bytes(payload: str) -> Column:
    """Mask access tokens in a binary value, preserving all other bytes, even invalid UTF-8."""
    return encode(mask_tokens(f"decode({payload}, '{_BYTE_CHARSET}')"), _BYTE_CHARSET)


def count_tokens_in_bytes(payload: str) -> Column:
    """Count the access tokens in a binary value, returning 0 for null."""
    match_count = (
        f"regexp_count(decode({payload}, '{_BYTE_CHARSET}'), '{_TOKEN_PATTERN}')"
    )
    return expr(f"IF(contains(string({payload}), '{_TOKEN_PREFIX}'), {match_count}, 0)")


def ticker(symbol: str) -> Column:
    """Normalize a symbol by trimming spaces and uppercasing ASCII letters."""
    return expr(f"translate(trim({symbol}), '{ascii_lowercase}', '{ascii_uppercase}')")


def normalize_full_width(text: str) -> Column:
    """Replace full-width characters in `text` with their ASCII equivalents."""
    ascii_chars = ascii_letters + digits + punctuation
    full_width_chars = "".join(
        chr(ord(char) + _FULL_WIDTH_OFFSET) for char in ascii_chars
    )
    return translate(expr(text), full_width_chars, ascii_chars)


def failure_signature(error_message: str) -> Column:
    """Return the error message's first line with URL parameters removed and numbers masked."""
    first_line = substring_index(expr(error_message), "\n", 1)
    return regexp_replace(regexp_replace(first_line, '[?][^ "]*', "?"), "[0-9]+", "#")
