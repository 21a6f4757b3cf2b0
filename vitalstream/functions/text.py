"""String and binary column functions."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sha2, translate, try_validate_utf8, unhex

from vitalstream.schema import Field


def try_decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(column).cast("string"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that Unicode homoglyphs remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle and compare instead of an arbitrarily long value."""
    return unhex(sha2(value, 256))


def concat_matching_keys(
    fields: Iterable[Field], condition: Callable[[Field], str]
) -> Column:
    """Return the comma-separated JSON keys of the fields whose SQL condition is true."""
    keys_sql = ", ".join(
        f"IF({condition(field)}, '{field.key}', NULL)" for field in fields
    )
    return expr(f"concat_ws(',', {keys_sql})")
