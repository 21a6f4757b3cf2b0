"""Helpers for isolating a caller's columns from an operator's working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    transform,
    when,
    xxhash64,
)

from vitalstream.functions.text import ascii_lower

# Composite key that identifies a document even when ids are duplicated or null.
DOC_KEY = ["rank", "tag"]

# Documents with a null id sort last.
NULL_ID_RANK = 2**63 - 1


class PassthroughColumns:
    """Temporarily aliases all columns except ``used_cols`` to avoid name collisions."""

    def __init__(self, df: DataFrame, *used_cols: str):
        self._names = df.columns
        self._aliases = [
            n if n in used_cols else f"carried_{i}" for i, n in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def restore(self, result: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, which replace any of the same name."""
        replaced = {name.lower() for name in added_cols}
        pairs = zip(self._aliases, self._names)
        original_cols = [
            col(alias).alias(name)
            for alias, name in pairs
            if name.lower() not in replaced
        ]
        return result.select(*original_cols, *added_cols)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def lowercase_text() -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` when the text is all ASCII."""
    text = text_or_empty()
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``rank`` (the id, nulls last) and ``tag`` (a text hash to disambiguate duplicate ids)."""
    rank = coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))
    return docs.withColumns({"rank": rank, "tag": xxhash64(text_or_empty())})


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]
