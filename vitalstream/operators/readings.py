"""Parse raw log records into typed readings and serialize them, without shuffles or Python UDFs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, to_json, when

from vitalstream.functions.text import concat_matching_keys, try_decode_utf8
from vitalstream.operators.barriers import flatten
from vitalstream.schema import LABEL_ALIASES, OLDPEAK, READING, Field, columns_of

_CORRUPT_RECORD_COLUMN = "_flaw"


def decode_value(records: DataFrame, column: str = "record_value") -> DataFrame:
    """Decode ``column`` as UTF-8 into ``text``, which is null for invalid bytes."""
    return records.withColumn("text", try_decode_utf8(column))


def parse_as_variants(fields: Sequence[Field]) -> Column:
    """Parse ``text`` into a struct of variants, preserving each value's JSON type."""
    return from_json("text", ", ".join(f"{field.key} VARIANT" for field in fields))


def parse_readings(
    records: DataFrame, fields: Sequence[Field] = READING, column: str = "record_value"
) -> DataFrame:
    """Add ``text``, ``readable`` and one typed column per field, without dropping any rows.

    A value is readable if it is valid UTF-8 and contains a JSON object; otherwise all fields are
    null. A missing key, null value or type mismatch nulls only the affected field. Keys are
    case-sensitive, unknown keys are ignored, and duplicate keys resolve to the last value.

    Valid records are parsed once. Only those flagged as corrupt are reparsed, because the parser
    reports type mismatches and malformed JSON in the same way.
    """
    schema = ", ".join(f"{field.key} {field.sql_type}" for field in fields)
    typed = from_json(
        "text",
        f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    needs_reparse = col(f"_typed.{_CORRUPT_RECORD_COLUMN}").isNotNull()
    if OLDPEAK in fields:
        # The parser also accepts literals such as "+INF", which devices should not send.
        needs_reparse |= F.abs(f"_typed.{OLDPEAK.key}") == math.inf
    is_object = from_json("text", "MAP<STRING, STRING>").isNotNull()
    string_values = from_json(
        "text", ", ".join(f"{field.key} STRING" for field in fields)
    )
    parsed = (
        decode_value(records, column)
        .withColumn("_typed", typed)
        .withColumns(
            {
                "_readable": when(needs_reparse, is_object).otherwise(
                    col("_typed").isNotNull()
                ),
                "_sent": when(needs_reparse, parse_as_variants(fields)),
                "_last": when(needs_reparse, string_values),
            }
        )
    )
    values_sql = ", ".join(
        f"{_accepted_value_sql(field)} AS {field.column}" for field in fields
    )
    reading = expr(f"struct(_readable AS readable, {values_sql})")
    return flatten(parsed, reading).drop("_typed", "_readable", "_sent", "_last")


def _accepted_value_sql(field: Field) -> str:
    """Build SQL that returns a field's value, or null if it fails type validation.

    The parser retains the earlier value when a duplicate key has the wrong type. This happens
    even for variants, if the duplicate's value is an object that itself has duplicate keys.
    """
    if field.is_text:
        return f"IF(_readable, _typed.{field.key}, NULL)"
    variant_col = f"_sent.{field.key}"
    if field == OLDPEAK:
        has_valid_type = (
            f"schema_of_variant({variant_col}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' "
            f"OR try_cast({variant_col} AS STRING) IN ('NaN', 'Infinity', '-Infinity')"
        )
    else:
        has_valid_type = f"schema_of_variant({variant_col}) = 'BIGINT' AND try_cast({variant_col} AS INT) IS NOT NULL"
    is_valid = f"NOT contains(_last.{field.key}, '{{') AND ({has_valid_type})"
    return f"IF(_readable AND (_sent IS NULL OR {is_valid}), _typed.{field.key}, NULL)"


def missing_keys(fields: Sequence[Field] = READING) -> Column:
    """Return the comma-separated JSON keys of the fields that are null or NaN."""
    return concat_matching_keys(fields, _is_missing_sql)


def is_complete(fields: Sequence[Field] = READING) -> Column:
    """Check that none of the fields is null or NaN."""
    return expr(f"NOT ({' OR '.join(_is_missing_sql(field) for field in fields)})")


def _is_missing_sql(field: Field) -> str:
    nan_clause = f" OR isnan({field.column})" if field == OLDPEAK else ""
    return f"{field.column} IS NULL{nan_clause}"


def drop_incomplete(
    readings: DataFrame, fields: Sequence[Field] = READING
) -> DataFrame:
    """Drop readings with a null or NaN in any of ``fields``. Other columns are not checked."""
    return readings.dropna(subset=columns_of(fields))


def normalize_categories(
    readings: DataFrame, aliases: Mapping[Field, Mapping[str, str]] = LABEL_ALIASES
) -> DataFrame:
    """Replace aliases with their canonical labels, using exact, case-sensitive matching."""
    for field, labels in aliases.items():
        readings = readings.replace(dict(labels), subset=[field.column])
    return readings


def json_key_aliases(fields: Sequence[Field]) -> list[str]:
    """Build SQL expressions that alias each field's column to its JSON key."""
    return [f"{field.column} AS {field.key}" for field in fields]


def serialize_json(fields: Sequence[Field] = READING) -> Column:
    """Serialize the fields as a single-line JSON object in the device format, omitting nulls."""
    value = expr(f"struct({', '.join(json_key_aliases(fields))})")
    return to_json(value, {"ignoreNullFields": "true"})
