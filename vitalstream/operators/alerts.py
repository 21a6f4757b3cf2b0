"""Alert generation for the detector and payload validation for the notifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    lit,
    locate,
    sha2,
    size,
    when,
    xxhash64,
)

from vitalstream.functions.text import concat_matching_keys
from vitalstream.operators.barriers import flatten
from vitalstream.schema import ALERT, CATEGORIES, OLDPEAK, Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted formats for numbers sent as JSON strings.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+(\.0+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def is_alert() -> Column:
    """Return whether a row has a positive prediction; false rather than null for rejected rows."""
    return expr("prediction <=> 1")


def filter_alerts(scored_df: DataFrame) -> DataFrame:
    """Keep positive predictions without deduplicating: identical readings each raise an alert."""
    return scored_df.filter(is_alert())


def alert_id() -> Column:
    """Derive a deterministic alert ID from the topic and record ID rather than the payload.

    Identical readings get distinct IDs, while a reprocessed record keeps the same ID.
    """
    return sha2(concat_ws("/", "topic", "record_id"), 256)


def alert_field_sql(field: Field, use_labels: bool = False) -> str:
    """Build the SQL expression for one of the 13 alert fields of a scored row.

    Categories are serialized as decimal code strings, or as labels if ``use_labels`` is set.
    ``oldpeak`` is widened from float to double, so 2.3 becomes 2.299999952316284.
    """
    if field in CATEGORIES and not use_labels:
        return f"CAST({field.feature_column} AS STRING)"
    return "CAST(oldpeak AS DOUBLE)" if field == OLDPEAK else field.column


def select_alert_payload(
    alerts_df: DataFrame, extra_cols: Sequence[str] = (), use_labels: bool = False
) -> DataFrame:
    """Select ``extra_cols`` and the 13 alert fields."""
    field_exprs = (
        f"{alert_field_sql(field, use_labels)} AS {field.column}" for field in ALERT
    )
    return alerts_df.selectExpr(*extra_cols, *field_exprs)


def validate_alerts(
    requests_df: DataFrame, body_col: str = "request_body"
) -> DataFrame:
    """Parse a JSON request body and add its 13 alert fields, ``bad_fields`` and ``is_valid``.

    The body must be a single strict JSON object. Text fields accept only strings. Integer fields
    accept whole numbers of up to 15 digits and ``Oldpeak`` any finite number; both also accept
    plain decimal strings, and coerce booleans to 1 or 0. Invalid fields are set to null.
    """
    fields_sql = ", ".join(
        f"{_validated_value_sql(field, body_col)} AS {field.column}" for field in ALERT
    )
    parsed_df = _parse_strict_json(requests_df, body_col).withColumn(
        "_values", expr(f"struct({', '.join(map(_converted_value_sql, ALERT))})")
    )
    return (
        flatten(parsed_df, expr(f"struct({fields_sql})"))
        .drop("_sent", "_last", "_values")
        .withColumn(
            "bad_fields",
            concat_matching_keys(ALERT, lambda field: f"{field.column} IS NULL"),
        )
        .withColumn("is_valid", col("bad_fields") == "")
    )


def filter_valid_alerts(requests_df: DataFrame) -> DataFrame:
    """Return the requests that pass the notifier's validation, with their 13 alert fields."""
    return validate_alerts(requests_df).filter("is_valid")


def _parse_strict_json(requests_df: DataFrame, body_col: str) -> DataFrame:
    """Add ``_sent``: the alert fields as variants, or null unless the body is one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array that ends with a sentinel, and is accepted only if the sentinel is parsed next.

    A variant cannot represent an object with duplicate keys, in which case the parser keeps the
    field's earlier value. Bodies with nested objects therefore also get ``_last``: each field's
    last value, as a string.
    """
    sentinel = xxhash64(body_col)
    wrapped_json = concat(
        lit("["), body_col, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(f"{field.key}: VARIANT" for field in ALERT)
    elements = from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}, _end: BIGINT>>", _STRICT_JSON_OPTIONS
    )
    is_well_formed = (size("_sent") == 2) & (expr("get(_sent, 1)._end") == sentinel)
    string_fields = from_json(
        body_col, ", ".join(f"{field.key} STRING" for field in ALERT)
    )
    return requests_df.withColumn("_sent", elements).withColumns(
        {
            "_sent": when(is_well_formed, get("_sent", 0)),
            "_last": when(locate("{", body_col, 2) > 0, string_fields),
        }
    )


def _converted_value_sql(field: Field) -> str:
    """Build SQL to cast a field to string or double; null if its JSON type or format is invalid."""
    variant = f"_sent.{field.key}"
    last_value = f"_last.{field.key}"
    variant_type = f"schema_of_variant({variant})"
    text = f"CAST({variant} AS STRING)"
    is_last = f"({last_value} IS NULL OR NOT contains({last_value}, '{{') OR {last_value} = {text})"
    if field.is_text:
        return (
            f"IF({is_last} AND {variant_type} = 'STRING', {text}, NULL) AS {field.key}"
        )
    # Check decimals against the pattern too, since casting to double could drop a small fraction.
    needs_format_check = (
        f"substring_index({variant_type}, '(', 1) IN ('STRING', 'DECIMAL')"
    )
    pattern = _DECIMAL_PATTERN if field == OLDPEAK else _INTEGER_PATTERN
    has_valid_format = f"NOT {needs_format_check} OR {text} RLIKE r'{pattern}'"
    return f"IF({is_last} AND ({has_valid_format}), try_cast({variant} AS DOUBLE), NULL) AS {field.key}"


def _validated_value_sql(field: Field, body_col: str) -> str:
    """Build SQL to cast a converted field to its final type; null if it is out of range."""
    value = f"_values.{field.key}"
    if field.is_text:
        return value
    if field != OLDPEAK:
        is_valid_integer = f"abs({value}) < 1e15D AND {value} = rint({value})"
        return f"IF({is_valid_integer}, CAST({value} AS BIGINT), NULL)"
    # A variant stores -0.0 as a decimal, which has no signed zero.
    may_be_signed_zero = (
        f"{value} = 0 AND contains({body_col}, '-0.0') "
        f"AND schema_of_variant(_sent.{field.key}) LIKE 'DECIMAL%'"
    )
    return (
        f"CASE WHEN {may_be_signed_zero} THEN from_json({body_col}, '{field.key} DOUBLE').{field.key} "
        f"WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"
    )
