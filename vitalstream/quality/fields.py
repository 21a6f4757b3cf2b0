"""Profile field quality and detect schema drift in device JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    map_keys,
    size,
    struct,
    try_element_at,
    when,
)

from vitalstream.functions.literals import typed_literal
from vitalstream.functions.text import ascii_lower
from vitalstream.functions.time import utc_date
from vitalstream.operators.barriers import flatten
from vitalstream.operators.readings import (
    decode_value,
    parse_readings,
    parse_as_variants,
)
from vitalstream.schema import DEVICE, OLDPEAK, READING, Field
from vitalstream.sources.tables import HEARTBEAT_RECORDS

FIELD_STATES = ("key_absent", "json_null", "wrong_type", "not_finite", "usable")


def profile_fields(records: DataFrame) -> DataFrame:
    """Count readable records in each of the five ``FIELD_STATES``, per day and field.

    Records are pre-aggregated by their combination of states before the unpivot. Nearly all share
    one combination, so this avoids materializing twelve rows per record.
    """
    has_null_field = expr(" OR ".join(f"{field.column} IS NULL" for field in READING))
    raw_variants = when(has_null_field, parse_as_variants(READING))
    readings = parse_readings(records).withColumn("sent", raw_variants)
    keys = [field.key for field in READING]
    combinations = (
        readings.filter("readable")
        .withColumn("reading_date", utc_date("produced_at"))
        .selectExpr(
            "reading_date", *(f"{_state(field)} AS {field.key}" for field in READING)
        )
        .groupBy("reading_date", *keys)
        .agg(count("*").alias("records"))
    )
    count_exprs = (
        expr(f"sum(IF(state = '{state}', records, 0))").alias(state)
        for state in FIELD_STATES
    )
    unpivoted = combinations.unpivot(
        ["reading_date", "records"], keys, "field_name", "state"
    )
    return unpivoted.groupBy("reading_date", "field_name").agg(*count_exprs)


def _state(field: Field) -> str:
    not_finite = (
        "abs(oldpeak) >= CAST('Infinity' AS FLOAT)" if field == OLDPEAK else "false"
    )
    return f"""CASE
        WHEN {not_finite} THEN 'not_finite'
        WHEN {field.column} IS NOT NULL THEN 'usable'
        WHEN sent.{field.key} IS NULL THEN 'key_absent'
        WHEN is_variant_null(sent.{field.key}) THEN 'json_null'
        ELSE 'wrong_type'
    END"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's missing, null, mistyped, non-finite and usable values per day and field."""
    return profile_fields(HEARTBEAT_RECORDS.read(spark, data_dir))


def find_ignored_keys(records: DataFrame) -> DataFrame:
    """Find unknown top-level JSON keys, with usage stats and any case-insensitive schema match."""
    schema_keys = [field.key for field in READING]
    payload_keys = map_keys(from_json("text", "MAP<STRING, STRING>"))
    ignored_keys = array_except(
        payload_keys, typed_literal(schema_keys, "ARRAY<STRING>")
    ).alias("ignored")
    device_id = from_json("text", f"{DEVICE.key} STRING")[DEVICE.key]
    occurrences = (
        flatten(decode_value(records), struct(ignored_keys))
        .filter(size("ignored") > 0)
        .withColumn("device_id", device_id)
        .select("produced_at", "device_id", explode("ignored").alias("json_key"))
    )
    schema_key_lookup = typed_literal(
        {key.lower(): key for key in schema_keys}, "MAP<STRING, STRING>"
    )
    matched_schema_key = try_element_at(schema_key_lookup, ascii_lower("json_key"))
    return (
        occurrences.groupBy("json_key")
        .agg(
            count("*").alias("records"),
            count_distinct("device_id").alias("devices"),
            F.min("produced_at").alias("first_seen"),
            F.max("produced_at").alias("last_seen"),
        )
        .withColumn("resembles", matched_schema_key)
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in the log that the schema silently ignores, and when they first appeared."""
    return find_ignored_keys(HEARTBEAT_RECORDS.read(spark, data_dir))
