"""Export readings as JSON Lines in the device wire format, for sharing and replay."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.text import concat_matching_keys
from vitalstream.operators.readings import (
    parse_readings,
    serialize_json,
    json_key_aliases,
)
from vitalstream.schema import READING, columns_of
from vitalstream.sources.tables import HEARTBEAT_RECORDS
from vitalstream.storage.staging import create_scratch_folder


def export_readings(readings: DataFrame, path: str) -> None:
    """Write one JSON line per reading, with an extra ``record_id`` key that the detector ignores."""
    json_rows = readings.selectExpr("record_id", *json_key_aliases(READING))
    json_rows.write.json(path, ignoreNullFields=True)


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load exported readings. A malformed line fails the read instead of producing nulls."""
    schema = ", ".join(
        ["record_id BIGINT", *(f"{f.key} {f.sql_type}" for f in READING)]
    )
    json_rows = spark.read.schema(schema).json(path, mode="FAILFAST")
    return json_rows.toDF("record_id", *columns_of(READING))


def export_and_reload_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all parseable log records and return the readings reloaded from the export."""
    path = f"{output or create_scratch_folder(spark)}/readings"
    export_readings(
        parse_readings(HEARTBEAT_RECORDS.read(spark, data_dir)).filter("readable"), path
    )
    return load_readings(spark, path).select(
        "record_id",
        serialize_json().alias("json_text"),
        concat_matching_keys(
            READING, lambda field: f"{field.column} IS NOT NULL"
        ).alias("json_keys"),
        *columns_of(READING),
    )
