"""Builders for small test inputs. All vitals, tokens and models here are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitalstream.schema import VITALS

# Ten minutes before midnight UTC, just ahead of the North American DST transition.
START = datetime(2025, 3, 8, 23, 50, tzinfo=UTC)

# Observes that DST transition and also has a half-hour UTC offset.
NON_UTC_TIMEZONE = "America/St_Johns"

NORMAL_VITALS = dict(
    zip(
        (f.key for f in VITALS),
        (45, "M", "ATA", 120, 200, 0, "Normal", 175, "N", 1.0, "Up"),
    )
)
ACUTE_VITALS = dict(
    zip(NORMAL_VITALS, (68, "M", "TA", 160, 320, 1, "ST", 120, "Y", 2.5, "Down"))
)
ENCODED_ACUTE_VITALS = dict(
    zip(NORMAL_VITALS, (68, "1", "3", 160, 320, 1, "1", 120, "1", 2.5, "0"))
)
ENCODED_ACUTE_VITALS |= {"DEVICE_ID": "dev-test", "prediction": 1}

LABELS = {
    "Sex": ["F", "M"],
    "ChestPainType": ["ASY", "ATA", "NAP", "TA"],
    "RestingECG": ["Normal", "ST"],
    "ExerciseAngina": ["N", "Y"],
    "ST_Slope": ["Down", "Flat", "Up"],
}

# Binary fractions keep scores exact regardless of summation order.
INTERCEPT = -6.75
WEIGHTS = (1 / 32, 0.5, -0.5, 1 / 32, 1 / 128, 1.0, 0.25, -1 / 128, 1.5, 0.5, -0.75)

_ARROW_TYPES = {"INT": pa.int32(), "FLOAT": pa.float32(), "STRING": pa.string()}
_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "heartbeat_records": {
        "record_id": _ID,
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": _TEXT,
        "log_partition": _INT,
        "log_offset": _ID,
        "produced_at": _TIME,
        "timestamp_type": _INT,
    },
    "device_messages": {
        "message_id": _ID,
        "received_at": _TIME,
        "topic": _TEXT,
        "qos": _INT,
        "packet_no": _INT,
        "payload": pa.binary(),
    },
    "alert_requests": {"request_id": _ID, "received_at": _TIME, "request_body": _TEXT},
    "phone_messages": {
        "push_id": _ID,
        "device_id": _TEXT,
        "sent_at": _TIME,
        "received_at": _TIME,
        "notification": pa.struct({"title": _TEXT, "body": _TEXT}),
    },
    "token_changes": {
        "change_id": _ID,
        "changed_at": _TIME,
        "old_token": _TEXT,
        "new_token": _TEXT,
    },
    "clinic_exams": {
        "exam_id": _ID,
        "patient_id": _ID,
        "examined_at": _TIME,
        "clinic": _TEXT,
        "device_id": _TEXT,
        **{field.column: _ARROW_TYPES[field.sql_type] for field in VITALS},
        "heart_disease": _INT,
    },
    "category_codes": {"feature": _TEXT, "category": _TEXT, "code": _INT},
    "linear_models": {
        "model_name": _TEXT,
        "rollout_at": _TIME,
        "intercept": pa.float64(),
        **{f"w_{field.column}": pa.float64() for field in VITALS},
    },
    "forest_nodes": {
        "node_id": _ID,
        "root_id": _ID,
        "feature": _TEXT,
        "threshold": pa.float64(),
        "left_id": _ID,
        "right_id": _ID,
        "positive_share": pa.float64(),
    },
    "service_outages": {
        "outage_id": _ID,
        "service_name": _TEXT,
        "started_at": _TIME,
        "ended_at": _TIME,
    },
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(
    vitals: dict = NORMAL_VITALS, device: str | None = "dev-test", **overrides
) -> bytes:
    return json.dumps({**vitals, "DEVICE_ID": device, **overrides}).encode()


def record(record_id: int, value: bytes | None, seconds: float = 0) -> tuple:
    return (record_id, None, value, "heartbeat", 0, record_id, timestamp_at(seconds), 0)


def make_message(
    message_id: int, payload: bytes, topic: str = "watch/heartbeat"
) -> tuple:
    return (message_id, timestamp_at(message_id), topic, 0, None, payload)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    row_dicts = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, pa.schema(COLUMNS[table_name]))


def to_dataframe(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def make_log_df(spark: SparkSession, payloads: list[bytes | None]) -> DataFrame:
    """Build a ``heartbeat_records`` DataFrame with one record per second and IDs starting at 0."""
    rows = [record(i, payload, i) for i, payload in enumerate(payloads)]
    return to_dataframe(spark, "heartbeat_records", rows)


def write_stream_file(source_dir: Path, table_name: str, *rows: tuple) -> None:
    """Write a Parquet file atomically, as a streaming file source requires."""
    pq.write_table(to_arrow_table(table_name, list(rows)), source_dir / ".landing")
    (source_dir / ".landing").rename(source_dir / f"{rows[0][0]}.parquet")


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except category codes and models."""
    default_rows = {
        "category_codes": [
            (feature, label, code)
            for feature, labels in LABELS.items()
            for code, label in enumerate(labels)
        ],
        "linear_models": [
            ("standard", None, INTERCEPT, *WEIGHTS),
            ("candidate", None, INTERCEPT + 1.5, *WEIGHTS[:9], -0.5, WEIGHTS[10]),
            ("trial_b", timestamp_at(300), INTERCEPT - 1, *WEIGHTS),
            ("trial_a", timestamp_at(300), INTERCEPT + 1, *WEIGHTS),
            ("trial_c", timestamp_at(900), INTERCEPT + 2, *WEIGHTS),
        ],
        "forest_nodes": [
            (9, 9, "RestingBP", 120.0, 3, 4, 0.5),
            (3, 9, "", 0.0, 3, 3, 0.25),
            (4, 9, "Oldpeak", 2.3, 5, 6, 0.5),
            (5, 9, "", 0.0, 5, 5, 0.5),
            (6, 9, "", 0.0, 6, 6, 1.0),
            (20, 20, "", 0.0, 20, 20, 0.5),
        ],
    }
    for table_name in COLUMNS:
        rows = tables.get(table_name, default_rows.get(table_name, []))
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)
