"""Tests for payload parsing and alert request validation. The malformed inputs are synthetic."""

import json
import math

import pytest

from tests.building import (
    ACUTE_VITALS,
    ENCODED_ACUTE_VITALS,
    to_dataframe,
    timestamp_at,
    make_log_df,
    reading,
)
from tests.comparing import collect_rows
from vitalstream.operators.alerts import validate_alerts
from vitalstream.operators.readings import drop_incomplete, parse_readings
from vitalstream.plans.notifier import notify
from vitalstream.schema import ALERT, READING, columns_of

VALID_PAYLOAD = reading(ACUTE_VITALS)
VALID_FIELDS = dict(zip(columns_of(READING), [*ACUTE_VITALS.values(), "dev-test"]))
NULL_FIELDS = dict.fromkeys(VALID_FIELDS)


def append_json_member(member: str) -> bytes:
    return VALID_PAYLOAD[:-1] + f", {member}}}".encode()


# Case name -> (payload, expected overrides to VALID_FIELDS, or None if it cannot be parsed).
PAYLOADS = {
    "sound": (VALID_PAYLOAD, {}),
    "padded": (b" \n" + VALID_PAYLOAD + b"\t", {}),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), {}),
    "extra keys": (
        reading(ACUTE_VITALS, meta={"Age": 1}, _flaw="x", note="x" * 30_000),
        {},
    ),
    "repeated key": (append_json_member('"Age": 7'), {"age": 7}),
    "repeated as null": (append_json_member('"Age": null'), {"age": None}),
    "repeated as text": (append_json_member('"Age": "7"'), {"age": None}),
    "repeated as an object that repeats": (
        append_json_member('"Age": {"a": 1, "a": 2}'),
        {"age": None},
    ),
    "oldpeak repeated likewise": (
        append_json_member('"Oldpeak": [{"a": 1, "a": 2}]'),
        {"oldpeak": None},
    ),
    "miscased key": (VALID_PAYLOAD.replace(b"Age", b"age"), {"age": None}),
    "integer as text": (reading(ACUTE_VITALS, Age="45"), {"age": None}),
    "integer as float": (reading(ACUTE_VITALS, Age=45.0), {"age": None}),
    "integer as boolean": (reading(ACUTE_VITALS, FastingBS=True), {"fasting_bs": None}),
    "integer as list": (reading(ACUTE_VITALS, Age=[45]), {"age": None}),
    "integer too large": (reading(ACUTE_VITALS, Age=2**31), {"age": None}),
    "least integer": (reading(ACUTE_VITALS, Age=-(2**31)), {"age": -(2**31)}),
    "number as label": (reading(ACUTE_VITALS, Sex=1), {"sex": "1"}),
    "empty label": (reading(ACUTE_VITALS, Sex=""), {"sex": ""}),
    "escaped label": (reading(ACUTE_VITALS, Sex="ä\n𝔘"), {"sex": "ä\n𝔘"}),
    "whole oldpeak": (reading(ACUTE_VITALS, Oldpeak=2), {"oldpeak": 2.0}),
    "32-bit oldpeak": (
        reading(ACUTE_VITALS, Oldpeak=2.3),
        {"oldpeak": 2.299999952316284},
    ),
    "oldpeak as text": (reading(ACUTE_VITALS, Oldpeak="2.3"), {"oldpeak": None}),
    "huge oldpeak": (reading(ACUTE_VITALS, Oldpeak=1e50), {"oldpeak": math.inf}),
    "quoted infinity": (
        reading(ACUTE_VITALS, Oldpeak="-Infinity"),
        {"oldpeak": -math.inf},
    ),
    "other word for infinity": (
        reading(ACUTE_VITALS, Oldpeak="+INF"),
        {"oldpeak": None},
    ),
    "two faults": (
        reading(ACUTE_VITALS, Oldpeak=math.inf, Age=""),
        {"oldpeak": math.inf, "age": None},
    ),
    "empty object": (b"{}", NULL_FIELDS),
    "null value": (None, None),
    "no bytes": (b"", None),
    "blank": (b"  ", None),
    "plain text": (b"not json", None),
    "json null": (b"null", None),
    "array": (b"[" + VALID_PAYLOAD + b"]", None),
    "cut": (VALID_PAYLOAD[:-1], None),
    "cut inside a nested value": (b'{"Age": 1, "Sex": {"a":', None),
    "latin-1": (VALID_PAYLOAD.replace(b"dev-test", b"caf\xe9"), None),
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, dict]:
    readings_df = parse_readings(
        make_log_df(spark, [payload for payload, _ in PAYLOADS.values()])
    )
    return dict(
        zip(PAYLOADS, collect_rows(readings_df.orderBy("record_id")), strict=True)
    )


@pytest.mark.parametrize("case", PAYLOADS)
def test_parses_payload_into_expected_fields(parsed, case):
    _, overrides = PAYLOADS[case]
    assert parsed[case]["readable"] == (overrides is not None)
    expected = NULL_FIELDS if overrides is None else VALID_FIELDS | overrides
    assert {column: parsed[case][column] for column in expected} == expected


def test_only_null_and_nan_make_a_reading_incomplete(spark):
    payloads = [
        reading(Oldpeak=math.nan),
        reading(device=None),
        reading(Oldpeak=math.inf, Sex=""),
    ]
    complete_df = drop_incomplete(parse_readings(make_log_df(spark, payloads)))
    assert [row.record_id for row in complete_df.collect()] == [2]


def body(**overrides) -> str:
    return json.dumps(ENCODED_ACUTE_VITALS | overrides)


ALL_ALERT_KEYS = ",".join(field.key for field in ALERT)

# Case name -> (request body, comma-separated fields expected to fail validation).
BODIES = {
    "sound": (body(), ""),
    "lenient numbers": (
        body(Age=45.0, MaxHR="45", FastingBS=True, Cholesterol="45.0"),
        "",
    ),
    "lenient oldpeak": (body(Oldpeak="2.3"), ""),
    "any text": (body(Sex="", DEVICE_ID=" "), ""),
    "extra keys": (body(extra={"a": None}, _end="x"), ""),
    "last of a repeated key": (body(Age="old")[:-1] + ', "Age": 3}', ""),
    "repeated as an object that repeats": (
        body()[:-1] + ', "Age": {"a": 1, "a": 2}}',
        "Age",
    ),
    "text repeated likewise": (body()[:-1] + ', "Sex": [{"a": 1, "a": 2}]}', "Sex"),
    "braces in a text": (body(Sex='{"a": 1}'), ""),
    "a fraction too small for a double": (
        body().replace("68", "999999999999999.01"),
        "Age",
    ),
    "whole with many zeros": (body().replace("68", "1000.000"), ""),
    "fifteen digits": (body(Age=10**15 - 1), ""),
    "sixteen digits": (body(Age=10**15), "Age"),
    "not whole": (body(Age=45.5, prediction="0.5"), "Age,prediction"),
    "not plain": (body(Age="4e1", MaxHR=" 45", Oldpeak="NaN"), "Age,MaxHR,Oldpeak"),
    "line break": (body(Age="45\n"), "Age"),
    "containers": (body(Age=[45], Sex=["1"], Oldpeak={}), "Age,Sex,Oldpeak"),
    "number as text": (body(Sex=1, DEVICE_ID=True), "Sex,DEVICE_ID"),
    "null field": (body(ST_Slope=None), "ST_Slope"),
    "miscased": (body().replace("Age", "AGE"), "Age"),
    "overflow": (body().replace("2.5", "1e999"), "Oldpeak"),
    "bare nan": (body(extra=math.nan), ALL_ALERT_KEYS),
    "single quotes": (body().replace('"', "'"), ALL_ALERT_KEYS),
    "trailing text": (body() + " x", ALL_ALERT_KEYS),
    "trailing bracket": (body() + "]", ALL_ALERT_KEYS),
    "two objects": (f"{body()},{body()}", ALL_ALERT_KEYS),
    "array": (f"[{body()}]", ALL_ALERT_KEYS),
    "cut": (body()[:-1], ALL_ALERT_KEYS),
    "cut inside a string": (body().partition("-test")[0], ALL_ALERT_KEYS),
    "empty": ("", ALL_ALERT_KEYS),
    "null": (None, ALL_ALERT_KEYS),
}


def make_requests_df(spark, bodies):
    return to_dataframe(
        spark,
        "alert_requests",
        [(n, timestamp_at(0), text) for n, text in enumerate(bodies)],
    )


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[str, dict]:
    validated_df = validate_alerts(
        make_requests_df(spark, [text for text, _ in BODIES.values()])
    )
    return dict(
        zip(BODIES, collect_rows(validated_df.orderBy("request_id")), strict=True)
    )


@pytest.mark.parametrize("case", BODIES)
def test_request_validation_reports_bad_fields(verdicts, case):
    _, bad_fields = BODIES[case]
    assert verdicts[case]["bad_fields"] == bad_fields
    assert verdicts[case]["is_valid"] == (not bad_fields)


def test_push_message_serializes_all_fields_as_strings(spark):
    (message,) = notify(make_requests_df(spark, [body(Age="68.0")])).collect()
    assert (message.token, message.title) == ("dev-test", "Heart rate alert")
    assert message.body == "Emergency!!!"
    assert message.data == {
        key: str(value) for key, value in ENCODED_ACUTE_VITALS.items()
    }


def test_oldpeak_is_serialized_as_shortest_decimal(spark):
    values = [2, 2.299999952316284, 0.1, -0.0, 0.001, 9_999_999.5]
    messages_df = notify(
        make_requests_df(spark, [body(Oldpeak=value) for value in values])
    )
    serialized_values = [
        message.data["Oldpeak"]
        for message in messages_df.orderBy("request_id").collect()
    ]
    assert serialized_values == [str(float(value)) for value in values]
