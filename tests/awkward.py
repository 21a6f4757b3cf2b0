"""Small synthetic tables that exercise edge cases in the jobs.

Timestamps lie on a ten-second grid with one microsecond of jitter, so gaps often fall exactly on
or next to a threshold. They cross midnight, include ties, and arrive out of order. The data is
skewed: one device, one payload and one token each account for over a third of their table.
"""

import json
from datetime import datetime
from random import Random

from tests.building import (
    ACUTE_VITALS,
    NORMAL_VITALS,
    LABELS,
    ENCODED_ACUTE_VITALS,
    timestamp_at,
    reading,
)

HOT_DEVICE_ID = "demo-kit"
DEVICES = [
    "",
    "Dev-a",
    "dev-a",
    "dev-é",
    "dev-𝔘",
    "dev-￮",
    "chain-0",
    "chain-20",
    "loop-0",
]

# Scores exactly 0 under the standard model.
BORDERLINE_VITALS = {**NORMAL_VITALS, "Age": 48, "RestingBP": 192, "MaxHR": 168}

# Deliberately malformed or unusual payloads.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"12",
    b"\xff\xfe",
    b"[" + reading(ACUTE_VITALS) + b"]",
    reading(ACUTE_VITALS)[:-9],
    reading(ACUTE_VITALS, "latin").replace(b"latin", b"caf\xe9"),
    reading(ACUTE_VITALS, HOT_DEVICE_ID).replace(b'"', b"'"),
    reading(ACUTE_VITALS, None),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Age="68"),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Age=None, MaxHR=3_000_000_000),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Oldpeak=float("nan")),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Oldpeak="Infinity"),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Oldpeak=float("-inf"), Sex="m"),
    reading(ACUTE_VITALS, HOT_DEVICE_ID, Sex=" m ", RestingECG="ABNORMAL "),
    reading(ACUTE_VITALS, "dev-a", Sex="m", ST_Slope="Sideways"),
    reading(ACUTE_VITALS, "dev-a", Sex=1),
    reading(ACUTE_VITALS, "dev-a", RestingECG=""),
    reading(ACUTE_VITALS, "dev-a", RestingECG="LVH"),
    reading(ACUTE_VITALS, "dev-a", age=3, extra=None, meta={"Age": 1}),
    reading(ACUTE_VITALS, "dev-a")[:-1] + b', "Age": "again", "x": 1, "x": 2}',
    reading(NORMAL_VITALS, "dev-a")[:-1] + b', "RestingBP": 300}',
]


def _random_timestamp(rng: Random, slot: int) -> datetime:
    return timestamp_at(10 * slot + rng.choice([0, 0, 0, 0, 1e-6, -1e-6]))


def _random_slot(rng: Random, progress: float) -> int:
    """Pick a time slot: usually on time, sometimes late, and up to days ahead in the last 20%."""
    slot = int(300 * progress) - rng.choice([0, 0, 0, 0, 1, 1, 6, 60])
    return slot + (360 * int(300 * (progress - 0.8)) if progress > 0.8 else 0)


def _random_device_id(rng: Random) -> str:
    return HOT_DEVICE_ID if rng.random() < 0.55 else rng.choice(DEVICES)


def _generate_records(rng: Random, num_rows: int = 1_500) -> list[tuple]:
    rows = []
    for i in range(num_rows):
        device_id = _random_device_id(rng)
        vitals = rng.choice(
            [
                NORMAL_VITALS,
                NORMAL_VITALS,
                BORDERLINE_VITALS,
                ACUTE_VITALS,
                ACUTE_VITALS,
                ACUTE_VITALS,
            ]
        )
        vitals = {**vitals, "Oldpeak": rng.choice([vitals["Oldpeak"], 2.3])}
        if rng.random() < 0.02:
            outlier = rng.choice([400, -(2**31), 2**31 - 1])
            vitals[rng.choice(["RestingBP", "MaxHR"])] = outlier
        if i % 500 > 330:
            vitals = {**ACUTE_VITALS, "RestingECG": rng.choice(["ST", "Abnormal"])}
        value = reading(vitals, device_id)
        if i % 15 == 0:
            value = EDGE_CASE_PAYLOADS[i // 15 % len(EDGE_CASE_PAYLOADS)]
        key = rng.choice([device_id.encode(), b"device_id", None, b"\xff"])
        partition = 0 if i % 100 < 70 else i % 3
        produced_at = _random_timestamp(rng, _random_slot(rng, i / num_rows))
        rows.append(
            (7 * i - 50, key, value, "heartbeat", partition, i - 100, produced_at, 0)
        )
    return rows


def _generate_messages(rng: Random, records: list[tuple]) -> list[tuple]:
    rows = []
    for i, (_, _, value, *_, produced_at, _) in enumerate(records[:900]):
        topic = (
            "watch/heartbeat" if i % 19 else rng.choice(["Watch/heartbeat", "watch/#"])
        )
        slot = int((produced_at - timestamp_at(0)).total_seconds() // 10) - rng.choice(
            [-1, 0, 3, 4]
        )
        payload = reading(ACUTE_VITALS, HOT_DEVICE_ID) if i % 5 > 2 else value or b""
        packet_no = rng.choice([None, 1, *range(1, 12)])
        qos = int(packet_no is not None)
        rows.append((i, _random_timestamp(rng, slot), topic, qos, packet_no, payload))
    return rows


def _generate_requests(rng: Random, num_rows: int = 800) -> list[tuple]:
    equivalent_overrides = [
        {"Age": 68.0},
        {"Age": "68"},
        {"prediction": True},
        {"Oldpeak": "2.50"},
        {"x": 1},
    ]
    edge_case_overrides = [
        {"Sex": "01"},
        {"Age": 68.5},
        {"Sex": 1},
        {"Oldpeak": -0.0},
        {"Oldpeak": 0},
    ]
    edge_case_overrides += [
        {"prediction": 0},
        {"RestingBP": -(10**14)},
        {"ST_Slope": "9", "prediction": 0},
    ]
    rows = []
    for i in range(num_rows):
        override = rng.choice(
            edge_case_overrides if i % 10 == 0 else equivalent_overrides
        )
        body = json.dumps(
            {**ENCODED_ACUTE_VITALS, "DEVICE_ID": _random_device_id(rng), **override}
        )
        if i % 50 == 1:
            body = rng.choice([None, "", body[:-4], f"[{body}]", body + "x"])
        rows.append((i, _random_timestamp(rng, _random_slot(rng, i / num_rows)), body))
    return rows


def _generate_phone_messages(rng: Random, num_rows: int = 500) -> list[tuple]:
    notifications = [
        None,
        {"title": None, "body": None},
        {"title": " ", "body": ""},
        {"title": "Hello"},
    ]
    rows = []
    for i in range(num_rows):
        slot = _random_slot(rng, i / num_rows)
        device_id = _random_device_id(rng) if i % 40 else None
        sent_at = _random_timestamp(rng, slot) if i % 30 else None
        received_at = _random_timestamp(rng, slot + rng.choice([-1, 0, 1, 9_000]))
        rows.append((i, device_id, sent_at, received_at, rng.choice(notifications)))
    return rows + rng.sample(rows, 80)


def _generate_token_changes(rng: Random) -> list[tuple]:
    changes = [
        (-5, None, "chain-0"),
        (-5, None, "dev-a"),
        (90, "dev-a", None),
        (3, None, None),
    ]
    changes += [
        (20, "Dev-a", "Dev-a"),
        (50, "dev-𝔘", "dev-￮"),
        (200, "chain-20", "fork"),
    ]
    changes += [(hop // 2 * 5, f"chain-{hop}", f"chain-{hop + 1}") for hop in range(70)]
    changes += [
        (20 * hop, f"loop-{hop % 3}", f"loop-{(hop + 1) % 3}") for hop in range(8)
    ]
    for i in range(320):
        tokens = [HOT_DEVICE_ID, rng.choice([None, f"spare-{i % 40}"])]
        changes.append((rng.randrange(300), *rng.sample(tokens, 2)))
    rows = [
        (i, timestamp_at(10 * slot), *tokens)
        for i, (slot, *tokens) in enumerate(changes)
    ]
    return rows + rng.sample(rows, 30)


def _generate_exams(rng: Random, num_rows: int = 900) -> list[tuple]:
    rows = []
    for i in range(num_rows):
        vitals = {
            **NORMAL_VITALS,
            **{feature: rng.choice(labels) for feature, labels in LABELS.items()},
        }
        vitals |= {"Age": rng.randrange(30, 80), "RestingBP": rng.randrange(120, 170)}
        vitals |= {"Oldpeak": rng.choice([-0.5, 1.0, 2.3])}
        vitals |= {"Cholesterol": 200 * (i % 11 > 0), "MaxHR": 160 + 4 * (i % 5)}
        has_disease = int(rng.random() < (vitals["Age"] - 25) / 60)
        if i % 12 == 0:
            vitals |= rng.choice(
                [{"Age": None}, {"Oldpeak": float("nan")}, {"Sex": ""}, {"Sex": None}]
                + [{"RestingECG": label} for label in ("Abnormal", "LVH", "𝔘", "￮")]
            )
        examined_at = _random_timestamp(
            rng, rng.randrange(300) + rng.choice([0, 60_480])
        )
        time_and_clinic = (
            examined_at if i % 25 else None,
            rng.choice(["North", "(none)", None]),
        )
        diagnosis = has_disease if i % 17 else rng.choice([None, 2])
        device_id = rng.choice(
            [None, "unworn", _random_device_id(rng), _random_device_id(rng)]
        )
        rows.append(
            (i, i // 2 - 40, *time_and_clinic, device_id, *vitals.values(), diagnosis)
        )
    return rows + rng.sample(rows, 60)


def _generate_outages(rng: Random) -> list[tuple]:
    rows = [
        (100, "gateway", timestamp_at(150_000), None),
        (101, "notifier", timestamp_at(200_000), None),
    ]
    for i in range(30):
        start = 10 * rng.randrange(300)
        duration_slots = rng.choice([-1, 0, 1, 3, 30, 31])
        service = "notifier" if i % 2 else "gateway"
        rows.append(
            (i, service, timestamp_at(start), timestamp_at(start + 10 * duration_slots))
        )
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows in random order for every fact table, keyed by table name."""
    rng = Random(seed)
    records = _generate_records(rng)
    tables = {
        "heartbeat_records": records,
        "device_messages": _generate_messages(rng, records),
        "alert_requests": _generate_requests(rng),
        "phone_messages": _generate_phone_messages(rng),
        "token_changes": _generate_token_changes(rng),
        "clinic_exams": _generate_exams(rng),
        "service_outages": _generate_outages(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
