"""Extend the small test tables with edge-case rows. All added rows, including malformed text, are synthetic.

Values are drawn from small pools to produce hot keys, ties, duplicates and timestamps exactly on every boundary.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from latewatch.features import FEATURE_NAMES
from latewatch.sources.tables import table_path
from tests.support import LOW_RISK_ORDER, HIGH_RISK_ORDER, write_tables

NAN, INFINITY = float("nan"), float("inf")

# A week boundary, a month boundary and two traffic changes.
_BASE_TIMESTAMPS = [
    datetime(2025, 3, day, hour, tzinfo=UTC)
    for day, hour in [(10, 0), (1, 0), (14, 9), (24, 9)]
]
_OFFSET_SECONDS = [-900, -30, -15, 0, 10, 30, 45, 60, 960, 1860]
_ORDER_IDS = [1] * 15 + list(range(2, 30)) + [None]
_SOURCES = ["erp", "erp", "ERP", "erp ", "", None]
_REVISIONS = [
    "rev-002",
    "rev-002",
    "rev-006",
    "rev-006",
    "rev-005",
    "rev-007",
    "rev-008",
    "rev-009",
    "rev-010",
    "gone",
]
_VERSIONS = ["0.8.0", "0.8.0", "0.8.0", "", None, "é"]
_DURATIONS = [
    0.0,
    -0.0,
    2.5,
    2.5,
    17.0,
    999.9,
    1000.0,
    30000.0,
    -1.0,
    NAN,
    INFINITY,
    None,
]

VALUE_TEXTS = [
    *(
        "0",
        "-0",
        "-0.0",
        "1",
        "1.0",
        "2.5",
        "250.0",
        "1.2e3",
        "12E-1",
        "1e400",
        "-1e400",
        "1e19",
        "-3",
        "1.01",
        "0.5",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9007199254740993",
        "true",
        "false",
        "null",
        "[1]",
        "{}",
    ),
    *(
        '{"a": 1, "a": [2, "\\""]}',
        '"0.5"',
        '" +012.5 "',
        '".5"',
        '"5."',
        '"7E-1"',
        '"250.00"',
        '"1e3"',
        '"+7"',
        '""',
    ),
    *(
        '"12d"',
        '"0x10"',
        '"1_0"',
        '"１２"',
        '"inf"',
        '" -Infinity "',
        '"NaN"',
        '"1e999"',
        '"true"',
        '"\\t3\\n"',
        '"~1"',
    ),
    *(
        '":~1"',
        '"\\u0031"',
        '"99999999999999999999"',
        '"1,5"',
        '"a}b"',
        "NaN",
        "01",
        "1.",
        "+1",
        "'1'",
    ),
]
_KEY_TEXTS = [
    '""',
    '"note"',
    '"Order_qty"',
    '"order_qty "',
    '"order\\u005fqty"',
    '"end"',
    '"freight_lane_risk"',
    '"ü\\""',
]


def _random_timestamp(rng):
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_request_id(rng):
    return rng.choice(
        ["hot"] * 12 + ["", None, " hot", 'q"ü\n'] + [f"r{i}" for i in range(24)]
    )


def _corrupt_json(rng, text):
    return rng.choice(
        [
            text[: rng.randrange(len(text))],
            f"{text} x",
            text * 2,
            f"{text},{text}",
            f"{text}]}}",
            f"[{text}]",
        ]
        + [
            f"{text[:-1]},}}",
            f" {text}\r\n",
            f"﻿{text}",
            text.replace('"', "'"),
            "null",
            "{}",
        ]
    )


def random_edge_case_payload(rng):
    members = [
        (f'"{name}"', str(value))
        for name, value in rng.choice([LOW_RISK_ORDER, HIGH_RISK_ORDER]).items()
    ]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        index, value = rng.randrange(len(members)), rng.choice(VALUE_TEXTS)
        members[index : index + 1] = rng.choice(
            [[(members[index][0], value)]] * 3
            + [
                [],
                [(members[index][0], value), members[index]],
                [members[index], (rng.choice(_KEY_TEXTS), value)],
            ]
        )
    if rng.random() < 0.15:
        rng.shuffle(members)
    text = (
        "{"
        + rng.choice([",", ", ", "\n,\t"]).join(
            f"{key}: {value}" for key, value in members
        )
        + "}"
    )
    return _corrupt_json(rng, text) if rng.random() < 0.1 else text


def _random_order(rng, row_id):
    features = {
        name: rng.choice([LOW_RISK_ORDER, HIGH_RISK_ORDER])[name]
        for name in FEATURE_NAMES
    }
    for name in FEATURE_NAMES:
        if rng.random() < 0.05:
            edge_values = (
                [0, -5, 1, 2**62, None]
                if name == "order_qty"
                else [-0.0, 1.0, -0.1, 999.0, NAN, INFINITY, -INFINITY, None]
            )
            features[name] = rng.choice(edge_values)
    return {
        "order_id": row_id,
        "vendor_id": rng.choice([7, 7, 7, 8, row_id, None]),
        "ordered_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
        "closed_at": rng.choice([_random_timestamp(rng), _random_timestamp(rng), None]),
        "label": rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
        **features,
    }


def _random_request(rng, row_id):
    return {
        "intake_id": row_id,
        "request_id": _random_request_id(rng),
        "received_at": _random_timestamp(rng),
        "source_system": rng.choice(_SOURCES),
        "order_id": rng.choice(_ORDER_IDS),
        "payload": random_edge_case_payload(rng) if row_id % 50 else None,
    }


def _random_call(rng, row_id):
    request_id = _random_request_id(rng)
    request_order_id = random.Random(str(request_id)).choice(_ORDER_IDS)
    return {
        "call_id": row_id,
        "request_id": request_id,
        "started_at": _random_timestamp(rng),
        "endpoint": rng.choice(["/predict"] * 4 + ["/health"] * 2 + ["/predict/"]),
        "revision": rng.choice([*_REVISIONS, None]),
        "source_system": rng.choice(_SOURCES),
        "order_id": (
            rng.choice(_ORDER_IDS)
            if request_id in ("r1", "r2")
            else rng.choice([request_order_id, request_order_id, None])
        ),
        "http_status": rng.choice([200] * 7 + [404, 422, 429, 500, 503]),
        "total_ms": rng.choice(_DURATIONS),
    }


def _event(rng, row_id):
    score = rng.choice(
        [0.0, 0.1, 0.3, 0.5, 0.7, 0.7, 1.0, rng.random(), 73.0, NAN, None]
    )
    prediction = {
        "delay_risk": rng.choice([0, 1, 1, 1, 1, 2, None]),
        "risk_score": score,
        "confidence": rng.choice([score, 0.7, NAN, None]),
        "model_version": rng.choice(_VERSIONS),
    }
    return {
        "event_id": row_id,
        "logged_at": _random_timestamp(rng),
        "collected_at": _random_timestamp(rng),
        "revision": rng.choice(_REVISIONS),
        "instance_id": rng.choice(["i-1", "i-1", "i-2", f"i-{row_id % 40}"]),
        "log_level": "INFO",
        "logger": "app.main",
        "message": "done",
        "request_id": _random_request_id(rng),
        "model_version": rng.choice(_VERSIONS),
        "input_schema": rng.choice(["PredictRequest"] * 6 + ["health", None]),
        "prediction": rng.choice([prediction] * 9 + [None]),
        "latency_ms": rng.choice(_DURATIONS),
    }


def _random_log_line(rng, row_id):
    valid_timestamps = [
        "2025-03-09T23:59:59.999999Z",
        "2025-03-10T01:00:00+02:00",
        "2025-03-09T20:30:00.5-05:30",
        "2024-02-29T00:00:00Z",
    ]
    invalid_timestamps = [
        "2025-02-30T10:00:00Z",
        "2025-03-10T24:00:00Z",
        "2025-03-10T10:00:60Z",
        "2025-03-10 10:00:00Z",
        17,
    ]
    invalid_timestamps += [
        "2025-03-10T10:00:00",
        "2025-03-10T10:00:00.1234567Z",
        "2025-03-10T10:00:00Z\n",
        "2025-03-10T10:00:00+25:00",
    ]
    prediction = {
        "delay_risk": rng.choice([1, 1.0, 0.5, 2**40, "1", True]),
        "risk_score": rng.choice([0.25, 7, "0.2"]),
        "status": 'o"k',
    }
    log_record = {
        "timestamp": rng.choice(valid_timestamps * 8 + invalid_timestamps),
        "level": rng.choice(["INFO"] * 12 + [20]),
        "logger": rng.choice(["app.main"] * 4 + ["app.model"]),
        "message": rng.choice(["done", "", 'a "quoted": 1,\nü 😀'] * 4 + [None]),
        "request_id": rng.choice([_random_request_id(rng), 4711]),
        "model_version": rng.choice(_VERSIONS),
        "input_schema": rng.choice(["PredictRequest", "health", ["health"]]),
        "prediction": rng.choice([prediction] * 3 + [json.dumps(prediction), None, {}]),
        "latency_ms": rng.choice([4.2, -3, "4.2", None]),
    }
    text = json.dumps(log_record, ensure_ascii=rng.random() < 0.5).replace(
        '{"delay_risk"', '{"risk_score": 0, "delay_risk"'
    )
    return {
        "event_id": row_id * 3,
        "collected_at": _random_timestamp(rng),
        "revision": rng.choice(_REVISIONS),
        "instance_id": "i-1",
        "raw_line": _corrupt_json(rng, text) if rng.random() < 0.15 else text,
    }


def _random_dispute(rng, row_id):
    return {
        "dispute_id": row_id,
        "opened_at": _random_timestamp(rng),
        "request_id": _random_request_id(rng),
        "order_id": rng.choice(_ORDER_IDS),
    }


def write_edge_case_tables(small_dir, folder, seed=0):
    rng = random.Random(seed)
    row_factories = {
        "order_history": _random_order,
        "scoring_requests": _random_request,
        "gateway_calls": _random_call,
        "audit_events": _event,
        "log_lines": _random_log_line,
    }
    extra_rows = {
        name: [make_row(rng, row_id) for row_id in range(1, 700)]
        for name, make_row in row_factories.items()
    }
    for rows in extra_rows.values():
        rows += rng.sample(rows, 100) + rows[:1] * 200
        rng.shuffle(rows)
    extra_rows["score_disputes"] = [
        _random_dispute(rng, row_id) for row_id in range(1, 120)
    ]
    tables = {
        name: pq.read_table(table_path(small_dir, name)).to_pylist() + rows
        for name, rows in extra_rows.items()
    }
    write_tables(small_dir, folder, **tables)
