"""Tests for request and order validation. All malformed payloads are synthetic."""

import json
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from latewatch.features import FEATURE_NAMES, FEATURES
from latewatch.functions import json_scanner, strict_json
from latewatch.operators.log_lines import parse_log_lines
from latewatch.operators.orders import valid_orders
from latewatch.operators.requests import (
    ERROR_MESSAGES,
    identify_and_validate_requests,
    assign_request_ids,
)
from latewatch.sources.tables import Tables
from tests.awkward_tables import VALUE_TEXTS, random_edge_case_payload
from tests.support import LOW_RISK_ORDER, NOON, request, make_table, write_tables


def validate_payloads(spark, payloads):
    requests = make_table(
        spark,
        "scoring_requests",
        [request(i, payload=text) for i, text in enumerate(payloads)],
    )
    return sorted(
        identify_and_validate_requests(requests).toArrow().to_pylist(),
        key=lambda row: row["intake_id"],
    )


def get_field_errors(row):
    return [(error["field"], error["type"]) for error in row["errors"] or []]


def make_raw_payload(**overrides):
    members = {**LOW_RISK_ORDER, **overrides}
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in members.items() if text is not None
        )
        + "}"
    )


def nested(depth, leaf="1"):
    return (
        '[{"a":' * (depth // 2)
        + "[" * (depth % 2)
        + leaf
        + "]" * (depth % 2)
        + "}]" * (depth // 2)
    )


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_conversion(feature, value):
    """Return the value converted to the feature's type, or the error type if it is invalid."""
    if value is None or isinstance(value, list | dict):
        return "int_type" if feature.whole else "float_type"
    if feature.whole:
        if isinstance(value, str):
            if not re.fullmatch(r"\s*[+-]?\d+(\.0+)?\s*", value, re.ASCII):
                return "int_parsing"
            value = int(value.partition(".")[0])
        if value != Decimal(value).to_integral_value():
            return "int_from_float"
        if not -(2**63) <= value < 2**63:
            return "int_parsing_size"
    else:
        try:
            value = float(
                value.encode("ascii").replace(b"_", b"?")
                if isinstance(value, str)
                else value
            )
        except ValueError:
            return "float_parsing"
        if not math.isfinite(value):
            return "finite_number"
    if value < feature.minimum:
        return "greater_than_equal"
    return (
        "less_than_equal"
        if feature.maximum is not None and value > feature.maximum
        else value
    )


def reference_validation(text):
    members = parse_json_object(text)
    if members is None:
        return {}, [(None, "json_invalid")]
    values = {
        f.name: (
            reference_conversion(f, members[f.name]) if f.name in members else "missing"
        )
        for f in FEATURES
    }
    errors = [(name, value) for name, value in values.items() if isinstance(value, str)]
    return values, errors + [
        (key, "extra_forbidden") for key in members if key not in values
    ]


def extract_raw_values(text):
    """Return the raw text of each key's last value in a well-formed JSON object, as delimited by Python's decoder."""
    values, pos = {}, text.index("{")
    while key_prefix := re.compile(r'\s*[{,]\s*(?=")').match(text, pos):
        key, pos = json.JSONDecoder().raw_decode(text, key_prefix.end())
        start = re.compile(r"\s*:\s*").match(text, pos).end()
        _, pos = json.JSONDecoder().raw_decode(text, start)
        values[key] = text[start:pos]
    return values


def mutate_text(rng, text):
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]",:\\ \n\f\x00-+.e019~tn/é'])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_each_validation_failure_reports_its_error_type(spark):
    cases = {
        make_raw_payload(
            order_qty=1, vendor_reliability_score=1.0, days_until_due=0
        ): [],
        make_raw_payload(
            order_qty=250.0, lead_time_days='"12.5"', historical_delay_rate="true"
        ): [],
        make_raw_payload(order_qty=0): [("order_qty", "greater_than_equal")],
        make_raw_payload(vendor_reliability_score=1.01): [
            ("vendor_reliability_score", "less_than_equal")
        ],
        make_raw_payload(order_qty=2.5): [("order_qty", "int_from_float")],
        make_raw_payload(order_qty='"abc"'): [("order_qty", "int_parsing")],
        make_raw_payload(order_qty=10**19): [("order_qty", "int_parsing_size")],
        make_raw_payload(order_qty="[1]"): [("order_qty", "int_type")],
        make_raw_payload(lead_time_days='"12d"'): [("lead_time_days", "float_parsing")],
        make_raw_payload(lead_time_days="null"): [("lead_time_days", "float_type")],
        make_raw_payload(lead_time_days='"inf"'): [("lead_time_days", "finite_number")],
        make_raw_payload()[:-1]: [(None, "json_invalid")],
        f"[{make_raw_payload()}]": [(None, "json_invalid")],
        '{"order_qty": 7, "lead_time_days": 3}': [
            (name, "missing") for name in FEATURE_NAMES[2:]
        ],
        make_raw_payload(note='"x"', days_until_due=None, order_qty=0): [
            ("order_qty", "greater_than_equal"),
            ("days_until_due", "missing"),
            ("note", "extra_forbidden"),
        ],
    }
    assert [get_field_errors(row) for row in validate_payloads(spark, cases)] == list(
        cases.values()
    )
    assert {error_type for errors in cases.values() for _, error_type in errors} == set(
        ERROR_MESSAGES
    )


@pytest.mark.parametrize(
    ("padding", "n_mutants"),
    [("", 15_000), (" " * 10_000, 3_000)],
    ids=["usual", "outsized"],
)
def test_validation_matches_python_reference(spark, padding, n_mutants):
    rng = random.Random(1)
    payloads = [None, ""] + [
        make_raw_payload(**{name: text})
        for name in FEATURE_NAMES
        for text in VALUE_TEXTS
    ]
    payloads += [random_edge_case_payload(rng) for _ in range(3_000)]
    payloads += [
        mutate_text(rng, random_edge_case_payload(rng)) for _ in range(n_mutants)
    ]
    payloads = [text and padding + text for text in payloads]
    for text, row in zip(payloads, validate_payloads(spark, payloads), strict=True):
        values, errors = reference_validation(text)
        assert (get_field_errors(row), row["is_valid"]) == (errors, not errors), text
        assert errors or {name: row[name] for name in FEATURE_NAMES} == values, text
        inputs = extract_raw_values(text) if values else {None: text}
        assert [error["input"] for error in row["errors"]] == [
            inputs.get(field) for field, _ in errors
        ], text


def test_long_and_deeply_nested_payloads_are_not_truncated(spark):
    rows = validate_payloads(
        spark,
        [
            make_raw_payload(lead_time_days="0." + "3" * 5_000),
            make_raw_payload(order_qty='"' + " " * 100_000 + '7"'),
            make_raw_payload(order_qty="9" * 5_000),
            make_raw_payload(note=json.dumps('"\\' * 200_000)),
            make_raw_payload(note="[" * 300 + "9" * 5_000 + "]" * 300),
            '{"note": "' + '\\"' * 200_000,
            '{"note": ' + "[" * 100_000,
        ],
    )
    assert (rows[0]["lead_time_days"], rows[1]["order_qty"]) == (
        pytest.approx(1 / 3),
        7,
    )
    assert [get_field_errors(row) for row in rows[2:]] == [
        [("order_qty", "int_parsing_size")],
        [("note", "extra_forbidden")],
        [("note", "extra_forbidden")],
        [(None, "json_invalid")],
        [(None, "json_invalid")],
    ]


def test_nesting_depth_and_key_length_do_not_affect_json_validity(spark):
    long_key = "k" * 50_001
    cases = {
        make_raw_payload(note=nested(depth)): [("note", "extra_forbidden")]
        for depth in (899, 900, 998, 1_500, 200_000)
    }
    cases |= {
        make_raw_payload(**{long_key: 1}): [(long_key, "extra_forbidden")],
        make_raw_payload(note=f'{{"{long_key}": 1}}'): [("note", "extra_forbidden")],
        make_raw_payload(order_qty=nested(5_000))[:-1] + ', "order_qty": 250}': [],
        make_raw_payload(order_qty=nested(5_000)): [("order_qty", "int_type")],
        make_raw_payload(note=nested(5_000, "1,")): [(None, "json_invalid")],
        make_raw_payload(note=nested(5_000, "[NaN]")): [(None, "json_invalid")],
        make_raw_payload(note=nested(5_000, "[}")): [(None, "json_invalid")],
        make_raw_payload(note=nested(5_000)) + "]": [(None, "json_invalid")],
    }
    assert [get_field_errors(row) for row in validate_payloads(spark, cases)] == list(
        cases.values()
    )


def test_only_oversized_payloads_are_parsed_in_python(spark):
    df = spark.createDataFrame(
        [(make_raw_payload(),), (None,), (make_raw_payload(note=nested(950)),)],
        "text string",
    )
    parsed_rows = df.select(
        json_scanner.parse_oversized_members(F.col("text"))
    ).collect()
    assert [members is not None for (members,) in parsed_rows] == [False, False, True]


def test_order_qty_is_parsed_without_rounding(spark):
    fractions = [
        "0.99999999999999999999",
        "250.00000000000000001",
        "9007199254740992.5",
        "1e-400",
        "-0.5",
    ]
    expected = dict.fromkeys(
        [*fractions, "10000000000000000000.5", "1e-99999999999999999999"],
        "int_from_float",
    )
    expected |= dict.fromkeys(
        ["9.223372036854775808e18", "1e19", "1e99999999999999999999"],
        "int_parsing_size",
    )
    expected |= dict.fromkeys(
        ["0e-7", "-0.0", "0e400", "-9223372036854775808"], "greater_than_equal"
    )
    expected |= {
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "1E+18": 10**18,
    }
    expected |= dict.fromkeys(
        ["25000e-2", "2.50E2", "250.000", "0." + "0" * 400 + "25e403"], 250
    )
    rows = validate_payloads(
        spark, [make_raw_payload(order_qty=text) for text in expected]
    )
    actual = [
        row["order_qty"] if row["is_valid"] else row["errors"][0]["type"]
        for row in rows
    ]
    assert actual == list(expected.values())


def test_audit_lines_of_any_size_are_parsed_without_rounding_delay_risk(spark):
    def make_line(delay_risk, extra='"x": 0'):
        base_fields = '"timestamp": "2025-03-10T12:00:00Z", "level": "INFO", "logger": "app.main", "message": "é"'
        return f'{{{extra}, {base_fields}, "prediction": {{{extra}, "delay_risk": {delay_risk}, "risk_score": 0.75}}}}'

    extras = [f'"{"k" * 50_001}": 1', f'"x": {nested(998)}', f'"x": {nested(30_000)}']
    expected = {make_line("1.0", extra): 1 for extra in extras} | {
        make_line("10e-1"): 1,
        make_line("0.99999999999999999999"): None,
    }
    lines = make_table(
        spark,
        "log_lines",
        [{"event_id": i, "raw_line": text} for i, text in enumerate(expected)],
    )
    rows = (
        parse_log_lines(lines)
        .orderBy("event_id")
        .select("line_kind", "message", "prediction.*")
        .collect()
    )
    assert [row[:4] for row in rows] == [
        ("audit", "é", delay_risk, 0.75) for delay_risk in expected.values()
    ]


def test_many_unknown_keys_are_each_reported_once(spark):
    keys = [f"k{i}" for i in range(60_000)]
    (row,) = validate_payloads(
        spark, [make_raw_payload(**dict.fromkeys(keys, 1))[:-1] + ', "k0": 2}']
    )
    assert get_field_errors(row) == [(key, "extra_forbidden") for key in keys]


def test_errors_include_offending_input(spark):
    text = make_raw_payload(
        order_qty='"12 pcs"',
        lead_time_days=-1.50,
        days_until_due=None,
        meta='{"a": [1, "~"], "b": 2.0}',
    )
    (row,) = validate_payloads(spark, [text])
    assert [error["input"] for error in row["errors"]] == [
        '"12 pcs"',
        "-1.5",
        None,
        '{"a": [1, "~"], "b": 2.0}',
    ]
    assert all(
        error["message"] == ERROR_MESSAGES[error["type"]] for error in row["errors"]
    )
    assert row["payload"] == text


def test_offending_input_is_verbatim_for_any_payload_size(spark):
    inputs = [
        "[" * 10 + "7" + "]" * 10,
        nested(3_000),
        '{ "a":1, "a" :\t[2.50 , "\\u0041"] }',
        '"\\u0031x\\/"',
    ]
    inputs += ["-1E+0", f'{{"{"k" * 60_000}": 1}}', '"}, \\"a\\": ["', "null", '"😀"']
    for padding in ("", " " * 10_001):
        rows = validate_payloads(
            spark,
            [
                f'{{"x": 0,{padding}{make_raw_payload(order_qty=text, x=text)[1:]}'
                for text in inputs
            ],
        )
        assert [[error["input"] for error in row["errors"]] for row in rows] == [
            [text, text] for text in inputs
        ]


def test_parse_object_rejects_injected_and_truncated_json(spark):
    malformed_texts = [
        '{},{"end":null}]}',
        '{}],"items":[{}',
        '{}],"fault":null,"x":[{}',
        '{"a":"',
        '{"a":"\\',
        "{}//",
    ]
    df = spark.createDataFrame([(text,) for text in malformed_texts], "text string")
    assert (
        df.filter(strict_json.parse_object(F.col("text")).isNotNull()).collect() == []
    )


def test_request_ids_are_generated_deterministically_and_only_for_nulls(spark):
    input_ids = ["a", "a", "", None, None]
    requests = make_table(
        spark,
        "scoring_requests",
        [request(i, request_id=text) for i, text in enumerate(input_ids)],
    )
    first, second = (
        assign_request_ids(df).orderBy("intake_id").collect()
        for df in (requests, requests.repartition(3))
    )
    assert first == second
    assert [row.id_generated for row in first] == [False, False, False, True, True]
    assert [row.request_id for row in first[:3]] == input_ids[:3]
    assert len({row.request_id for row in first}) == 4


def test_negative_zero_is_not_dropped_by_parquet_filter_pushdown(
    spark, small_dir, tmp_path
):
    orders = [
        {"order_id": i, **LOW_RISK_ORDER, "days_until_due": -0.0} for i in range(50)
    ]
    data_dir = write_tables(small_dir, tmp_path, order_history=orders)
    assert valid_orders(Tables(spark, data_dir).orders).count() == 50


def test_log_timestamps_apply_any_valid_utc_offset(spark):
    times = [
        "2025-03-10T12:00:00Z",
        "2025-03-11T11:59:00+23:59",
        "2025-03-10T11:30:00.000000-00:30",
    ]
    texts = [
        json.dumps({"timestamp": time, "level": "", "logger": "", "message": ""})
        for time in times
    ]
    lines = make_table(spark, "log_lines", [{"raw_line": text} for text in texts])
    assert parse_log_lines(lines).toArrow()["logged_at"].to_pylist() == [NOON] * 3
